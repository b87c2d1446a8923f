"""Predefined jobs over a corpus directory. Each takes ``(spark, sf_dir)`` and applies one operator to a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from wikiframes.llm.decontamination import find_benchmark_items
from wikiframes.llm.language_id import identify_languages, train_language_models
from wikiframes.llm.line_dedup import remove_similar_lines
from wikiframes.llm.lm_scoring import score_documents
from wikiframes.llm.main_text import (
    extract_main_text,
    generate_synthetic_pages,
    sample_weakly_labelled_pages,
    train_content_model,
)
from wikiframes.llm.near_dedup import find_near_duplicates
from wikiframes.llm.packing import pack_documents
from wikiframes.llm.quality import (
    train_quality_model,
    with_quality_verdict,
    with_rule_statistics,
)
from wikiframes.llm.sampling import in_fold
from wikiframes.llm.tables import load
from wikiframes.llm.token_files import read_token_files, write_token_files
from wikiframes.llm.toxicity import score_toxicity, train_toxicity_model
from wikiframes.sources.workspace import materialize, new_temp_path


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from the documents."""
    return remove_similar_lines(
        load(spark, sf_dir, "documents").select("doc_id", "text")
    )


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write random-access token files, then read them back and return each document's position and checksum."""
    path = new_temp_path(spark, "token-files")
    write_token_files(load(spark, sf_dir, "documents"), path, end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each web page's main text with a model trained on synthetic and weakly labelled pages."""
    pages_df = load(spark, sf_dir, "pages")
    weights = train_content_model(
        generate_synthetic_pages(spark).unionByName(
            sample_weakly_labelled_pages(pages_df)
        )
    )
    return extract_main_text(pages_df, weights).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def lm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on six of seven folds."""
    return score_documents(load(spark, sf_dir, "documents"), learn_from=~in_fold(7, 2))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into cost-balanced 1,024-token sequences and return each piece's position and checksum."""
    pieces_df = pack_documents(
        load(spark, sf_dir, "documents"), end_id=0, capacity=1024
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "sequence_cost",
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with models trained on three of four folds."""
    docs_df = load(spark, sf_dir, "documents").withColumn("held_out", in_fold(4, 2))
    models = train_language_models(docs_df.filter("NOT held_out"))
    return identify_languages(docs_df, models).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 0.75 similarity on five-word shingles and pick one to keep per cluster."""
    return find_near_duplicates(load(spark, sf_dir, "documents"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or with different numbers, units and names."""
    contamination_df = find_benchmark_items(
        load(spark, sf_dir, "documents"), load(spark, sf_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id", "contaminated", "item_ids", "reparameterised"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels from four of five folds."""
    docs_df = load(spark, sf_dir, "documents").withColumn("held_out", in_fold(5, 0))
    model = train_toxicity_model(
        docs_df, load(spark, sf_dir, "labels").filter(~in_fold(5, 0))
    )
    return score_toxicity(docs_df, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's rule statistics, anomaly score and whether it passes the quality filter."""
    docs_df = load(spark, sf_dir, "documents").select("doc_id", "text")
    stats_df = materialize(with_rule_statistics(docs_df).drop("text"))
    model = train_quality_model(stats_df, load(spark, sf_dir, "labels"))
    return with_quality_verdict(stats_df, model).selectExpr(
        "* EXCEPT (profile, anomaly_score)", "anomaly_score"
    )
