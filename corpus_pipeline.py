"""Pipeline that turns raw documents into packed training sequences.

Each stage in ``STAGES`` takes ``(spark, docs, sf_dir)`` and processes the previous stage's output. All but the last
return the ``documents`` columns; extra columns are dropped. Edge cases are handled as documented by each operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from wikiframes.llm.decontamination import find_benchmark_items
from wikiframes.llm.language_id import filter_by_language_score, train_language_models
from wikiframes.llm.line_dedup import remove_similar_lines
from wikiframes.llm.near_dedup import drop_near_duplicates
from wikiframes.llm.packing import pack_documents
from wikiframes.llm.tables import load
from wikiframes.llm.tasks import cleanup_shuffle_files
from wikiframes.sources.workspace import WorkTable

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a low language score, and fill null ``lang`` values with the prediction."""
    identified_df = filter_by_language_score(docs, train_language_models(docs))
    return identified_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents whose lines were all removed."""
    deduped_df = remove_similar_lines(docs.select(DOCUMENT_COLUMNS)).filter(
        "n_removed = 0 OR n_removed < n_lines"
    )
    return deduped_df.withColumn("n_chars", length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    flagged_df = find_benchmark_items(
        docs.select(DOCUMENT_COLUMNS), load(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select(DOCUMENT_COLUMNS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a 1,024-token sequence."""
    return pack_documents(docs, end_id=0, capacity=1024).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each output as Parquet in the shared directory."""
    docs = load(spark, sf_dir, "documents")
    work_table = WorkTable()
    for _, stage in STAGES:
        docs = work_table.save(stage(spark, docs, sf_dir))
        cleanup_shuffle_files(spark)
    return docs
