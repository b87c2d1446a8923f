"""Schemas and readers for the tables in a wiki data folder, each stored as ``<folder>/<name>.parquet``."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wikiframes.schema import LINK
from wikiframes.vocabulary import Vocabulary

# Prevents a small input on a large cluster from producing thousands of small files.
_MAX_PARTITIONS_PER_SPLIT = 16

_LINKS = f"array<{LINK.simpleString()}>"
_RAW_LINKS = "array<struct<anchor: string, target: string, start: int, end: int>>"

SCHEMAS = {
    "dump_files": "file_name string, lang string, file_bytes binary",
    "dump_records": "record_id bigint, lang string, page_xml string",
    "wiki_pages": "page_id bigint, lang string, title string, ns int, text string",
    "page_revisions": (
        "rev_id bigint, page_id bigint, lang string, title string, ns int, change_kind string, "
        "saved_at timestamp, received_at timestamp, editor string, text string"
    ),
    "parsed_pages": (
        "parse_id bigint, lang string, title string, ns int, redirect string, parser_type string, "
        f"blocks array<struct<paragraph: string, links: {_RAW_LINKS}>>, "
        f"categories {_RAW_LINKS}, external_links {_RAW_LINKS}, highlights array<string>"
    ),
    "wiki_articles": (
        "article_id bigint, lang string, title string, wiki_title string, ns int, page_type string, "
        f"redirect string, paragraphs array<string>, links array<{_LINKS}>, "
        f"categories {_LINKS}, external_links {_LINKS}, highlights array<string>"
    ),
    "article_topics": "article_id bigint, topic string",
    "namespace_labels": "ns int, ns_label string",
    "markup_keywords": "lang string, kind string, keyword string",
}


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def count_splits(df: DataFrame) -> int:
    """Return the number of input splits in a file scan without reading any data."""
    return df.rdd.getNumPartitions()


def repartition_if_needed(
    df: DataFrame, waves: int = 1, like: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan evenly across the cores if it has fewer than ``waves`` input splits per core.

    Intended for expensive per-row work. Large inputs already have enough splits and are not shuffled.
    If ``df`` is not a plain file scan, pass its source scan as ``like``.
    """
    splits = count_splits(df if like is None else like)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min(cores, splits * _MAX_PARTITIONS_PER_SPLIT))
        if 0 < splits < waves * cores
        else df
    )


def load_vocabulary(
    spark: SparkSession, folder: str, labels: bool = True, keywords: bool = True
) -> Vocabulary:
    """Load the folder's namespace labels and markup keywords. A table whose flag is false is not read."""
    return Vocabulary.from_tables(
        load(spark, folder, "namespace_labels") if labels else None,
        load(spark, folder, "markup_keywords") if keywords else None,
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small metadata DataFrame through Arrow, so it needs no Python worker and has a known size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
