"""Schemas and loader for the corpus tables, each stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

# Composite key for identifying and sorting documents. Using a struct makes joins null-safe on the id.
DOCUMENT_KEY = "named_struct('doc_id', bigint(doc_id), 'version', xxhash64(text))"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
