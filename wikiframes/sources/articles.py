"""Read and write tables partitioned by page type or language."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wikiframes.schema import ARTICLE
from wikiframes.sources.files import FileSystem, literal_path, check_path_not_exists

FORMATS = ("parquet", "json")

# By default the JSON reader turns malformed lines into nulls and treats strings over 20 million characters as malformed.
_JSON_OPTIONS = {"mode": "FAILFAST", "maxStringLen": 2**31 - 1}


def check_format(output_format: str) -> None:
    """Raise ``ValueError`` unless the format is one of ``FORMATS``."""
    if output_format not in FORMATS:
        raise ValueError(
            f"unknown format {output_format!r}: use {' or '.join(FORMATS)}"
        )


def write_partitioned_table(
    df: DataFrame, path: str, *partition_cols: str, output_format: str = "parquet"
) -> DataFrame:
    """Write a new table partitioned by ``partition_cols`` and read it back."""
    _save(df, path, partition_cols, output_format)
    return read_table(df.sparkSession, path, df.schema, output_format)


def read_table(
    spark: SparkSession, path: str, schema: StructType, input_format: str = "parquet"
) -> DataFrame:
    """Read a table with an explicit schema.

    Schema inference would drop all-null JSON columns, widen integers, reorder fields, and fail
    on an empty table. Raises ``RuntimeError`` if the table is in a ``Store`` with a partially applied commit.
    """
    check_format(input_format)
    storage = FileSystem(spark, path)
    for root in (path, posixpath.dirname(storage.qualified(path))):
        if storage.names(f"{root}/_changes/committed"):
            raise RuntimeError(
                f"a change to {root} is unfinished; reading it through a Store finishes it"
            )
    reader = spark.read.format(input_format).schema(schema).options(**_JSON_OPTIONS)
    return reader.load(literal_path(path)).select(*schema.names)


def write_articles(
    articles: DataFrame, path: str, output_format: str = "parquet"
) -> None:
    """Write article records as Parquet or JSON Lines, partitioned by ``type``. Fails if the path already exists."""
    _save(articles, path, ["type"], output_format)


def read_articles(
    spark: SparkSession, path: str, input_format: str = "parquet"
) -> DataFrame:
    """Read a table of article records. Filters on ``type`` use partition pruning."""
    return read_table(spark, path, ARTICLE, input_format)


def _save(
    df: DataFrame, path: str, partition_cols: Sequence[str], output_format: str
) -> None:
    check_format(output_format)
    check_path_not_exists(df.sparkSession, path)
    df.write.format(output_format).partitionBy(*partition_cols).save(path)
