"""Deterministic fold assignment and bounded sampling for training small models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from wikiframes.operators.relational import join_small_lookup

_HASH_RANGE = 1 << 53
_OVERSAMPLE_ROWS = 50


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(False))


def bounded_sample(
    df: DataFrame,
    stratum_col: str,
    max_rows: int,
    max_bytes: int | None = None,
    measured: str = "text",
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows per non-null value of ``stratum_col``, using a hash of all columns.

    If ``max_bytes`` is set, a stratum also stops taking rows once the cumulative size of its ``measured`` column
    reaches that limit. Rows are downsampled to about twice ``max_rows`` before they are shuffled, so this scales to
    strata of any size.
    """
    hashed_df = df.withColumn(
        "_draw", pmod(xxhash64(*df.columns), lit(_HASH_RANGE)) / _HASH_RANGE
    )
    counts_df = hashed_df.groupBy(stratum_col).agg(
        approx_count_distinct("_draw").alias("_rows")
    )
    candidates_df = join_small_lookup(hashed_df, counts_df, [stratum_col]).filter(
        col("_draw") * col("_rows") < 2 * max_rows + _OVERSAMPLE_ROWS
    )
    window = (
        Window.partitionBy(stratum_col)
        .orderBy("_draw")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within_limits = row_number().over(window) <= max_rows
    if max_bytes is not None:
        n_bytes = coalesce(octet_length(measured), lit(0))
        within_limits &= F.sum(n_bytes).over(window) - n_bytes < max_bytes
    return (
        candidates_df.distinct()
        .withColumn("_fits", within_limits)
        .filter("_fits")
        .select(*df.columns)
    )
