"""Skew-tolerant joins, rankings and projections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, expr, inline

from wikiframes.sources.workspace import materialize

SMALL_TABLE_ROWS = 100_000
ROWS_PER_TASK = 2_000_000

# The default of spark.sql.optimizer.windowGroupLimitThreshold.
_MAX_PUSHDOWN_LIMIT = 1000
_SALT_BUCKETS = (1024, 32)


def join_lookup(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, which may have skewed keys, to a lookup ``table`` with few rows per key.

    Adaptive query execution (AQE) broadcasts a side that is small at runtime, and otherwise splits skewed
    partitions across tasks. It skips the split when a side is already partitioned by the join keys or the
    next step groups by them. Adding a hash of the keys as an extra join key prevents both cases.
    """
    fact_types = dict(facts.dtypes)
    table_types = dict(table.dtypes)
    if any(fact_types[key] != table_types[key] for key in keys):
        raise TypeError(
            f"the keys {list(keys)} must have the same types on both sides, or their hashes would differ"
        )
    key_hash = f"xxhash64({', '.join(keys)}) AS _key_hash"
    joined = facts.selectExpr("*", key_hash).join(
        table.selectExpr("*", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def join_small_lookup(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join a small lookup table, such as totals per language, to avoid shuffling ``facts``.

    The table is evaluated eagerly. Falls back to ``join_lookup`` if it has more than ``SMALL_TABLE_ROWS`` rows.
    """
    arrow_table = table.limit(SMALL_TABLE_ROWS + 1).toArrow()
    if arrow_table.num_rows > SMALL_TABLE_ROWS:
        return join_lookup(facts, table, keys, how)
    return facts.join(
        broadcast(facts.sparkSession.createDataFrame(arrow_table, table.schema)),
        list(keys),
        how,
    )


def hint_sort_merge(rows: DataFrame) -> DataFrame:
    """Request a sort-merge join for the next join of ``rows``, so that neither side is collected to the driver.

    Spark estimates table size from compressed file sizes and does not account for ``explode``, so it may
    otherwise broadcast many millions of rows.
    """
    return rows.hint("merge")


def repartition_by_load(rows: DataFrame, keys: Sequence[str], load: int) -> DataFrame:
    """Repartition by ``keys`` for ``load`` total downstream rows, targeting at most ``ROWS_PER_TASK`` per task.

    AQE sizes tasks by input bytes, which is a poor estimate when rows are exploded downstream.
    Aggregations and windows whose keys include ``keys`` need no further shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallelism, load // ROWS_PER_TASK + 1), *keys)


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: str, count: int
) -> DataFrame:
    """Return the top ``count`` rows per group by the SQL ``order_by`` clause, ranked from 1 in ``place``.

    A large group is never shuffled to a single task in full: Spark pushes a small limit down before the
    shuffle, and for a larger limit the groups are first reduced over progressively fewer salt buckets.
    """

    def rank_and_limit(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        rank_sql = f"row_number() OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {order_by}) AS place"
        return df.selectExpr("*", rank_sql).filter(f"place <= {count}")

    for num_buckets in _SALT_BUCKETS if count > _MAX_PUSHDOWN_LIMIT else ():
        salted = rows.selectExpr("*", f"pmod(xxhash64(*), {num_buckets}) AS _lane")
        rows = rank_and_limit(salted, [*keys, "_lane"]).drop("_lane", "place")
    return rank_and_limit(rows, keys)


def first_per_group(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row of each group by the SQL ``order_by`` clause."""
    return top_per_group(rows, keys, order_by, 1).drop("place")


def with_position(rows: DataFrame, group_col: str, order_col: str) -> DataFrame:
    """Add ``position``, a zero-based row index within each group, ordered by ``order_col``.

    To avoid shuffling a whole group to one task, rows are sorted globally and numbered within each partition.
    The running sum only covers the per-partition counts.
    """
    id_exprs = [
        "spark_partition_id() AS _task",
        "monotonically_increasing_id() AS _row",
    ]
    numbered = materialize(
        rows.orderBy(group_col, order_col).selectExpr("*", *id_exprs)
    )
    offsets = summarize(
        numbered, [group_col, "_task"], _first="min(_row)", _size="count(*)"
    ).selectExpr(
        group_col,
        "_task",
        f"sum(_size) OVER (PARTITION BY {group_col} ORDER BY _task) - _size - _first AS _shift",
    )
    return join_lookup(numbered, offsets, [group_col, "_task"]).selectExpr(
        *rows.columns, "_row + _shift AS position"
    )


def expand_struct_once(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns.

    Using a generator blocks predicate pushdown on those fields, which would otherwise duplicate the
    whole expression.
    """
    return rows.select("*", inline(array(struct_col)))


def summarize(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates."""
    return rows.groupBy(*keys).agg(
        *[expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    )
