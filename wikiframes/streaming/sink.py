"""Exactly-once micro-batch writes to a store.

Job state lives in the store's tables rather than Spark's state store, so executor memory does not grow with the stream.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wikiframes.operators.revisions import epoch_day_sql
from wikiframes.plans.maintenance import fold
from wikiframes.plans.upsert import VERSIONS, apply_newer_revisions
from wikiframes.sources.store import Change, Store, Table
from wikiframes.sources.workspace import WorkTable

BatchHandler = Callable[[Change, DataFrame], None]

# IDs of revisions already counted. Duplicates share a timestamp, so each batch scans only its own day partitions.
SEEN_REVISIONS = Table("seen", "rev_id bigint, day bigint", ("day",))

BATCHES_PER_FOLD = 16


def write_batches(
    stream: DataFrame,
    store: Store,
    handler: BatchHandler,
    every: str | None = None,
    to_compact: Sequence[Table] = (),
) -> StreamingQuery:
    """Commit each batch as one change to the store. Committed batches replayed after a failure are skipped."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not store.has_applied(f"batch-{batch_id}"):
            with store.change(f"batch-{batch_id}") as change:
                handler(change, batch_df)

    return _start_query(stream, store, write_batch, every, to_compact)


def write_deduplicated_aggregates(
    revisions: DataFrame,
    store: Store,
    table: Table,
    agg_fn: Callable[[DataFrame], DataFrame],
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate revisions across batches, aggregate them with ``agg_fn`` and append to a merge-on-read table."""

    def append_aggregates(change: Change, batch_df: DataFrame) -> None:
        with WorkTable(store.spark) as temp:
            staged = temp.save(
                batch_df.selectExpr("*", f"{epoch_day_sql('saved_at')} AS day"),
                days="collect_set(day)",
            )
            seen = store.read(SEEN_REVISIONS).filter(
                col("day").isin(temp.metrics["days"])
            )
            new_revisions = temp.save(
                staged.dropDuplicates(["rev_id"]).join(seen, "rev_id", "anti")
            )
            change.insert(
                SEEN_REVISIONS,
                new_revisions.select(*SEEN_REVISIONS.columns).hint("rebalance", "day"),
            )
            change.insert(table, agg_fn(new_revisions))

    return write_batches(revisions, store, append_aggregates, every, [table])


def write_page_states(
    revisions: DataFrame,
    store: Store,
    handler: BatchHandler,
    every: str | None = None,
    tables: Sequence[Table] = (),
) -> StreamingQuery:
    """Call ``handler`` with each batch's revisions that are now their page's latest; compact ``tables`` regularly."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with WorkTable(store.spark) as temp:
            apply_newer_revisions(store, temp.save(batch_df), handler)

    return _start_query(revisions, store, write_batch, every, [VERSIONS, *tables])


def _start_query(
    stream: DataFrame,
    store: Store,
    write: Callable[[DataFrame, int], None],
    every: str | None,
    tables: Sequence[Table],
) -> StreamingQuery:
    def write_and_compact(batch_df: DataFrame, batch_id: int) -> None:
        write(batch_df, batch_id)
        for table in tables if (batch_id + 1) % BATCHES_PER_FOLD == 0 else ():
            fold(store, table)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.option("checkpointLocation", f"{store.root}/_progress")
    return writer.trigger(**trigger).foreachBatch(write_and_compact).start()
