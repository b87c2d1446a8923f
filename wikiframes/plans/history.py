"""Maintain a history table of page versions and their validity periods (SCD Type 2)."""

from pyspark.sql import DataFrame

from wikiframes.operators.relational import join_lookup, summarize
from wikiframes.operators.revisions import SLICE_SECONDS, epoch_day_sql, with_next
from wikiframes.sources.store import Store, Table, build_id_filter
from wikiframes.sources.workspace import WorkTable

# Deletions are stored as tombstone periods, because they close any late-arriving revision that directly precedes them.
# Periods are partitioned by end day, with open periods in the _OPEN_ENDED_SENTINEL partition.
PERIODS = Table(
    "periods",
    "page_id bigint, rev_id bigint, title string, text_length int, deleted boolean, "
    "saved_at timestamp, valid_to timestamp, end_day bigint",
    ("end_day",),
    rows_per_file=100_000,
)
_OPEN_ENDED_SENTINEL = 2**31 - 1


def merge_history(
    store: Store, batch: DataFrame, slice_seconds: int = SLICE_SECONDS
) -> None:
    """Merge a batch's new revisions, recomputing each page's periods only from its earliest new revision onward.

    Partition pruning skips periods that ended before the batch's first day.
    """
    incoming = batch.selectExpr(
        "rev_id",
        "page_id",
        "title",
        "length(text) AS text_length",
        "change_kind = 'delete' AS deleted",
        "saved_at",
    )
    with WorkTable() as work_table:
        incoming = work_table.save(
            incoming.distinct(),
            first_day=f"coalesce(min({epoch_day_sql('saved_at')}), {_OPEN_ENDED_SENTINEL})",
        )
        pruning_filter = f"end_day >= {work_table.metrics['first_day']} AND {build_id_filter(incoming, 'page_id')}"
        existing_periods = store.read(PERIODS).filter(pruning_filter).drop("end_day")
        new_revisions = work_table.save(
            incoming.join(existing_periods, "rev_id", "anti"), revisions="count(*)"
        )
        if not work_table.metrics["revisions"]:
            return
        earliest_per_page = summarize(
            new_revisions, ["page_id"], earliest="min(saved_at)"
        )
        affected_periods = join_lookup(
            existing_periods, earliest_per_page, ["page_id"]
        ).filter("valid_to IS NULL OR valid_to >= earliest")
        revisions = affected_periods.drop("earliest", "valid_to").unionByName(
            new_revisions
        )
        periods = with_next(
            revisions, ["page_id"], "saved_at", "valid_to", slice_seconds
        )
        periods = work_table.save(
            periods.selectExpr(
                "*",
                f"coalesce({epoch_day_sql('valid_to')}, {_OPEN_ENDED_SENTINEL}) AS end_day",
            )
        )
        with store.change() as transaction:
            transaction.replace_rows(
                PERIODS, periods.select("rev_id"), periods, among=pruning_filter
            )


def read_history(store: Store) -> DataFrame:
    """Return one row per page version, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive)."""
    versions = store.read(PERIODS).filter("NOT deleted")
    return versions.selectExpr(
        "rev_id",
        "page_id",
        "title",
        "text_length",
        "saved_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
