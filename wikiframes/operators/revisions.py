"""Analyses of a page revision feed.

Rows with the same ``rev_id`` are duplicates. A page's revisions are ordered by ``saved_at``, then ``rev_id``.
Revisions may be heavily skewed toward one page, so windows run within time slices and then across them.
A smaller ``slice_seconds`` spreads a skewed page over more tasks without affecting the results.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from wikiframes.functions.links import extract_link_ids
from wikiframes.operators.relational import first_per_group, join_lookup, summarize
from wikiframes.sources.workspace import materialize

SLICE_SECONDS = 3600
BURST_GAP_SECONDS = 1800
LATE_SECONDS = 3600
_MICROS_PER_SECOND = 1_000_000


def last_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each page."""
    return first_per_group(revisions, ["page_id"], "saved_at DESC, rev_id DESC")


def with_previous(
    revisions: DataFrame,
    keys: Sequence[str],
    value_sql: str,
    output_col: str,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Add the non-nullable ``value_sql`` of the previous revision with the same ``keys``, or null for the first."""
    return _with_lag_or_lead(
        revisions, keys, value_sql, output_col, slice_seconds, "lag", "lead"
    )


def with_next(
    revisions: DataFrame,
    keys: Sequence[str],
    value_sql: str,
    output_col: str,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Add the non-nullable ``value_sql`` of the next revision with the same ``keys``, or null for the last."""
    return _with_lag_or_lead(
        revisions, keys, value_sql, output_col, slice_seconds, "lead", "lag"
    )


def _with_lag_or_lead(
    df: DataFrame,
    keys: Sequence[str],
    value_sql: str,
    output_col: str,
    slice_seconds: int,
    offset_fn: str,
    opposite_fn: str,
) -> DataFrame:
    """Compute ``lag`` or ``lead`` in two passes: within each time slice, then across slice boundary rows."""
    partition_by = ", ".join(keys)
    slice_window = f"OVER (PARTITION BY {partition_by}, {_time_slice_sql(slice_seconds)} ORDER BY saved_at, rev_id)"
    # The first and last rows of each slice get a null _lane, so they share a partition in the second window.
    sliced = df.selectExpr(
        "*",
        f"{offset_fn}({value_sql}) {slice_window} AS _near",
        f"if({offset_fn}(rev_id) {slice_window} IS NULL OR {opposite_fn}(rev_id) {slice_window} IS NULL, NULL, rev_id) AS _lane",
    )
    cross_slice_sql = f"{offset_fn}({value_sql}) OVER (PARTITION BY {partition_by}, _lane ORDER BY saved_at, rev_id)"
    return sliced.selectExpr(
        "* EXCEPT (_near, _lane)", f"coalesce(_near, {cross_slice_sql}) AS {output_col}"
    )


def with_revision_no(
    revisions: DataFrame, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Add a one-based ``revision_no`` per page: the row number in its time slice plus the rows in earlier slices."""
    sliced = revisions.selectExpr("*", f"{_time_slice_sql(slice_seconds)} AS _slice")
    slice_counts = sliced.groupBy("page_id", "_slice").count()
    offsets = slice_counts.selectExpr(
        "page_id",
        "_slice",
        "sum(count) OVER (PARTITION BY page_id ORDER BY _slice) - count AS _before",
    )
    return sliced.join(offsets, ["page_id", "_slice"]).selectExpr(
        "* EXCEPT (_slice, _before)",
        "_before + row_number() OVER (PARTITION BY page_id, _slice ORDER BY saved_at, rev_id) AS revision_no",
    )


def epoch_day_sql(timestamp_sql: str) -> str:
    """Return SQL that converts a timestamp to UTC days since the Unix epoch."""
    return f"floor(unix_seconds({timestamp_sql}) / 86400)"


def _time_slice_sql(seconds: int) -> str:
    return f"floor(unix_seconds(saved_at) / {seconds})"


def snapshot_diff(
    pages: DataFrame, revisions: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the pages added, removed or changed between a snapshot and ``cutoff``.

    Texts are compared by SHA-256 digest to avoid shuffling them.
    """
    state_sql = (
        "struct(title, ns, length(text) AS length, unhex(sha2(text, 256)) AS digest)"
    )
    before_cutoff = revisions.filter(col("saved_at") < lit(cutoff))
    changes = before_cutoff.selectExpr(
        "page_id",
        "saved_at",
        "rev_id",
        f"if(change_kind = 'delete', NULL, {state_sql}) AS new",
    )
    states = last_revisions(changes).join(
        pages.selectExpr("page_id", f"{state_sql} AS old"), "page_id", "left"
    )
    return states.filter("NOT old <=> new").selectExpr(
        "page_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS difference",
        "old.title AS old_title",
        "new.title AS new_title",
        "old.length AS old_length",
        "new.length AS new_length",
    )


def with_targets(revisions: DataFrame) -> DataFrame:
    """Replace ``text`` with its link ``targets``. Deletions have none; revisions with suppressed text are dropped."""
    unsuppressed = revisions.filter("text IS NOT NULL OR change_kind = 'delete'")
    return unsuppressed.withColumn(
        "targets", extract_link_ids(expr("if(change_kind = 'delete', NULL, text)"))
    ).drop("text")


def link_changes(
    pages: DataFrame, revisions: DataFrame, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Return the link targets each revision added or removed. A page's first revision is compared with the snapshot."""
    states = (
        with_targets(revisions)
        .select("rev_id", "page_id", "saved_at", "targets")
        .distinct()
    )
    lagged = with_previous(states, ["page_id"], "targets", "previous", slice_seconds)
    lagged = lagged.selectExpr("*", "previous IS NULL AS is_first")
    snapshot = pages.select(
        "page_id",
        extract_link_ids(col("text")).alias("original"),
        expr("true AS is_first"),
    )
    joined = join_lookup(lagged, snapshot, ["page_id", "is_first"], "left")
    old_targets = "coalesce(previous, original, array())"
    diffs = joined.selectExpr(
        "rev_id",
        "page_id",
        "saved_at",
        f"stack(2, 'added', array_except(targets, {old_targets}), 'removed', array_except({old_targets}, targets))"
        " AS (difference, ids)",
    )
    return diffs.selectExpr(
        "rev_id", "explode(ids) AS id", "page_id", "saved_at", "difference"
    )


def find_reverts(revisions: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Find revisions that restore an earlier text of their page, with the number of revisions they reverted."""
    digests = revisions.selectExpr(
        "rev_id", "page_id", "saved_at", "unhex(sha2(text, 256)) AS digest"
    )
    numbered = with_revision_no(materialize(digests.distinct()), slice_seconds)
    versions = with_next(
        numbered, ["page_id"], "saved_at", "replaced_at", slice_seconds
    ).filter("digest IS NOT NULL")
    version_sql = "struct(rev_id, revision_no, replaced_at)"
    matched = with_previous(
        versions, ["page_id", "digest"], version_sql, "restored", slice_seconds
    )
    return matched.selectExpr(
        "rev_id",
        "page_id",
        "restored.rev_id AS restored_rev_id",
        "revision_no - restored.revision_no - 1 AS undone",
        f"(unix_micros(saved_at) - unix_micros(restored.replaced_at)) DIV {_MICROS_PER_SECOND} AS seconds_live",
    ).filter("undone > 0")


def hourly_changes(labelled: DataFrame) -> DataFrame:
    """Count revisions by UTC hour, language and ``ns_label``. The input must be deduplicated."""
    events = labelled.selectExpr(
        f"timestamp_seconds({_time_slice_sql(3600)} * 3600) AS hour_start",
        "lang",
        "ns_label",
        "change_kind",
        f"unix_micros(received_at) - unix_micros(saved_at) > {LATE_SECONDS * _MICROS_PER_SECOND} AS is_late",
    )
    return summarize(
        events,
        ["hour_start", "lang", "ns_label"],
        revisions="count(*)",
        creates="count_if(change_kind = 'create')",
        deletes="count_if(change_kind = 'delete')",
        late="count_if(is_late)",
    )


def count_target_revisions(revisions: DataFrame) -> DataFrame:
    """Count revisions per id in ``targets``, with first and last seen times. The input must be deduplicated."""
    links = revisions.selectExpr("lang", "saved_at", "explode(targets) AS id")
    return summarize(
        links,
        ["lang", "id"],
        revisions="count(*)",
        first_seen="min(saved_at)",
        last_seen="max(saved_at)",
    )


def edit_activity(revisions: DataFrame) -> DataFrame:
    """Aggregate revisions by page, editor and ``BURST_GAP_SECONDS`` time slice. The input must be deduplicated.

    A slice cannot span two bursts, so these partial aggregates are sufficient for ``edit_bursts``.
    """
    events = revisions.selectExpr("*", f"{_time_slice_sql(BURST_GAP_SECONDS)} AS slice")
    return summarize(
        events,
        ["page_id", "slice", "editor"],
        first_at="min(saved_at)",
        last="max(struct(saved_at, rev_id))",
        revisions="count(*)",
    )


def edit_bursts(activity: DataFrame) -> DataFrame:
    """Sessionize ``edit_activity`` slices into bursts, splitting on gaps longer than ``BURST_GAP_SECONDS``."""
    slices = summarize(
        activity,
        ["page_id", "slice"],
        opens="unix_micros(min(first_at))",
        closes="unix_micros(max(last.saved_at))",
    )
    page_window = "OVER (PARTITION BY page_id ORDER BY slice)"
    gaps = slices.selectExpr(
        "*",
        f"opens - lag(closes) {page_window} > {BURST_GAP_SECONDS * _MICROS_PER_SECOND} AS paused",
    )
    bursts = gaps.selectExpr(
        "page_id", "slice", f"count_if(paused) {page_window} AS burst"
    )
    return summarize(
        join_lookup(activity, bursts, ["page_id", "slice"]),
        ["page_id", "burst"],
        first_at="min(first_at)",
        last_at="max(last).saved_at",
        revisions="sum(revisions)",
        editors="count(DISTINCT editor)",
        last_rev_id="max(last).rev_id",
    ).drop("burst")
