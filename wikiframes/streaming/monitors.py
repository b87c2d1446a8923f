"""Incremental aggregates over the revision stream.

Duplicates and late rows may arrive after any delay. Each batch drops previously seen revisions and appends partial
aggregates of the rest, so its cost does not depend on how much is stored. ``Store.read`` merges the aggregates.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wikiframes.functions.links import extract_link_ids
from wikiframes.operators import revisions as analyses
from wikiframes.operators.pages import with_namespace_label, with_wiki_title
from wikiframes.operators.relational import summarize
from wikiframes.sources.store import Store, Table
from wikiframes.streaming.sink import write_deduplicated_aggregates
from wikiframes.vocabulary import DEFAULT_VOCABULARY, Vocabulary

HOURLY_CHANGES = Table(
    "hourly_changes",
    "hour_start timestamp, lang string, ns_label string, revisions bigint, creates bigint, deletes bigint, late bigint",
    fold=lambda df: summarize(
        df,
        ["hour_start", "lang", "ns_label"],
        **{
            name: f"sum({name})" for name in ("revisions", "creates", "deletes", "late")
        },
    ),
)
MISSING_TARGETS = Table(
    "missing_targets",
    "lang string, id string, revisions bigint, first_seen timestamp, last_seen timestamp",
    fold=lambda df: summarize(
        df,
        ["lang", "id"],
        revisions="sum(revisions)",
        first_seen="min(first_seen)",
        last_seen="max(last_seen)",
    ),
)
ACTIVITY = Table(
    "activity",
    "page_id bigint, slice bigint, editor string, first_at timestamp, "
    "last struct<saved_at: timestamp, rev_id: bigint>, revisions bigint",
    fold=lambda df: summarize(
        df,
        ["page_id", "slice", "editor"],
        first_at="min(first_at)",
        last="max(last)",
        revisions="sum(revisions)",
    ),
)


def track_hourly_changes(
    revisions: DataFrame,
    store: Store,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``HOURLY_CHANGES``. A late revision counts toward the hour in which it was saved."""
    labelled = with_namespace_label(revisions.drop("text", "title"), vocabulary)
    return write_deduplicated_aggregates(
        labelled, store, HOURLY_CHANGES, analyses.hourly_changes, every
    )


def track_missing_targets(
    revisions: DataFrame, pages: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``MISSING_TARGETS`` with link targets that match no title in the ``pages`` snapshot."""
    links = revisions.select(
        "rev_id", "saved_at", "lang", extract_link_ids(col("text")).alias("targets")
    )
    return write_deduplicated_aggregates(
        links, store, MISSING_TARGETS, partial(_find_missing_targets, pages), every
    )


def _find_missing_targets(pages: DataFrame, linking: DataFrame) -> DataFrame:
    """Count revisions per missing link target. Aggregating before the anti join avoids skew from popular targets."""
    titles = with_wiki_title(pages).selectExpr("lang", "wiki_title AS id")
    return analyses.count_target_revisions(linking).join(titles, ["lang", "id"], "anti")


def track_edit_bursts(
    revisions: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``ACTIVITY``, which ``read_bursts`` sessionizes into edit bursts."""
    edits = revisions.select("rev_id", "saved_at", "page_id", "editor")
    return write_deduplicated_aggregates(
        edits, store, ACTIVITY, analyses.edit_activity, every
    )


def read_bursts(store: Store) -> DataFrame:
    """Return each page's edit bursts so far, computed on read because a late revision may still merge two bursts."""
    return analyses.edit_bursts(store.read(ACTIVITY))
