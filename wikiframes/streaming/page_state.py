"""Tables initialized from a page snapshot and then updated with each page's latest revision.

Each batch only appends new page states or the resulting deltas. ``Store.read`` merges them on read.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from wikiframes.functions.links import extract_link_ids
from wikiframes.operators.extract import with_redirect
from wikiframes.operators.pages import with_wiki_title
from wikiframes.operators.relational import first_per_group, summarize
from wikiframes.operators.revisions import with_targets
from wikiframes.plans.upsert import NARROW_ROWS_PER_FILE, SNAPSHOT
from wikiframes.sources.store import Change, Store, Table, build_id_filter
from wikiframes.streaming.sink import write_page_states
from wikiframes.vocabulary import DEFAULT_VOCABULARY, Vocabulary

_SNAPSHOT_REVISION_EXPRS = [
    "CAST(NULL AS bigint) AS rev_id",
    "CAST(NULL AS timestamp) AS saved_at",
]


def _get_latest_states(rows: DataFrame) -> DataFrame:
    return first_per_group(rows, ["page_id"], "saved_at DESC NULLS LAST, rev_id DESC")


def _sum_inlink_deltas(votes: DataFrame) -> DataFrame:
    return summarize(votes, ["lang", "id"], linking_pages="sum(linking_pages)").filter(
        "linking_pages != 0"
    )


REDIRECTS = Table(
    "redirects",
    "page_id bigint, lang string, wiki_title string, redirect string, rev_id bigint, saved_at timestamp",
    fold=lambda rows: _get_latest_states(rows).filter("redirect IS NOT NULL"),
)
PAGE_TARGETS = Table(
    "page_targets",
    "page_id bigint, lang string, targets array<string>, rev_id bigint, saved_at timestamp",
    rows_per_file=NARROW_ROWS_PER_FILE // 10,
    fold=_get_latest_states,
)
INLINK_COUNTS = Table(
    "inlink_counts",
    "lang string, id string, linking_pages bigint",
    fold=_sum_inlink_deltas,
)


def track_redirects(
    revisions: DataFrame,
    pages: DataFrame,
    store: Store,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``REDIRECTS``. A page is removed when it is deleted or is no longer a redirect."""

    def extract_redirects(rows: DataFrame) -> DataFrame:
        return with_wiki_title(with_redirect(rows, vocabulary)).drop("text")

    def upsert(change: Change, updates: DataFrame) -> None:
        change.insert(
            REDIRECTS,
            updates.withColumn(
                "redirect", expr("if(change_kind = 'delete', NULL, redirect)")
            ),
        )

    if not store.has_applied(SNAPSHOT):
        with store.change(SNAPSHOT) as initial_load:
            snapshot = extract_redirects(pages).selectExpr(
                "*", *_SNAPSHOT_REVISION_EXPRS
            )
            initial_load.insert(REDIRECTS, snapshot.filter("redirect IS NOT NULL"))
    return write_page_states(
        extract_redirects(revisions), store, upsert, every, [REDIRECTS]
    )


def track_inlink_counts(
    revisions: DataFrame, pages: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``INLINK_COUNTS`` with the deltas between changed pages' old and new link targets."""

    def to_deltas(page_targets: DataFrame, sign: int) -> DataFrame:
        return page_targets.selectExpr(
            "lang", "explode(targets) AS id", f"{sign}L AS linking_pages"
        )

    def update_counts(change: Change, updates: DataFrame) -> None:
        existing = store.read_with_file(PAGE_TARGETS).filter(
            build_id_filter(updates, "page_id")
        )
        previous_states = _get_latest_states(existing.join(updates, "page_id", "semi"))
        change.insert(
            INLINK_COUNTS,
            _sum_inlink_deltas(
                to_deltas(updates, 1).union(to_deltas(previous_states, -1))
            ),
        )
        change.insert(PAGE_TARGETS, updates)

    if not store.has_applied(SNAPSHOT):
        with store.change(SNAPSHOT) as initial_load:
            snapshot = pages.selectExpr("*", *_SNAPSHOT_REVISION_EXPRS)
            initial_load.insert(
                PAGE_TARGETS,
                snapshot.withColumn("targets", extract_link_ids(col("text"))),
            )
            initial_load.insert(
                INLINK_COUNTS,
                _sum_inlink_deltas(to_deltas(initial_load.inserted(PAGE_TARGETS), 1)),
            )
    return write_page_states(
        with_targets(revisions),
        store,
        update_counts,
        every,
        [PAGE_TARGETS, INLINK_COUNTS],
    )
