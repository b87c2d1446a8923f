"""Upsert batches of page changes into tables that hold each page's current state."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import LongType, StructField, StructType

from wikiframes.operators.records import to_articles
from wikiframes.operators.revisions import last_revisions
from wikiframes.plans.maintenance import fold
from wikiframes.schema import ARTICLE
from wikiframes.sources.store import Change, Store, Table, build_id_filter
from wikiframes.sources.tables import repartition_if_needed
from wikiframes.sources.workspace import WorkTable
from wikiframes.vocabulary import DEFAULT_VOCABULARY, Vocabulary

SNAPSHOT = "snapshot"

NARROW_ROWS_PER_FILE = 1_000_000

# Latest applied revision per page. Retained after deletion so that a late-arriving edit cannot restore the page.
VERSIONS = Table(
    "versions",
    "page_id bigint, saved_at timestamp, rev_id bigint",
    rows_per_file=NARROW_ROWS_PER_FILE,
    fold=last_revisions,
)
ARTICLES = Table(
    "articles",
    StructType(
        [
            StructField("page_id", LongType()),
            StructField("rev_id", LongType()),
            *ARTICLE,
        ]
    ),
    ("type",),
    rows_per_file=1000,
)


def apply_newer_revisions(
    store: Store, batch: DataFrame, apply_revisions: Callable[[Change, DataFrame], None]
) -> None:
    """Call ``apply_revisions`` with each page's latest revision in the batch, unless it is stale or already applied.

    Revisions are recorded in the same transaction as their effects, so batches can safely arrive out of
    order or be replayed.
    """
    is_superseded = expr("page_id = known_page AND known >= struct(saved_at, rev_id)")
    with WorkTable(store.spark) as work_table:
        latest_revisions = work_table.save(last_revisions(batch))
        applied_versions = store.read(VERSIONS).filter(
            build_id_filter(latest_revisions, "page_id")
        )
        applied_versions = applied_versions.selectExpr(
            "page_id AS known_page", "struct(saved_at, rev_id) AS known"
        )
        newer_revisions = work_table.save(
            latest_revisions.join(applied_versions, is_superseded, "anti"),
            pages="count(*)",
        )
        if work_table.metrics["pages"]:
            with store.change() as transaction:
                transaction.insert(VERSIONS, newer_revisions)
                apply_revisions(transaction, newer_revisions)


def load_articles(
    store: Store, pages: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> None:
    """Initialize the article table from a page snapshot, unless one has already been loaded."""
    if not store.has_applied(SNAPSHOT):
        with store.change(SNAPSHOT) as transaction:
            snapshot_pages = pages.selectExpr("*", "CAST(NULL AS bigint) AS rev_id")
            transaction.insert(
                ARTICLES, to_articles(snapshot_pages, vocabulary, ["page_id", "rev_id"])
            )


def merge_articles(
    store: Store, batch: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> None:
    """Upsert and delete articles by ``page_id``. Superseded and already applied revisions are not converted.

    Each changed page requires rewriting at most one file of ``ARTICLES.rows_per_file`` articles.
    """

    def apply_revisions(transaction: Change, revisions: DataFrame) -> None:
        upserts = repartition_if_needed(revisions.filter("change_kind != 'delete'"))
        articles = to_articles(upserts, vocabulary, ["page_id", "rev_id"])
        transaction.replace_rows(
            ARTICLES,
            revisions.select("page_id"),
            articles,
            among=build_id_filter(revisions, "page_id"),
        )

    apply_newer_revisions(store, batch, apply_revisions)
    fold(store, VERSIONS)
