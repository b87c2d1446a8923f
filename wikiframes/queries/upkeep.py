"""Table maintenance jobs: writes, repairs and incremental updates."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wikiframes.graph.paths import resolve_links
from wikiframes.operators import audit, revisions, statistics
from wikiframes.plans import history, maintenance, upsert
from wikiframes.sources.articles import write_partitioned_table
from wikiframes.sources.feed import split_by_arrival_time
from wikiframes.sources.store import Store, Table
from wikiframes.sources.tables import load, load_vocabulary, repartition_if_needed
from wikiframes.sources.workspace import frees_work_tables, new_temp_path

DIFF_TIMESTAMP = datetime(2025, 3, 16, tzinfo=UTC)


def json_export_to_parquet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the article table as JSON Lines, convert the export to Parquet and return the result."""
    articles = load(spark, sf_dir, "wiki_articles")
    export_dir = new_temp_path(spark, "export")
    write_partitioned_table(
        articles, f"{export_dir}/json", "page_type", output_format="json"
    )
    return maintenance.json_to_parquet(
        spark,
        f"{export_dir}/json",
        f"{export_dir}/parquet",
        articles.schema,
        "page_type",
    )


def reclassify_stored_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the page type corrections to the stored table and return each article's resulting partition."""
    articles = load(spark, sf_dir, "wiki_articles")
    table_dir = new_temp_path(spark, "reclassified")
    write_partitioned_table(articles, table_dir, "page_type")
    store = Store(spark, table_dir)
    table = Table("", articles.schema, ("page_type",))
    maintenance.reclassify(store, table)
    with_original_type = store.read(table).join(
        articles.selectExpr("article_id", "page_type AS original"), "article_id"
    )
    return with_original_type.selectExpr(
        "article_id", "wiki_title", "page_type", "page_type != original AS changed"
    )


def compact_article_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append articles one language at a time, compact the small files and return row and file counts per page type."""
    articles = load(spark, sf_dir, "wiki_articles")
    table_dir = new_temp_path(spark, "compacted")
    for (lang,) in articles.select("lang").distinct().collect():
        articles.filter(articles["lang"] == lang).write.mode("append").partitionBy(
            "page_type"
        ).parquet(table_dir)
    store = Store(spark, table_dir)
    table = Table("", articles.schema, ("page_type",))
    counts_before = maintenance.file_counts(store, table).withColumnRenamed(
        "files", "files_before"
    )
    maintenance.compact(store, table)
    counts_after = maintenance.file_counts(store, table).withColumnRenamed(
        "files", "files_after"
    )
    return (
        statistics.type_totals(store.read(table))
        .join(counts_before, "page_type")
        .join(counts_after, "page_type")
    )


@frees_work_tables
def publish_resolved_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the articles with links resolved to their final targets, excluding redirects and duplicate loads."""
    resolved = resolve_links(load(spark, sf_dir, "wiki_articles"))
    return write_partitioned_table(
        resolved, new_temp_path(spark, "resolved"), "page_type"
    ).select(
        "article_id",
        "lang",
        "wiki_title",
        "page_type",
        "paragraphs",
        "links",
        "redirected",
        "unresolved",
    )


def article_table_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the data quality issues in each stored article row."""
    return audit.article_faults(load(spark, sf_dir, "wiki_articles"))


def upsert_article_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the snapshot, upsert the revision feed into it in batches and return the result."""
    store = Store(spark, new_temp_path(spark, "current"))
    vocabulary = load_vocabulary(spark, sf_dir)
    upsert.load_articles(
        store, repartition_if_needed(load(spark, sf_dir, "wiki_pages")), vocabulary
    )
    for batch in split_by_arrival_time(load(spark, sf_dir, "page_revisions")):
        upsert.merge_articles(store, batch, vocabulary)
    articles = store.read(upsert.ARTICLES)
    return articles.select(
        "page_id",
        "rev_id",
        "lang",
        "title",
        "wikiTitle",
        "integerNamespace",
        "redirect",
        "type",
    )


def page_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally build a history of page versions with their validity intervals (SCD Type 2)."""
    store = Store(spark, new_temp_path(spark, "history"))
    for batch in split_by_arrival_time(load(spark, sf_dir, "page_revisions")):
        history.merge_history(store, batch)
    return history.read_history(store)


def snapshot_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pages whose state as of ``DIFF_TIMESTAMP`` differs from the snapshot."""
    return revisions.snapshot_diff(
        load(spark, sf_dir, "wiki_pages"),
        load(spark, sf_dir, "page_revisions"),
        DIFF_TIMESTAMP,
    )


def revision_link_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the links added and removed by each revision."""
    return revisions.link_changes(
        load(spark, sf_dir, "wiki_pages"),
        repartition_if_needed(load(spark, sf_dir, "page_revisions")),
    )


def detect_reverts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find revisions that revert a page to an earlier version of its text."""
    return revisions.find_reverts(load(spark, sf_dir, "page_revisions"))
