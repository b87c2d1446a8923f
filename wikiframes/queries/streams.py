"""Streaming jobs that run on replays of the recorded feeds.

Data is replayed in batches. After each batch, the job resumes from its checkpoint, processes the new data and stops.
"""

from pyspark.sql import DataFrame, SparkSession

from wikiframes.queries.conversion import SUMMARY_COLUMNS
from wikiframes.sources.feed import replay_dump_files, replay_revisions
from wikiframes.sources.store import Store
from wikiframes.sources.tables import load, load_vocabulary
from wikiframes.sources.workspace import new_temp_path
from wikiframes.streaming import dumps, monitors, page_state


def stream_convert_dump_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert dump files as they arrive and return the final article table."""
    store = Store(spark, new_temp_path(spark, "arrivals"))
    vocabulary = load_vocabulary(spark, sf_dir)
    for dump in replay_dump_files(load(spark, sf_dir, "dump_files")):
        dumps.start_dump_conversion(dump, store, vocabulary).awaitTermination()
    return store.read(dumps.ARTICLES).select(*SUMMARY_COLUMNS)


def stream_hourly_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count revisions per hour, language and namespace, and report late arrivals."""
    store = Store(spark, new_temp_path(spark, "hourly"))
    vocabulary = load_vocabulary(spark, sf_dir, keywords=False)
    for feed in replay_revisions(load(spark, sf_dir, "page_revisions")):
        monitors.track_hourly_changes(feed, store, vocabulary).awaitTermination()
    return store.read(monitors.HOURLY_CHANGES)


def stream_edit_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each page's revisions into edit bursts."""
    store = Store(spark, new_temp_path(spark, "bursts"))
    for feed in replay_revisions(load(spark, sf_dir, "page_revisions")):
        monitors.track_edit_bursts(feed, store).awaitTermination()
    return monitors.read_bursts(store)


def stream_missing_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find titles that are linked from revisions but missing from the snapshot."""
    store = Store(spark, new_temp_path(spark, "missing"))
    pages = load(spark, sf_dir, "wiki_pages")
    for feed in replay_revisions(load(spark, sf_dir, "page_revisions")):
        monitors.track_missing_targets(feed, pages, store).awaitTermination()
    return store.read(monitors.MISSING_TARGETS)


def stream_redirect_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the redirect table after applying all revisions."""
    store = Store(spark, new_temp_path(spark, "redirects"))
    pages = load(spark, sf_dir, "wiki_pages")
    vocabulary = load_vocabulary(spark, sf_dir, labels=False)
    for feed in replay_revisions(load(spark, sf_dir, "page_revisions")):
        page_state.track_redirects(feed, pages, store, vocabulary).awaitTermination()
    return store.read(page_state.REDIRECTS).drop("saved_at")


def stream_inlink_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the pages that link to each target after applying all revisions."""
    store = Store(spark, new_temp_path(spark, "inlinks"))
    pages = load(spark, sf_dir, "wiki_pages")
    for feed in replay_revisions(load(spark, sf_dir, "page_revisions")):
        page_state.track_inlink_counts(feed, pages, store).awaitTermination()
    return store.read(page_state.INLINK_COUNTS)
