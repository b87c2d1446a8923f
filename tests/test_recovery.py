"""Tests for crash recovery at critical points in a job and for idempotency when input is replayed."""

import itertools
import os
import random
import time
from contextlib import contextmanager, suppress
from dataclasses import replace
from datetime import timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException

from tests import awkward
from tests.support import assert_rows, data_files, create_table_df, collect_rows
from wikiframes import Dump
from wikiframes.operators.pages import with_namespace_label
from wikiframes.operators.revisions import hourly_changes
from wikiframes.plans import history, maintenance, resume, upsert
from wikiframes.sources.articles import read_table, write_partitioned_table
from wikiframes.sources.feed import read_revision_stream
from wikiframes.sources.files import FileSystem, literal_path
from wikiframes.sources.store import Store, Table
from wikiframes.sources.tables import create_local_dataframe
from wikiframes.streaming import dumps, monitors, page_state, sink

NUMBERS_TABLE = Table("numbers", "key int, value string, kind string", ("kind",))


class SimulatedJobFailure(Exception):
    """Raised to simulate a crash of the entire job."""


@contextmanager
def stopped_at_move(monkeypatch, is_fatal):
    """Inject a job failure just before the first file move whose destination satisfies `is_fatal`."""
    original_move = FileSystem.move

    def move_or_fail(fs, source, destination):
        if is_fatal(destination):
            raise SimulatedJobFailure
        original_move(fs, source, destination)

    with monkeypatch.context() as patch, pytest.raises(
        (SimulatedJobFailure, StreamingQueryException)
    ):
        patch.setattr(FileSystem, "move", move_or_fail)
        yield


def create_numbers_df(spark, *rows):
    return create_local_dataframe(spark, rows, NUMBERS_TABLE.schema)


def content(store):
    return sorted(map(tuple, store.read(NUMBERS_TABLE).collect()))


@pytest.fixture(scope="module")
def revisions():
    return awkward.page_revisions(random.Random(3))[:200]


@pytest.mark.parametrize("fatal_move", range(7))
def test_store_transaction_is_atomic(spark, tmp_path, monkeypatch, fatal_move):
    root = str(tmp_path / "odd name+[1]%")
    initial_rows = [(1, "old", "a"), (2, "old", "a"), (3, "old", "b")]
    with Store(spark, root).change() as txn:
        txn.insert(NUMBERS_TABLE, create_numbers_df(spark, *initial_rows).coalesce(1))
    move_counter = itertools.count()
    update_df = create_numbers_df(spark, (1, "new", "c"))
    with stopped_at_move(
        monkeypatch, lambda _: next(move_counter) == fatal_move
    ), Store(spark, root).change("x") as txn:
        txn.replace_rows(NUMBERS_TABLE, update_df.select("key"), update_df)
    with suppress(PySparkException, Py4JJavaError):
        assert (
            len(
                spark.read.schema(NUMBERS_TABLE.schema)
                .parquet(literal_path(f"{root}/numbers"))
                .collect()
            )
            == 3
        )
    with pytest.raises(RuntimeError, match="unfinished") if fatal_move else suppress():
        assert read_table(spark, f"{root}/numbers", update_df.schema).count() == 3
    recovered_store = Store(spark, root)
    assert recovered_store.has_applied("x") == (fatal_move > 0)
    assert content(recovered_store) == (
        [(1, "new", "c"), *initial_rows[1:]] if fatal_move else initial_rows
    )
    assert (
        f"{recovered_store.root}/_changes/done/x/replaced"
        in recovered_store.replaced_folders()
    ) == (fatal_move > 0)


def test_compaction_recovers_from_failure_and_skips_large_files(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path))
    large_row = (0, random.Random(1).randbytes(20_000).hex(), "a")
    for rows in (
        [large_row],
        [(1, "x", "a"), (2, "x", "a"), (3, "x", "b")],
        [(4, "x", "a"), (5, "x", "b")],
    ):
        with store.change() as txn:
            txn.insert(NUMBERS_TABLE, create_numbers_df(spark, *rows))
    initial_rows = content(store)
    initial_sizes = store.file_sizes(NUMBERS_TABLE)
    with stopped_at_move(
        monkeypatch, lambda destination: "_changes" not in destination
    ):
        maintenance.compact(store, NUMBERS_TABLE, target_bytes=10_000)
    store = Store(spark, str(tmp_path))
    assert content(store) == initial_rows
    assert sorted(
        map(tuple, maintenance.file_counts(store, NUMBERS_TABLE).collect())
    ) == [("a", 2), ("b", 1)]
    assert max(initial_sizes, key=initial_sizes.get) in store.file_sizes(NUMBERS_TABLE)


def test_reclassify_does_not_read_or_rewrite_unrelated_partitions(spark, tmp_path):
    rows = [
        awkward.article(1, "en", "A", paragraphs=["A may refer to"]),
        awkward.article(2, "en", "B", ["A"], page_type="Disambiguation", redirect="A"),
        awkward.article(3, "en", "C", page_type="Template"),
    ]
    articles_df = create_table_df(spark, "wiki_articles", rows)
    root = tmp_path / "table"
    write_partitioned_table(articles_df, str(root), "page_type")
    (template_file,) = root.glob("page_type=Template/*.parquet")
    template_file.write_bytes(b"unreadable")
    store = Store(spark, str(root))
    table = Table("", articles_df.schema, ("page_type",))
    maintenance.reclassify(store, table)
    assert template_file.read_bytes() == b"unreadable"
    expected = [
        {**rows[0], "page_type": "Disambiguation"},
        {**rows[1], "page_type": "Redirect"},
    ]
    assert_rows(store.read(table).filter("page_type != 'Template'"), expected)


def add_dump_file(folder, file_index):
    folder.mkdir(exist_ok=True)
    (folder / f"{file_index}.xml").write_text(
        awkward.build_dump_xml(
            [awkward.page_xml(f"P{file_index}", 0, "text"), "<page>cut"]
        )
    )


@pytest.mark.parametrize("fatal_part", ["/committed/", "/out/finished/"])
def test_resumed_conversion_counts_each_file_exactly_once(
    spark, tmp_path, monkeypatch, fatal_part
):
    for file_index in range(3):
        add_dump_file(tmp_path / "in", file_index)
    dump = Dump(spark, str(tmp_path / "in"))
    output_dir = tmp_path / "out"
    assert (
        resume.convert_unfinished(
            dump, Store(spark, str(output_dir)), steps=3, stop_after=1
        )
        == 1
    )
    with stopped_at_move(monkeypatch, lambda destination: fatal_part in destination):
        resume.convert_unfinished(dump, Store(spark, str(output_dir)), steps=3)
    store = Store(spark, str(output_dir))
    assert resume.convert_unfinished(dump, store, steps=1) == (
        2 if fatal_part == "/committed/" else 1
    )
    assert sorted(map(tuple, resume.file_report(store).collect())) == [
        (f"{file_index}.xml", 1, 0, 1) for file_index in range(3)
    ]
    files_before = data_files(output_dir)
    assert resume.convert_unfinished(dump, store) == 0
    assert data_files(output_dir) == files_before


def test_replayed_micro_batch_does_not_duplicate_pages(spark, tmp_path, monkeypatch):
    dump = Dump(spark, str(tmp_path / "in"))
    output_dir = str(tmp_path / "out")
    add_dump_file(tmp_path / "in", 0)
    with stopped_at_move(monkeypatch, lambda destination: "/done/" in destination):
        dumps.start_dump_conversion(dump, Store(spark, output_dir)).awaitTermination()
    add_dump_file(tmp_path / "in", 1)
    store = Store(spark, output_dir)
    dumps.start_dump_conversion(dump, store).awaitTermination()
    assert sorted(row["title"] for row in collect_rows(store.read(dumps.ARTICLES))) == [
        "P0",
        "P1",
    ]
    assert sorted(
        row["file_name"] for row in collect_rows(store.read(dumps.QUARANTINE))
    ) == ["0.xml", "1.xml"]


def test_running_stream_discovers_files_in_initially_empty_directory(spark, tmp_path):
    (tmp_path / "in").mkdir()
    dump = Dump(spark, str(tmp_path / "in"), lang=None)
    store = Store(spark, str(tmp_path / "out"))
    query = dumps.start_dump_conversion(
        dump, store, every="200 milliseconds", max_bytes_per_batch=1
    )
    try:
        for file_index in range(2):
            add_dump_file(tmp_path / "download", file_index)
        (tmp_path / "download").rename(tmp_path / "in/lang=de")
        query.processAllAvailable()
    finally:
        query.stop()
    assert store.has_applied("batch-1")
    assert [row["lang"] for row in collect_rows(store.read(dumps.ARTICLES))] == [
        "de",
        "de",
    ]


@pytest.mark.parametrize("fatal_part", ["/committed/", "/done/"])
def test_stream_aggregates_tolerate_failure_and_cross_batch_duplicates(
    spark, tmp_path, monkeypatch, revisions, fatal_part
):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    create_table_df(spark, "page_revisions", revisions[:120]).write.parquet(
        f"{input_dir}/first"
    )
    with stopped_at_move(monkeypatch, lambda destination: fatal_part in destination):
        monitors.track_hourly_changes(
            read_revision_stream(spark, input_dir), Store(spark, output_dir)
        ).awaitTermination()
    create_table_df(spark, "page_revisions", revisions[60:]).write.parquet(
        f"{input_dir}/second"
    )
    store = Store(spark, output_dir)
    monitors.track_hourly_changes(
        read_revision_stream(spark, input_dir), store
    ).awaitTermination()
    expected_df = hourly_changes(
        with_namespace_label(create_table_df(spark, "page_revisions", revisions))
    )
    assert_rows(store.read(monitors.HOURLY_CHANGES), collect_rows(expected_df))


def test_late_arriving_file_is_deduplicated_without_streaming_state(
    spark, tmp_path, monkeypatch, revisions
):
    monkeypatch.setattr(sink, "BATCHES_PER_FOLD", 2)
    store = Store(spark, str(tmp_path / "out"))
    for name, rows, age_seconds in (
        ("new", revisions[:100], 0),
        ("old", revisions, 30 * 86_400),
    ):
        create_table_df(spark, "page_revisions", rows).write.parquet(
            str(tmp_path / "in" / name)
        )
        for file in (tmp_path / "in" / name).iterdir():
            os.utime(file, (time.time() - age_seconds,) * 2)
        query = monitors.track_hourly_changes(
            read_revision_stream(spark, str(tmp_path / "in")), store
        )
        query.awaitTermination()
        assert query.lastProgress.stateOperators == []
    expected = collect_rows(
        hourly_changes(
            with_namespace_label(create_table_df(spark, "page_revisions", revisions))
        )
    )
    assert_rows(spark.read.parquet(str(tmp_path / "out/hourly_changes")), expected)


def measure_rewritten_fraction(folder, apply_change):
    files_before = data_files(folder)
    apply_change()
    files_after = data_files(folder)
    return sum(
        len(file_bytes)
        for name, file_bytes in files_before.items()
        if name not in files_after
    ) / sum(map(len, files_before.values()))


def test_small_batch_rewrites_small_fraction_of_data(
    spark, tmp_path, monkeypatch, revisions
):
    monkeypatch.setattr(upsert, "ARTICLES", replace(upsert.ARTICLES, rows_per_file=50))
    edit = {**revisions[0], "change_kind": "edit", "ns": 0, "text": "#REDIRECT [[A]]"}
    past_revisions = [
        {
            **edit,
            "rev_id": i,
            "page_id": i % 20,
            "saved_at": edit["saved_at"] - timedelta(hours=i),
        }
        for i in range(1, 600)
    ]
    batch_df = create_table_df(
        spark,
        "page_revisions",
        [{**edit, "rev_id": -page_id, "page_id": page_id} for page_id in (5, 900)],
    )
    batch_df.write.parquet(str(tmp_path / "feed"))
    revision_stream = read_revision_stream(spark, str(tmp_path / "feed"))
    pages_df = create_table_df(
        spark, "wiki_pages", [{**edit, "page_id": page_id} for page_id in range(1500)]
    )
    article_store, history_store, inlink_store = (
        Store(spark, str(tmp_path / name)) for name in ("articles", "periods", "counts")
    )
    upsert.load_articles(article_store, pages_df)
    history.merge_history(
        history_store, create_table_df(spark, "page_revisions", past_revisions)
    )
    page_state.track_inlink_counts(
        revision_stream, pages_df, inlink_store
    ).awaitTermination()

    def remove_links():
        blanked_df = batch_df.selectExpr(
            "* EXCEPT (rev_id, text)", "page_id AS rev_id", "'' AS text"
        )
        blanked_df.write.parquet(f"{tmp_path}/feed/later")
        page_state.track_inlink_counts(
            revision_stream, pages_df, inlink_store
        ).awaitTermination()

    assert (
        0
        < measure_rewritten_fraction(
            tmp_path / "articles/articles",
            lambda: upsert.merge_articles(article_store, batch_df),
        )
        < 0.1
    )
    assert (
        0
        < measure_rewritten_fraction(
            tmp_path / "periods", lambda: history.merge_history(history_store, batch_df)
        )
        < 0.1
    )
    assert measure_rewritten_fraction(tmp_path / "counts", remove_links) == 0
    assert inlink_store.read(page_state.INLINK_COUNTS).first().linking_pages == 1498


@pytest.mark.parametrize(
    ("merge", "table"),
    [
        (upsert.merge_articles, upsert.ARTICLES),
        (history.merge_history, history.PERIODS),
    ],
)
def test_merges_are_order_independent_and_idempotent(
    spark, tmp_path, revisions, merge, table
):
    single_batch_store = Store(spark, str(tmp_path / "once"))
    incremental_store = Store(spark, str(tmp_path / "batches"))
    merge(single_batch_store, create_table_df(spark, "page_revisions", revisions))
    newest_first = sorted(revisions, key=lambda row: row["saved_at"], reverse=True)
    batches = [
        create_table_df(spark, "page_revisions", rows)
        for rows in (newest_first[:90], newest_first[80:])
    ]
    for batch_df in batches:
        merge(incremental_store, batch_df)
    assert_rows(
        incremental_store.read(table), collect_rows(single_batch_store.read(table))
    )
    files_before = data_files(tmp_path / "batches")
    for batch_df in batches:
        merge(incremental_store, batch_df)
    assert data_files(tmp_path / "batches") == files_before
