"""Replay recorded data in arrival order to backfill or test an incremental job."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from wikiframes.sources.dump import MAX_FILE_AGE, Dump, export_dump_files
from wikiframes.sources.files import FileSystem
from wikiframes.sources.tables import SCHEMAS
from wikiframes.sources.workspace import new_temp_path


def read_revision_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream revisions from Parquet files arriving under ``input_dir``, regardless of file age."""
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE)
    return reader.schema(SCHEMAS["page_revisions"]).parquet(input_dir)


def split_by_arrival_time(
    revisions: DataFrame, num_batches: int = 3
) -> list[DataFrame]:
    """Split revisions into ``num_batches`` equal-length windows of ``received_at``."""
    start_micros, window_micros = _compute_arrival_windows(revisions, num_batches)
    bounds = [
        f"timestamp_micros({start_micros + batch_no * window_micros})"
        for batch_no in range(num_batches + 1)
    ]
    return [
        revisions.filter(f"received_at >= {start} AND received_at < {end}")
        for start, end in pairwise(bounds)
    ]


def replay_revisions(revisions: DataFrame, num_batches: int = 3) -> Iterator[DataFrame]:
    """Replay revisions into a watched directory in ``num_batches`` batches, yielding its stream after each."""
    spark = revisions.sparkSession
    replay_dir = new_temp_path(spark, "feed")
    storage = FileSystem(spark, replay_dir)
    start_micros, window_micros = _compute_arrival_windows(revisions, num_batches)
    batched_revisions = revisions.selectExpr(
        "*",
        f"(unix_micros(received_at) - ({start_micros})) DIV {window_micros} AS batch_no",
    )
    batched_revisions.write.partitionBy("batch_no").parquet(f"{replay_dir}/waiting")
    for batch_no in range(num_batches):
        storage.make_folder(f"{replay_dir}/waiting/batch_no={batch_no}")
        storage.move(
            f"{replay_dir}/waiting/batch_no={batch_no}",
            f"{replay_dir}/arrived/{batch_no}",
        )
        yield read_revision_stream(spark, f"{replay_dir}/arrived")


def replay_dump_files(files: DataFrame, num_batches: int = 3) -> Iterator[Dump]:
    """Replay ``(lang, file_name, file_bytes)`` rows into a watched directory, yielding a ``Dump`` after each batch."""
    spark = files.sparkSession
    replay_dir = new_temp_path(spark, "downloads")
    storage = FileSystem(spark, replay_dir)
    export_dump_files(files, f"{replay_dir}/waiting")
    storage.make_folder(f"{replay_dir}/arrived")
    staged_files = sorted(storage.data_files(f"{replay_dir}/waiting"))
    for batch_no in range(num_batches):
        for file in staged_files[batch_no::num_batches]:
            storage.move(f"{replay_dir}/waiting/{file}", f"{replay_dir}/arrived/{file}")
        yield Dump(spark, f"{replay_dir}/arrived", lang=None)


def _compute_arrival_windows(revisions: DataFrame, num_windows: int) -> tuple[int, int]:
    """Return the start time and window length for ``num_windows`` equal windows, in microseconds."""
    arrival_expr = "unix_micros(received_at)"
    min_micros, max_micros = revisions.selectExpr(
        f"coalesce(min({arrival_expr}), 0)", f"coalesce(max({arrival_expr}), 0)"
    ).first()
    return min_micros, (max_micros - min_micros) // num_windows + 1
