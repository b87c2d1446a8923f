"""Running array code in Spark's tasks on bounded amounts of text, and storing the steps in between."""

import io
import time
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import wikiframes
from wikiframes.llm.arrays import lengths_to_offsets, chunk_slices
from wikiframes.sources.files import FileSystem
from wikiframes.sources.workspace import WorkTable, new_temp_path

Columns = Sequence[np.ndarray | pa.Array | list]

CHUNK_BYTES = 1 << 21

# Work that is done once per distinct word gains from larger chunks.
LARGE_CHUNK_BYTES = 1 << 23

_CLEANER_SECONDS = 0.2

_shipped_sessions = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Let the executors import this library without having it installed.

    A library that was itself loaded from an archive came by ``--py-files`` and is there already.
    """
    context = spark.sparkContext
    package = Path(wikiframes.__file__).parent
    if context in _shipped_sessions or not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", strict_timestamps=False) as archive:
        for source in package.rglob("*.py"):
            archive.write(source, source.relative_to(package.parent))
    path = f"{new_temp_path(spark, package.name)}.zip"
    files = FileSystem(spark, path)
    files.write_bytes(path, content.getvalue())
    context.addPyFile(files.qualified(path))
    _shipped_sessions.add(context)


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Runs of whole texts with at most ``size`` bytes, or one longer text."""
    return chunk_slices(
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy()), size
    )


def document_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches with a ``text`` column by ``text_chunks``."""
    for batch in batches:
        for rows in text_chunks(batch["text"], size):
            yield batch[rows]


def sanitize_text(column: str) -> Column:
    """A text column in which null is empty and bytes that are not UTF-8 are U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def select_id_and_text(docs: DataFrame, *more: Column) -> DataFrame:
    """Only ``doc_id``, the ``readable`` text, and any further expressions."""
    return docs.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text"), *more
    )


def with_text_columns(
    rows: DataFrame,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    source: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``compute`` makes from chunks of the ``readable`` form of the ``source`` column.

    They replace columns of the same names. No other column goes through Python.
    """
    ship_library(rows.sparkSession)
    added = StructType.fromDDL(schema)
    to_batch = _make_batch_converter(schema)

    @arrow_udf(added)
    def text_columns(texts: pa.Array) -> pa.Array:
        chunks = [
            to_batch(compute(texts[chunk])) for chunk in text_chunks(texts, chunk_bytes)
        ]
        return pa.concat_batches(chunks).to_struct_array()

    kept = [
        col("`" + name.replace("`", "``") + "`")
        for name in rows.drop(*added.names).columns
    ]
    # The generator keeps a later filter from being pushed down as a second call of the function.
    return rows.select(*kept, inline(array(text_columns(sanitize_text(source)))))


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for a function that yields plain columns in the order of ``schema``."""
    ship_library(rows.sparkSession)
    to_batch = _make_batch_converter(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(to_batch, compute(batches))

    run.__name__ = compute.__name__
    return rows.mapInArrow(run, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """``applyInArrow`` for a function that returns plain columns. The caller must have bounded the groups."""
    ship_library(rows.sparkSession)
    to_batch = _make_batch_converter(schema)

    def run(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [to_batch(compute(pa.concat_batches(group.to_batches())))]
        )

    run.__name__ = compute.__name__
    return rows.groupBy(*keys).applyInArrow(run, schema)


def _make_batch_converter(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def to_batch(columns: Columns) -> pa.RecordBatch:
        typed = [
            pa.array(column, field.type)
            for column, field in zip(columns, fields, strict=True)
        ]
        return pa.record_batch(typed, schema=fields)

    return to_batch


class Steps(ExitStack):
    """Tables in the shared folder that last until the end of a ``with`` block."""

    def save(self, frame: DataFrame) -> DataFrame:
        """Compute ``frame`` once, in a way that survives lost executors."""
        return self.enter_context(WorkTable()).save(frame)


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished steps now, so that a job's steps do not add up on disk.

    Spark does so when its JVM collects garbage, which it otherwise forces only every half hour. The first
    collection frees the finished query, and only the second the shuffles that it held.
    """
    for _ in range(2):
        spark.sparkContext._jvm.System.gc()
        time.sleep(_CLEANER_SECONDS)
