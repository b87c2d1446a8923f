"""Read and write a corpus as binary token id files that support random access to individual tokens.

A corpus folder contains ``tokens/*.dac`` and a Parquet ``manifest`` with each file's start offset in the corpus.
File layout (little-endian): eight magic bytes, the document count (int64), each document's id, null-id flag
and end offset (int64 each), then the token ids encoded with ``addressable_codes``.
"""

from collections.abc import Iterator, Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from wikiframes.llm import addressable_codes
from wikiframes.llm.arrays import to_binary_column, run_start_mask, chunk_slices
from wikiframes.llm.tasks import (
    LARGE_CHUNK_BYTES,
    Columns,
    Steps,
    document_chunks,
    select_id_and_text,
    map_batches,
)
from wikiframes.llm.tokens import Encoder
from wikiframes.operators.relational import join_lookup
from wikiframes.sources.files import FileSystem, literal_path, check_path_not_exists

_MAGIC = b"TOKDAC01"
_MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint"
_TOKENS_PER_BATCH = 1 << 19
_TOKENS_PER_TASK = 1 << 24
_TOKENS_PER_RANGE = 1 << 20


class TokenFile:
    """Reader for the token file at a URI. Local files are memory-mapped rather than read in full."""

    def __init__(self, uri: str):
        filesystem, path = fs.FileSystem.from_uri(uri)
        with (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        ) as source:
            content = memoryview(source.read_buffer())
        if bytes(content[:8]) != _MAGIC:
            raise ValueError(f"{uri} is not a token file")
        n_docs = int.from_bytes(content[8:16], "little")
        doc_ids, null_flags, end_offsets = (
            np.frombuffer(content, "<i8", 3 * n_docs, 16).reshape(n_docs, 3).T
        )
        self.doc_ids = pa.array(doc_ids, mask=null_flags.astype(bool))
        self.offsets = np.concatenate([[0], end_offsets])
        self.tokens = addressable_codes.AddressableCodes(content[16 + 24 * n_docs :])


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    chunk_widths: Sequence[int] = addressable_codes.CHUNK_WIDTHS,
    text_bytes_per_file: int = LARGE_CHUNK_BYTES,
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids in ascending ``doc_id`` order to a new folder ``path``.

    A null or empty text produces only ``end_id``, and a text is never split across files. All rows are written:
    null ids sort first, and duplicate ids are ordered by text hash. Other columns are ignored, and an empty table
    produces an empty corpus. Task retries are safe because each file is renamed into place only when complete and
    the manifest is written last. Tasks access ``path`` through ``pyarrow.fs``.
    """
    spark = docs.sparkSession
    addressable_codes.check_widths(chunk_widths)
    check_path_not_exists(spark, path)
    encoder = spark.sparkContext.broadcast(Encoder(tokenizer_path, end_id))
    FileSystem(spark, path).make_folder(f"{path}/tokens")
    folder_uri = _tokens_uri(spark, path)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        filesystem, folder = fs.FileSystem.from_uri(folder_uri)
        task, tokens_written = TaskContext.get(), 0
        for chunk_index, chunk in enumerate(
            document_chunks(batches, text_bytes_per_file)
        ):
            ids, offsets = encoder.value.encode(chunk["text"])
            file_name = f"{task.partitionId():07d}-{chunk_index:06d}.dac"
            temp_path = f"{folder}/_{file_name}-{task.taskAttemptId()}"
            with filesystem.open_output_stream(temp_path) as file:
                file.write(_encode_header(chunk["doc_id"], offsets))
                file.write(addressable_codes.encode(ids, chunk_widths))
            filesystem.move(temp_path, f"{folder}/{file_name}")
            yield [file_name], [task.partitionId()], [tokens_written], [len(ids)]
            tokens_written += len(ids)

    sorted_docs = select_id_and_text(docs).orderBy("doc_id", xxhash64("text"))
    with Steps() as temp_tables:
        files = temp_tables.save(
            map_batches(
                sorted_docs,
                write_files,
                "file string, part int, before bigint, n_tokens bigint",
            )
        )
        # Pre-aggregate so the global running sum only processes one row per partition.
        partitions = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
        partitions = partitions.select(
            "part",
            (F.sum("total").over(Window.orderBy("part")) - col("total")).alias(
                "origin"
            ),
        )
        manifest = files.join(partitions, "part").selectExpr(
            "file", "origin + before AS start", "n_tokens"
        )
        manifest.write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and little-endian uint32 ``token_ids``."""
    folder_uri = _tokens_uri(spark, path)
    manifest = _read_manifest(spark, path)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            file = TokenFile(f"{folder_uri}/{entry['file']}")
            for row_slice in chunk_slices(file.offsets, _TOKENS_PER_BATCH):
                offsets = file.offsets[row_slice.start : row_slice.stop + 1]
                ids = to_binary_column(
                    file.tokens.between(int(offsets[0]), int(offsets[-1])),
                    offsets - offsets[0],
                )
                yield file.doc_ids[row_slice], entry["start"] + offsets[:-1], np.diff(
                    offsets
                ), ids

    total_tokens = manifest.agg(F.sum("n_tokens")).first()[0] or 0
    repartitioned = manifest.repartition(total_tokens // _TOKENS_PER_TASK + 1, "file")
    return map_batches(
        repartitioned,
        read_files,
        "doc_id bigint, start bigint, n_tokens bigint, token_ids binary",
    )


def lookup_tokens(positions: DataFrame, path: str) -> DataFrame:
    """Look up the ``token_id`` at each corpus ``position``. Null and out-of-range positions are dropped."""
    spark = positions.sparkSession
    folder_uri = _tokens_uri(spark, path)

    def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            batch_positions = batch["position"].to_numpy()
            file_starts = batch["start"].to_numpy()
            run_starts = np.flatnonzero(run_start_mask(file_starts))
            for run_start, run_positions in zip(
                run_starts, np.split(batch_positions, run_starts[1:])
            ):
                file = TokenFile(f"{folder_uri}/{batch['file'][run_start]}")
                yield run_positions, file.tokens.take(
                    run_positions - file_starts[run_start]
                )

    range_ids_expr = f"sequence(start DIV {_TOKENS_PER_RANGE}, (start + n_tokens - 1) DIV {_TOKENS_PER_RANGE})"
    files = _read_manifest(spark, path).selectExpr(
        "*", f"explode({range_ids_expr}) AS stretch"
    )
    binned = positions.selectExpr(
        "bigint(position) AS position", f"position DIV {_TOKENS_PER_RANGE} AS stretch"
    )
    matched = join_lookup(binned, files, ["stretch"]).filter(
        "position BETWEEN start AND start + n_tokens - 1"
    )
    return map_batches(
        matched.sortWithinPartitions("position"),
        read_tokens,
        "position bigint, token_id bigint",
    )


def _encode_header(doc_ids: pa.Array, offsets: np.ndarray) -> bytes:
    null_flags = doc_ids.is_null().to_numpy(zero_copy_only=False)
    doc_entries = np.column_stack(
        [doc_ids.fill_null(0).to_numpy(), null_flags, offsets[1:]]
    ).astype("<i8")
    return _MAGIC + len(doc_ids).to_bytes(8, "little") + doc_entries.tobytes()


def _tokens_uri(spark: SparkSession, path: str) -> str:
    return quote(FileSystem(spark, path).qualified(f"{path}/tokens"), safe="/:@")


def _read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(literal_path(f"{path}/manifest"))
