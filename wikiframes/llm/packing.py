"""Pack documents into fixed-length training sequences with minimal padding and balanced compute cost.

With attention restricted to each piece, a piece of ``n`` tokens costs ``n + attention_cost * n * n``. Pieces are
sorted by descending length and greedily assigned to the lowest-cost sequence with enough free space.
"""

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from wikiframes.llm.arrays import (
    to_binary_column,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from wikiframes.llm.tasks import (
    LARGE_CHUNK_BYTES,
    Columns,
    document_chunks,
    select_id_and_text,
    map_batches,
    map_groups,
)
from wikiframes.llm.tokens import Encoder

# A transformer layer of width d costs about 24 d^2 FLOPs per token and 4 d per token pair. This assumes d = 768.
ATTENTION_COST = 1 / (6 * 768)

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
)
_PACKED_SCHEMA = (
    f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint, sequence_cost double"
)
_LONGEST_FIRST = [
    ("length", "descending"),
    *((name, "ascending") for name in ("doc_id", "start", "token_ids")),
]


def pack_documents(
    docs_df: DataFrame,
    end_id: int,
    capacity: int = 1024,
    tokenizer_path: str | None = None,
    attention_cost: float = ATTENTION_COST,
    text_bytes_per_pool: int = 1 << 24,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and assign every token to exactly one sequence of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``, ``doc_tokens``, ``token_ids`` as
    little-endian uint32, ``sequence_id``, ``offset`` within the sequence, and ``sequence_cost``. Sequence ids may
    have gaps.

    Documents are first split at multiples of ``capacity``. The pieces are hash-partitioned into pools, one per
    ``text_bytes_per_pool`` of input, and each pool is packed by a single task with less than one sequence of padding.
    The result is independent of input partitioning; ties are broken by id and content. Null or empty text encodes
    to just ``end_id``. Rows with null or duplicate ids are still packed, other columns are ignored, and empty input
    produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    texts_df = select_id_and_text(docs_df)
    encoder = docs_df.sparkSession.sparkContext.broadcast(
        Encoder(tokenizer_path, end_id)
    )

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in document_chunks(batches, LARGE_CHUNK_BYTES):
            ids, offsets = encoder.value.encode(chunk["text"])
            doc_tokens = np.diff(offsets)
            n_pieces = -(-doc_tokens // capacity)
            doc_idx = np.repeat(np.arange(len(doc_tokens)), n_pieces)
            starts = capacity * concat_ranges(0, n_pieces)
            lengths = np.minimum(doc_tokens[doc_idx] - starts, capacity)
            yield chunk["doc_id"].take(doc_idx), starts, lengths, doc_tokens[
                doc_idx
            ], to_binary_column(ids, lengths_to_offsets(lengths))

    def pack_pool(pool: pa.RecordBatch) -> Columns:
        pool = pool.take(pc.sort_indices(pool, _LONGEST_FIRST))
        assignments, costs = assign_pieces(
            pool["length"].to_pylist(), capacity, attention_cost
        )
        piece_idx, piece_offset, lengths, seq_idx, offset = np.array(assignments).T
        data, _ = get_bytes_and_offsets(pool["token_ids"])
        ids = to_binary_column(
            data.view(f"u{len(data) // lengths.sum()}").astype("<u4"),
            lengths_to_offsets(lengths),
        )
        source = pool.drop_columns("token_ids").take(piece_idx)
        start = source["start"].to_numpy() + piece_offset
        sequence_id = seq_idx * n_pools + source["pool"].to_numpy()
        return (
            source["doc_id"],
            start,
            lengths,
            source["doc_tokens"],
            ids,
            sequence_id,
            offset,
            costs[seq_idx],
        )

    n_pools = (
        texts_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    ) // text_bytes_per_pool + 1
    pieces_df = map_batches(texts_df, tokenize_and_split, _PIECE_SCHEMA)
    pooled_df = pieces_df.withColumn(
        "pool", pmod(xxhash64("doc_id", "start", "token_ids"), lit(n_pools)).cast("int")
    )
    return map_groups(
        pooled_df.repartitionById(n_pools, "pool"), ["pool"], pack_pool, _PACKED_SCHEMA
    )


def assign_pieces(
    lengths: Sequence[int], capacity: int, attention_cost: float
) -> tuple[list[tuple[int, int, int, int, int]], np.ndarray]:
    """Bin-pack pieces into the minimum number of sequences.

    ``lengths`` must be in descending order, with no value above ``capacity``. A piece that fits in no sequence is
    split across those with the most free space. Returns the assignments in piece order, as
    ``(piece index, offset in piece, length, sequence index, offset in sequence)``, and the cost of each sequence.
    """
    n_sequences = -(-sum(lengths) // capacity)
    free_space = [capacity] * n_sequences
    costs = [0.0] * n_sequences
    cost_heap = [(0.0, seq_idx) for seq_idx in range(n_sequences)]
    free_space_heap: list[tuple[int, int]] = []
    assignments = []
    for piece_idx, length in enumerate(lengths):
        # Sequences stay in `free_space_heap` until the current piece is short enough to fit in them.
        while free_space_heap and -free_space_heap[0][0] >= length:
            seq_idx = heapq.heappop(free_space_heap)[1]
            heapq.heappush(cost_heap, (costs[seq_idx], seq_idx))
        remaining = length
        while remaining:
            seq_idx = heapq.heappop(cost_heap or free_space_heap)[1]
            n_assigned = min(remaining, free_space[seq_idx])
            assignments.append(
                (
                    piece_idx,
                    length - remaining,
                    n_assigned,
                    seq_idx,
                    capacity - free_space[seq_idx],
                )
            )
            remaining -= n_assigned
            free_space[seq_idx] -= n_assigned
            costs[seq_idx] += n_assigned + attention_cost * n_assigned * n_assigned
            if free_space[seq_idx]:
                heapq.heappush(free_space_heap, (-free_space[seq_idx], seq_idx))
    return assignments, np.array(costs)


def assemble_sequences(pieces_df: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Aggregate the output of ``pack_documents`` into one row per sequence.

    Each row holds the padded ``token_ids`` and the ``doc_ids`` and ``lengths`` of its pieces.
    """
    parts = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    ).alias("parts")
    concatenated = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(concatenated, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    return (
        pieces_df.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            padded.alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )
