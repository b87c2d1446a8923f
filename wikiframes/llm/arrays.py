"""NumPy and Arrow helpers for use inside Spark tasks. Ragged arrays are stored as flat values plus row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets: the start of each row, followed by the end of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for all rows."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the elements of each row. Empty rows sum to zero."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def chunk_slices(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield row slices covering at most ``max_elements`` elements each. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def get_bytes_and_offsets(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes and row offsets of a string or binary column, which must not contain nulls."""
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's elements into one binary value, which Spark transfers far more cheaply than an array."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list column into values and row offsets. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split the texts on ASCII whitespace and return the flattened words and row offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return flatten(
        pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    )


def distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the texts' words and return the vocabulary, each word's index in it, and the row offsets."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_FIRST
    values ^= values >> np.uint64(27)
    values *= _MIX_SECOND
    values ^= values >> np.uint64(31)
    return values


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each string, in eight-byte blocks."""
    data, offsets = get_bytes_and_offsets(strings)
    blocks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    starts, lengths = offsets[:-1], np.diff(offsets)
    hashes = (
        mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )

    multi_block_rows = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[multi_block_rows] - 1) // 8
    row_indices = np.repeat(multi_block_rows, tail_block_counts)
    byte_offsets = 8 * concat_ranges(1, tail_block_counts)
    tail_blocks = (
        blocks[starts[row_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[row_indices] - byte_offsets, 8)]
    )
    np.add.at(
        hashes,
        row_indices,
        mix64(mix64(tail_blocks) + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64),
    )
    return mix64(hashes)


def hash_windows(
    hashes: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every sliding window of ``window_size`` elements within each row.

    Return the window hashes, their start indices in the input, and the row offsets into those two arrays.
    """
    window_counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    starts = concat_ranges(offsets[:-1], window_counts)
    rolling_hashes = np.zeros(max(len(hashes) - window_size + 1, 0), np.uint64)
    for i in range(window_size):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += hashes[i : i + len(rolling_hashes)]
    return mix64(rolling_hashes[starts]), starts, lengths_to_offsets(window_counts)
