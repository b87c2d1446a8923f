"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Level 0 stores the lowest bits of every value. Its bitmap holds a continuation bit per value, and the rank of a
set bit is that value's index in the next level. Small values therefore take little space, and random access costs
one rank query per level.

Layout, little-endian, with each section padded to eight bytes: the number of levels (uint64), each level's chunk
width and count (uint64 each), and then for each level its packed chunks and, except for the last level, its bitmap
and its rank directory (one uint64 per 512 bits).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from wikiframes.llm.arrays import lengths_to_offsets

CHUNK_WIDTHS = (8, 4, 4, 8, 8)

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


def check_widths(widths: Sequence[int]) -> None:
    """Raise ``ValueError`` unless the chunk widths pack evenly into bytes and cover all 32 bits."""
    if any(width not in (1, 2, 4, 8) for width in widths) or sum(widths) < 32:
        raise ValueError(
            "chunk widths must be 1, 2, 4 or 8 bits and add up to at least 32"
        )


def encode(values: np.ndarray, widths: Sequence[int] = CHUNK_WIDTHS) -> bytes:
    """Encode an unsigned integer array, using only as many levels as its largest value needs."""
    check_widths(widths)
    header, sections = [], []
    for width in widths:
        header += [width, len(values)]
        sections.append(
            _pack(values.astype(np.uint8) & np.uint8((1 << width) - 1), width)
        )
        values = values >> width
        has_more_bits = values != 0
        if not has_more_bits.any():
            break
        bitmap = np.zeros((len(values) // _BLOCK_BITS + 1, _BLOCK_WORDS), "<u8")
        continuation_bits = np.packbits(has_more_bits, bitorder="little")
        bitmap.reshape(-1).view(np.uint8)[: len(continuation_bits)] = continuation_bits
        sections += [
            bitmap,
            lengths_to_offsets(np.bitwise_count(bitmap).sum(axis=1, dtype=np.int64))[
                :-1
            ].astype("<u8"),
        ]
        values = np.compress(has_more_bits, values)
    sections.insert(0, np.array([len(header) // 2, *header], "<u8"))
    return b"".join(
        section.tobytes() + bytes(-section.nbytes % 8) for section in sections
    )


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    chunks_per_byte = 8 // width
    packed = np.zeros(-(-len(chunks) // chunks_per_byte), np.uint8)
    for slot in range(chunks_per_byte):
        slot_chunks = chunks[slot::chunks_per_byte]
        packed[: len(slot_chunks)] |= slot_chunks << slot * width
    return packed


@dataclass
class _CodeLevel:
    width: int
    chunks: np.ndarray
    bitmap: np.ndarray | None = None
    directory: np.ndarray | None = None

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return (
            (self.chunks[bit_offsets >> 3] >> (bit_offsets & 7)) & (1 << self.width) - 1
        ).astype(np.uint32)

    def chunks_between(self, start: int, stop: int) -> np.ndarray:
        chunks_per_byte = 8 // self.width
        packed = self.chunks[start // chunks_per_byte : -(-stop // chunks_per_byte)]
        chunks = np.empty(len(packed) * chunks_per_byte, np.uint32)
        for slot in range(chunks_per_byte):
            chunks[slot::chunks_per_byte] = (packed >> slot * self.width) & (
                1 << self.width
            ) - 1
        return chunks[start % chunks_per_byte :][: stop - start]

    def marks_at(self, indices: np.ndarray) -> np.ndarray:
        return ((self.bitmap[indices >> 3] >> (indices & 7)) & 1).astype(bool)

    def marks_between(self, start: int, stop: int) -> np.ndarray:
        continuation_bits = np.unpackbits(
            self.bitmap[start // 8 : -(-stop // 8)], bitorder="little"
        )
        return continuation_bits[start % 8 :][: stop - start].view(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set bits before each index, using one directory entry and a popcount within one block."""
        block_indices, bit_offsets = np.divmod(indices, _BLOCK_BITS)
        words = self.bitmap.view("<u8").reshape(-1, _BLOCK_WORDS)[block_indices]
        excess_bits = 64 - np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        )
        popcounts = np.bitwise_count(words << excess_bits.astype(np.uint64)).sum(
            axis=1, dtype=np.int64
        )
        return self.directory[block_indices].astype(np.int64) + popcounts


class AddressableCodes:
    """Random-access reader for a buffer produced by ``encode``. Reads only the bytes that each lookup needs."""

    def __init__(self, buffer: bytes | memoryview):
        offset = 0

        def read_section(dtype: str, count: int) -> np.ndarray:
            nonlocal offset
            values = np.frombuffer(buffer, dtype, count, offset)
            offset += values.nbytes + -values.nbytes % 8
            return values

        header = (
            read_section("<u8", 2 * int(read_section("<u8", 1)[0]))
            .reshape(-1, 2)
            .tolist()
        )
        self._count, self._levels = header[0][1], []
        for width, count in header:
            level = _CodeLevel(width, read_section("u1", -(-count * width // 8)))
            if len(self._levels) < len(header) - 1:
                num_blocks = count // _BLOCK_BITS + 1
                level.bitmap, level.directory = read_section(
                    "u1", num_blocks * _BLOCK_BITS // 8
                ), read_section("<u8", num_blocks)
            self._levels.append(level)

    def __len__(self) -> int:
        return self._count

    def take(self, indices: Sequence[int] | np.ndarray) -> np.ndarray:
        """Decode the values at the given indices."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self._count)).any():
            raise IndexError(f"places must be from 0 to {self._count - 1}")
        values = np.zeros(len(indices), np.uint32)
        pending = np.arange(len(indices))
        shift = 0
        for level in self._levels:
            values[pending] |= level.chunks_at(indices) << shift
            if level.bitmap is not None:
                has_more_bits = level.marks_at(indices)
                pending = pending[has_more_bits]
                indices = level.rank(indices[has_more_bits])
                shift = shift + level.width
        return values

    def between(self, start: int, stop: int, depth: int = 0) -> np.ndarray:
        """Decode the values in ``[start, stop)``. They are contiguous, so each level needs only two rank queries."""
        if not 0 <= start <= stop <= self._count:
            raise IndexError(f"the range must lie within 0 to {self._count}")
        level = self._levels[depth]
        values = level.chunks_between(start, stop)
        if level.bitmap is not None:
            high_bits = self.between(
                *level.rank(np.array([start, stop])).tolist(), depth + 1
            )
            values[np.flatnonzero(level.marks_between(start, stop))] |= (
                high_bits << level.width
            )
        return values
