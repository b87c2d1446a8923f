"""HyperMinHash sketches (Yu and Weber, 2020) over word shingles.

Each shingle is assigned to a bucket by its hash. A 16-bit register encodes the minimum hash in each bucket as its
leading zero count and the ten bits after the first set bit. A zero register marks an empty bucket.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wikiframes.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_strings,
    hash_windows,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    split_words,
)

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
NUM_BUCKETS = 1 << _BUCKET_BITS

# Probe order for each bucket during densification: a fixed pseudorandom permutation of all buckets.
_DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(NUM_BUCKETS * NUM_BUCKETS, dtype=np.uint64)).reshape(
        NUM_BUCKETS, NUM_BUCKETS
    ),
    axis=1,
)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles, and the per-text offsets.

    Only ASCII letters are lowercased. A text shorter than ``width`` yields one shingle, or none if it has no words.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(offsets)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded = np.insert(hash_strings(words), np.repeat(offsets[1:], padding), 0)
    hashes, _, offsets = hash_windows(
        padded, lengths_to_offsets(word_counts + padding), width
    )
    for start, stop in zip(offsets[:-1], offsets[1:]):
        hashes[start:stop].sort()
    is_first = run_start_mask(hashes) | run_start_mask(offsets_to_row_indices(offsets))
    return hashes[is_first], lengths_to_offsets(row_sums(is_first, offsets))


def compute_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers per text from the output of ``shingle_sets``."""
    text_idx = offsets_to_row_indices(offsets)
    bucket_idx = hashes >> np.uint64(64 - _BUCKET_BITS)
    min_idx = np.flatnonzero(run_start_mask(bucket_idx) | run_start_mask(text_idx))
    # The 53 bits after the bucket prefix fit exactly in a float64, so its exponent gives their leading zero count.
    suffix_bits = hashes[min_idx] << np.uint64(_BUCKET_BITS) >> np.uint64(
        11
    ) | np.uint64(1)
    fraction, exponent = np.frexp(suffix_bits.astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(offsets) - 1, NUM_BUCKETS), "<u2")
    registers[text_idx[min_idx], bucket_idx[min_idx]] = (
        54 - exponent
    ) << _MANTISSA_BITS | mantissa
    return registers


def band_keys(registers: np.ndarray, num_bands: int, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of ``rows_per_band`` registers. The sketches must come from non-empty sets.

    Sketches are densified first: each empty bucket copies the first non-empty register in its probe order
    (Shrivastava, 2017), so that bands of short texts match as often as bands of long ones.
    """
    densified = registers[:, : num_bands * rows_per_band].copy()
    text_idx, bucket_idx = np.nonzero(densified == 0)
    for probes in _DENSIFICATION_ORDER.T:
        densified[text_idx, bucket_idx] = fill_values = registers[
            text_idx, probes[bucket_idx]
        ]
        text_idx = text_idx[fill_values == 0]
        bucket_idx = bucket_idx[fill_values == 0]
    keys = np.arange(1, num_bands + 1, dtype=np.uint64)
    for row in range(rows_per_band):
        keys = mix64(keys * GOLDEN_RATIO_64 + densified[:, row::rows_per_band])
    return keys


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum x is approximately exponentially distributed, with rate equal to the shingles per bucket.
    A register value covers an interval of mean width x / (2 ln 2 * 2^mantissa bits). This integrates the product
    of the two densities and that width.
    """
    rate = size / NUM_BUCKETS
    other_rates = other_sizes / NUM_BUCKETS
    total_rates = rate + other_rates
    integral = (
        rate
        * other_rates
        / total_rates**2
        * (1 - (1 + total_rates) * np.exp(-total_rates))
    )
    return NUM_BUCKETS * integral / (2 * np.log(2) * (1 << _MANTISSA_BITS))


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and occupied bucket count for one set against each other set."""
    num_occupied = np.count_nonzero(other_registers | registers, axis=1)
    num_matching = num_occupied - np.count_nonzero(other_registers != registers, axis=1)
    return (
        num_matching - expected_collisions(size, other_sizes)
    ) / num_occupied, num_occupied
