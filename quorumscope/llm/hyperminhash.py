"""HyperMinHash sketches of shingle sets (Yu and Weber, 2017).

The top bits of a shingle's hash select one of 256 buckets. Each bucket stores its minimum hash in a
16-bit register using a floating-point encoding: the leading-zero count and the next ten bits. Zero
marks an empty bucket.
"""

import math

import numpy as np

from quorumscope.functions.arrays import splitmix64_finalize
from quorumscope.llm.hashing import (
    ROLLING_HASH_MULTIPLIER,
    generate_hash_multipliers,
    find_run_starts,
    hash_words,
)

BUCKET_BITS = 8
NUM_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
# Hash bits used after the bucket prefix, limited to what a double can represent exactly.
_VALUE_BITS = 53

_MULTIPLIERS = generate_hash_multipliers(NUM_BUCKETS)


def _build_densification_order() -> np.ndarray:
    """Build a [source, target] bucket matrix that packs each source's rank above its index."""
    priorities = generate_hash_multipliers(NUM_BUCKETS * NUM_BUCKETS).reshape(
        NUM_BUCKETS, NUM_BUCKETS
    )
    np.fill_diagonal(priorities, 0)
    ranks = priorities.argsort(axis=0).argsort(axis=0)
    return (ranks << BUCKET_BITS | np.arange(NUM_BUCKETS)[:, None]).astype(np.uint16)


_DENSIFICATION_ORDER = _build_densification_order()


def build_shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return sorted, distinct shingle hashes. A text under ``shingle_words`` is one shingle."""
    word_hashes = hash_words(text)
    n_shingles = max(1, len(word_hashes) - shingle_words + 1)
    hashes = word_hashes[:n_shingles]
    for offset in range(1, min(shingle_words, len(word_hashes))):
        hashes = (
            hashes * ROLLING_HASH_MULTIPLIER + word_hashes[offset : offset + n_shingles]
        )
    hashes = np.sort(splitmix64_finalize(hashes))
    return hashes[find_run_starts(hashes)]


def compute_sketch(shingles: np.ndarray) -> np.ndarray:
    """Compute the sketch registers for the output of ``build_shingle_set``."""
    buckets = shingles >> (64 - BUCKET_BITS)
    min_positions = find_run_starts(buckets)
    values = (shingles[min_positions] << BUCKET_BITS >> (64 - _VALUE_BITS)) | 1
    fraction, bit_length = np.frexp(values.astype(np.float64))
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros(NUM_BUCKETS, np.uint16)
    registers[buckets[min_positions]] = (
        _VALUE_BITS - bit_length + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def band_keys(registers: np.ndarray, n_bands: int, band_size: int) -> np.ndarray:
    """Return one LSH key per band of a non-empty sketch. Keys increase with the band index.

    Densification fills each empty bucket from the first non-empty one in its own fixed random order
    (Shrivastava, 2017). Short texts then match in a bucket as often as long ones, and never because
    both buckets are empty.
    """
    n_used_buckets = n_bands * band_size
    source_buckets = _DENSIFICATION_ORDER[registers != 0, :n_used_buckets].min(
        axis=0
    ) & (NUM_BUCKETS - 1)
    values = (
        source_buckets.astype(np.uint64) << 16 | registers[source_buckets]
    ) * _MULTIPLIERS[:n_used_buckets]
    hashes = values.reshape(n_bands, band_size).sum(axis=1) >> (BUCKET_BITS + 1)
    return np.arange(n_bands) << (63 - BUCKET_BITS) | hashes.view(np.int64)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate a non-empty set's Jaccard similarity to each other set, corrected for collisions."""
    n_both_empty = (other_registers[:, registers == 0] == 0).sum(axis=1, dtype=np.int16)
    n_matches = (other_registers == registers).sum(
        axis=1, dtype=np.int16
    ) - n_both_empty
    distinct_sizes, inverse = np.unique(other_sizes, return_inverse=True)
    return (n_matches - expected_collisions(size, distinct_sizes)[inverse]) / (
        NUM_BUCKETS - n_both_empty
    )


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers between two disjoint sets.

    A bucket's minimum hash is approximately exponential, with a rate of the set's size per bucket.
    Each leading-zero count covers one power-of-two interval, divided evenly among the mantissas.
    """
    rate = size / NUM_BUCKETS
    other_rates = other_sizes / NUM_BUCKETS
    interval_starts = 2.0 ** -np.arange(1, _VALUE_BITS + 1)
    joint_survival = np.exp(-np.outer(rate + other_rates, interval_starts))
    collision_factor = (
        (joint_survival - joint_survival**2) @ interval_starts / 2**MANTISSA_BITS
    )
    return NUM_BUCKETS * rate * other_rates / (rate + other_rates) * collision_factor


def choose_bands(threshold: float, miss_rate: float) -> tuple[int, int]:
    """Return the most selective band count and size that meet ``miss_rate`` at ``threshold``."""
    for band_size in range(NUM_BUCKETS, 0, -1):
        for n_bands in range(1, NUM_BUCKETS // band_size + 1):
            if (1 - threshold**band_size) ** n_bands <= miss_rate:
                return n_bands, band_size
    raise ValueError(
        f"{NUM_BUCKETS} buckets cannot find similarity {threshold} that reliably"
    )


def min_jaccard_estimate(threshold: float, miss_rate: float) -> float:
    """Return the estimate cutoff that rejects at most ``miss_rate`` of pairs at ``threshold``."""
    tail_probability = 0.0
    for n_matches in range(NUM_BUCKETS + 1):
        tail_probability += (
            math.comb(NUM_BUCKETS, n_matches)
            * threshold**n_matches
            * (1 - threshold) ** (NUM_BUCKETS - n_matches)
        )
        if tail_probability > miss_rate:
            break
    # Allow for the collision correction, which subtracts less than one register.
    return (n_matches - 1) / NUM_BUCKETS
