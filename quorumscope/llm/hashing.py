"""64-bit hashing utilities for Python workers. Hashes are deterministic across machines."""

import numpy as np
import xxhash

from quorumscope.functions.arrays import splitmix64_finalize

# An odd multiplier for rolling hashes: 2**64 divided by the golden ratio.
ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(text: bytes) -> np.ndarray:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def generate_hash_multipliers(n_hashes: int) -> np.ndarray:
    """Generate a deterministic pseudorandom multiplier for each of ``n_hashes`` hash functions."""
    return (
        splitmix64_finalize(
            np.arange(1, n_hashes + 1, dtype=np.uint64) * ROLLING_HASH_MULTIPLIER
        )
        | 1
    )


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)
