"""Assign source blocks to the shard slots of a data mix.

Each source has a quota of blocks to sample. A shard's per-source counts follow a multinomial over
the remaining quotas, so shards vary like independent samples while the totals stay exact. Each
source's blocks are visited in a new pseudorandom order every epoch, so no block repeats until all
have been used. Shards are scheduled in independent batches that split the quotas evenly.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quorumscope.functions.arrays import splitmix64_finalize
from quorumscope.llm.hashing import ROLLING_HASH_MULTIPLIER

SHARDS_PER_BATCH = 64
_FEISTEL_ROUNDS = 6
_SLOT_SCHEMA = (
    "shard long, slot long, source_number long, epoch long, block long, block_size long"
)


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over ``max_epochs`` of a source."""
    caps = [Fraction(max_epochs) * size for size in sizes]
    positive_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight > 0
    }
    targets = [Fraction(0)] * len(sizes)
    remaining = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: caps[source] / positive_weights[source]
    ):
        targets[source] = min(
            caps[source], remaining * positive_weights[source] / remaining_weight
        )
        remaining = remaining - targets[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


@dataclass(frozen=True, eq=False)
class Schedule:
    """Samples ``wanted[i]`` words from a source of ``sizes[i]`` words, in blocks of ``block_words``."""

    sizes: np.ndarray
    wanted: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return the block assigned to each ``shard`` and ``slot``.

        Each row has ``source_number``, ``epoch``, ``block`` and ``block_size``. Only a source's last
        block, its last sampled block and a batch's last shard can be partial.
        """
        epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        quotas = epochs * self._blocks(self.sizes) + self._blocks(remainder)
        n_batches = max(
            1, -(-int(quotas.sum()) // (self.shard_blocks * SHARDS_PER_BATCH))
        )
        max_batch_shards = -(-int((-(-quotas // n_batches)).sum()) // self.shard_blocks)

        def get_sample_offsets(batch_id: int) -> np.ndarray:
            return (quotas * batch_id + np.arange(len(quotas)) % n_batches) // n_batches

        def generate_slots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch_id in (
                row_id for rows in batches for row_id in rows["id"].to_pylist()
            ):
                rng = np.random.default_rng([self.seed, batch_id])
                offsets = get_sample_offsets(batch_id)
                shard = batch_id * max_batch_shards
                batch_quotas = get_sample_offsets(batch_id + 1) - offsets
                for counts in sample_shard_counts(batch_quotas, self.shard_blocks, rng):
                    yield self._fill(shard, offsets, counts, rng)
                    offsets, shard = offsets + counts, shard + 1

        return spark.range(n_batches).mapInArrow(generate_slots, _SLOT_SCHEMA)

    def _fill(
        self,
        shard: int,
        offsets: np.ndarray,
        counts: np.ndarray,
        rng: np.random.Generator,
    ) -> pa.RecordBatch:
        sources = np.repeat(np.arange(len(counts)), counts)
        sample_indices = (
            np.arange(len(sources)) + (offsets - (np.cumsum(counts) - counts))[sources]
        )
        sizes = self.sizes[sources]
        epochs, positions = np.divmod(sample_indices, self._blocks(sizes))

        # A partial block stays last in its epoch, so each position's word offset is known up front.
        n_full_blocks = sizes // self.block_words
        is_full = positions < n_full_blocks
        keys = splitmix64_finalize(
            sources.view(np.uint64) * ROLLING_HASH_MULTIPLIER + self.seed
        ) + epochs.view(np.uint64)
        blocks = positions.copy()
        blocks[is_full] = permute(
            positions[is_full], n_full_blocks[is_full], keys[is_full]
        )
        epoch_words = np.minimum(sizes, self.wanted[sources] - epochs * sizes)
        return pa.record_batch(
            {
                "shard": np.full(len(sources), shard),
                "slot": rng.permutation(len(sources)),
                "source_number": sources,
                "epoch": epochs,
                "block": blocks,
                "block_size": np.minimum(
                    epoch_words - positions * self.block_words, self.block_words
                ),
            }
        )

    def _blocks(self, word_counts: np.ndarray) -> np.ndarray:
        return -(-word_counts // self.block_words)


def sample_shard_counts(
    quotas: np.ndarray, n_slots: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield multinomial per-source counts for each shard, resampling any excess over a quota."""
    remaining = quotas.copy()
    while remaining.any():
        counts = np.zeros_like(remaining)
        while remaining.any() and counts.sum() < n_slots:
            sampled = np.minimum(
                rng.multinomial(n_slots - counts.sum(), remaining / remaining.sum()),
                remaining,
            )
            counts = counts + sampled
            remaining = remaining - sampled
        yield counts


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)`` without materializing it.

    Uses cycle walking: a Feistel network over a domain rounded up to a power of four is reapplied
    until the result is in range.
    """
    half_bits = ((np.frexp(sizes - 1)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    keys = splitmix64_finalize(keys)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                splitmix64_finalize(
                    right * ROLLING_HASH_MULTIPLIER + keys[pending] + round_index
                )
                & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.view(np.int64)
