"""Blocked Bloom filter (Putze et al., 2007), built and probed with DataFrame operations.

The filter is a bounded-size approximation of a key set that may be too large to broadcast. Definite
non-matches skip the shuffle, so only possible matches are shuffled for an exact check.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from quorumscope.scratch import materialize, materialize_with_count

# A block is a cache line of eight 64-bit words. Each key sets one bit per word.
BLOCK_WORDS = 8
BITS_PER_KEY = 12
# Caps the bit array at 128 MB, or about 260 MB as a broadcast table. Beyond 90 million keys,
# only the false positive rate grows.
MAX_BLOCKS = 1 << 21
# At this multiple of its capacity, a filter rejects fewer than half of the non-matching rows.
_SATURATION_LOAD = 4


@dataclass(frozen=True)
class BlockedBloomFilter:
    """Bloom filter on column ``key``, stored as one (``block``, ``bits``) row per non-empty block."""

    blocks: DataFrame
    key: str
    n_blocks: int

    @classmethod
    def of(cls, rows: DataFrame, key: str, n_blocks: int) -> "BlockedBloomFilter":
        """Build a filter from the ``key`` column of ``rows``. Null is treated as a regular value."""
        bits = array(*map(bit_or, _bit_masks(key))).alias("bits")
        blocks = rows.groupBy(_block_index(key, n_blocks).alias("block")).agg(bits)
        return cls(materialize(blocks), key, n_blocks)

    def probe(self, rows: DataFrame) -> DataFrame:
        """Add a ``possibly_listed`` flag, which has no false negatives if the key types match."""
        masks = enumerate(_bit_masks(self.key))
        all_bits_set = reduce(
            and_, (col("bits")[word].bitwiseAND(mask) != 0 for word, mask in masks)
        )
        return (
            rows.withColumn("block", _block_index(self.key, self.n_blocks))
            .join(broadcast(self.blocks), "block", "left")
            .select(
                *rows.columns, all_bits_set.eqNullSafe(True).alias("possibly_listed")
            )
        )


def get_num_blocks(n_keys: int) -> int:
    """Return the number of blocks needed for a false positive rate below 1%."""
    return math.ceil(max(1, n_keys) * BITS_PER_KEY / (64 * BLOCK_WORDS))


def split_by_ids(
    documents: DataFrame, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``documents`` into definite non-matches and possible matches against ``lookup_df``.

    Documents are not shuffled, and both outputs keep all columns regardless of name. The possible
    matches include every null-safe match on ``doc_id`` plus a few false positives. Above about 360
    million ids, a bounded filter is not worth a second scan, so all rows are possible matches.
    """
    doc_id = col("doc_id").cast("long")
    ids, n_ids = materialize_with_count(lookup_df.select(doc_id))
    empty_df = documents.filter(lit(False))
    if not n_ids:
        return documents, empty_df
    if get_num_blocks(n_ids) > _SATURATION_LOAD * MAX_BLOCKS:
        return empty_df, documents
    bloom_filter = BlockedBloomFilter.of(
        ids, "doc_id", min(get_num_blocks(n_ids), MAX_BLOCKS)
    )
    probed_df = bloom_filter.probe(documents.select(doc_id, struct("*").alias("row")))
    is_hit = col("possibly_listed")
    return probed_df.filter(~is_hit).select("row.*"), probed_df.filter(is_hit).select(
        "row.*"
    )


def _block_index(key: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks))


def _bit_masks(key: str) -> list[Column]:
    """Return a single-bit mask per word of a block, each derived from six bits of a second hash."""
    second_hash = xxhash64(lit("bits"), key)
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(second_hash, 6 * word).bitwiseAND(63) for word in range(BLOCK_WORDS)
    )
    return [
        call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    ]
