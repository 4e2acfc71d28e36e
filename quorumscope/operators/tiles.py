"""Partition each similarity bucket's remaining pairwise comparisons into tiles of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from quorumscope.operators.joins import lookup_join
from quorumscope.scratch import materialize

TILE_KEYS = ("bucket", "first_block", "second_block")
# Lower bound on the target block weight, as a fraction of the maximum block weight.
_MIN_BLOCK_FRACTION = 1 / 32


def tiles_across_components(
    members: DataFrame, components: DataFrame, max_block_weight: int
) -> DataFrame:
    """Assign bucket members to tiles so that every pair from different components shares a tile.

    ``members`` has ``bucket``, ``node`` and ``weight``, and ``components`` maps nodes to their
    known connected components. The result has ``TILE_KEYS``, ``block``, ``node`` and ``component``.

    A bucket's largest component is split into main blocks and its other members into minor blocks,
    each weighing up to about ``max_block_weight``. Every minor block is paired with every block,
    including itself, in one tile per pair. Main blocks are never paired with each other, so a
    large, already connected component needs no internal comparisons.
    """
    labelled_members = materialize(
        members.join(components, "node", "left").select(
            "bucket", "node", "weight", coalesce("component", "node").alias("component")
        )
    )
    is_minor = col("component") != col("largest")
    n_minor_blocks = col("stray_blocks")
    n_main_blocks = col("main_blocks")
    block_id = when(is_minor, _node_partition_id(n_minor_blocks)).otherwise(
        n_minor_blocks + _node_partition_id(n_main_blocks)
    )
    n_paired_blocks = n_minor_blocks + when(is_minor, n_main_blocks).otherwise(0)
    return (
        lookup_join(
            labelled_members,
            _find_unresolved_buckets(labelled_members, max_block_weight),
            "bucket",
        )
        .filter(col("largest").isNotNull())
        .withColumn("block", block_id)
        .withColumn("partner", explode(sequence(lit(0), n_paired_blocks - 1)))
        .select(
            "bucket",
            least("block", "partner").alias("first_block"),
            greatest("block", "partner").alias("second_block"),
            "block",
            "node",
            "component",
        )
    )


def _find_unresolved_buckets(
    labelled_members: DataFrame, max_block_weight: int
) -> DataFrame:
    """Return buckets with multiple components, deduplicated by member set (lowest id is kept)."""
    weight = col("weight")
    main_weight = F.max(weight)
    minor_weight = F.sum(weight) - F.max(weight)
    # Smaller blocks increase replication, so a bucket gets only enough tiles to occupy all tasks.
    n_partitions = int(
        labelled_members.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    ideal_weight = sqrt(minor_weight / n_partitions * F.sum(weight))
    max_weight = lit(max_block_weight)
    block_weight = least(
        greatest(ideal_weight, max_weight * _MIN_BLOCK_FRACTION), max_weight
    )
    return (
        labelled_members.groupBy("bucket", "component")
        .agg(
            F.sum(weight).alias("weight"), bit_xor(xxhash64("node")).alias("membership")
        )
        .groupBy("bucket")
        .agg(
            bit_xor("membership").alias("membership"),
            max_by("component", struct(weight, "component")).alias("largest"),
            ceil(main_weight / block_weight).alias("main_blocks"),
            ceil(minor_weight / block_weight).alias("stray_blocks"),
        )
        .filter(col("stray_blocks") > 0)
        .groupBy("membership", "largest", "main_blocks", "stray_blocks")
        .agg(F.min("bucket").alias("bucket"))
        .drop("membership")
    )


def _node_partition_id(n_partitions: Column) -> Column:
    return pmod(xxhash64("node"), n_partitions)
