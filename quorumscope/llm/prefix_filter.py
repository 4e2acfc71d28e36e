"""Prefix filtering: rebucket candidate sets by their rarest shingles without losing similar pairs.

Pages that share a template land in the same MinHash buckets, even if few are near duplicates. Sort
every set by global shingle frequency, rarest first. The overlap of two sets cannot exceed the
number of shingles *remaining* in either from their first common shingle onward, and Jaccard
similarity t requires an overlap of t / (1 + t) times their combined size (Xiao et al., 2008). A set
therefore only needs bucketing under the shingles at which that overlap is still reachable. A page
with too much unique text has no such shingles.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, struct

from quorumscope.llm.batches import batch_rows_by_size, iter_rows
from quorumscope.operators.joins import lookup_join
from quorumscope.scratch import materialize

_BATCH_BYTES = 1 << 21


def bucket_by_rare_shingles(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Bucket shingle sets so that any pair with similarity at least ``threshold`` shares a bucket.

    ``shingle_sets`` has one row per ``node`` with its ``shingles``. The result has a negative
    ``bucket`` ID, ``node``, ``n_shingles`` and the bucket's ``central`` node. The central node is
    the bucket's smallest set, with which the others need the least overlap to meet the threshold.
    """

    def can_reach_threshold(other_size: Column) -> Column:
        total_size, (numerator, denominator) = (
            col("n_shingles") + other_size,
            threshold.as_integer_ratio(),
        )
        return col("remaining") * (numerator + denominator) >= total_size * numerator

    nodes = shingle_sets.select("node", "shingles")
    shingles = materialize(
        nodes.mapInArrow(_explode_shingles, "node long, n_shingles long, shingle long")
    )
    shared_shingles = shingles.groupBy("shingle").count().filter(col("count") > 1)
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    # In the best case, the other set consists of exactly the remaining shingles.
    prefixes = materialize(
        lookup_join(shingles, shared_shingles, "shingle")
        .filter(col("count").isNotNull())
        .withColumn("remaining", row_number().over(frequency_window).cast("long"))
        .filter(can_reach_threshold(col("remaining")))
    )
    # The smaller set of a similar pair also satisfies the overlap bound for a set of its own size.
    smallest_sets = (
        prefixes.filter(can_reach_threshold(col("n_shingles")))
        .groupBy("shingle")
        .agg(F.min(struct("n_shingles", -col("remaining"), "node")).alias("smallest"))
    )
    bucket = col("shingle").bitwiseOR(-(2**63)).alias("bucket")
    return (
        lookup_join(prefixes, smallest_sets, "shingle")
        .filter(can_reach_threshold(col("smallest.n_shingles")))
        .select(bucket, "node", "n_shingles", col("smallest.node").alias("central"))
    )


def _explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batch_rows_by_size(iter_rows(batches), _BATCH_BYTES):
        shingle_sets = [np.frombuffer(shingles, np.int64) for _, shingles in rows]
        sizes = [len(shingles) for shingles in shingle_sets]
        yield pa.record_batch(
            {
                "node": np.repeat([node for node, _ in rows], sizes),
                "n_shingles": np.repeat(sizes, sizes),
                "shingle": np.concatenate(shingle_sets),
            }
        )
