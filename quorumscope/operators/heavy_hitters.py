"""Exact heavy-hitter detection without aggregating every holder."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from quorumscope.functions.numbers import meets_threshold
from quorumscope.operators.joins import join_calendar
from quorumscope.scratch import materialize_with_metrics

NUM_SKETCH_BUCKETS = 1 << 14


def find_heavy_hitters(
    df: DataFrame,
    period_col: str,
    holder_col: str,
    weight_col: str,
    min_pct: float,
    n_buckets: int = NUM_SKETCH_BUCKETS,
    rows_where: Callable[[Column], DataFrame] | None = None,
) -> DataFrame:
    """Return holders with at least ``min_pct`` percent of a period's weight, plus its ``total``.

    Weights must be positive. The first pass hashes holders into ``n_buckets`` buckets and sums the
    weight of each. Only a bucket that meets the threshold can contain a heavy hitter, and a period
    has at most 100 / ``min_pct`` of those. The second pass aggregates only their holders, so the
    result is exact regardless of row order. ``rows_where`` is an optional, cheaper alternative to
    ``df.where`` for filtering on the holder.
    """
    bucket = pmod(xxhash64(holder_col), lit(n_buckets))
    weight_sum = F.sum(weight_col).alias(weight_col)
    is_heavy = meets_threshold(col(weight_col), col("total"), min_pct)
    heavy_buckets, metrics = materialize_with_metrics(
        df.groupBy(period_col, bucket.alias("cell"))
        .agg(weight_sum)
        .withColumn("total", F.sum(weight_col).over(Window.partitionBy(period_col)))
        .filter(is_heavy)
        .drop(weight_col),
        cells=collect_set("cell"),
    )
    prefiltered = (rows_where or df.where)(bucket.isin(metrics["cells"])).withColumn(
        "cell", bucket
    )
    candidates = join_calendar(prefiltered, heavy_buckets, [period_col, "cell"])
    return (
        candidates.groupBy(period_col, holder_col, "total")
        .agg(weight_sum)
        .filter(is_heavy)
    )
