"""Ranking within groups whose sizes may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    lit,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    zeroifnull,
)

from quorumscope.operators.joins import join_calendar
from quorumscope.scratch import materialize


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``rnk``.

    Spark optimizes this filter to keep only ``k`` rows per group and task before the shuffle.
    This applies up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default); for
    larger ``k``, use ``rank_all``.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rnk", rank).filter(col("rnk") <= k)


def filter_top_k_candidates(
    df: DataFrame, period_col: str, holder_col: str, amount_col: str, k: int
) -> DataFrame:
    """Filter a materialized ``df`` to a small superset of the top ``k`` rows per date or month.

    Holders are hashed into buckets. An amount below the maxima of ``k`` buckets cannot be in the
    top ``k``, so one extra scan saves ``top_k_per_group`` from sorting nearly all rows. That scan
    also computes ``group_n`` and ``group_total``, the count and sum of all rows in the period.
    """
    bucket_stats = df.groupBy(period_col, pmod(F.hash(holder_col), lit(4 * k))).agg(
        count("*").alias("n"),
        F.sum(amount_col).alias("total"),
        F.max(amount_col).alias("high"),
    )
    period_stats = bucket_stats.groupBy(period_col).agg(
        F.sum("n").alias("group_n"),
        F.sum("total").alias("group_total"),
        get(sort_array(collect_list("high"), asc=False), k - 1).alias("bar"),
    )
    with_cutoff = join_calendar(df, period_stats, period_col, "left")
    return with_cutoff.filter(
        col("bar").isNull() | (col(amount_col) >= col("bar"))
    ).drop("bar")


def rank_all(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], amount_col: str
) -> DataFrame:
    """Add ``rnk``, ``running_total``, ``group_n`` and ``group_total`` to every row.

    Rows are split into range partitions of similar size. Each partition is ranked locally, then
    offset by the counts and sums of the preceding partitions. ``order_by`` should end with a unique
    column, so that long runs of equal amounts can also be split. Keys must not be null.
    """
    # A recomputed floating-point sum may differ in its last bit, and range boundaries are sampled.
    # Either could move a row to another partition, so materialize before and after repartitioning.
    repartitioned = materialize(df).repartitionByRange(*keys, *order_by)
    with_partition_id = materialize(
        repartitioned.withColumn("range", spark_partition_id())
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        with_partition_id.groupBy(*keys, "range")
        .agg(count("*").alias("n"), F.sum(amount_col).alias("total"))
        .select(
            *keys,
            "range",
            F.sum("n").over(preceding_window).alias("n_before"),
            F.sum("total").over(preceding_window).alias("total_before"),
            F.sum("n").over(group_window).alias("group_n"),
            F.sum("total").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    locally_ranked = with_partition_id.withColumns(
        {
            "n_local": row_number().over(running_window),
            "total_local": F.sum(amount_col).over(running_window),
        }
    )
    return locally_ranked.join(offsets, [*keys, "range"]).select(
        *df.columns,
        (zeroifnull("n_before") + col("n_local")).alias("rnk"),
        (zeroifnull("total_before") + zeroifnull("total_local")).alias("running_total"),
        "group_n",
        "group_total",
    )
