"""Exact medians that, unlike Spark's ``median``, never collect a group's values in one buffer.

The histograms must not contain nulls. For an even count, the median is the mean of the middle two.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when

from quorumscope.operators.ladder import RankedHistogram
from quorumscope.operators.projection import alias_columns


def exact_median(histogram: RankedHistogram) -> DataFrame:
    """Return the count ``n`` and the ``median`` per group."""
    return _median_and_values_at_ranks(histogram, {})


def median_and_range(histogram: RankedHistogram) -> DataFrame:
    """Return the count ``n``, ``min``, ``max`` and ``median`` per group."""
    return _median_and_values_at_ranks(
        histogram, {"min": col("group_n"), "max": lit(1)}
    )


def values_at_ranks(
    histogram: RankedHistogram, ranks: Mapping[str, Column]
) -> DataFrame:
    """Return the count ``n`` and the value at each rank per group. Rank 1 is the largest value."""
    rank_conditions = {
        name: (col("n_above") < rank) & (rank <= col("n_through"))
        for name, rank in ranks.items()
    }
    values = {
        name: F.max(when(cond, col("value"))) for name, cond in rank_conditions.items()
    }
    value_stats = histogram.rungs(reduce(or_, rank_conditions.values()))
    return value_stats.groupBy(*histogram.keys).agg(
        F.max("group_n").alias("n"), *alias_columns(values)
    )


def _median_and_values_at_ranks(
    histogram: RankedHistogram, ranks: Mapping[str, Column]
) -> DataFrame:
    n = col("group_n")
    middle_ranks = {"upper": floor((n + 1) / 2), "lower": floor(n / 2) + 1}
    values = values_at_ranks(histogram, {**ranks, **middle_ranks})
    return values.withColumn("median", (col("upper") + col("lower")) / 2).drop(
        *middle_ranks
    )
