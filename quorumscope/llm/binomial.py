"""Exact one-sided binomial test, implemented with DataFrame operations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    when,
)

# By Hoeffding's inequality, outcomes more than 6 * sqrt(trials) from the mean have a total
# probability below 1e-30, which is negligible in double precision.
_SEARCH_RADIUS = 6


def compute_allowed_failures(tests: DataFrame, alpha: float) -> DataFrame:
    """Compute the critical failure count, ``allowed``, for each ``trials`` and ``risk`` pair.

    This is the largest k with P(Binomial(trials, risk) <= k) <= ``alpha``, or equivalently the
    largest k whose Clopper-Pearson upper bound is at most ``risk``. It is null if even zero
    failures would not be significant.
    """
    trials = col("trials")
    risk = col("risk")
    failures = col("failures")
    min_failures = greatest(
        floor(trials * risk - _SEARCH_RADIUS * sqrt(trials)), lit(0)
    )
    max_failures = least(ceil(trials * risk + _SEARCH_RADIUS * sqrt(trials)), trials)
    outcomes = (
        tests.select("trials", "risk")
        .distinct()
        .withColumn("failures", explode(sequence(min_failures, max_failures)))
    )

    # Build the unnormalized PMF from ratios of consecutive terms; the scale cancels in the p-value.
    test_window = Window.partitionBy("trials", "risk")
    cumulative_window = test_window.orderBy("failures")
    pmf_ratio = when(
        failures > min_failures, (trials - failures + 1) / failures * risk / (1 - risk)
    )
    return (
        outcomes.withColumn(
            "log_mass", F.sum(log(pmf_ratio.otherwise(1.0))).over(cumulative_window)
        )
        .withColumn("mass", exp(col("log_mass") - F.max("log_mass").over(test_window)))
        .withColumn(
            "p_value",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(test_window),
        )
        .groupBy("trials", "risk")
        .agg(F.max(when(col("p_value") <= alpha, failures)).alias("allowed"))
    )
