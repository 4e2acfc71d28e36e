"""Aggregate metrics over the cleaned rows of archived analyst cost sheets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    max_by,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from quorumscope.functions.numbers import to_millions
from quorumscope.operators.ladder import RankedHistogram
from quorumscope.operators.medians import median_and_range


def compare_to_estimate(sheet_rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Compare the pledge-based estimate with the min, median and max sheet cost for each date.

    Rows are deduplicated by file and date, keeping the last record.
    """
    costs = sheet_rows.groupBy("file_id", "date").agg(
        max_by("attack_cost_m", "record_no").alias("cost")
    )
    estimates = estimate.groupBy("date").agg(F.max("attack_cost_m").alias("estimate_m"))
    joined = median_and_range(RankedHistogram(costs, ["date"], "cost")).join(
        estimates, "date", "full"
    )
    return joined.select(
        "date",
        zeroifnull("n").alias("sheets"),
        col("min").alias("min_cost_m"),
        col("median").alias("median_cost_m"),
        col("max").alias("max_cost_m"),
        "estimate_m",
        try_divide("estimate_m", "median").alias("ratio"),
    )


def fit_cost_trend(sheet_rows: DataFrame, network_days: DataFrame) -> DataFrame:
    """Fit a least-squares regression of cost on TVL per file and predict cost at the latest TVL."""
    cost, tvl = col("attack_cost_m"), col("tvl_m")
    # Detect constant columns by min and max, since their computed variance may not be exactly zero.
    tvl_varies = F.min(tvl) < F.max(tvl)
    cost_varies = F.min(cost) < F.max(cost)
    covariance = covar_pop(cost, tvl)
    slope = when(tvl_varies, try_divide(covariance, var_pop(tvl)))
    fits = sheet_rows.groupBy("file_id").agg(
        count("*").alias("samples"),
        (avg(cost) - slope * avg(tvl)).alias("intercept"),
        slope.alias("slope"),
        when(cost_varies, slope * try_divide(covariance, var_pop(cost))).alias("r2"),
    )
    latest_tvl = (
        network_days.dropna(subset=["date", "locked_fil"])
        .agg(to_millions(F.max(struct("date", "locked_fil"))["locked_fil"]))
        .scalar()
    )
    return fits.withColumn(
        "latest_cost_m", col("intercept") + col("slope") * latest_tvl
    )
