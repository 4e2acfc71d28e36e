"""Owner churn and retention metrics. An owner is active in a month if its rewards are positive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, count_if, when, zeroifnull

from quorumscope.functions.dates import format_month
from quorumscope.functions.numbers import percent
from quorumscope.operators.series import fill_missing_months, previous_month_value
from quorumscope.sources.schemas import OWNER


def entries_and_exits(owner_months: DataFrame) -> DataFrame:
    """Count active, new, retained, returning and exited owners by month, including empty months."""
    prior_months = (
        Window.partitionBy(OWNER)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_active = col("rewards") > 0
    last_active_month = col("earned_last")
    previous_month = add_months("month", -1)
    monthly_counts = (
        owner_months.withColumn(
            "earned_last", F.max(when(is_active, col("month"))).over(prior_months)
        )
        .groupBy("month")
        .agg(
            count_if(is_active).alias("earning"),
            count_if(is_active & last_active_month.isNull()).alias("entered"),
            count_if(is_active & (last_active_month == previous_month)).alias("stayed"),
            count_if(is_active & (last_active_month < previous_month)).alias(
                "returned"
            ),
        )
    )
    return (
        fill_missing_months(monthly_counts)
        .withColumn(
            "exited", zeroifnull(previous_month_value("earning")) - col("stayed")
        )
        .select(
            format_month().alias("ym"),
            "earning",
            "entered",
            "stayed",
            "returned",
            "exited",
        )
    )


def cohort_retention(owner_months: DataFrame) -> DataFrame:
    """Compute monthly active owners and reward share per cohort (first active month)."""
    cohort = F.min("month").over(Window.partitionBy(OWNER))
    cohort_months = (
        owner_months.filter(col("rewards") > 0)
        .withColumn("cohort", cohort)
        .groupBy("cohort", "month")
        .agg(count("*").alias("earning_owners"), F.sum("rewards").alias("rewards"))
    )
    # All members are active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("earning_owners").over(Window.partitionBy("cohort"))
    month_total = F.sum("rewards").over(Window.partitionBy("month"))
    return cohort_months.select(
        format_month("cohort").alias("cohort_ym"),
        format_month().alias("ym"),
        cohort_size.alias("cohort_owners"),
        "earning_owners",
        percent(col("rewards"), month_total).alias("reward_pct"),
    )
