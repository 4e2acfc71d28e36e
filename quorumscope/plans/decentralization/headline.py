"""The daily report's two decentralization series and their derived metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, lag, lead, lit, when

from quorumscope.functions.dates import WeeklySampling, format_month
from quorumscope.functions.numbers import round_exact
from quorumscope.operators.concentration import concentration, top_k_shares
from quorumscope.operators.ladder import RankedHistogram
from quorumscope.operators.projection import alias_columns
from quorumscope.operators.series import sort_series, assign_run_ids, trailing_window
from quorumscope.parameters import (
    ATTACK_THRESHOLD,
    CONCENTRATION_SAMPLING,
    TOP_KS,
    TRAILING_DAYS,
)
from quorumscope.plans.attribution import aggregate_owner_days_and_months


def daily_top_shares(owner_days: DataFrame, ks: Sequence[int] = TOP_KS) -> DataFrame:
    """Compute daily ``total_rewards`` and the top k owners' percentage share as ``top<k>``."""
    shares = top_k_shares(owner_days, ["date"], "rewards", ks)
    return shares.drop("holders").withColumnRenamed("total", "total_rewards")


def reward_concentration(
    owner_days: DataFrame,
    ks: Sequence[int] = TOP_KS,
    rows: int = TRAILING_DAYS,
    sampling: WeeklySampling = CONCENTRATION_SAMPLING,
) -> DataFrame:
    """Average daily top-k shares and owner counts over the last ``rows`` dates, sampled weekly.

    Owners are ranked independently each day, and those with no rewards are still counted. Averages
    are computed before sampling so that every date contributes, and rounding is applied last.
    """
    return smoothed_shares(
        top_k_shares(owner_days, ["date"], "rewards", ks), ks, rows, sampling
    )


def smoothed_shares(
    daily_shares: DataFrame,
    ks: Sequence[int] = TOP_KS,
    rows: int = TRAILING_DAYS,
    sampling: WeeklySampling = CONCENTRATION_SAMPLING,
) -> DataFrame:
    """Compute ``reward_concentration`` from precomputed daily ``top_k_shares``."""
    window = trailing_window(rows)
    avg_shares = {f"top{k}_{rows}d": avg(f"top{k}").over(window) for k in ks}
    avg_owners_column = f"owners_{rows}d"
    smoothed = daily_shares.select(
        "date",
        *alias_columns(avg_shares),
        col("holders").alias("owners_daily"),
        avg("holders").over(window).alias(avg_owners_column),
    )
    rounded = {
        name: round_exact(col(name)) for name in (*avg_shares, avg_owners_column)
    }
    return sort_series(
        smoothed.filter(sampling.includes()).withColumns(rounded), "date"
    )


def nakamoto_monthly(
    owner_months: DataFrame, threshold: int = ATTACK_THRESHOLD
) -> DataFrame:
    """Compute the monthly Nakamoto coefficient and owner count.

    The coefficient is the minimum number of owners that earn ``threshold`` percent of rewards.
    """
    return sort_series(
        nakamoto_with_totals(owner_months, threshold).drop("total_rewards"), "ym"
    )


def nakamoto_with_totals(
    owner_months: DataFrame, threshold: int = ATTACK_THRESHOLD
) -> DataFrame:
    """Return the unsorted ``nakamoto_monthly`` rows with each month's ``total_rewards``."""
    return concentration(
        RankedHistogram(owner_months, ["month"], "rewards"), [threshold]
    ).select(
        format_month().alias("ym"),
        f"nk{threshold}",
        col("holders").alias("owners"),
        col("total").alias("total_rewards"),
    )


def concentration_and_nakamoto(
    provider_days: DataFrame, providers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute ``reward_concentration`` and ``nakamoto_monthly`` in one scan of the fact table."""
    owner_days, owner_months = aggregate_owner_days_and_months(provider_days, providers)
    return reward_concentration(owner_days), nakamoto_monthly(owner_months)


def threshold_status(share: Column, threshold: int = ATTACK_THRESHOLD) -> Column:
    """Classify a share against the threshold as ``below``, ``at/above`` or ``unknown``."""
    return (
        when(share < threshold, "below")
        .when(share >= threshold, "at/above")
        .otherwise("unknown")
    )


def find_breach_intervals(
    weekly_concentration: DataFrame, threshold: int = ATTACK_THRESHOLD
) -> DataFrame:
    """Find the intervals during which each smoothed top-k share kept the same threshold status."""
    measures = [name for name in weekly_concentration.columns if name.startswith("top")]
    window = Window.partitionBy("measure").orderBy("date")
    samples = weekly_concentration.unpivot(
        "date", measures, "measure", "share"
    ).withColumns(
        {
            "status": threshold_status(col("share"), threshold),
            "is_latest": lead("date").over(window).isNull(),
        }
    )
    return (
        assign_run_ids(samples, window, col("status") == lag("status").over(window))
        .groupBy("measure", "run", "status")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("samples"),
            F.max("share").alias("peak"),
            bool_or("is_latest").alias("is_current"),
        )
        .select(
            "measure",
            "first_date",
            "last_date",
            "status",
            "samples",
            "peak",
            "is_current",
        )
    )


def compare_concentration(
    before: DataFrame,
    after: DataFrame,
    ks: Sequence[int] = TOP_KS,
    rows: int = TRAILING_DAYS,
) -> DataFrame:
    """Compare two versions of ``reward_concentration``, flagging restated weeks as ``changed``."""
    compared_columns = {f"top{k}": f"top{k}_{rows}d" for k in ks} | {
        "owners": "owners_daily"
    }
    columns = {
        f"{label}_{side}": col(f"{side}.{name}")
        for label, name in compared_columns.items()
        for side in ("before", "after")
    }
    is_unchanged = lit(True)
    for label in compared_columns:
        is_unchanged &= columns[f"{label}_before"].eqNullSafe(columns[f"{label}_after"])
    joined = before.alias("before").join(after.alias("after"), "date", "full")
    return joined.select(
        "date", *alias_columns(columns), (~is_unchanged).alias("changed")
    )
