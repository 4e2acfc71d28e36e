"""Approximate metrics with documented error bounds, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, get, lit, percentile_approx

from quorumscope.functions.dates import format_month, truncate_to_month
from quorumscope.functions.numbers import percent
from quorumscope.operators import joins
from quorumscope.operators.concentration import approximate_nakamoto
from quorumscope.operators.heavy_hitters import find_heavy_hitters
from quorumscope.operators.ladder import RankedHistogram
from quorumscope.parameters import CONSENSUS_THRESHOLDS
from quorumscope.plans import attribution
from quorumscope.plans.decentralization.breakdowns import unpivot_thresholds
from quorumscope.scratch import materialize_with_count
from quorumscope.sources.schemas import OWNER, PROVIDER, REWARD


def daily_nakamoto(
    owner_days: DataFrame, thresholds: Sequence[int] = CONSENSUS_THRESHOLDS
) -> DataFrame:
    """Estimate the Nakamoto coefficient per date and threshold to within 2%, without ranking."""
    estimates = approximate_nakamoto(
        RankedHistogram(owner_days, ["date"], "rewards"), thresholds
    )
    return estimates.select(
        "date",
        unpivot_thresholds(thresholds, "nk_estimate"),
        col("holders").alias("owners"),
    )


def reward_quantiles(
    owner_days: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate monthly percentiles of positive daily owner rewards.

    The relative rank error is at most ``1 / accuracy``.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    monthly_stats = (
        owner_days.filter(col("rewards") > 0)
        .groupBy(truncate_to_month().alias("month"))
        .agg(
            count("*").alias("owner_days"),
            F.max("rewards").alias("max_reward"),
            percentile_approx("rewards", fractions, accuracy).alias("quantiles"),
        )
    )
    quantiles = (get("quantiles", i).alias(f"p{p}") for i, p in enumerate(percentiles))
    return monthly_stats.select(
        format_month().alias("ym"), "owner_days", "max_reward", *quantiles
    )


def heavy_owners(
    provider_days: DataFrame, providers: DataFrame, min_pct: float = 1.0
) -> DataFrame:
    """Find the owners with at least ``min_pct`` percent of each month's positive rewards.

    The join output feeds directly into a fixed-size sketch that yields a few candidates. Only their
    providers are joined a second time. Per-provider and per-owner totals are never materialized.
    """
    positive_rewards = attribution.filter_attributable(
        provider_days.filter(col(REWARD) > 0)
    )

    def attribute_rewards(owner_filter: Column) -> DataFrame:
        listings, n_listings = materialize_with_count(
            attribution.count_provider_listings(providers.filter(owner_filter))
        )
        if n_listings <= joins.BROADCAST_ROWS:
            provider_rewards = positive_rewards.withColumns(
                {"month": truncate_to_month(), "rewards": col(REWARD)}
            )
            listings = broadcast(listings)
        else:
            # Map-side aggregation prevents a hot provider key from overloading a single task.
            provider_rewards = attribution.sum_by_provider(
                positive_rewards, {"month": truncate_to_month()}
            )
        weighted_rewards = (col("rewards") * col("copies")).alias("rewards")
        return provider_rewards.join(listings, PROVIDER).select(
            "month", OWNER, weighted_rewards
        )

    all_rewards = attribute_rewards(lit(True))
    return find_heavy_hitters(
        all_rewards, "month", OWNER, "rewards", min_pct, rows_where=attribute_rewards
    ).select(
        format_month().alias("ym"),
        OWNER,
        percent(col("rewards"), col("total")).alias("share_pct"),
        col("total").alias("total_rewards"),
    )
