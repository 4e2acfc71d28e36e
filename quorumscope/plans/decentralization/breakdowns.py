"""Concentration breakdowns by time grain, rolling window, region, holder type and storage power."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    getbit,
    greatest,
    lit,
    log2,
    lower,
    nullif,
    sequence,
    trim,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from quorumscope.functions.dates import (
    WeeklySampling,
    weekly_date_range,
    format_month,
    truncate_to_month,
    weekday_on_or_before,
)
from quorumscope.functions.numbers import percent
from quorumscope.operators.concentration import concentration
from quorumscope.operators.joins import join_calendar
from quorumscope.operators.ladder import RankedHistogram
from quorumscope.operators.projection import (
    filter_not_null,
    explode_variants,
    union_with_label,
)
from quorumscope.operators.ranking import rank_all
from quorumscope.parameters import (
    ATTACK_THRESHOLD,
    CONCENTRATION_SAMPLING,
    CONSENSUS_THRESHOLDS,
    TOP_KS,
    TRAILING_DAYS,
)
from quorumscope.plans import attribution
from quorumscope.scratch import materialize
from quorumscope.sources.schemas import OWNER, PROVIDER, REWARD


def unpivot_thresholds(thresholds: Sequence[int], value_column: str) -> Column:
    """Build a generator that unpivots ``nk<threshold>`` into ``threshold`` and ``value_column``."""
    return explode_variants(
        {"threshold": lit(t), value_column: col(f"nk{t}")} for t in thresholds
    )


def owner_counts(provider_days: DataFrame, providers: DataFrame) -> DataFrame:
    """Compute exact daily and monthly counts of owners, earning owners and providers."""
    provider_weeks = materialize(attribution.aggregate_provider_weeks(provider_days))
    owner_days = attribution.unpivot_weeks(
        attribution.attribute_weeks_to_owners(provider_weeks, providers), [OWNER]
    )
    owner_months = attribution.sum_by_month(owner_days).withColumnRenamed(
        "month", "period"
    )
    counts = (
        union_with_label(
            {
                "day": owner_days.withColumnRenamed("date", "period"),
                "month": owner_months,
            },
            "grain",
        )
        .groupBy("grain", "period")
        .agg(
            count("*").alias("owners"),
            count_if(col("rewards") > 0).alias("earning_owners"),
        )
    )
    reported_days = attribution.unpivot_weeks(provider_weeks, [PROVIDER], {})
    return counts.join(_provider_counts(reported_days, providers), ["grain", "period"])


def _provider_counts(provider_days: DataFrame, providers: DataFrame) -> DataFrame:
    """Count distinct listed providers per day and month, using one bitmask per provider-month."""
    # Bit 0 represents the whole month, and bits 1 to 31 represent its days.
    masks = (
        attribution.filter_attributable(provider_days)
        .groupBy(truncate_to_month().alias("month"), PROVIDER)
        .agg(bit_or(expr("shiftleft(1L, day(date)) | 1")).alias("reported"))
    )
    counts = (
        attribution.filter_listed_providers(masks, providers)
        .withColumn("bit", explode(sequence(lit(0), lit(31))))
        .filter(getbit("reported", "bit") == 1)
        .groupBy("month", "bit")
        .count()
    )
    return counts.select(
        when(col("bit") == 0, "month").otherwise("day").alias("grain"),
        date_add("month", greatest(col("bit") - 1, lit(0))).alias("period"),
        col("count").alias("provider_ids"),
    )


def threshold_sweep(
    owner_days: DataFrame, thresholds: Sequence[int] = CONSENSUS_THRESHOLDS
) -> DataFrame:
    """Compute the Nakamoto coefficient at each threshold per day, week, month and year."""
    valid_days = filter_not_null(owner_days, ["date"])
    rewards_by_grain = {"day": valid_days.withColumnRenamed("date", "period")}
    for grain in ("week", "month", "year"):
        grouped = valid_days.groupBy(trunc("date", grain).alias("period"), OWNER)
        rewards_by_grain[grain] = grouped.agg(F.sum("rewards").alias("rewards"))
    histogram = RankedHistogram(
        union_with_label(rewards_by_grain, "grain"), ["grain", "period"], "rewards"
    )
    return concentration(histogram, thresholds).select(
        "grain",
        "period",
        unpivot_thresholds(thresholds, "nk"),
        col("holders").alias("owners"),
    )


def pooled_concentration(
    provider_days: DataFrame,
    providers: DataFrame,
    window_days: int = TRAILING_DAYS,
    ks: Sequence[int] = TOP_KS,
    threshold: int = ATTACK_THRESHOLD,
    sampling: WeeklySampling = CONCENTRATION_SAMPLING,
) -> DataFrame:
    """Compute weekly concentration of owner rewards over the trailing ``window_days`` calendar days.

    Ranking window totals removes the day-to-day variance that inflates a mean of daily shares.
    Dates that belong to the same windows are pre-aggregated before exploding to one row per window.
    """
    window_bounds = {
        "first_window": sampling.first_from("date"),
        "last_window": weekday_on_or_before(
            date_add("date", window_days - 1), sampling.weekday
        ),
    }
    measures = {"rewards": zeroifnull(REWARD)}
    window_totals = (
        attribution.sum_by_owner(provider_days, providers, window_bounds, measures)
        .withColumn(
            "date", explode(weekly_date_range(col("first_window"), col("last_window")))
        )
        .groupBy("date", OWNER)
        .agg(F.sum("rewards").alias("rewards"))
    )
    sampled = (
        provider_days.filter(sampling.includes()).select("date", PROVIDER).distinct()
    )
    reported_dates = (
        attribution.filter_listed_providers(sampled, providers)
        .select("date")
        .distinct()
    )
    return (
        concentration(
            RankedHistogram(window_totals, ["date"], "rewards"), [threshold], ks
        )
        .join(reported_dates, "date")
        .select(
            "date",
            col("holders").alias("owners"),
            *_top_k_column_names(ks),
            f"nk{threshold}",
        )
    )


def inequality_indices(owner_months: DataFrame) -> DataFrame:
    """Compute monthly Herfindahl, Gini and entropy indices over owners with positive rewards."""
    positive_rewards = owner_months.withColumn(
        "rewards", when(col("rewards") > 0, col("rewards"))
    )
    ranked = rank_all(
        positive_rewards, ["month"], attribution.ranking_order(), "rewards"
    )
    share = try_divide("rewards", "group_total")
    n, total = count("rewards"), F.sum("rewards")
    rank_weighted_sum = F.sum(col("rnk") * col("rewards"))
    monthly_indices = ranked.groupBy("month").agg(
        n.alias("earning_owners"),
        F.sum(share * share).alias("hhi"),
        try_divide((n + 1) * total - 2 * rank_weighted_sum, n * total).alias("gini"),
        F.sum(-share * log2(share)).alias("entropy_bits"),
    )
    return monthly_indices.select(format_month().alias("ym"), "*").drop("month")


def regional_concentration(
    provider_days: DataFrame, providers: DataFrame, threshold: int = ATTACK_THRESHOLD
) -> DataFrame:
    """Compute each region's monthly reward share and the concentration among its owners."""
    normalized_region = coalesce(
        nullif(lower(trim("region_name")), lit("")), lit("unknown")
    )
    owner_rewards = attribution.sum_by_owner(
        provider_days,
        providers.withColumn("region_name", normalized_region),
        period={"month": truncate_to_month()},
        measures={"rewards": zeroifnull(REWARD)},
        holder=["region_name", OWNER],
    )
    region_metrics = concentration(
        RankedHistogram(owner_rewards, ["month", "region_name"], "rewards"),
        [threshold],
        [1],
    )
    # Region names are free text, so cardinality may be too high for a window partitioned by month.
    network_totals = region_metrics.groupBy("month").agg(
        F.sum("total").alias("network_total")
    )
    return join_calendar(region_metrics, network_totals, "month").select(
        format_month().alias("ym"),
        "region_name",
        col("total").alias("rewards"),
        percent(col("total"), col("network_total")).alias("region_pct"),
        col("holders").alias("owners"),
        "top1",
        f"nk{threshold}",
    )


def provider_vs_owner(
    provider_days: DataFrame,
    providers: DataFrame,
    k: int = max(TOP_KS),
    threshold: int = ATTACK_THRESHOLD,
) -> DataFrame:
    """Compute monthly concentration at both the provider and the owner level."""
    holder_variants = explode_variants(
        {"holder_kind": lit(kind), "holder": col(column)}
        for kind, column in (("provider", PROVIDER), ("owner", OWNER))
    )
    holder_rewards = (
        attribution.sum_by_provider(provider_days, {"month": truncate_to_month()})
        .join(attribution.count_provider_listings(providers), PROVIDER)
        .select(
            "month", holder_variants, (col("rewards") * col("copies")).alias("rewards")
        )
        .groupBy("month", "holder_kind", "holder")
        .agg(F.sum("rewards").alias("rewards"))
    )
    histogram = RankedHistogram(holder_rewards, ["month", "holder_kind"], "rewards")
    return concentration(histogram, [threshold], [k]).select(
        format_month().alias("ym"),
        "holder_kind",
        "holders",
        f"top{k}",
        f"nk{threshold}",
    )


def power_concentration(
    provider_days: DataFrame,
    providers: DataFrame,
    ks: Sequence[int] = TOP_KS,
    threshold: int = ATTACK_THRESHOLD,
) -> DataFrame:
    """Compute daily concentration of storage power, the resource an attacker must control."""
    measures = {"power": zeroifnull("qa_power_gib")}
    owner_power = attribution.aggregate_owner_days(provider_days, providers, measures)
    return concentration(
        RankedHistogram(owner_power, ["date"], "power"), [threshold], ks
    ).select(
        "date",
        col("total").alias("total_power_gib"),
        col("positive_holders").alias("owners_with_power"),
        *_top_k_column_names(ks),
        f"nk{threshold}",
    )


def _top_k_column_names(ks: Sequence[int]) -> list[str]:
    return [f"top{k}" for k in ks]
