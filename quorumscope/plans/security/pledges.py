"""Attack costs derived from sector-level and owner-level collateral."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from quorumscope.functions.dates import WeeklySampling, weekly_date_range
from quorumscope.functions.numbers import attack_multiplier, to_millions
from quorumscope.operators.concentration import top_k_sums
from quorumscope.operators.joins import join_calendar
from quorumscope.operators.ladder import ExpandingLadder
from quorumscope.operators.medians import exact_median
from quorumscope.operators.projection import filter_not_null, explode_variants
from quorumscope.parameters import ATTACK_THRESHOLD, SECURITY_SAMPLING, TOP_KS
from quorumscope.plans import attribution
from quorumscope.scratch import materialize

# Standard sector size, used to normalize pledges.
SECTOR_GIB = 32
RUNOFF_DAYS = 180


def unit_pledges(sectors: DataFrame) -> DataFrame:
    """Return ``activated_on`` and ``unit_pledge`` (per 32 GiB) for sectors with positive power."""
    valid_sectors = filter_not_null(sectors, ["activated_on", "initial_pledge_fil"])
    unit_pledge = col("initial_pledge_fil") * SECTOR_GIB / col("qa_power_gib")
    return valid_sectors.filter(col("qa_power_gib") > 0).select(
        "activated_on", unit_pledge.alias("unit_pledge")
    )


def cost_from_sectors(
    sectors: DataFrame,
    network_days: DataFrame,
    threshold: int = ATTACK_THRESHOLD,
    sampling: WeeklySampling = SECURITY_SAMPLING,
) -> DataFrame:
    """Compute weekly attack cost as required sectors times the exact median pledge to date."""
    samples = network_days.filter(sampling.includes())
    pledges = unit_pledges(sectors).withColumn(
        "date", sampling.first_from("activated_on")
    )
    last_sample_date = samples.agg(F.max("date")).scalar()
    medians = exact_median(
        ExpandingLadder(pledges, "date", "unit_pledge", last_sample_date)
    )

    sectors_needed = col("qa_power_gib") / SECTOR_GIB * attack_multiplier(threshold)
    cost = to_millions(sectors_needed * col("median"))
    tvl = to_millions(col("locked_fil"))
    return join_calendar(samples, medians, "date", "left").select(
        "date",
        zeroifnull("n").alias("sectors"),
        col("median").alias("median_pledge"),
        cost.alias("attack_cost_m"),
        tvl.alias("tvl_m"),
        try_divide(tvl, cost).alias("roi"),
    )


def insider_cost(
    provider_days: DataFrame,
    providers: DataFrame,
    ks: Sequence[int] = (0, *TOP_KS),
    threshold: int = ATTACK_THRESHOLD,
    sampling: WeeklySampling = SECURITY_SAMPLING,
) -> DataFrame:
    """Compute the additional pledge the top k owners need to reach ``threshold`` percent.

    ``k = 0`` represents an outsider.
    """
    pledges = attribution.sum_by_owner(
        provider_days.filter(sampling.includes()),
        providers,
        period={"date": col("date")},
        measures={"pledge": zeroifnull("pledge_fil")},
    )
    top_k_rows = explode_variants(
        {"k": lit(k), "held_fil": zeroifnull(f"held{k}")} for k in ks
    )
    coalitions = top_k_sums(pledges, ["date"], "pledge", ks).select(
        "date", "total", top_k_rows
    )
    extra_pledge = (threshold * col("total") - 100 * col("held_fil")) / (
        100 - threshold
    )
    return coalitions.select(
        "date",
        "k",
        col("total").alias("total_fil"),
        "held_fil",
        greatest(extra_pledge, lit(0.0)).alias("extra_fil"),
    )


def collateral_runoff(
    sectors: DataFrame,
    horizon_days: int = RUNOFF_DAYS,
    threshold: int = ATTACK_THRESHOLD,
    sampling: WeeklySampling = SECURITY_SAMPLING,
) -> DataFrame:
    """Compute weekly active collateral and the attack cost if expiring sectors are not renewed.

    Sectors that activate, come within ``horizon_days`` of expiry and expire in the same weeks are
    pre-aggregated into cohorts, so the size of the weekly explode is bounded by the date range
    rather than the number of sectors.
    """
    sectors = filter_not_null(sectors, ["activated_on"])
    expiry = col("expires_on")
    cohorts = sectors.groupBy(
        sampling.first_from("activated_on").alias("first"),
        when(expiry.isNotNull(), date_sub(sampling.first_from(expiry), 7)).alias(
            "last"
        ),
        when(expiry.isNotNull(), sampling.first_from(expiry - horizon_days)).alias(
            "expiring"
        ),
    ).agg(
        count("*").alias("sectors"),
        F.sum("initial_pledge_fil").alias("pledge"),
        F.max("activated_on").alias("newest"),
    )
    cohorts = materialize(cohorts)
    latest_activation = cohorts.agg(F.max("newest").alias("newest"))
    is_expiring = (col("date") >= col("expiring")).eqNullSafe(True)
    weekly_totals = (
        cohorts.withColumn("last", least("last", latest_activation.scalar()))
        .withColumn("date", explode(weekly_date_range(col("first"), col("last"))))
        .groupBy("date")
        .agg(
            F.sum("sectors").alias("live_sectors"),
            F.sum("pledge").alias("pledge_fil"),
            F.sum(when(is_expiring, col("pledge"))).alias("expiring_fil"),
            F.sum(when(~is_expiring, col("pledge"))).alias("staying_fil"),
        )
    )
    weeks = explode(
        weekly_date_range(sampling.first_from(lit(sampling.start)), col("newest"))
    )
    series = (
        latest_activation.select(weeks.alias("date"))
        .join(weekly_totals, "date", "left")
        .fillna(0)
    )
    return series.withColumns(
        {
            "attack_cost_fil": col("pledge_fil") * attack_multiplier(threshold),
            "runoff_cost_fil": col("staying_fil") * attack_multiplier(threshold),
        }
    ).drop("staying_fil")
