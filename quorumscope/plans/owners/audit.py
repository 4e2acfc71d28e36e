"""Reconcile provider-reported rewards with the rewards attributed to owners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when, zeroifnull

from quorumscope.functions.dates import format_month, truncate_to_month
from quorumscope.operators.projection import filter_not_null
from quorumscope.sources.schemas import OWNER, PROVIDER, REWARD


def attribution_audit(provider_days: DataFrame, providers: DataFrame) -> DataFrame:
    """Reconcile monthly rewards as ``attributed = reported - unmatched + duplicated``.

    ``ownerless`` is the portion of ``attributed`` that has a null owner.
    """
    monthly_rewards = (
        filter_not_null(provider_days, ["date"])
        .groupBy(truncate_to_month().alias("month"), PROVIDER)
        .agg(count("*").alias("rows"), F.sum(zeroifnull(REWARD)).alias("rewards"))
    )
    listing_counts = providers.groupBy(PROVIDER).agg(
        count("*").alias("matches"),
        count_if(col(OWNER).isNull()).alias("without_owner"),
    )
    rewards = col("rewards")
    matches = zeroifnull("matches")
    monthly_audit = (
        monthly_rewards.join(listing_counts, PROVIDER, "left")
        .groupBy("month")
        .agg(
            F.sum(rewards).alias("reported"),
            F.sum(when(matches == 0, col("rows")).otherwise(0)).alias("unmatched_rows"),
            F.sum(when(matches == 0, rewards).otherwise(0)).alias("unmatched"),
            F.sum(rewards * greatest(matches - 1, lit(0))).alias("duplicated"),
            F.sum(rewards * matches).alias("attributed"),
            F.sum(rewards * zeroifnull("without_owner")).alias("ownerless"),
        )
    )
    return monthly_audit.select(format_month().alias("ym"), "*").drop("month")
