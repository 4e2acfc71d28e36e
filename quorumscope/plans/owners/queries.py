"""Query entry points for per-owner and per-provider metrics over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quorumscope.plans.attribution import read_owner_days, read_owner_months
from quorumscope.plans.owners import activity, audit, lifecycle, transfers
from quorumscope.plans.owners.critical_accounts import critical_accounts
from quorumscope.plans.owners.power_bridge import power_waterfall
from quorumscope.scratch import materialize
from quorumscope.sources.tables import Tables


def owner_rolling_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each owner's rolling average rewards and share over its last 30 reported days."""
    return activity.rolling_rewards(read_owner_days(spark, data_dir))


def owner_latest_vs_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's latest month, peak month and decline from peak."""
    return activity.latest_vs_peak(read_owner_months(spark, data_dir))


def owner_rewards_vs_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each owner's monthly rewards with the rewards expected from its power."""
    tables = Tables(spark, data_dir)
    return activity.rewards_vs_power(
        tables.provider_days("qa_power_gib"), tables.providers()
    )


def provider_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and gaps of each provider's daily series."""
    return activity.provider_coverage(Tables(spark, data_dir).provider_days())


def reward_attribution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit monthly rewards for unmatched providers, double counting and null owners."""
    tables = Tables(spark, data_dir)
    return audit.attribution_audit(tables.provider_days(), tables.providers())


def owner_entry_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly changes in the owner count into entries, returns and exits."""
    return lifecycle.entries_and_exits(read_owner_months(spark, data_dir))


def owner_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and reward share over time for each monthly owner cohort."""
    return lifecycle.cohort_retention(read_owner_months(spark, data_dir))


def nakamoto_as_of_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly Nakamoto coefficient, attributing rewards by point-in-time ownership."""
    tables = Tables(spark, data_dir)
    providers = tables.providers()
    history = materialize(
        transfers.ownership_history(tables.owner_changes(), providers)
    )
    return transfers.nakamoto_as_of(tables.provider_days(), providers, history)


def owner_power_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each owner's monthly power change into bought, sold, started, stopped and resized."""
    tables = Tables(spark, data_dir)
    history = transfers.ownership_history(tables.owner_changes(), tables.providers())
    return power_waterfall(tables.provider_days("qa_power_gib"), history)
