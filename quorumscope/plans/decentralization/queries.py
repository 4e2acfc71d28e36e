"""Queries that compute decentralization metrics from the source tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quorumscope.plans import attribution, corrections
from quorumscope.plans.attribution import read_owner_days, read_owner_months
from quorumscope.plans.decentralization import breakdowns, estimates, headline, league
from quorumscope.sources.tables import Tables


def reward_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly 30-day averages of the top 1, 5 and 10 reward shares and the owner count."""
    return headline.reward_concentration(read_owner_days(spark, data_dir))


def nakamoto_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of owners that earn 33% of each month's rewards."""
    return headline.nakamoto_monthly(read_owner_months(spark, data_dir))


def top_k_shares_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unsmoothed daily reward shares of the top 1, 5 and 10 owners."""
    return headline.daily_top_shares(read_owner_days(spark, data_dir))


def threshold_breach_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals during which each smoothed top-k share was below or at/above 33%."""
    return headline.find_breach_intervals(reward_concentration(spark, data_dir))


def restated_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weekly concentration series before and after applying the correction feed."""
    tables = Tables(spark, data_dir)
    reported = tables.provider_days()
    providers = tables.providers()
    latest_updates = corrections.get_latest_updates(tables.reward_updates())
    before, after = (
        headline.reward_concentration(
            attribution.aggregate_owner_days(provider_days, providers)
        )
        for provider_days in corrections.reported_and_corrected_totals(
            reported, latest_updates
        )
    )
    return headline.compare_concentration(before, after)


def top_owners_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten owners and their reward shares."""
    return league.top_owners(read_owner_days(spark, data_dir))


def monthly_owner_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all owners by monthly rewards, with their share and cumulative share."""
    return league.monthly_shares(read_owner_months(spark, data_dir))


def coalition_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month turnover in the smallest coalition earning 33% of rewards."""
    return league.coalition_turnover(read_owner_months(spark, data_dir))


def top_ten_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each owner's total days and longest streak in the daily top ten."""
    return league.top_tenure(read_owner_days(spark, data_dir))


def owner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily and monthly counts of owners, earning owners and providers."""
    tables = Tables(spark, data_dir)
    return breakdowns.owner_counts(tables.provider_days(), tables.providers())


def nakamoto_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Nakamoto coefficient at 33%, 51% and 67% per day, week, month and year."""
    return breakdowns.threshold_sweep(read_owner_days(spark, data_dir))


def pooled_30d_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly top-k shares and Nakamoto coefficients from owners' trailing 30-day totals."""
    tables = Tables(spark, data_dir)
    return breakdowns.pooled_concentration(tables.provider_days(), tables.providers())


def inequality_indices_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly Herfindahl, Gini and entropy indices of owner rewards."""
    return breakdowns.inequality_indices(read_owner_months(spark, data_dir))


def concentration_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's monthly reward share and the concentration among its owners."""
    tables = Tables(spark, data_dir)
    providers = tables.providers("region_name")
    return breakdowns.regional_concentration(tables.provider_days(), providers)


def provider_vs_owner_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly concentration at the provider and owner levels."""
    tables = Tables(spark, data_dir)
    return breakdowns.provider_vs_owner(tables.provider_days(), tables.providers())


def power_concentration_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily top-k shares and Nakamoto coefficients by storage power instead of rewards."""
    tables = Tables(spark, data_dir)
    return breakdowns.power_concentration(
        tables.provider_days("qa_power_gib"), tables.providers()
    )


def approx_nakamoto_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily Nakamoto coefficients at 33%, 51% and 67%, each to within 2%."""
    return estimates.daily_nakamoto(read_owner_days(spark, data_dir))


def approx_reward_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly median, 90th and 99th percentiles of positive daily owner rewards."""
    return estimates.reward_quantiles(read_owner_days(spark, data_dir))


def approx_heavy_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find owners with at least 1% of monthly rewards without computing every owner's total."""
    tables = Tables(spark, data_dir)
    return estimates.heavy_owners(tables.provider_days(), tables.providers())
