"""Report summary queries over the source tables in a data directory."""

from calendar import FRIDAY, TUESDAY
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quorumscope.functions.dates import WeeklySampling
from quorumscope.operators.projection import union_with_label
from quorumscope.plans.decentralization.headline import concentration_and_nakamoto
from quorumscope.plans.security.attack_cost import (
    ESTIMATE_METHOD,
    SHEET_METHOD,
    estimate_from_pledge,
    security_from_sheet,
)
from quorumscope.plans.summaries import cards, peaks
from quorumscope.plans.summaries.coverage import summarize_coverage
from quorumscope.plans.summaries.report import (
    ReportSettings,
    unpivot_series,
    health_report,
)
from quorumscope.sources.tables import Tables

# Alternative settings for the same data: a majority attack, sampled on other weekdays from 2021.
MAJORITY_SETTINGS = ReportSettings(
    threshold=51,
    concentration=WeeklySampling(FRIDAY, start=date(2021, 1, 1)),
    security=WeeklySampling(TUESDAY, start=date(2021, 1, 1)),
)


def health_report_on_demand(
    spark: SparkSession, data_dir: str, custom: ReportSettings = MAJORITY_SETTINGS
) -> DataFrame:
    """Compute the report's series with default and custom settings, without publishing them."""
    tables, results = Tables(spark, data_dir), {}
    facts = tables.provider_days()
    providers = tables.providers()
    network = tables.network_days()
    for name, settings in {"default": ReportSettings(), "custom": custom}.items():
        report = health_report(facts, providers, network, tables.cost_sheet(), settings)
        series = {
            "concentration": report["concentration"],
            "nakamoto": report["nakamoto"].withColumnRenamed(
                f"nk{settings.threshold}", "nk"
            ),
            "security_approx": estimate_from_pledge(
                network, settings.threshold, settings.security
            ),
            "security_csv": report["security"],
        }
        results[name] = unpivot_series(series).drop("method")
    return union_with_label(results, "settings")


def decentralization_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and peak Nakamoto coefficient and owner count, and the latest shares."""
    tables = Tables(spark, data_dir)
    return peaks.decentralization_summary(
        *concentration_and_nakamoto(tables.provider_days(), tables.providers())
    )


def security_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and peak attack cost, TVL and ROI for the estimate and sheet methods."""
    estimated, from_sheet = _security_series(Tables(spark, data_dir))
    return peaks.security_summary(estimated, ESTIMATE_METHOD).unionByName(
        peaks.security_summary(from_sheet, SHEET_METHOD)
    )


def stat_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight headline cards as display text, using the estimated security metrics."""
    estimated = estimate_from_pledge(Tables(spark, data_dir).network_days())
    security = peaks.security_summary(estimated, ESTIMATE_METHOD)
    return cards.stat_cards(decentralization_summary(spark, data_dir), security)


def series_coverage(
    spark: SparkSession, data_dir: str, generated_at: datetime | None = None
) -> DataFrame:
    """Return the sample count, period range and generation time of the four series."""
    tables = Tables(spark, data_dir)
    estimated, from_sheet = _security_series(tables)
    concentration, nakamoto = concentration_and_nakamoto(
        tables.provider_days(), tables.providers()
    )
    series = {
        "reward_concentration": concentration,
        "nakamoto_monthly": nakamoto,
        "attack_cost_estimate": estimated,
        "consensus_security_with_sheet": from_sheet,
    }
    return summarize_coverage(series, generated_at)


def _security_series(tables: Tables) -> tuple[DataFrame, DataFrame]:
    network = tables.network_days()
    return estimate_from_pledge(network), security_from_sheet(
        tables.cost_sheet(), network
    )
