"""Build all of the report's output tables from the source tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, stack

from quorumscope.functions.dates import WeeklySampling
from quorumscope.operators.projection import union_with_label
from quorumscope.parameters import (
    ATTACK_THRESHOLD,
    CONCENTRATION_SAMPLING,
    SECURITY_SAMPLING,
)
from quorumscope.plans.attribution import aggregate_owner_days_and_months
from quorumscope.plans.decentralization.headline import (
    nakamoto_monthly,
    reward_concentration,
)
from quorumscope.plans.security.attack_cost import (
    ESTIMATE_METHOD,
    SHEET_METHOD,
    consensus_security,
)
from quorumscope.plans.summaries.cards import stat_cards
from quorumscope.plans.summaries.charts import chart_series
from quorumscope.plans.summaries.coverage import summarize_coverage
from quorumscope.plans.summaries.peaks import decentralization_summary, security_summary

# Plan builders by table name. Planning is deferred so that callers can run them concurrently.
PlanBuilders = Mapping[str, Callable[[], DataFrame]]

# Map each series to its period column.
SERIES_PERIOD_COLUMNS = {"concentration": "date", "nakamoto": "ym", "security": "date"}
_NON_MEASURE_COLUMNS = ("date", "ym", "method", "origin", "line_no")


@dataclass(frozen=True)
class ReportSettings:
    """The attack threshold in percent and the sampling schedules of the two weekly series."""

    threshold: int = ATTACK_THRESHOLD
    concentration: WeeklySampling = CONCENTRATION_SAMPLING
    security: WeeklySampling = SECURITY_SAMPLING

    def __post_init__(self) -> None:
        if self.threshold not in range(1, 100):
            raise ValueError(
                f"the threshold is a whole percent from 1 to 99, not {self.threshold}"
            )


def health_report(
    provider_days: DataFrame,
    providers: DataFrame,
    network_days: DataFrame,
    sheet: DataFrame | None = None,
    settings: ReportSettings = ReportSettings(),
    generated_at: datetime | None = None,
) -> dict[str, DataFrame]:
    """Return the three series, both summaries, cards, coverage and chart series, keyed by name.

    Nothing is published. If ``sheet`` is provided, the security metrics are derived from it.
    """
    series_builders = series_plans(
        provider_days, providers, network_days, sheet, settings
    )
    series = {name: build() for name, build in series_builders.items()}
    summary_builders = summary_plans(
        series, security_method(sheet), settings, generated_at
    )
    return series | {name: build() for name, build in summary_builders.items()}


def security_method(sheet: DataFrame | None) -> str:
    """Return the name of the method used to compute the security series."""
    return ESTIMATE_METHOD if sheet is None else SHEET_METHOD


def security_series(
    network_days: DataFrame, sheet: DataFrame | None, settings: ReportSettings
) -> DataFrame:
    """Build the security series, the only one that does not depend on provider facts."""
    return consensus_security(
        network_days, sheet, settings.threshold, settings.security
    )


def series_plans(
    provider_days: DataFrame,
    providers: DataFrame,
    network_days: DataFrame,
    sheet: DataFrame | None,
    settings: ReportSettings,
) -> PlanBuilders:
    """Return plan builders for the three series. Eagerly scans the fact table once."""
    owner_days, owner_months = aggregate_owner_days_and_months(provider_days, providers)
    return {
        "concentration": lambda: reward_concentration(
            owner_days, sampling=settings.concentration
        ),
        "nakamoto": lambda: nakamoto_monthly(owner_months, settings.threshold),
        "security": lambda: security_series(network_days, sheet, settings),
    }


def summary_plans(
    series: Mapping[str, DataFrame],
    method: str,
    settings: ReportSettings,
    generated_at: datetime | None,
) -> PlanBuilders:
    """Return plan builders for the remaining tables, which depend only on the three series."""
    threshold = settings.threshold
    concentration = series["concentration"]
    nakamoto = series["nakamoto"]
    decentralization = decentralization_summary(concentration, nakamoto, threshold)
    security = security_summary(series["security"], method)
    return {
        "decentralization_summary": lambda: decentralization,
        "security_summary": lambda: security,
        "stat_cards": lambda: stat_cards(decentralization, security, threshold),
        "coverage": lambda: summarize_coverage(series, generated_at),
        "chart_series": lambda: chart_series(**series, threshold=threshold),
    }


def unpivot_series(series: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot series to rows of ``series``, ``period``, ``measure``, ``amount`` and ``method``."""
    unpivoted = {}
    for name, df in series.items():
        measures = [
            column for column in df.columns if column not in _NON_MEASURE_COLUMNS
        ]
        method = col("method") if "method" in df.columns else lit(None).cast("string")
        stack_args = [arg for m in measures for arg in (lit(m), col(m).cast("double"))]
        unpivoted[name] = df.select(
            col("ym" if "ym" in df.columns else "date").cast("string").alias("period"),
            stack(lit(len(measures)), *stack_args).alias("measure", "amount"),
            method.alias("method"),
        )
    return union_with_label(unpivoted, "series")
