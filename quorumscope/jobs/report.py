"""Daily report job: publishes three series and their summaries atomically."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quorumscope.functions.dates import as_utc, format_utc_timestamp
from quorumscope.jobs.exports import CHART_SERIES, format_chart_lines
from quorumscope.plans.summaries.report import (
    SERIES_PERIOD_COLUMNS,
    PlanBuilders,
    ReportSettings,
    unpivot_series,
    security_method,
    security_series,
    series_plans,
    summary_plans,
)
from quorumscope.sources.runs import Run
from quorumscope.sources.schemas import NETWORK_DAYS, PROVIDER_DAYS, PROVIDERS
from quorumscope.sources.sheets import read_cost_sheet
from quorumscope.sources.store import TableStore
from quorumscope.sources.tables import Tables, read_source
from quorumscope.threads import parallel_for_each

logger = logging.getLogger(__name__)

# Number of tables written concurrently.
DEFAULT_WRITE_THREADS = 5


@dataclass(frozen=True)
class ReportSources:
    """Input paths for a report. If ``cost_sheet`` is set, security metrics are based on it."""

    provider_days: str
    providers: str
    network_days: str
    cost_sheet: str | None = None

    @classmethod
    def in_folder(
        cls, tables: Tables, cost_sheet: str | None = None
    ) -> "ReportSources":
        """Resolve the default paths of the three Parquet sources in a data directory."""
        paths = (
            tables.path(source) for source in (PROVIDER_DAYS, PROVIDERS, NETWORK_DAYS)
        )
        return cls(*paths, cost_sheet)


def _log_written(table: str) -> None:
    logger.info("wrote %s", table)


def publish_report(
    spark: SparkSession,
    sources: ReportSources,
    output_path: str,
    generated_at: datetime | None = None,
    file_format: str = "parquet",
    on_written: Callable[[str], None] = _log_written,
    num_threads: int = DEFAULT_WRITE_THREADS,
    settings: ReportSettings = ReportSettings(),
) -> TableStore:
    """Compute the report over the full history and replace the one at ``output_path``.

    All sources are validated before any write, and readers see the previous report until this one
    is committed. A failed run cleans up its partial output. Returns the store; see
    ``write_report`` for its properties and for the remaining arguments.
    """
    provider_days = read_source(spark, PROVIDER_DAYS, sources.provider_days)
    providers = read_source(spark, PROVIDERS, sources.providers)
    network_days = read_source(spark, NETWORK_DAYS, sources.network_days)
    cost_sheet = (
        read_cost_sheet(spark, sources.cost_sheet) if sources.cost_sheet else None
    )
    report_args = security_method(cost_sheet), settings, as_utc(generated_at)
    with Run(spark, output_path).change() as store:
        # Write the small series first, so a failure on the first write wastes no fact table scan.
        store.replace(
            "security", security_series(network_days, cost_sheet, settings), file_format
        )
        on_written("security")
        series = series_plans(
            provider_days, providers, network_days, cost_sheet, settings
        )
        remaining = {name: plan for name, plan in series.items() if name != "security"}
        write_report(
            store, remaining, *report_args, file_format, on_written, num_threads
        )
    return store


def write_report(
    store: TableStore,
    new_series: PlanBuilders,
    method: str,
    settings: ReportSettings,
    generated_at: datetime,
    file_format: str = "parquet",
    on_written: Callable[[str], None] = _log_written,
    num_threads: int = DEFAULT_WRITE_THREADS,
) -> None:
    """Write ``new_series`` and rebuild the summaries of all three series, without committing.

    Up to ``num_threads`` tables are written concurrently, and ``on_written`` is called with the
    name of each completed table. The security ``method`` and ``generated_at`` are recorded in the
    store's properties.
    """

    def write_tables(plans: PlanBuilders) -> None:
        def write_table(name: str) -> None:
            if name == CHART_SERIES:
                store.replace(name, format_chart_lines(plans[name]()), "text")
            else:
                store.replace(name, plans[name](), file_format)
            on_written(name)

        parallel_for_each(store.spark, write_table, plans, num_threads)

    write_tables(new_series)
    # Summaries read the series back. These are small, so coalesce to one partition to avoid shuffles.
    series = {name: store.read(name).coalesce(1) for name in SERIES_PERIOD_COLUMNS}
    write_tables(summary_plans(series, method, settings, generated_at))
    store.properties |= {
        "method": method,
        "generated_at": format_utc_timestamp(generated_at),
    }


def read_published_series(store: TableStore) -> DataFrame:
    """Read the three series in long format: ``series``, ``period``, ``measure``, ``amount``."""
    return unpivot_series({name: store.read(name) for name in SERIES_PERIOD_COLUMNS})
