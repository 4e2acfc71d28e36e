"""Entry points that run the batch jobs on the tables in a data directory.

Each job writes to the store at ``output`` (by default a new directory under
``spark.checkpoint.dir``) and returns the result read back from that store.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quorumscope.jobs import (
    exports,
    owner_changes,
    owner_days,
    report,
    reward_updates,
    snapshots,
)
from quorumscope.jobs.owner_days import OWNER_DAYS, rebuild_owner_days
from quorumscope.jobs.quality import run_quality_checks
from quorumscope.operators.projection import union_with_label
from quorumscope.plans.decentralization.headline import concentration_and_nakamoto
from quorumscope.plans.owners import transfers
from quorumscope.plans.security import cleaning
from quorumscope.plans.security.attack_cost import estimate_from_pledge
from quorumscope.plans.summaries.backfill import backfill_headlines
from quorumscope.plans.summaries.charts import chart_series
from quorumscope.scratch import new_scratch_path, released_afterwards
from quorumscope.sources.schemas import COST_SHEET, PROVIDER_DAYS, PROVIDERS
from quorumscope.sources.sheets import parse_sheet_records
from quorumscope.sources.store import TableStore
from quorumscope.sources.tables import Tables


def health_report_estimated(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the daily report with the attack cost estimated from pledged collateral."""
    return _run_report(
        spark, report.ReportSources.in_folder(Tables(spark, data_dir)), output
    )


def health_report_with_sheet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the daily report with the attack cost taken from the analyst's sheet."""
    tables = Tables(spark, data_dir)
    return _run_report(
        spark, report.ReportSources.in_folder(tables, tables.path(COST_SHEET)), output
    )


@released_afterwards()
def headline_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the headline metrics as of each past daily run."""
    tables = Tables(spark, data_dir)
    history = backfill_headlines(
        tables.provider_days(),
        tables.providers(),
        tables.network_days(),
        tables.reward_updates(),
    )
    return _publish_table("headline_history", history, output)


def chart_series_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the three series as the thirteen aligned JSON arrays that charts read."""
    tables = Tables(spark, data_dir)
    store = _open_store(spark, output)
    security = estimate_from_pledge(tables.network_days())
    concentration, nakamoto = concentration_and_nakamoto(
        tables.provider_days(), tables.providers()
    )
    exports.export_chart_series(store, chart_series(concentration, nakamoto, security))
    return exports.read_chart_series(store)


def source_quality_checks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run data quality checks on the report's three Parquet sources and store the results."""
    tables = Tables(spark, data_dir)
    results = run_quality_checks(
        tables.provider_days(), tables.providers(), tables.network_days()
    )
    return _publish_table("quality_checks", results, output)


def load_source_snapshots(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Stage the provider sources unless their snapshots are fresh, and summarize the snapshots."""
    tables = Tables(spark, data_dir)
    store = _open_store(spark, output)
    paths = {source: tables.path(source) for source in (PROVIDER_DAYS, PROVIDERS)}
    actions = snapshots.stage_sources(store, paths, now=now)
    summaries = {
        source.name: snapshots.summarize_snapshot(store, source).select(
            lit(actions[source.name]).alias("action"), "*"
        )
        for source in paths
    }
    return union_with_label(summaries, "source")


def owner_rewards_daily(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store every owner's rewards per day."""
    tables = Tables(spark, data_dir)
    store = _open_store(spark, output)
    rebuild_owner_days(store, tables.provider_days(), tables.providers())
    return store.read(OWNER_DAYS).drop("written_in")


def restate_owner_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply corrections and transfers to the owner-day table, creating it if needed."""
    tables = Tables(spark, data_dir)
    store = _open_store(spark, output)
    sources = tables.provider_days(), tables.providers()
    feeds = tables.reward_updates(), tables.owner_changes()
    if OWNER_DAYS not in store:
        rebuild_owner_days(store, *sources)
    before = store.read(OWNER_DAYS)
    owner_days.restate_owner_days(store, *sources, *feeds)
    return owner_days.compare_owner_days(before, store.read(OWNER_DAYS))


def merge_reward_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the correction feed into the provider-day table, creating it if needed."""
    tables = Tables(spark, data_dir)
    store = _open_store(spark, output)
    updates = tables.reward_updates()
    if reward_updates.PROVIDER_DAYS not in store:
        reward_updates.store_provider_days(store, tables.provider_days())
    reward_updates.merge_reward_updates(store, updates)
    return store.read(reward_updates.PROVIDER_DAYS)


def merge_owner_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the transfer log into the provider-to-owner mapping, creating it if needed."""
    tables = Tables(spark, data_dir)
    store = _open_store(spark, output)
    changes = tables.owner_changes()
    if owner_changes.MAPPING not in store:
        owner_changes.write_owner_mapping(store, tables.providers())
    owner_changes.merge_owner_changes(store, changes)
    return store.read(owner_changes.MAPPING)


def ownership_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store each provider's ownership history with effective date ranges."""
    tables = Tables(spark, data_dir)
    history = transfers.ownership_history(tables.owner_changes(), tables.providers())
    return _publish_table("ownership_history", history, output)


def sheet_files_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the cleaned weekly rows of every archived cost sheet."""
    rows = cleaning.clean_files(Tables(spark, data_dir).sheet_files())
    return _publish_table("sheet_rows", rows, output)


def sheet_files_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the archived records rejected during cleaning, with their rejection reasons."""
    records = parse_sheet_records(
        Tables(spark, data_dir).sheet_files().drop("uploaded_at")
    )
    return _publish_table(
        "quarantined_records", cleaning.get_rejected_records(records), output
    )


def _open_store(spark: SparkSession, output: str | None) -> TableStore:
    return TableStore(spark, output or new_scratch_path(spark, "store"))


def _publish_table(name: str, rows: DataFrame, output: str | None) -> DataFrame:
    store = _open_store(rows.sparkSession, output)
    written = store.replace(name, rows)
    store.commit()
    return written


def _run_report(
    spark: SparkSession, sources: report.ReportSources, output: str | None
) -> DataFrame:
    report_store = report.publish_report(
        spark, sources, output or new_scratch_path(spark, "report")
    )
    return report.read_published_series(report_store)
