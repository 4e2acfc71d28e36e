"""Stage source snapshots so that jobs running close together can reuse a single load."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from quorumscope.functions.dates import as_utc
from quorumscope.jobs.report import ReportSources
from quorumscope.parameters import SNAPSHOT_MAX_AGE
from quorumscope.sources.schemas import (
    PROVIDER,
    PROVIDER_DAYS,
    PROVIDERS,
    REWARD,
    Source,
)
from quorumscope.sources.store import TableStore


def get_load_time(store: TableStore, source: Source) -> datetime | None:
    """Return when the snapshot of ``source`` was loaded, or None if there is no snapshot."""
    timestamp = store.properties.get(_load_time_property(source))
    return datetime.fromisoformat(timestamp) if timestamp else None


def stage_sources(
    store: TableStore,
    paths: Mapping[Source, str],
    now: datetime | None = None,
    max_age: timedelta = SNAPSHOT_MAX_AGE,
) -> dict[str, str]:
    """Copy each source into the store as is, unless its snapshot is newer than ``max_age``.

    Returns ``loaded`` or ``reused`` for each source name. A snapshot and its load time are
    committed atomically, so a partial write is never visible to readers or treated as fresh.
    """
    now = as_utc(now)
    actions = {}
    for source, path in paths.items():
        loaded_at = get_load_time(store, source)
        if loaded_at is not None and now - loaded_at < max_age:
            actions[source.name] = "reused"
            continue
        df = store.spark.read.parquet(path)
        source.conform(df, [name for name in source.optional if name in df.columns])
        store.replace(source.name, df)
        store.commit(**{_load_time_property(source): now.isoformat()})
        actions[source.name] = "loaded"
    return actions


def stage_report_sources(
    store: TableStore, sources: ReportSources, now: datetime | None = None
) -> ReportSources:
    """Stage the two provider sources and return a copy of ``sources`` with the staged paths."""
    stage_sources(
        store, {PROVIDER_DAYS: sources.provider_days, PROVIDERS: sources.providers}, now
    )
    (provider_days_path,), (providers_path,) = map(
        store.folders, (PROVIDER_DAYS.name, PROVIDERS.name)
    )
    return replace(sources, provider_days=provider_days_path, providers=providers_path)


def summarize_snapshot(store: TableStore, source: Source) -> DataFrame:
    """Return a snapshot's row count, distinct provider count, and any last date and reward total."""
    df = source.conform(store.read(source.name))
    has_rewards = REWARD in df.columns
    return df.agg(
        count("*").alias("row_count"),
        count_distinct(PROVIDER).alias("provider_ids"),
        (F.max("date") if has_rewards else lit(None).cast("date")).alias("last_date"),
        (F.sum(REWARD) if has_rewards else lit(None).cast("double")).alias("rewards"),
    )


def _load_time_property(source: Source) -> str:
    return f"{source.name}_loaded_at"
