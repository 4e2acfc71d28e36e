"""Incrementally update the full published report from four feeds that may arrive in any order.

In addition to the report, the store holds the ingested data and two derived layers: owner-days and
daily top-k shares. Each batch recomputes only what its input can affect:

- new provider-days and corrections: the months they are dated in;
- a transfer: only the old and new owners, in the months in which the provider reported;
- network days: only the security series.

Moving averages and summaries are then derived from tables with one row per day. All tables are
committed atomically, so readers see a consistent report and a failed batch has no visible effect.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct, to_date

from quorumscope.functions.dates import as_utc
from quorumscope.jobs.owner_changes import quarantine_changes, record_latest_changes
from quorumscope.jobs.owner_days import OWNER_DAYS, get_current_mapping, diff_mappings
from quorumscope.jobs.report import DEFAULT_WRITE_THREADS, write_report
from quorumscope.jobs.reward_updates import (
    WINNING_UPDATES,
    quarantine_updates,
    record_winners,
)
from quorumscope.operators.concentration import top_k_shares
from quorumscope.operators.joins import broadcast_if_small, lookup_join
from quorumscope.operators.ranking import filter_top_k_candidates
from quorumscope.operators.series import sort_series
from quorumscope.parameters import TOP_KS
from quorumscope.plans import attribution
from quorumscope.plans.corrections import PROVIDER_DAY_KEY, corrected_weeks
from quorumscope.plans.decentralization.headline import (
    nakamoto_monthly,
    smoothed_shares,
)
from quorumscope.plans.security.attack_cost import ESTIMATE_METHOD, consensus_security
from quorumscope.plans.summaries.report import ReportSettings
from quorumscope.scratch import materialize, materialize_with_metrics
from quorumscope.sources.schemas import (
    NETWORK_DAYS,
    OWNER,
    OWNER_CHANGES,
    PROVIDER,
    PROVIDER_DAYS,
    REWARD,
    REWARD_UPDATES,
    Source,
)
from quorumscope.sources.store import TableStore, month_partition, list_month_partitions
from quorumscope.threads import parallel_for_each

FEEDS = (PROVIDER_DAYS, NETWORK_DAYS, REWARD_UPDATES, OWNER_CHANGES)
REPORTED_TOTALS_TABLE = "reported_totals"
DAILY_SHARES_TABLE = "daily_shares"


@dataclass(frozen=True)
class HealthReport:
    """Maintains all tables of the daily report, with the attack cost estimated from pledges.

    ``providers`` is the mapping before any transfer and must not change across restarts. A
    provider's latest transfer reattributes its entire history. The latest update for a provider-day
    replaces or deletes its rows, including any that arrive later. Duplicate rows are all counted.
    Redelivered updates and transfers are deduplicated, and those missing a provider or date are
    quarantined.
    """

    source: ClassVar[tuple[Source, ...]] = FEEDS
    result: ClassVar[str] = "stat_cards"

    providers: DataFrame
    settings: ReportSettings = ReportSettings()

    def absorb(self, store: TableStore, batch_df: DataFrame) -> None:
        """Ingest a batch, then rewrite the affected series and the summaries."""
        # Provider-days, the bulk of a batch, are written directly to their table. The other feeds
        # are each read several times, so materialize them separately.
        other_feeds_df = batch_df.filter(col(PROVIDER_DAYS.name).isNull()).drop(
            PROVIDER_DAYS.name
        )
        count_exprs = {name: count(name) for name in other_feeds_df.columns}
        other_feeds_df, counts = materialize_with_metrics(other_feeds_df, **count_exprs)
        feed_dfs = {
            feed: _select_feed_rows(
                feed, other_feeds_df if feed.name in counts else batch_df
            )
            for feed in FEEDS
        }
        # The first batch creates every table, even for feeds with no data.
        is_first_batch = self.result not in store
        active_feeds = [
            feed
            for feed in FEEDS
            if feed is PROVIDER_DAYS or counts[feed.name] or is_first_batch
        ]

        previous_mapping_df = get_current_mapping(store, self.providers)
        tasks = [
            (writer, feed_dfs[feed])
            for feed in active_feeds
            for writer in _FEED_WRITERS[feed]
        ]
        parallel_for_each(
            store.spark,
            lambda task: task[0](store, task[1]),
            tasks,
            DEFAULT_WRITE_THREADS,
        )
        mapping_df = get_current_mapping(store, self.providers)

        months = sorted(
            {
                *store.written_months(REPORTED_TOTALS_TABLE),
                *store.written_months(WINNING_UPDATES),
            }
        )
        if months or is_first_batch:
            fact_dfs = store.read(REPORTED_TOTALS_TABLE, months), store.read(
                WINNING_UPDATES, months
            )
            store.replace_months(OWNER_DAYS, _owner_days(*fact_dfs, mapping_df), months)
        other_months = {
            *store.months(REPORTED_TOTALS_TABLE),
            *store.months(WINNING_UPDATES),
        }.difference(months)
        if OWNER_CHANGES in active_feeds and other_months:
            months += _reattribute_history(
                store, previous_mapping_df, mapping_df, other_months
            )

        series_builders = {}
        if months or is_first_batch:
            series_builders["concentration"] = lambda: self._concentration(
                store, months
            )
            series_builders["nakamoto"] = lambda: self._nakamoto(store, months)
        if NETWORK_DAYS in active_feeds:
            series_builders["security"] = lambda: self._security(store)
        write_report(store, series_builders, ESTIMATE_METHOD, self.settings, as_utc())

    def _concentration(self, store: TableStore, months: list[int]) -> DataFrame:
        owner_days_df = store.read(OWNER_DAYS, months)
        candidates_df = filter_top_k_candidates(
            owner_days_df, "date", OWNER, "rewards", max(TOP_KS)
        )
        shares_df = top_k_shares(
            owner_days_df, ["date"], "rewards", TOP_KS, candidates_df
        )
        store.replace_where(
            DAILY_SHARES_TABLE, shares_df, month_partition().isin(months)
        )
        return smoothed_shares(
            store.read(DAILY_SHARES_TABLE), sampling=self.settings.concentration
        )

    def _nakamoto(self, store: TableStore, months: list[int]) -> DataFrame:
        owner_months_df = attribution.sum_by_month(store.read(OWNER_DAYS, months))
        series_df = nakamoto_monthly(owner_months_df, self.settings.threshold)
        if "nakamoto" not in store:
            return series_df
        unchanged_df = store.read("nakamoto").filter(
            ~month_partition(to_date("ym")).isin(months)
        )
        return sort_series(series_df.unionByName(unchanged_df), "ym")

    def _security(self, store: TableStore) -> DataFrame:
        network_days = store.read(NETWORK_DAYS.name)
        settings = self.settings
        return consensus_security(
            network_days, None, settings.threshold, settings.security
        )


def _select_feed_rows(feed: Source, batch_df: DataFrame) -> DataFrame:
    return batch_df.filter(col(feed.name).isNotNull()).select(f"{feed.name}.*")


def _reattribute_history(
    store: TableStore,
    previous_mapping_df: DataFrame,
    mapping_df: DataFrame,
    candidate_months: Collection[int],
) -> list[int]:
    """Recompute rows for owners that gained or lost a provider, and return the affected months."""

    def read_provider_facts(
        providers_df: DataFrame, months: Collection[int]
    ) -> list[DataFrame]:
        provider_ids_df = broadcast_if_small(providers_df.select(PROVIDER).distinct())
        fact_dfs = (
            store.read(table, months)
            for table in (REPORTED_TOTALS_TABLE, WINNING_UPDATES)
        )
        return [df.join(provider_ids_df, PROVIDER, "left_semi") for df in fact_dfs]

    mapping_diff_df = materialize(diff_mappings(previous_mapping_df, mapping_df))
    reported_df, updates_df = read_provider_facts(mapping_diff_df, candidate_months)
    months = list_month_partitions(
        reported_df.select("date").union(updates_df.select("date"))
    )
    if months:
        # Wrap the owner in a struct to make the join key null-safe.
        owner_key = struct(OWNER).alias("owner")
        affected_owners_df = mapping_diff_df.groupBy(owner_key).count()
        flagged_df = lookup_join(
            mapping_df.select("*", owner_key), affected_owners_df, "owner"
        )
        affected_mapping_df = materialize(flagged_df.filter("count > 0"))
        recomputed_df = _owner_days(
            *read_provider_facts(affected_mapping_df, months), affected_mapping_df
        )
        existing_df = store.read(OWNER_DAYS, months).select("*", owner_key)
        unchanged_df = existing_df.join(
            broadcast_if_small(affected_owners_df), "owner", "left_anti"
        ).drop("owner")
        store.replace_months(
            OWNER_DAYS, unchanged_df.unionByName(recomputed_df), months
        )
    return months


def _owner_days(
    reported_df: DataFrame, latest_updates_df: DataFrame, mapping_df: DataFrame
) -> DataFrame:
    weeks_df = attribution.attribute_weeks_to_owners(
        corrected_weeks(reported_df, latest_updates_df), mapping_df
    )
    return attribution.unpivot_weeks(weeks_df, [OWNER])


def _store_reported_totals(store: TableStore, provider_days: DataFrame) -> None:
    """Append attributable rows. They are summed on read, as pre-aggregating would save few rows."""
    store.append(
        REPORTED_TOTALS_TABLE,
        attribution.filter_attributable(provider_days).select(
            *PROVIDER_DAY_KEY, REWARD
        ),
    )


def _store_network_days(store: TableStore, network_days: DataFrame) -> None:
    store.replace(
        NETWORK_DAYS.name, store.together_with(NETWORK_DAYS.name, network_days)
    )


_FEED_WRITERS: dict[Source, list[Callable[[TableStore, DataFrame], object]]] = {
    PROVIDER_DAYS: [_store_reported_totals],
    NETWORK_DAYS: [_store_network_days],
    REWARD_UPDATES: [record_winners, quarantine_updates],
    OWNER_CHANGES: [record_latest_changes, quarantine_changes],
}
