"""Streaming jobs over the correction feed: the corrected Nakamoto series and lateness metrics."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_diff,
    lit,
    to_date,
    when,
)

from quorumscope.jobs.reward_updates import WINNING_UPDATES, record_winners
from quorumscope.parameters import ATTACK_THRESHOLD, TRAILING_DAYS
from quorumscope.plans import attribution
from quorumscope.plans.corrections import corrected_totals, has_key
from quorumscope.plans.decentralization.headline import nakamoto_with_totals
from quorumscope.sources.schemas import REWARD_UPDATES, Source
from quorumscope.sources.store import TableStore, month_partition, list_month_partitions

SEEN_UPDATES_TABLE = "seen_updates"


@dataclass(frozen=True)
class CorrectedNakamoto:
    """Maintains the monthly Nakamoto series of ``provider_days`` with all corrections applied."""

    source: ClassVar[Source] = REWARD_UPDATES
    result: ClassVar[str] = "nakamoto"

    provider_days: DataFrame
    providers: DataFrame
    threshold: int = ATTACK_THRESHOLD

    def absorb(self, store: TableStore, batch_df: DataFrame) -> None:
        """Recompute the months that a batch corrects. The first batch computes all months."""
        months = record_winners(store, batch_df)
        if self.result not in store:
            store.replace(
                self.result,
                self._series(self.provider_days, store.read(WINNING_UPDATES)),
            )
        elif months:
            # The lower bound is redundant, but it lets the scan skip older files.
            is_recent = col("date") >= to_date(lit(f"{months[0]:06d}"), "yyyyMM")
            reported_df = self.provider_days.filter(
                is_recent & month_partition().isin(months)
            )
            series_df = self._series(reported_df, store.read(WINNING_UPDATES, months))
            store.replace_where(
                self.result, series_df, month_partition(to_date("ym")).isin(months)
            )

    def _series(
        self, reported_df: DataFrame, latest_updates_df: DataFrame
    ) -> DataFrame:
        owner_months_df = attribution.aggregate_owner_months(
            corrected_totals(reported_df, latest_updates_df), self.providers
        )
        return nakamoto_with_totals(owner_months_df, self.threshold)


@dataclass(frozen=True)
class UpdateLateness:
    """Maintains update counts and lag metrics per issue date."""

    source: ClassVar[Source] = REWARD_UPDATES
    result: ClassVar[str] = "lateness"

    late_days: int = TRAILING_DAYS

    def absorb(self, store: TableStore, batch_df: DataFrame) -> None:
        """Deduplicate and log incoming updates, then recompute metrics for their issue months.

        A redelivered update keeps its original issue time, so deduplication scans only those months.
        """
        incoming_df = batch_df.select(
            "update_id",
            col("issued_at").cast("date").alias("issued_on"),
            when(has_key(), col("date")).alias("date"),
            when(has_key(), col("is_deleted")).alias("is_deleted"),
        )
        months = list_month_partitions(incoming_df, "issued_on")
        new_updates_df = incoming_df.distinct()
        if SEEN_UPDATES_TABLE in store:
            new_updates_df = new_updates_df.join(
                store.read(SEEN_UPDATES_TABLE, months), "update_id", "left_anti"
            )
        store.append(SEEN_UPDATES_TABLE, new_updates_df, day="issued_on")
        metrics_df = self._figures(store.read(SEEN_UPDATES_TABLE, months))
        store.replace_where(
            self.result, metrics_df, month_partition("issued_on").isin(months)
        )

    def _figures(self, updates_df: DataFrame) -> DataFrame:
        lag = date_diff("issued_on", "date")
        return updates_df.groupBy("issued_on").agg(
            count("*").alias("updates"),
            count_if(col("date").isNull()).alias("unusable"),
            count_if("is_deleted").alias("deletes"),
            count_if(lag >= self.late_days).alias(f"lag_{self.late_days}_or_more"),
            avg(lag).alias("mean_lag_days"),
            F.min("date").alias("earliest_date"),
        )
