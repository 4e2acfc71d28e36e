"""Incrementally sessionize each owner's earning days as provider-day files arrive."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    date_diff,
    flatten,
    size,
)

from quorumscope.operators.series import assign_run_ids
from quorumscope.plans import attribution
from quorumscope.scratch import materialize_with_metrics
from quorumscope.sources.schemas import OWNER, PROVIDER_DAYS, REWARD, Source
from quorumscope.sources.store import TableStore, month_partition

MAX_GAP_DAYS = 7


@dataclass(frozen=True)
class EarningSessions:
    """Maintains one row per owner and session of earning dates at most ``max_gap_days`` apart.

    Each session stores its ``dates``, so a late row for an existing date adds rewards without
    counting the day twice. The date range bounds the size of that array.
    """

    source: ClassVar[Source] = PROVIDER_DAYS
    result: ClassVar[str] = "spells"

    providers: DataFrame
    max_gap_days: int = MAX_GAP_DAYS

    def absorb(self, store: TableStore, batch_df: DataFrame) -> None:
        """Merge a batch's earning days with stored sessions within ``max_gap_days`` of them.

        Sessions are partitioned by end month. Only partitions that lose or gain a session are
        rewritten.
        """
        days_df = attribution.aggregate_owner_days(
            batch_df.filter(col(REWARD) > 0), self.providers
        ).select(
            OWNER,
            col("date").alias("first_date"),
            col("date").alias("last_date"),
            "rewards",
            array("date").alias("dates"),
        )
        if self.result not in store:
            store.replace_months(self.result, self._joined(days_df), day="last_date")
            return

        end_months = collect_set(month_partition("last_date"))
        incoming_df, incoming_metrics = materialize_with_metrics(
            self._joined(days_df),
            months=end_months,
            reach=month_partition(F.min("first_date") - self.max_gap_days),
        )
        if not incoming_metrics["months"]:
            return
        candidate_months = [
            month
            for month in store.months(self.result)
            if month >= incoming_metrics["reach"]
        ]
        matched_df = self._meeting(
            store.read(self.result, candidate_months), incoming_df, "left_semi"
        )
        matched_df, matched_metrics = materialize_with_metrics(
            matched_df, months=end_months
        )

        months = {*incoming_metrics["months"], *matched_metrics["months"]}
        unmatched_df = self._meeting(
            store.read(self.result, months), incoming_df, "left_anti"
        )
        sessions_df = unmatched_df.unionByName(
            self._joined(matched_df.unionByName(incoming_df))
        )
        store.replace_months(self.result, sessions_df, months, day="last_date")

    def _meeting(
        self, existing_df: DataFrame, incoming_df: DataFrame, how: str
    ) -> DataFrame:
        """Join existing sessions to incoming sessions of the same owner within ``max_gap_days``."""
        join_condition = (
            existing_df[OWNER].eqNullSafe(incoming_df[OWNER])
            & (
                date_diff(existing_df["first_date"], incoming_df["last_date"])
                <= self.max_gap_days
            )
            & (
                date_diff(incoming_df["first_date"], existing_df["last_date"])
                <= self.max_gap_days
            )
        )
        return existing_df.join(incoming_df, join_condition, how)

    def _joined(self, sessions_df: DataFrame) -> DataFrame:
        """Merge each owner's sessions that overlap or are at most ``max_gap_days`` apart."""
        window = Window.partitionBy(OWNER).orderBy("first_date", "last_date")
        previous_max_end = F.max("last_date").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = date_diff("first_date", previous_max_end) <= self.max_gap_days
        dates = array_distinct(flatten(collect_list("dates")))
        return (
            assign_run_ids(sessions_df, window, is_within_gap)
            .groupBy(OWNER, "run")
            .agg(
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
                size(dates).cast("long").alias("earning_days"),
                F.sum("rewards").alias("rewards"),
                dates.alias("dates"),
            )
            .drop("run")
        )
