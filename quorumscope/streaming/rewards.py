"""Streaming jobs over provider-day files: daily owner rewards and concentration alerts."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from quorumscope.functions.numbers import percent, meets_threshold
from quorumscope.operators.concentration import top_k_sums
from quorumscope.parameters import ATTACK_THRESHOLD, TOP_KS
from quorumscope.plans import attribution
from quorumscope.sources.schemas import OWNER, PROVIDER_DAYS, REWARD, Source
from quorumscope.sources.store import TableStore, month_partition, list_month_partitions


@dataclass(frozen=True)
class OwnerDayRewards:
    """Maintains ``rewards`` and the attributed row count (``pair_count``) per owner and date."""

    source: ClassVar[Source] = PROVIDER_DAYS
    result: ClassVar[str] = "owner_days"

    providers: DataFrame

    def absorb(self, store: TableStore, batch_df: DataFrame) -> None:
        """Add a batch's aggregates to the stored totals."""
        _upsert_owner_days(store, batch_df, self.providers)


@dataclass(frozen=True)
class ThresholdAlerts:
    """Tracks dates on which the top k owners earned at least ``threshold`` percent of the rewards.

    ``k`` is the smallest value in ``ks`` that meets the threshold, and ``share_pct`` is the combined
    share of those owners.
    """

    source: ClassVar[Source] = PROVIDER_DAYS
    result: ClassVar[str] = "alerts"

    providers: DataFrame
    ks: Sequence[int] = TOP_KS
    threshold: int = ATTACK_THRESHOLD

    def absorb(self, store: TableStore, batch_df: DataFrame) -> None:
        """Insert, update and delete alerts by recomputing the months affected by a batch."""
        months = _upsert_owner_days(store, batch_df, self.providers)
        alerts_df = self._alerts(store.read(OwnerDayRewards.result, months))
        store.replace_where(self.result, alerts_df, month_partition().isin(months))

    def _alerts(self, owner_days_df: DataFrame) -> DataFrame:
        total = col("total")
        breaches = (
            when(
                meets_threshold(col(f"held{k}"), total, self.threshold),
                struct(
                    lit(k).alias("k"),
                    percent(col(f"held{k}"), total).alias("share_pct"),
                ),
            )
            for k in sorted(self.ks)
        )
        daily_sums_df = top_k_sums(owner_days_df, ["date"], "rewards", self.ks)
        alerts_df = daily_sums_df.select("date", coalesce(*breaches).alias("alert"))
        return alerts_df.filter(col("alert").isNotNull()).select("date", "alert.*")


def _upsert_owner_days(
    store: TableStore, batch_df: DataFrame, providers_df: DataFrame
) -> list[int]:
    """Upsert a batch into the owner-day table and return the affected months."""
    table = OwnerDayRewards.result
    months = list_month_partitions(attribution.filter_attributable(batch_df))
    incoming_df = attribution.aggregate_owner_days(
        batch_df, providers_df, {"rewards": REWARD, "pair_count": lit(1)}
    )
    merged_df = (
        store.together_with(table, incoming_df, months)
        .groupBy("date", OWNER)
        .agg(F.sum("rewards").alias("rewards"), F.sum("pair_count").alias("pair_count"))
    )
    store.replace_months(table, merged_df, months)
    return months
