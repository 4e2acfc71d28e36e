"""Apply late-arriving, corrected and deleted rewards to provider-day rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from quorumscope.operators.joins import join_calendar, lookup_join
from quorumscope.plans.attribution import (
    overlay_weeks,
    aggregate_provider_weeks,
    unpivot_weeks,
)
from quorumscope.scratch import materialize
from quorumscope.sources.schemas import PROVIDER, REWARD

PROVIDER_DAY_KEY = ["date", PROVIDER]
_REWARD_MEASURES = {REWARD: REWARD}


def has_key() -> Column:
    """Return whether both the date and the provider id are non-null."""
    return col("date").isNotNull() & col(PROVIDER).isNotNull()


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per provider-day, by ``issued_at`` and then ``update_id``.

    Deletes are ordered like any other update and retained as tombstones. Merging an earlier result
    with new updates therefore gives the same output regardless of arrival order.
    """
    latest_expr = F.max(struct("issued_at", "update_id", REWARD, "is_deleted"))
    latest_updates = (
        updates.filter(has_key())
        .groupBy(*PROVIDER_DAY_KEY)
        .agg(latest_expr.alias("winner"))
    )
    return latest_updates.select(*PROVIDER_DAY_KEY, "winner.*")


def apply_updates(provider_days: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Upsert the latest updates, replacing all rows per key or deleting them for a tombstone.

    Adds ``update_id``, which is null for rows with no update. Rows with a null key and dates with
    no updates bypass the join, and hot keys are not shuffled. Both inputs are scanned more than
    once, so they should be materialized.
    """
    join_key = struct(*PROVIDER_DAY_KEY).alias("key")
    updated_dates = latest_updates.groupBy("date").agg(count("*").alias("updates"))
    facts = join_calendar(provider_days, updated_dates, "date", "left")
    is_candidate = has_key() & col("updates").isNotNull()
    updated_keys = latest_updates.select(join_key, lit(True).alias("is_updated"))
    candidates = lookup_join(
        facts.filter(is_candidate).select("*", join_key), updated_keys, "key"
    )
    unchanged = facts.filter(~is_candidate).unionByName(
        candidates.filter(col("is_updated").isNull()).select(facts.columns)
    )
    unchanged = unchanged.select(provider_days.columns)
    return unchanged.unionByName(
        _replacement_rows(latest_updates), allowMissingColumns=True
    )


def corrected_totals(provider_days: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Return the equivalent of ``apply_updates`` summed by date and provider.

    Intended for metrics that do not need row-level detail. The facts are aggregated and pivoted by
    week first, which removes key skew before the join with the updates.
    """
    return _apply_updates_to_totals(
        aggregate_provider_weeks(provider_days, _REWARD_MEASURES), latest_updates
    )


def corrected_weeks(provider_days: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Return ``corrected_totals`` as pivoted provider weeks, without an intermediate unpivot."""
    not_deleted = ~col("is_deleted").eqNullSafe(True)
    day_bit = expr("shiftleft(1, weekday(date))")
    measures = {
        "rewards": when(not_deleted, col(REWARD)),
        "stands": when(not_deleted, day_bit),
    }
    bit_columns = [f"stands_{weekday}" for weekday in range(7)]
    masks = {
        "replaced": col("reported"),
        "reported": sum(map(zeroifnull, bit_columns)).cast("int"),
    }
    weekly_updates = (
        aggregate_provider_weeks(latest_updates, measures)
        .withColumns(masks)
        .drop(*bit_columns)
    )
    return overlay_weeks(
        aggregate_provider_weeks(provider_days), weekly_updates, PROVIDER
    )


def reported_and_corrected_totals(
    provider_days: DataFrame, latest_updates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return reported and corrected totals from a single, eager scan of the fact table."""
    weeks = materialize(aggregate_provider_weeks(provider_days, _REWARD_MEASURES))
    return unpivot_weeks(weeks, [PROVIDER], _REWARD_MEASURES), _apply_updates_to_totals(
        weeks, latest_updates
    )


def _apply_updates_to_totals(weeks: DataFrame, latest_updates: DataFrame) -> DataFrame:
    update_masks = aggregate_provider_weeks(latest_updates, {}).withColumnRenamed(
        "reported", "updated"
    )
    retained_mask = col("reported").bitwiseAND(bitwise_not(zeroifnull("updated")))
    weeks = weeks.join(update_masks, ["week", PROVIDER], "left")
    unchanged = unpivot_weeks(
        weeks.withColumn("reported", retained_mask), [PROVIDER], _REWARD_MEASURES
    )
    return unchanged.unionByName(_replacement_rows(latest_updates).drop("update_id"))


def _replacement_rows(latest_updates: DataFrame) -> DataFrame:
    return latest_updates.filter(~col("is_deleted").eqNullSafe(True)).select(
        *PROVIDER_DAY_KEY, REWARD, "update_id"
    )
