"""Point-in-time ownership, derived from the transfer log.

The ``providers`` snapshot applies the current owner to all history, so every sale reattributes past
rewards. The log allows rewards to be attributed to the provider's owner on the day they were earned.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    date_add,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    when,
)

from quorumscope.functions.dates import format_month, truncate_to_month
from quorumscope.operators.concentration import concentration
from quorumscope.operators.ladder import RankedHistogram
from quorumscope.operators.projection import (
    alias_columns,
    explode_variants,
    union_with_label,
)
from quorumscope.parameters import ATTACK_THRESHOLD
from quorumscope.plans import attribution
from quorumscope.sources.schemas import OWNER, PROVIDER


def is_valid_change() -> Column:
    """Return whether a change has a non-null provider and effective date."""
    return col(PROVIDER).isNotNull() & col("effective_on").isNotNull()


def ownership_history(changes: DataFrame, providers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per provider and ownership interval.

    ``valid_from`` is inclusive, ``valid_to`` is exclusive and null bounds are open-ended. The
    initial owner is the first change's old owner. If a day has several changes, the last one
    applies. Providers without changes keep their snapshot owners over an unbounded interval.
    """
    daily_changes = (
        changes.filter(is_valid_change())
        .groupBy(PROVIDER, "effective_on")
        .agg(
            min_by("old_owner_id", "change_id").alias("old_owner"),
            max_by("new_owner_id", "change_id").alias("new_owner"),
        )
    )
    first_change_date = F.min("effective_on").over(Window.partitionBy(PROVIDER))
    initial_owner_row = {OWNER: col("old_owner"), "valid_from": lit(None).cast("date")}
    new_owner_row = {OWNER: col("new_owner"), "valid_from": col("effective_on")}
    interval_starts = (
        daily_changes.withColumn("is_first", col("effective_on") == first_change_date)
        .select(
            PROVIDER, "is_first", explode_variants([initial_owner_row, new_owner_row])
        )
        .filter(col("is_first") | col("valid_from").isNotNull())
    )
    window = Window.partitionBy(PROVIDER).orderBy(asc_nulls_first("valid_from"))
    same_owner = col(OWNER).eqNullSafe(lag(OWNER).over(window))
    intervals = (
        interval_starts.withColumn("is_new", col("valid_from").isNull() | ~same_owner)
        .filter("is_new")
        .select(
            PROVIDER,
            OWNER,
            "valid_from",
            lead("valid_from").over(window).alias("valid_to"),
        )
    )
    unchanged = (
        attribution.count_provider_listings(providers)
        .drop("copies")
        .join(daily_changes, PROVIDER, "left_anti")
    )
    return intervals.unionByName(unchanged, allowMissingColumns=True)


def owner_months_as_of(provider_days: DataFrame, history: DataFrame) -> DataFrame:
    """Sum monthly rewards per owner, attributing each day to the provider's owner on that day."""
    provider_weeks = attribution.aggregate_provider_weeks(provider_days).join(
        history, PROVIDER
    )
    overlapping = provider_weeks.filter(
        overlaps_ownership_interval(col("week"), date_add("week", 6))
    )
    daily_rewards = attribution.unpivot_weeks(
        overlapping, [OWNER, "valid_from", "valid_to"]
    )
    return (
        daily_rewards.filter(overlaps_ownership_interval(col("date"), col("date")))
        .groupBy(truncate_to_month().alias("month"), OWNER)
        .agg(F.sum("rewards").alias("rewards"))
    )


def nakamoto_as_of(
    provider_days: DataFrame,
    providers: DataFrame,
    history: DataFrame,
    threshold: int = ATTACK_THRESHOLD,
) -> DataFrame:
    """Compute the monthly Nakamoto coefficient under both point-in-time and snapshot ownership."""
    rewards_by_basis = {
        "history": owner_months_as_of(provider_days, history),
        "snapshot": attribution.aggregate_owner_months(provider_days, providers),
    }
    histogram = RankedHistogram(
        union_with_label(rewards_by_basis, "basis"), ["basis", "month"], "rewards"
    )
    nakamoto_col = f"nk{threshold}"
    columns = {
        name + suffix: F.max(when(col("basis") == basis, col(measure)))
        for basis, suffix in (("history", ""), ("snapshot", "_snapshot"))
        for name, measure in (("owners", "holders"), (nakamoto_col, nakamoto_col))
    }
    by_month = concentration(histogram, [threshold]).groupBy(format_month().alias("ym"))
    return by_month.agg(*alias_columns(columns)).filter(col("owners").isNotNull())


def overlaps_ownership_interval(start_date: Column, end_date: Column) -> Column:
    """Return whether an ``ownership_history`` interval overlaps the inclusive date range."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= end_date)
    return has_started & (col("valid_to").isNull() | (start_date < col("valid_to")))
