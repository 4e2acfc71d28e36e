"""Attribute provider-level measures to owners.

Attribution has inner join semantics: a provider-day row with a non-null date counts once per
``providers`` row with the same id. Unknown providers are dropped, a provider listed twice counts
twice, and providers without an owner are grouped under the null owner. Sums ignore nulls and are
null if every input is null.

Both sides are pre-aggregated to avoid a row-level join, and totals are multiplied by the listing
count. This removes skew: a pool that reports a third of all rows enters the join with one row per
period, like any other provider, so Spark can either broadcast or shuffle the mapping.
"""

from calendar import MONDAY
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    bitwise_not,
    col,
    count,
    date_add,
    desc_nulls_last,
    expr,
    getbit,
    lit,
    stack,
    when,
    zeroifnull,
)

from quorumscope.functions.dates import truncate_to_month, weekday_on_or_before
from quorumscope.operators.projection import alias_columns, filter_not_null
from quorumscope.scratch import materialize
from quorumscope.sources.schemas import OWNER, PROVIDER, REWARD
from quorumscope.sources.tables import Tables

# Maps each output column name to the provider-day column or expression to sum.
Measures = Mapping[str, Column | str]
REWARDS: Measures = {"rewards": REWARD}

_WEEKDAYS = range(7)


def filter_attributable(provider_days: DataFrame) -> DataFrame:
    """Keep rows with a non-null date and provider id."""
    return filter_not_null(provider_days, ["date", PROVIDER])


def count_provider_listings(
    providers: DataFrame, holder: Sequence[str] = (OWNER,)
) -> DataFrame:
    """Count the ``providers`` rows per provider and holder as ``copies``."""
    valid_providers = filter_not_null(providers, [PROVIDER])
    return valid_providers.groupBy(PROVIDER, *holder).agg(count("*").alias("copies"))


def filter_listed_providers(totals: DataFrame, providers: DataFrame) -> DataFrame:
    """Keep the provider-period totals whose provider appears in ``providers``."""
    return totals.join(providers.select(PROVIDER).distinct(), PROVIDER)


def sum_by_provider(
    provider_days: DataFrame, period: Mapping[str, Column], measures: Measures = REWARDS
) -> DataFrame:
    """Sum the measures by provider and ``period``, a mapping of named date expressions."""
    sum_exprs = {name: F.sum(value) for name, value in measures.items()}
    return (
        filter_attributable(provider_days)
        .groupBy(*alias_columns(period), PROVIDER)
        .agg(*alias_columns(sum_exprs))
    )


def sum_by_owner(
    provider_days: DataFrame,
    providers: DataFrame,
    period: Mapping[str, Column],
    measures: Measures = REWARDS,
    holder: Sequence[str] = (OWNER,),
) -> DataFrame:
    """Sum the measures by ``period`` and the ``holder`` columns of ``providers``."""
    weighted_sums = {name: F.sum(col(name) * col("copies")) for name in measures}
    return (
        sum_by_provider(provider_days, period, measures)
        .join(count_provider_listings(providers, holder), PROVIDER)
        .groupBy(*period, *holder)
        .agg(*alias_columns(weighted_sums))
    )


def aggregate_owner_months(
    provider_days: DataFrame, providers: DataFrame, measures: Measures = REWARDS
) -> DataFrame:
    """Sum the measures by ``month`` (its first day) and ``owner_id``."""
    return sum_by_owner(
        provider_days, providers, {"month": truncate_to_month()}, measures
    )


def aggregate_owner_days(
    provider_days: DataFrame, providers: DataFrame, measures: Measures = REWARDS
) -> DataFrame:
    """Sum the measures by ``date`` and ``owner_id``."""
    return unpivot_weeks(
        aggregate_owner_weeks(provider_days, providers, measures), [OWNER], measures
    )


def aggregate_owner_days_and_months(
    provider_days: DataFrame, providers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return daily and monthly owner rewards from a single, eager scan of the fact table."""
    owner_days = unpivot_weeks(
        materialize(aggregate_owner_weeks(provider_days, providers)), [OWNER]
    )
    return owner_days, sum_by_month(owner_days)


def sum_by_month(owner_days: DataFrame) -> DataFrame:
    """Roll up daily owner rewards to monthly totals."""
    return owner_days.groupBy(truncate_to_month().alias("month"), OWNER).agg(
        F.sum("rewards").alias("rewards")
    )


def aggregate_owner_weeks(
    provider_days: DataFrame, providers: DataFrame, measures: Measures = REWARDS
) -> DataFrame:
    """Compute daily sums per owner, pivoted as in ``aggregate_provider_weeks``."""
    return attribute_weeks_to_owners(
        aggregate_provider_weeks(provider_days, measures), providers, measures
    )


def attribute_weeks_to_owners(
    provider_weeks: DataFrame,
    providers: DataFrame,
    measures: Measures = REWARDS,
    holder: str = OWNER,
    masks: Sequence[str] = ("reported",),
) -> DataFrame:
    """Aggregate pivoted provider weeks by owner, merging the day ``masks`` with bitwise OR."""
    weighted_sums = {
        column: F.sum(col(column) * col("copies"))
        for column in _weekday_columns(measures)
    }
    return (
        provider_weeks.join(count_provider_listings(providers, [holder]), PROVIDER)
        .groupBy("week", holder)
        .agg(
            *(bit_or(mask).alias(mask) for mask in masks), *alias_columns(weighted_sums)
        )
    )


def aggregate_provider_weeks(
    provider_days: DataFrame, measures: Measures = REWARDS
) -> DataFrame:
    """Compute daily sums, pivoted to one row per provider and ``week``.

    Aggregating by day would barely shrink the input. One column per measure and weekday, plus a
    bitmask of the ``reported`` days, cuts the rows that are shuffled and joined to a seventh.
    """
    return pivot_weeks(filter_attributable(provider_days), PROVIDER, measures)


def pivot_weeks(df: DataFrame, key: str, measures: Measures = REWARDS) -> DataFrame:
    """Sum any dated rows by day and ``key``, pivoted as in ``aggregate_provider_weeks``."""
    projected = df.select(
        weekday_on_or_before("date", MONDAY), F.weekday("date"), key, *measures.values()
    )
    sum_exprs = {
        column: F.sum(when(col("weekday") == weekday, col(name)))
        for column, (name, weekday) in _weekday_columns(measures).items()
    }
    return (
        projected.toDF("week", "weekday", key, *measures)
        .groupBy("week", key)
        .agg(
            bit_or(expr("shiftleft(1, weekday)")).alias("reported"),
            *alias_columns(sum_exprs),
        )
    )


def filter_days_by_mask(
    weeks: DataFrame, mask: Column, measures: Measures = REWARDS
) -> DataFrame:
    """Clear the days in pivoted ``weeks`` whose bit is not set in ``mask``."""
    masked_columns = {
        column: when(getbit(mask, lit(weekday)) == 1, col(column))
        for column, (_, weekday) in _weekday_columns(measures).items()
    }
    return weeks.withColumns(
        {"reported": col("reported").bitwiseAND(mask), **masked_columns}
    )


def overlay_weeks(
    weeks: DataFrame, updates: DataFrame, key: str, measures: Measures = REWARDS
) -> DataFrame:
    """Merge ``updates`` into pivoted ``weeks`` for the days set in the ``replaced`` bitmask.

    A replaced day is deleted unless it is ``reported`` in ``updates``. All other days in
    ``updates`` are ignored.
    """
    replaced_mask = zeroifnull("replaced")
    day_columns = _weekday_columns(measures)
    retained_mask = zeroifnull("reported").bitwiseAND(bitwise_not(replaced_mask))
    reported_mask = retained_mask.bitwiseOR(
        zeroifnull("new_reported").bitwiseAND(replaced_mask)
    )
    merged_columns = {
        column: when(
            getbit(replaced_mask, lit(weekday)) == 1, col(f"new_{column}")
        ).otherwise(col(column))
        for column, (_, weekday) in day_columns.items()
    }
    updates = updates.withColumnsRenamed(
        {name: f"new_{name}" for name in ("reported", *day_columns)}
    )
    joined = weeks.join(updates, ["week", key], "full")
    return joined.select(
        "week", key, reported_mask.alias("reported"), *alias_columns(merged_columns)
    )


def unpivot_weeks(
    weeks: DataFrame, keys: Sequence[str], measures: Measures = REWARDS
) -> DataFrame:
    """Unpivot weeks to one row per reported day, with ``date``, ``keys`` and the measures."""
    stack_args = [
        arg
        for weekday in _WEEKDAYS
        for arg in (lit(weekday), *(col(f"{name}_{weekday}") for name in measures))
    ]
    stack_expr = stack(lit(len(_WEEKDAYS)), *stack_args).alias("weekday", *measures)
    return (
        weeks.select("week", *keys, "reported", stack_expr)
        .filter(getbit("reported", "weekday") == 1)
        .select(date_add("week", "weekday").alias("date"), *keys, *measures)
    )


def read_owner_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily owner rewards from the source tables in ``data_dir``."""
    tables = Tables(spark, data_dir)
    return aggregate_owner_days(tables.provider_days(), tables.providers())


def read_owner_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly owner rewards from the source tables in ``data_dir``."""
    tables = Tables(spark, data_dir)
    return aggregate_owner_months(tables.provider_days(), tables.providers())


def ranking_order(amount: str = "rewards") -> list[Column]:
    """Return the ranking sort order: ``amount`` descending, then owner id, both with nulls last."""
    return [desc_nulls_last(amount), asc_nulls_last(OWNER)]


def _weekday_columns(measures: Measures) -> dict[str, tuple[str, int]]:
    """Map each pivoted column name to its measure and weekday."""
    return {
        f"{name}_{weekday}": (name, weekday)
        for name in measures
        for weekday in _WEEKDAYS
    }
