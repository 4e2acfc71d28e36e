"""Data quality checks for source issues that would silently distort the report's metrics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_distinct,
    count_if,
    date_diff,
    expr,
    lit,
    trunc,
    when,
    zeroifnull,
)

from quorumscope.operators.projection import (
    alias_columns,
    explode_variants,
    union_with_label,
)
from quorumscope.sources.schemas import OWNER, PROVIDER, REWARD


def run_quality_checks(
    provider_days: DataFrame, providers: DataFrame, network_days: DataFrame
) -> DataFrame:
    """Return one row per check with ``source``, ``check_name``, ``failures`` and ``row_count``."""
    results = {
        "provider_days": _check_provider_days(provider_days, providers),
        "providers": _check_providers(providers),
        "network_days": _check_network_days(network_days),
    }
    return union_with_label(results, "source")


def _check_provider_days(provider_days: DataFrame, providers: DataFrame) -> DataFrame:
    """Check the fact table in one pass, encoding each provider-month's days as a bitmask."""
    provider_months = provider_days.groupBy(
        trunc("date", "month").alias("month"), PROVIDER
    ).agg(
        F.count("*").alias("rows"),
        count_if(col(REWARD).isNull()).alias("null_reward"),
        bit_or(expr("shiftleft(1L, day(date))")).alias("days"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
    )
    known_providers = (
        providers.select(PROVIDER).distinct().withColumn("listed", lit(True))
    )
    has_id = col(PROVIDER).isNotNull()
    row_count = col("rows")
    additive_counts = {
        "null_date": when(col("month").isNull(), row_count),
        "null_id": when(~has_id, row_count),
        "null_reward": col("null_reward"),
        "unmatched_id": when(has_id & col("listed").isNull(), row_count),
        "repeated_key": when(has_id, row_count - bit_count("days")),
    }
    monthly_stats = (
        provider_months.join(known_providers, PROVIDER, "left")
        .groupBy("month")
        .agg(
            *(F.sum(count).alias(name) for name, count in additive_counts.items()),
            F.sum("rows").alias("rows"),
            bit_count(bit_or("days")).alias("dates"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
    failures = {name: F.sum(name) for name in additive_counts}
    failures["absent_date"] = _count_days_inclusive(
        F.min("first"), F.max("last")
    ) - F.sum("dates")
    return _aggregate_check_results(monthly_stats, failures, F.sum("rows"))


def _check_providers(providers: DataFrame) -> DataFrame:
    provider_stats = providers.groupBy(PROVIDER).agg(
        F.count("*").alias("rows"),
        count_if(col(OWNER).isNull()).alias("null_owner"),
        (F.min(OWNER) < F.max(OWNER)).alias("disputed"),
    )
    has_id = col(PROVIDER).isNotNull()
    failures = {
        "null_id": F.sum(when(~has_id, col("rows"))),
        "null_owner": F.sum("null_owner"),
        "repeated_key": F.sum(when(has_id, col("rows") - 1)),
        "disputed_owner": count_if(has_id & col("disputed")),
    }
    return _aggregate_check_results(provider_stats, failures, F.sum("rows"))


def _check_network_days(network_days: DataFrame) -> DataFrame:
    pledge = col("pledge_collateral_fil")
    distinct_date_count = count_distinct("date")
    failures = {
        "null_date": count_if(col("date").isNull()),
        "null_amount": count_if(col("locked_fil").isNull() | pledge.isNull()),
        "zero_pledge": count_if(pledge == 0),
        "repeated_key": F.count("date") - distinct_date_count,
        "absent_date": _count_days_inclusive(F.min("date"), F.max("date"))
        - distinct_date_count,
    }
    return _aggregate_check_results(network_days, failures, F.count("*"))


def _count_days_inclusive(start: Column, end: Column) -> Column:
    return date_diff(end, start) + 1


def _aggregate_check_results(
    df: DataFrame, failures: Mapping[str, Column], row_count: Column
) -> DataFrame:
    checks = explode_variants(
        {"check_name": lit(name), "failures": zeroifnull(name)} for name in failures
    )
    totals = df.agg(*alias_columns(failures), zeroifnull(row_count).alias("row_count"))
    return totals.select(checks, "row_count")
