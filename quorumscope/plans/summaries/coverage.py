"""Freshness and completeness of each published series."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, max_by, min_by

from quorumscope.functions.dates import format_utc_timestamp
from quorumscope.functions.text import phrase
from quorumscope.operators.projection import union_with_label
from quorumscope.plans.security.attack_cost import series_order


def summarize_coverage(
    series: Mapping[str, DataFrame], generated_at: datetime | None = None
) -> DataFrame:
    """Return the sample count, first and last period, and UTC generation time of each series."""
    period_ranges = union_with_label(
        {name: _summarize_period_range(df) for name, df in series.items()}, "series"
    )
    return period_ranges.withColumns(
        {
            "range_label": phrase(
                col("first_period"), " \N{EN DASH} ", col("last_period")
            ),
            "generated_at": lit(format_utc_timestamp(generated_at)),
        }
    )


def _summarize_period_range(series: DataFrame) -> DataFrame:
    period = col("ym" if "ym" in series.columns else "date")
    sort_key = series_order(series) if "line_no" in series.columns else period
    return series.agg(
        count("*").alias("samples"),
        min_by(period, sort_key).cast("string").alias("first_period"),
        max_by(period, sort_key).cast("string").alias("last_period"),
    )
