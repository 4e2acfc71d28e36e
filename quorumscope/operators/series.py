"""Time series operators.

A series has one row per period, so each window is bounded by the number of periods, regardless of
the size of the underlying fact table.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    expr,
    lead,
    max_by,
    min_by,
    posexplode,
    sequence,
    struct,
    when,
)


class LatestAndPeak(NamedTuple):
    """Aggregate expressions for comparing the latest value of a series with its peak."""

    latest: Column
    peak: Column
    peak_period: Column


def latest_and_peak(
    value_col: str, period_col: str, order_by: Column | None = None
) -> LatestAndPeak:
    """Return aggregates for the latest value (even if null), the peak and the first peak period.

    The series is ordered by ``order_by``, which defaults to ``period_col``.
    """
    order_by = col(period_col) if order_by is None else order_by
    peak_sort_key = when(col(value_col).isNotNull(), struct(-col(value_col), order_by))
    return LatestAndPeak(
        max_by(value_col, order_by), F.max(value_col), min_by(period_col, peak_sort_key)
    )


def trailing_window(
    n_rows: int, keys: Sequence[str] = (), date_col: str = "date"
) -> WindowSpec:
    """Return a window of ``n_rows`` rows ending at the current row. Date gaps are not filled."""
    return (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(1 - n_rows, Window.currentRow)
    )


def previous_month_value(value: Column | str, keys: Sequence[str] = ()) -> Column:
    """Return ``value`` for the previous calendar ``month``, or null if that month has no row."""
    return _adjacent_month_value(value, keys, step=-1)


def next_month_value(value: Column | str, keys: Sequence[str] = ()) -> Column:
    """Return ``value`` for the next calendar ``month``, or null if that month has no row."""
    return _adjacent_month_value(value, keys, step=1)


def _adjacent_month_value(
    value: Column | str, keys: Sequence[str], step: int
) -> Column:
    window = Window.partitionBy(*keys).orderBy("month")
    is_adjacent = lead("month", step).over(window) == add_months("month", step)
    return when(is_adjacent, lead(value, step).over(window))


def fill_missing_months(counts: DataFrame) -> DataFrame:
    """Add a row of zero counts for each missing ``month`` between the first and the last."""
    next_month = lead("month").over(Window.orderBy("month"))
    range_end = coalesce(add_months(next_month, -1), "month")
    month_ranges = counts.withColumn(
        "month", sequence("month", range_end, expr("INTERVAL 1 MONTH"))
    )
    count_cols = [name for name in counts.columns if name != "month"]
    months = month_ranges.select(
        posexplode("month").alias("offset", "month"), *count_cols
    )
    filled = (
        when(col("offset") == 0, col(name)).otherwise(0).alias(name)
        for name in count_cols
    )
    return months.select("month", *filled)


def sort_series(series: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a small result series in one partition to avoid a distributed sort's sampling job."""
    return series.coalesce(1).orderBy(*order_by)


def assign_run_ids(
    series: DataFrame, window: WindowSpec, continues_run: Column
) -> DataFrame:
    """Add a ``run`` id that increments at each row where ``continues_run`` is false or null."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_start_flag = series.withColumn("run", when(continues_run, 0).otherwise(1))
    return with_start_flag.withColumn("run", F.sum("run").over(running_window))
