"""Exact order statistics for groups that are too large to sort in one task.

A ranked histogram lists a group's distinct values in descending order. Most queries need only a
few of them: the top ten, the median, or the value at which the running total exceeds a third.
To find those,

1. count and sum the values in logarithmic bands (histogram bins). This is a plain aggregation, and
   the range of a double bounds the number of bands, so a window over them is small;
2. keep the bands that contain a target value, and refine them while any is oversized;
3. split the remaining bands into distinct values. Equal values share a row, so ties add no cost.

Band rows and distinct-value rows share these columns, so one predicate can filter both:

``low``, ``high``
    minimum and maximum of the values that the row covers
``n_above``, ``total_above``
    count and sum of the group's larger values
``n_through``, ``total_through``
    the same, including the values that the row covers
``group_n``, ``group_positive``, ``group_total``
    count, count of positive values, and sum of the whole group
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc_nulls_last,
    explode,
    floor,
    lead,
    least,
    lit,
    log2,
    signum,
    when,
    zeroifnull,
)

from quorumscope.functions.dates import weekly_date_range
from quorumscope.operators.projection import alias_columns, filter_not_null
from quorumscope.scratch import materialize, materialize_with_metrics

# Maximum number of selected bands to broadcast, about 50 MB. Larger sets use a shuffle join.
MAX_BROADCAST_BANDS = 500_000

# Offset that makes the base-2 logarithm of any positive double positive.
_OCTAVE_OFFSET = 1100
_NULL_BAND = -(2**62)


def size_band(value: Column, bands_per_octave: int) -> Column:
    """Return a band index, non-decreasing in ``value``, with ``bands_per_octave`` per doubling.

    Zero has its own band, and the null band sorts below all others.
    """
    log_index = floor((log2(F.abs(value)) + _OCTAVE_OFFSET) * bands_per_octave)
    return coalesce(signum(value).cast("long") * zeroifnull(log_index), lit(_NULL_BAND))


class RankedHistogram:
    """Ranked histogram of the ``value`` column per group of ``keys``. Null keys are dropped."""

    # Bands per doubling at each refinement level. The finest band spans about a thousand doubles.
    resolutions: Sequence[int] = (2**3, 2**16, 2**29, 2**42)
    # A band with more values than this is oversized and is split again, unless they are all equal.
    crowded = 100_000

    def __init__(self, rows: DataFrame, keys: Sequence[str], value: str) -> None:
        self.keys = list(keys)
        self._rows = filter_not_null(rows, keys).select(
            *keys, col(value).alias("value")
        )

    def bands(self, bands_per_octave: int) -> DataFrame:
        """Return every group's non-empty bands, as a lazy plan that scans the values once."""
        return self._bands_of(self._rows, bands_per_octave)

    def rungs(self, predicate: Column) -> DataFrame:
        """Return one row per group and distinct ``value`` that satisfies ``predicate``.

        All steps but the last run eagerly. ``predicate`` must be true for a band whenever it is
        true for any distinct value in that band.
        """
        value, (resolution, *finer_resolutions) = col("value"), self.resolutions
        values = self._values
        if self._is_short():
            value_stats = self._in_place(
                _aggregate_stats(values, [*self.keys, "value"]), "value"
            )
            return value_stats.filter(predicate)
        bands, n_oversized = self._keep(
            self._bands_of(values, resolution).filter(predicate)
        )
        while n_oversized and finer_resolutions:
            values = materialize(
                self._members(_with_band(values, resolution), bands).drop("band")
            )
            sub_bands = self._cut(
                values, bands, resolution, size_band(value, finer_resolutions[0])
            )
            bands, n_oversized = self._keep(sub_bands.filter(predicate))
            resolution = finer_resolutions.pop(0)
        value_stats = self._cut(values, bands, resolution, value).filter(predicate)
        return value_stats.withColumnRenamed("band", "value")

    def _keep(self, bands: DataFrame) -> tuple[DataFrame, int]:
        """Return the materialized bands, broadcast if small, and the number of oversized ones."""
        n_values = col("n_through") - col("n_above")
        is_oversized = (n_values > self.crowded) & (col("low") < col("high"))
        bands, metrics = materialize_with_metrics(
            bands, n=count("*"), crowded=count_if(is_oversized)
        )
        return (
            broadcast(bands) if metrics["n"] <= MAX_BROADCAST_BANDS else bands
        ), metrics["crowded"]

    @cached_property
    def _values(self) -> DataFrame:
        """The input values, materialized so that every scan sees identical floating-point sums."""
        return materialize(self._rows)

    def _is_short(self) -> bool:
        """Return whether the whole input is within one band's limit, so banding can be skipped."""
        return self._values.count() <= self.crowded

    def _bands_of(self, values: DataFrame, resolution: int) -> DataFrame:
        return self._in_place(self._tally_bands(_with_band(values, resolution)), "band")

    def _in_place(self, stats: DataFrame, order_col: str) -> DataFrame:
        """Add cumulative and group totals by ``order_col``. ``stats`` must cover whole groups."""
        exclusive_window, inclusive_window, full_window = _window_frames(
            self.keys, order_col
        )
        cumulative_cols = {
            "n_above": _sum_over("n", exclusive_window),
            "total_above": _sum_over("total", exclusive_window),
            "n_through": _sum_over("n", inclusive_window),
            "total_through": _sum_over("total", inclusive_window),
            "group_n": _sum_over("n", full_window),
            "group_positive": _sum_over(when(col("low") > 0, col("n")), full_window),
            "group_total": F.sum("total").over(full_window),
        }
        return stats.select(
            *self.keys, order_col, "low", "high", *alias_columns(cumulative_cols)
        )

    def _cut(
        self, values: DataFrame, bands: DataFrame, resolution: int, split_key: Column
    ) -> DataFrame:
        """Split each band by ``split_key`` into sub-bands with the same columns as ``bands``."""
        exclusive_window, inclusive_window, full_window = _window_frames(
            [*self.keys, "band"], "part"
        )
        n_before = col("n_above")
        total_before = col("total_above")
        # The last sub-band reuses its parent's running total, so the two match exactly regardless
        # of floating-point summation order.
        at_band_end = when(
            col("low") == F.min("low").over(full_window), col("total_through")
        )
        sub_band_cols = {
            "band": col("part"),
            "n_above": n_before + _sum_over("n", exclusive_window),
            "total_above": total_before + _sum_over("total", exclusive_window),
            "n_through": n_before + _sum_over("n", inclusive_window),
            "total_through": at_band_end.otherwise(
                total_before + _sum_over("total", inclusive_window)
            ),
        }
        values = _with_band(values, resolution).withColumn("part", split_key)
        stats = self._tally_parts(values, bands.drop("low", "high"))
        return stats.withColumns(sub_band_cols).select(*bands.columns)

    def _members(self, values: DataFrame, bands: DataFrame) -> DataFrame:
        return values.join(bands, [*self.keys, "band"], "left_semi")

    def _tally_bands(self, values: DataFrame) -> DataFrame:
        return _aggregate_stats(values, [*self.keys, "band"])

    def _tally_parts(self, values: DataFrame, bands: DataFrame) -> DataFrame:
        return _aggregate_stats(
            values.join(bands, [*self.keys, "band"]), [*bands.columns, "part"]
        )


class ExpandingLadder(RankedHistogram):
    """One histogram per week up to ``end_date``, covering that week's and all earlier values.

    ``week_col`` is a date column whose values all fall on the same weekday. Values are aggregated
    within their own week, and only the aggregates are carried forward. ``rows`` is scanned twice
    without being materialized, so it should come directly from a table.
    """

    # The contents of a selected band are replicated for each later week, so bands are kept small.
    resolutions = (2**8, 2**17, 2**26, 2**34, 2**42)
    crowded = 20_000

    def __init__(
        self, rows: DataFrame, week_col: str, value: str, end_date: Column
    ) -> None:
        super().__init__(rows, [week_col], value)
        self._week = week_col
        self._last = end_date

    @property
    def _values(self) -> DataFrame:
        return self._rows

    def _is_short(self) -> bool:
        return False

    def _members(self, values: DataFrame, bands: DataFrame) -> DataFrame:
        return values.join(bands, "band", "left_semi")

    def _tally_bands(self, values: DataFrame) -> DataFrame:
        week = col(self._week)
        band_window = Window.partitionBy("band").orderBy(self._week)
        cumulative_cols = {
            name: agg.over(band_window) for name, agg in _merge_stats_exprs().items()
        }
        next_change = lead(week).over(band_window)
        return (
            _aggregate_stats(values, [self._week, "band"])
            .withColumns({**cumulative_cols, "until": date_sub(next_change, 7)})
            .withColumn("until", least("until", self._last))
            .withColumn(self._week, explode(weekly_date_range(week, col("until"))))
        )

    def _tally_parts(self, values: DataFrame, bands: DataFrame) -> DataFrame:
        band_values = self._members(values, bands).withColumnRenamed(
            self._week, "since"
        )
        return (
            _aggregate_stats(band_values, ["since", "band", "part"])
            .join(bands, "band")
            .filter(col("since") <= col(self._week))
            .groupBy(*bands.columns, "part")
            .agg(*alias_columns(_merge_stats_exprs()))
        )


def _with_band(values: DataFrame, resolution: int) -> DataFrame:
    return values.withColumn("band", size_band(col("value"), resolution))


def _aggregate_stats(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return values.groupBy(*keys).agg(
        count("*").alias("n"),
        F.sum("value").alias("total"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _merge_stats_exprs() -> dict[str, Column]:
    return {
        "n": F.sum("n"),
        "total": F.sum("total"),
        "low": F.min("low"),
        "high": F.max("high"),
    }


def _window_frames(
    keys: Sequence[str], order_col: str
) -> tuple[WindowSpec, WindowSpec, WindowSpec]:
    """Return descending frames that end at the previous row, the current row and the last row."""
    descending = Window.partitionBy(*keys).orderBy(desc_nulls_last(order_col))
    frame_ends = (-1, Window.currentRow, Window.unboundedFollowing)
    return tuple(
        descending.rowsBetween(Window.unboundedPreceding, end) for end in frame_ends
    )


def _sum_over(column: Column | str, window: WindowSpec) -> Column:
    return zeroifnull(F.sum(column).over(window))
