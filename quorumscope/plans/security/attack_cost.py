"""Weekly security series: attack cost and total value locked (TVL) in millions, and their ratio."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from quorumscope.functions.dates import (
    WeeklySampling,
    weekly_date_range,
    weekday_on_or_after,
)
from quorumscope.functions.numbers import (
    attack_multiplier,
    to_millions,
    ratio_if_positive,
    round_exact,
)
from quorumscope.operators.series import sort_series
from quorumscope.parameters import ATTACK_THRESHOLD, SECURITY_SAMPLING
from quorumscope.plans.security.cleaning import clean_records

# Source of a security series: estimated from pledged collateral, or read from a cost sheet.
ESTIMATE_METHOD = "approx"
SHEET_METHOD = "csv"


def consensus_security(
    network_days: DataFrame,
    sheet: DataFrame | None = None,
    threshold: int = ATTACK_THRESHOLD,
    sampling: WeeklySampling = SECURITY_SAMPLING,
) -> DataFrame:
    """Return the sorted security series from the sheet if provided, otherwise from the estimate.

    The two sources are never combined. For a sheet, only the weekday of ``sampling`` applies: the
    start date is ignored and costs are not adjusted for ``threshold``.
    """
    if sheet is None:
        series = estimate_from_pledge(network_days, threshold, sampling)
    else:
        series = security_from_sheet(sheet, network_days, sampling.weekday)
    return sort_series(series, series_order(series))


def estimate_from_pledge(
    network_days: DataFrame,
    threshold: int = ATTACK_THRESHOLD,
    sampling: WeeklySampling = SECURITY_SAMPLING,
) -> DataFrame:
    """Estimate attack cost as the collateral an outsider must add to hold ``threshold`` percent."""
    cost = col("pledge_collateral_fil") * attack_multiplier(threshold)
    tvl = col("locked_fil")
    return network_days.filter(sampling.includes()).select(
        "date",
        round_exact(to_millions(cost)).alias("attack_cost_m"),
        round_exact(to_millions(tvl)).alias("tvl_m"),
        round_exact(try_divide(tvl, cost)).alias("roi"),
        lit(ESTIMATE_METHOD).alias("method"),
    )


def security_from_sheet(
    sheet: DataFrame, network_days: DataFrame, weekday: int = SECURITY_SAMPLING.weekday
) -> DataFrame:
    """Clean the sheet and extrapolate it to the end of the network data.

    The ``origin`` column distinguishes sheet rows from extrapolated rows.
    """
    cleaned = clean_records(sheet, weekday)
    extrapolated = extrapolate_proportionally(
        get_anchor_rows(cleaned, "line_no"), network_days, weekday
    )
    combined = cleaned.withColumn("origin", lit("sheet")).unionByName(
        extrapolated.withColumn("origin", lit("extension")), allowMissingColumns=True
    )
    method = lit(SHEET_METHOD).alias("method")
    return combined.select(
        "date", "attack_cost_m", "tvl_m", "roi", method, "origin", "line_no"
    )


def get_anchor_rows(
    sheet_rows: DataFrame, order_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each sheet's last row by ``order_col``, which may not have the latest date."""
    anchor = struct(
        order_col,
        col("date").alias("anchor_date"),
        col("attack_cost_m").alias("anchor_cost_m"),
        col("tvl_m").alias("anchor_tvl_m"),
    )
    anchors = sheet_rows.groupBy(*keys).agg(F.max(anchor).alias("anchor"))
    return (
        anchors.filter(col("anchor").isNotNull())
        .select(*keys, "anchor.*")
        .drop(order_col)
    )


def extrapolate_proportionally(
    anchors: DataFrame,
    network_days: DataFrame,
    weekday: int = SECURITY_SAMPLING.weekday,
) -> DataFrame:
    """Return one row per anchor and later weekly network row, scaling cost in proportion to TVL.

    Each measure is rounded before the next is derived from it, so readers can cross-check the
    published figures. Each anchor is exploded into its subsequent weeks, which allows an equi-join
    whose cost is proportional to the output size.
    """
    samples = network_days.filter(F.weekday("date") == weekday)
    date_bounds = samples.agg(
        struct(F.min("date").alias("first"), F.max("date").alias("last"))
    )
    start = greatest(
        weekday_on_or_after(date_add("anchor_date", 1), weekday), "span.first"
    )
    anchor_weeks = anchors.withColumn("span", date_bounds.scalar()).select(
        *anchors.columns,
        explode(weekly_date_range(start, col("span.last"))).alias("date")
    )
    weekly_tvl = samples.select(
        "date", round_exact(to_millions(col("locked_fil"))).alias("tvl_m")
    )

    tvl = col("tvl_m")
    anchor_tvl = col("anchor_tvl_m")
    growth = when(anchor_tvl != 0, try_divide(tvl, anchor_tvl)).when(
        tvl.isNotNull(), 1.0
    )
    passthrough_cols = [
        name
        for name in anchors.columns
        if name not in ("anchor_cost_m", "anchor_tvl_m")
    ]
    return (
        anchor_weeks.join(weekly_tvl, "date")
        .withColumn("attack_cost_m", col("anchor_cost_m") * growth)
        .withColumn("attack_cost_m", round_exact(col("attack_cost_m")))
        .withColumn("roi", ratio_if_positive(tvl, col("attack_cost_m")))
        .select(
            *passthrough_cols,
            "date",
            "attack_cost_m",
            "tvl_m",
            round_exact(col("roi")).alias("roi")
        )
    )


def series_order(series: DataFrame) -> Column:
    """Return the sort key for a security series: sheet rows in file order, then the rest by date.

    Ties on date are broken by value, so the order is independent of the storage layout.
    """
    sort_cols = [col(name) for name in ("date", "tvl_m", "attack_cost_m", "roi")]
    if "line_no" not in series.columns:
        return struct(*sort_cols)
    return struct(col("line_no").isNull().alias("is_extension"), "line_no", *sort_cols)
