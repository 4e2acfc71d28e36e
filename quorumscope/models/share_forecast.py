"""Forecast each owner's share of next month's rewards, as an early indicator of concentration."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit

from quorumscope.functions.dates import format_month
from quorumscope.models.features import TrainTestSplit
from quorumscope.operators.regression import (
    fit_least_absolute_deviations,
    linear_combination,
)
from quorumscope.sources.schemas import OWNER


def share_forecast(split: TrainTestSplit) -> DataFrame:
    """Return ``pct``, the actual ``next_pct`` and ``forecast_pct`` for each test month and owner.

    Rewards track power, so month-end power predicts the next month better than current rewards do.
    The model fits the change in share with median regression, so it defaults to "no change" when
    the features carry no signal.
    """
    pct, zero = col("pct"), lit(0.0)
    weekly_change = col("closing_power") - col("earlier_power")
    features = [
        pct,
        col("mean_power"),
        col("closing_power"),
        least(greatest(weekly_change, zero), col("closing_power")),
        greatest(least(weekly_change, zero), -col("closing_power") / 2),
    ]
    coefficients = fit_least_absolute_deviations(
        split.training, features, col("next_pct") - pct, scale=pct
    )
    forecast = least(
        greatest(pct + linear_combination(coefficients, features), zero), lit(100.0)
    )
    return split.scored.select(
        format_month().alias("ym"),
        OWNER,
        "pct",
        "next_pct",
        forecast.alias("forecast_pct"),
    )
