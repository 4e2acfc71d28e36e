"""Month-end features and next-month labels for earning owners.

Features use no data after their own month, and training labels end with the first test month.
Predictions are therefore point-in-time correct and cannot be changed by later rows.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_diff,
    greatest,
    lit,
    months_between,
    when,
    zeroifnull,
)

from quorumscope.functions.dates import truncate_to_month
from quorumscope.functions.numbers import percent
from quorumscope.operators.joins import join_calendar
from quorumscope.operators.projection import alias_columns, filter_not_null
from quorumscope.operators.series import next_month_value
from quorumscope.plans import attribution
from quorumscope.scratch import materialize
from quorumscope.sources.schemas import OWNER, REWARD

TEST_MONTHS = 12


class TrainTestSplit(NamedTuple):
    """Owner-months split into a training set and a later test set to score."""

    training: DataFrame
    scored: DataFrame


def build_owner_month_features(
    provider_days: DataFrame, providers: DataFrame
) -> DataFrame:
    """Build one row per ``month`` and earning owner, with its share ``pct`` and label ``next_pct``.

    ``days``, ``earning_days``
        number of days on which the owner reported, and on which it earned rewards
    ``silent_days``, ``dry_days``
        days since its last report and last reward, as of the network's last report that month
    ``mean_power``
        its percentage of network power over the whole month
    ``top_power``, ``closing_power``, ``earlier_power``
        its power at peak, at month end and one week earlier, as a percentage of month-end
        network power
    ``months``, ``earning_months``
        cumulative number of months in which it reported, and in which it earned rewards
    """
    owner_months = materialize(_aggregate_monthly_activity(provider_days, providers))
    positive_rewards = when(col("rewards") > 0, col("rewards"))
    network = owner_months.groupBy("month").agg(
        F.sum(positive_rewards).alias("network_rewards"),
        F.sum("mean_power").alias("network_mean"),
        F.sum("closing_power").alias("network_closing"),
    )
    latest = F.max("month").over(Window.partitionBy())
    network = network.withColumn(
        "months_left", months_between(latest, "month").cast("int")
    )

    cumulative_window = Window.partitionBy(OWNER).orderBy("month")
    shares = {
        "pct": _percent_or_zero(positive_rewards, "network_rewards"),
        "mean_power": _percent_or_zero(col("mean_power"), "network_mean"),
        **{
            name: _percent_or_zero(col(name), "network_closing")
            for name in ("top_power", "closing_power", "earlier_power")
        },
    }
    history = {
        "next_pct": zeroifnull(next_month_value("pct", keys=[OWNER])),
        "months": count("*").over(cumulative_window),
        "earning_months": count(positive_rewards).over(cumulative_window),
    }
    return (
        join_calendar(owner_months, network, "month")
        .withColumns(shares)
        .withColumns(history)
        .filter(col("rewards") > 0)
        .drop("network_rewards", "network_mean", "network_closing")
    )


def split_by_time(
    features: DataFrame, test_months: int = TEST_MONTHS
) -> TrainTestSplit:
    """Hold out the last ``test_months`` months with known labels, and train on all earlier ones.

    The final month of data may be incomplete, so the last known label comes from the month before.
    """
    features = materialize(features)
    months_left = col("months_left")
    cutoff = test_months + 1
    return TrainTestSplit(
        features.filter(months_left > cutoff),
        features.filter(months_left.between(2, cutoff)),
    )


def _aggregate_monthly_activity(
    provider_days: DataFrame, providers: DataFrame
) -> DataFrame:
    measures = {
        "rewards": REWARD,
        "power": greatest("qa_power_gib", lit(0)).cast("double"),
    }
    days = attribution.aggregate_owner_days(provider_days, providers, measures)
    days = filter_not_null(days.withColumn("month", truncate_to_month()), ["month"])
    month_ends = days.groupBy("month").agg(F.max("date").alias("end"))

    days_to_end = date_diff("end", "date")
    power = col("power")
    has_reward = col("rewards") > 0
    activity = {
        "rewards": F.sum("rewards"),
        "days": count("*"),
        "earning_days": count_if(has_reward),
        "silent_days": F.min(days_to_end),
        "dry_days": F.min(when(has_reward, days_to_end)),
        "mean_power": F.sum(power),
        "top_power": F.max(power),
        "closing_power": _median_of_three(when(days_to_end < 3, power)),
        "earlier_power": _median_of_three(when(days_to_end.between(7, 9), power)),
    }
    return (
        join_calendar(days, month_ends, "month")
        .groupBy("month", OWNER)
        .agg(*alias_columns(activity))
    )


def _median_of_three(power: Column) -> Column:
    """Return the three-day median with missing days as 0, robust to one lost or doubled report."""
    min_power = when(count(power) == 3, F.min(power)).otherwise(0)
    return zeroifnull(F.sum(power) - F.max(power) - min_power)


def _percent_or_zero(value: Column, total_col: str) -> Column:
    return zeroifnull(percent(value, col(total_col)))
