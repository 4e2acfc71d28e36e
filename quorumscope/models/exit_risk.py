"""Predict which earning owners will earn nothing next month, to warn of a shrinking network."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    log1p,
    zeroifnull,
)

from quorumscope.functions.dates import format_month
from quorumscope.functions.numbers import ratio_if_positive
from quorumscope.models.features import TrainTestSplit
from quorumscope.sources.schemas import OWNER


def exit_risk(split: TrainTestSplit, reg_param: float = 0.005) -> DataFrame:
    """Return the ``exited`` label and predicted ``risk`` for each test month and owner.

    Fits a logistic regression with L2 regularization strength ``reg_param``. If the training set
    does not contain both classes, every owner is assigned the smoothed training exit rate.
    """
    columns = {
        "exited": col("next_pct") == 0,
        "features": array_to_vector(_exit_risk_features()),
    }
    train_df, test_df = (df.withColumns(columns) for df in split)
    n_examples, n_exits = train_df.agg(count("*"), count_if("exited")).first()
    if 0 < n_exits < n_examples:
        labelled_df = train_df.withColumn("label", col("exited").cast("double"))
        test_df = (
            LogisticRegression(regParam=reg_param).fit(labelled_df).transform(test_df)
        )
        risk = vector_to_array("probability")[1]
    else:
        risk = lit((n_exits + 1) / (n_examples + 2))
    return test_df.select(
        format_month().alias("ym"), OWNER, "exited", risk.alias("risk")
    )


def _exit_risk_features() -> Column:
    """Build features for inactivity, declining power, and being too small to earn every month."""
    closing = col("closing_power")
    peak = col("top_power")
    two_week_projection = greatest(
        closing + 2 * (closing - col("earlier_power")), lit(0)
    )
    features = [
        col("silent_days") > 0,
        log1p("dry_days"),
        log1p("earning_days"),
        col("earning_days") / col("days"),
        zeroifnull(ratio_if_positive(closing, peak)),
        zeroifnull(ratio_if_positive(least(two_week_projection, peak), peak)),
        log("months"),
        col("earning_months") / col("months"),
    ]
    return array(*(feature.cast("double") for feature in features))
