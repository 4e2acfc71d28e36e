"""Median regression, which MLlib lacks, implemented with DataFrame aggregations."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, try_divide, zeroifnull

# Lower bound on a residual, as a fraction of its row's scale, to keep the weights bounded.
_MIN_RESIDUAL = 0.02


def linear_combination(
    coefficients: Sequence[float], features: Sequence[Column]
) -> Column:
    """Return the dot product of the coefficients and the features."""
    return sum((c * x for c, x in zip(coefficients, features, strict=True)), lit(0.0))


def fit_least_absolute_deviations(
    training_df: DataFrame,
    features: Sequence[Column],
    target: Column,
    scale: Column,
    tolerance: float = 1e-3,
) -> list[float]:
    """Fit coefficients, without an intercept, that approximately minimize total absolute error.

    Uses iteratively reweighted least squares (IRLS). Each iteration weights rows by the inverse of
    their previous residual, initialized to the row's positive ``scale``. Only the normal equations,
    a few dozen numbers, are collected to the driver. Iteration stops when the relative decrease in
    loss falls below ``tolerance``. All coefficients are 0 for empty input.
    """
    feature_names = [f"x{i}" for i in range(len(features))]
    df = training_df.select(*features, target, scale).toDF(*feature_names, "y", "scale")
    xs = [col(name) for name in feature_names]
    y = col("y")
    weighted_sums = [F.sum(x * other * col("weight")) for x in xs for other in (*xs, y)]

    clipped_residual = col("scale")
    residual = lit(None).cast("double")
    previous_loss = math.inf
    while True:
        weighted = df.withColumn("weight", try_divide(lit(1), clipped_residual))
        totals = weighted.agg(count("*"), F.sum(residual), *weighted_sums)
        n_rows, loss, *sums = totals.first()
        equations = np.array([value or 0.0 for value in sums]).reshape(len(xs), -1)
        solution, *_ = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-9)
        coefficients = solution.tolist()
        if not n_rows:
            return coefficients
        if loss is not None:
            if not loss < previous_loss * (1 - tolerance):
                return coefficients
            previous_loss = loss
        residual = zeroifnull(F.abs(y - linear_combination(coefficients, xs)))
        clipped_residual = greatest(residual, col("scale") * _MIN_RESIDUAL)
