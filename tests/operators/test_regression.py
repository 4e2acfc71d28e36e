import pytest
from pyspark.sql.functions import col, lit

from quorumscope.operators.regression import fit_least_absolute_deviations


def test_fit_is_robust_to_outliers(spark):
    rows = [
        (n, n % 7, 2 * n - 3 * (n % 7) + (500 if n % 10 == 0 else 0))
        for n in range(1, 200)
    ]
    train_df = spark.createDataFrame(rows, "a long, b long, y long")
    features = [col("a"), col("b")]
    coefficients = fit_least_absolute_deviations(
        train_df, features, col("y"), lit(1.0), tolerance=1e-4
    )
    assert coefficients == pytest.approx([2, -3], abs=0.01)


def test_duplicate_features_split_coefficient_equally(spark):
    x = col("id")
    coefficients = fit_least_absolute_deviations(spark.range(1, 9), [x, x], 4 * x, x)
    assert coefficients == pytest.approx([2, 2])
