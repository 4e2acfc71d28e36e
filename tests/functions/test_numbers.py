import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from quorumscope.functions import arrays
from quorumscope.functions.numbers import (
    decline_percent,
    percent,
    meets_threshold,
    round_exact,
)
from tests.support import assert_rows, collect_rows


def rounding_edge_cases(places: int) -> np.ndarray:
    """Return decimal midpoints, adjacent floats, exact binary ties and values of all magnitudes."""
    rng = np.random.default_rng(1)
    steps = np.concatenate([np.arange(-5_000, 5_000), rng.integers(0, 10**15, 5_000)])
    midpoints = (steps + 0.5) / 10**places
    random_values = rng.uniform(-1, 1, 20_000) * 10.0 ** rng.integers(-6, 20, 20_000)
    extremes = [0.0, 5e-324, 1e300, -1e300, 2.0**46, 2.0**53]
    neighbours = [np.nextafter(midpoints, direction) for direction in (-np.inf, np.inf)]
    return np.concatenate(
        [midpoints, *neighbours, np.arange(-999, 999) / 8, random_values, extremes]
    )


@pytest.mark.parametrize("places", [0, 1, 2, 3])
def test_round_exact_matches_python_round(spark, places):
    values = rounding_edge_cases(places)
    expected = [round(value, places) for value in values.tolist()]
    df = spark.createDataFrame(pa.table({"x": values})).repartition(2)
    rounded = dict(collect_rows(df.select("x", round_exact(col("x"), places))))
    assert [rounded[value] for value in values.tolist()] == expected
    assert arrays.round_exact(values, places).tolist() == expected


def test_round_exact_preserves_null_and_max_double(spark):
    df = spark.createDataFrame([(None,), (1.7976931348623157e308,)], "x double")
    assert_rows(df.select(round_exact(col("x"))), df.collect())


def test_meets_threshold_is_inclusive_and_requires_positive_total(spark):
    cases = [
        (29.0, 100.0, True),
        (28.0, 100.0, False),
        (0.0, 0.0, False),
        (1.0, -1.0, False),
    ]
    df = spark.createDataFrame(cases, "part double, total double, reached boolean")
    assert_rows(
        df.withColumn("reached", meets_threshold(col("part"), col("total"), 29)), cases
    )


def test_percent_is_null_for_non_positive_total(spark):
    cases = [(1.0, 4.0, 25.0), (1.0, 0.0, None), (1.0, -4.0, None), (None, 4.0, None)]
    df = spark.createDataFrame(cases, "part double, total double, pct double")
    assert_rows(df.withColumn("pct", percent(col("part"), col("total"))), cases)


def test_decline_percent_rounds_half_to_even(spark):
    cases = [(7, 8, 12), (5, 8, 38), (8, 8, 0), (None, 8, None), (0, 0, None)]
    df = spark.createDataFrame(cases, "latest long, peak long, decline long")
    assert_rows(
        df.withColumn("decline", decline_percent(col("latest"), col("peak"))), cases
    )
