from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest

from quorumscope.models.regimes import (
    find_optimal_breakpoints,
    detect_concentration_eras,
)
from tests.support import assert_rows, day


def sum_squared_errors(values, breakpoints) -> float:
    return sum(
        values[start:end].var() * (end - start) for start, end in pairwise(breakpoints)
    )


@pytest.mark.parametrize("seed", range(5))
def test_breakpoints_match_brute_force(seed):
    values = np.random.default_rng(seed).normal(size=24).cumsum()
    candidates = ([0, *interior, 24] for interior in combinations(range(24), 3))
    feasible = [
        breakpoints for breakpoints in candidates if min(np.diff(breakpoints)) >= 4
    ]
    assert find_optimal_breakpoints(values, 4, 4) == min(
        feasible, key=lambda breakpoints: sum_squared_errors(values, breakpoints)
    )


def test_era_detection_skips_nulls_and_short_series(spark):
    dates = [day("2024-01-01") + timedelta(days=offset) for offset in range(8)]
    top1 = [10.0, 12.0, None, 11.0, 40.0, 40.0, 40.0, 44.0]
    top5 = [50.0] * 5 + [None] * 3
    rows = list(zip(dates, top1, top5, strict=True))[::-1]
    shares_df = spark.createDataFrame(rows, "date date, top1 double, top5 double")
    expected = [
        ("top1", 1, dates[0], dates[3], 3, 11.0),
        ("top1", 2, dates[4], dates[7], 4, 41.0),
    ]
    assert_rows(detect_concentration_eras(shares_df, eras=2, shortest=3), expected)


def test_default_era_detection_recovers_true_change_points(spark):
    segments = [(10.0, 30), (20.0, 45), (15.0, 31), (40.0, 60), (30.0, 34)]
    values = [level for level, days in segments for _ in range(days)]
    rows = [
        (day("2023-01-01") + timedelta(days=n), value) for n, value in enumerate(values)
    ]
    eras_df = detect_concentration_eras(
        spark.createDataFrame(rows, "date date, top1 double")
    )
    expected = [(era, *segment) for era, segment in enumerate(segments, 1)]
    assert_rows(eras_df.select("era", "mean_pct", "samples"), expected)
