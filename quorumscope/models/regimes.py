"""Change point detection on daily top-k shares, to date lasting shifts in concentration."""

from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

NUM_ERAS = 5
MIN_ERA_LENGTH = 30

_ERA_SCHEMA = "measure string, era int, first_date date, last_date date, samples long, mean_pct double"


def detect_concentration_eras(
    daily_shares: DataFrame, eras: int = NUM_ERAS, shortest: int = MIN_ERA_LENGTH
) -> DataFrame:
    """Split each ``top<k>`` series into ``eras`` segments, minimizing within-segment squared error.

    The input is already aggregated to one value per date, so the date range bounds each task's
    size. A series too short for that many eras of at least ``shortest`` values produces no rows.
    """

    def summarize_eras(series: pd.DataFrame) -> pd.DataFrame:
        measure, dates, shares = series.sort_values("date")[
            ["measure", "date", "share"]
        ].values.T
        breakpoints = find_optimal_breakpoints(shares.astype(float), eras, shortest)
        return pd.DataFrame(
            (
                measure[0],
                era,
                dates[start],
                dates[end - 1],
                end - start,
                shares[start:end].mean(),
            )
            for era, (start, end) in enumerate(pairwise(breakpoints), start=1)
        )

    measures = [name for name in daily_shares.columns if name.startswith("top")]
    unpivoted = daily_shares.unpivot("date", measures, "measure", "share")
    by_measure = unpivoted.where(col("share").isNotNull()).groupBy("measure")
    return by_measure.applyInPandas(summarize_eras, _ERA_SCHEMA)


def find_optimal_breakpoints(
    values: np.ndarray, n_segments: int, shortest: int
) -> list[int]:
    """Return the breakpoints, from 0 to ``len(values)``, minimizing within-segment squared error.

    Uses dynamic programming to find the global optimum. Returns an empty list if the series is too
    short for ``n_segments`` segments of at least ``shortest`` values.
    """
    n = len(values)
    if n < n_segments * shortest:
        return []
    # Minimizing squared error is equivalent to maximizing the segments' total sum ** 2 / length.
    sums = np.concatenate([[0.0], np.cumsum(values - values.mean())])
    gain = np.full((n_segments + 1, n + 1), -np.inf)
    gain[0, 0] = 0.0
    last_start = np.zeros(gain.shape, dtype=int)
    for end in range(shortest, n + 1):
        starts = np.arange(end - shortest + 1)
        candidates = gain[:-1, starts] + (sums[end] - sums[starts]) ** 2 / (
            end - starts
        )
        gain[1:, end], last_start[1:, end] = candidates.max(axis=1), candidates.argmax(
            axis=1
        )

    breakpoints = [n]
    for segment in range(n_segments, 0, -1):
        breakpoints.append(int(last_start[segment, breakpoints[-1]]))
    return breakpoints[::-1]
