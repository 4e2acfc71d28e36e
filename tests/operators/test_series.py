from quorumscope.operators.series import (
    fill_missing_months,
    latest_and_peak,
    next_month_value,
    previous_month_value,
)
from tests.support import assert_rows, day

JANUARY, FEBRUARY, MARCH, APRIL = (day(f"2024-0{month}-01") for month in range(1, 5))


def test_latest_and_peak_uses_earliest_peak_and_allows_null_latest(spark):
    rows = [(MARCH, 7), (APRIL, None), (FEBRUARY, 7), (JANUARY, None)]
    series_df = spark.createDataFrame(rows, "month date, n long")
    assert_rows(series_df.agg(*latest_and_peak("n", "month")), [(None, 7, FEBRUARY)])


def test_lag_and_lead_use_calendar_months_not_adjacent_rows(spark):
    series_df = spark.createDataFrame(
        [(JANUARY, 1), (FEBRUARY, 2), (APRIL, 4)], "month date, n long"
    )
    lag_lead_df = series_df.select(
        "n", previous_month_value("n"), next_month_value("n")
    )
    assert_rows(lag_lead_df, [(1, None, 2), (2, 1, None), (4, None, None)])


def test_missing_months_are_filled_with_zero(spark):
    series_df = spark.createDataFrame([(JANUARY, 1), (APRIL, 4)], "month date, n long")
    assert_rows(
        fill_missing_months(series_df),
        [(JANUARY, 1), (FEBRUARY, 0), (MARCH, 0), (APRIL, 4)],
    )
