"""Tests for stat card text and the JSON export format against hand-computed results."""

from pyspark.sql.functions import col, lit

from quorumscope.plans.summaries.cards import stat_cards
from quorumscope.plans.summaries.charts import to_json_arrays
from tests.support import assert_rows, day


def make_single_row_df(spark, **values):
    return spark.range(1).select(
        *(lit(value).alias(name) for name, value in values.items())
    )


def test_stat_cards_check_threshold_at_two_decimals_and_apply_per_metric_formats(spark):
    march = day("2022-03-07")
    october = day("2022-10-06")
    decentralization_df = make_single_row_df(
        spark,
        nk=1_007,
        nk_peak=4_400,
        nk_peak_date="2022-02",
        nk_decline="-77%",
        top5=32.99,
        top10=33.0,
        owners=2_805,
        owners_peak=5_170,
        owners_peak_date=march,
    )
    security_df = make_single_row_df(
        spark,
        atk_cost=48.25,
        atk_cost_peak=1_066.0,
        tvl=0.35,
        tvl_peak=9.0,
        roi=2.3,
        roi_peak=6.9,
        **{f"{name}_peak_date": october for name in ("atk_cost", "tvl", "roi")},
    )
    expected = [
        ("nk", "1007", "Peak: 4400 (2022-02)", None),
        ("top5", "33.0%", "below 33% threshold", True),
        ("top10", "33.0%", "at/above 33% threshold", False),
        ("owners", "2,805", "Peak: 5,170 (2022-03)", None),
        ("nk_decline", "-77%", "from peak to latest", None),
        ("atk_cost", "48.2M", "Peak: 1066.0M (2022-10)", None),
        ("tvl", "0.3M", "Peak: 9.0M (2022-10)", None),
        ("roi", "2.30", "Peak: 6.90 (2022-10)", None),
    ]
    assert_rows(stat_cards(decentralization_df, security_df), expected)


def test_json_arrays_preserve_null_positions(spark):
    rows = [("2024-03", 2, 100.0), ("2024-01", None, 3.17), ("2024-02", 1, None)]
    series_df = spark.createDataFrame(rows, "ym string, n long, share double")
    expected = [
        ("months", 3, '["2024-01", "2024-02", "2024-03"]'),
        ("counts", 3, "[null, 1, 2]"),
        ("shares", 3, "[3.17, null, 100.0]"),
    ]
    array_columns = {"months": "ym", "counts": "n", "shares": "share"}
    assert_rows(to_json_arrays(series_df, col("ym"), array_columns), expected)
