"""Tests for owner metrics on a small network against hand-computed results.

Owner A has two providers, B and C share an account, Z never reports a reward, and one provider has
no owner. Rewards sum to 100 on each of the first two dates, so they equal the percentage shares.
"""

import pytest

from quorumscope.catalog import QUERIES
from quorumscope.sources.schemas import PROVIDER_DAYS, PROVIDERS
from tests.support import assert_rows, day, write_table

MONDAY = day("2024-01-29")
THURSDAY = day("2024-02-01")
# Two later Mondays: one with only a zero reward, and one with only a null reward.
IDLE, BLANK = day("2024-02-26"), day("2024-03-04")
JAN, FEB, MAR = "2024-01", "2024-02", "2024-03"

LISTING_ROWS = [
    ("a1", "A", "w1", None, " Asia "),
    ("a2", "A", "w2", None, "Europe"),
    ("b", "B", "w3", ["shared"], "asia"),
    ("c", "C", "shared", None, None),
    ("n", None, "w4", None, ""),
    ("z", "Z", "w5", None, "Europe"),
]
# Date, provider, reward, power and pledge.
FACT_ROWS = [
    (MONDAY, "a1", 20, 10),
    (MONDAY, "a2", 10, 10),
    (MONDAY, "b", 30, 40),
    (MONDAY, "c", 25, 20),
    (MONDAY, "n", 15, 20),
    (MONDAY, "z", None, None),
    (MONDAY, "unlisted", 999, 999),
    (THURSDAY, "a1", 10, 0, 10),
    (THURSDAY, "a1", 10, 0, 10),
    (THURSDAY, "b", 80, 0, 47),
    (THURSDAY, "c", 0, 0, None),
    (IDLE, "a1", 0, 5),
    (BLANK, "b", None, None),
    (None, "c", 999, 999, 999),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("network")
    write_table(data_dir, PROVIDERS, LISTING_ROWS)
    write_table(data_dir, PROVIDER_DAYS, FACT_ROWS)
    return lambda name: QUERIES[name](spark, str(data_dir))


def month_start(month: str):
    return day(f"{month}-01")


def test_top_owners_breaks_ties_by_id_and_includes_owners_without_rewards(run):
    expected = [
        (MONDAY, 1, "A", 30.0, 30.0),
        (MONDAY, 2, "B", 30.0, 30.0),
        (MONDAY, 3, "C", 25.0, 25.0),
        (MONDAY, 4, None, 15.0, 15.0),
        (MONDAY, 5, "Z", None, None),
        (THURSDAY, 1, "B", 80.0, 80.0),
        (THURSDAY, 2, "A", 20.0, 20.0),
        (THURSDAY, 3, "C", 0.0, 0.0),
        (IDLE, 1, "A", 0.0, None),
        (BLANK, 1, "B", None, None),
    ]
    assert_rows(run("top_owners_daily"), expected)


def test_cumulative_share_accumulates_tied_owners_row_by_row(run):
    expected = [
        (JAN, "A", 30.0, 1, 30.0, 30.0, 5),
        (JAN, "B", 30.0, 2, 30.0, 60.0, 5),
        (JAN, "C", 25.0, 3, 25.0, 85.0, 5),
        (JAN, None, 15.0, 4, 15.0, 100.0, 5),
        (JAN, "Z", None, 5, None, 100.0, 5),
        (FEB, "B", 80.0, 1, 80.0, 80.0, 3),
        (FEB, "A", 20.0, 2, 20.0, 100.0, 3),
        (FEB, "C", 0.0, 3, 0.0, 100.0, 3),
        (MAR, "B", None, 1, None, None, 1),
    ]
    assert_rows(run("monthly_owner_shares"), expected)


def test_owner_counts_include_owners_without_rewards_and_ignore_duplicates(run):
    expected = [
        ("day", MONDAY, 5, 4, 6),
        ("day", THURSDAY, 3, 2, 3),
        ("day", IDLE, 1, 0, 1),
        ("day", BLANK, 1, 0, 1),
        ("month", month_start(JAN), 5, 4, 6),
        ("month", month_start(FEB), 3, 2, 3),
        ("month", month_start(MAR), 1, 0, 1),
    ]
    assert_rows(run("owner_counts"), expected)


def test_threshold_sweep_aggregates_week_across_month_boundary(run):
    null_coefficients = (None, None, None)
    periods = [
        ("day", MONDAY, (2, 2, 3), 5),
        ("day", THURSDAY, (1, 1, 1), 3),
        ("day", IDLE, null_coefficients, 1),
        ("day", BLANK, null_coefficients, 1),
        ("week", MONDAY, (1, 1, 2), 5),
        ("week", IDLE, null_coefficients, 1),
        ("week", BLANK, null_coefficients, 1),
        ("month", month_start(JAN), (2, 2, 3), 5),
        ("month", month_start(FEB), (1, 1, 1), 3),
        ("month", month_start(MAR), null_coefficients, 1),
        ("year", month_start(JAN), (1, 1, 2), 5),
    ]
    expected = [
        (grain, period, threshold, coefficient, owner_count)
        for grain, period, coefficients, owner_count in periods
        for threshold, coefficient in zip((33, 51, 67), coefficients, strict=True)
    ]
    assert_rows(run("nakamoto_threshold_sweep"), expected)


def test_pooled_window_includes_owners_absent_on_window_end_date(run):
    expected = [
        (MONDAY, 5, 30.0, 100.0, 100.0, 2),
        (IDLE, 5, 55.0, 100.0, 100.0, 1),
        (BLANK, 2, None, None, None, None),
    ]
    assert_rows(run("pooled_30d_concentration"), expected)


def test_region_names_are_normalized_and_owners_are_counted_per_region(run):
    expected = [
        (JAN, "asia", 50.0, 50.0, 2, 60.0, 1),
        (JAN, "europe", 10.0, 10.0, 2, 100.0, 1),
        (JAN, "unknown", 40.0, 40.0, 2, 62.5, 1),
        (FEB, "asia", 100.0, 100.0, 2, 80.0, 1),
        (FEB, "unknown", 0.0, 0.0, 1, None, None),
        (MAR, "asia", 0.0, None, 1, None, None),
    ]
    assert_rows(run("concentration_by_region"), expected)


def test_provider_count_exceeds_owner_count_only_when_reporting_providers_share_owner(
    run,
):
    expected = [
        (JAN, "provider", 6, 100.0, 2),
        (JAN, "owner", 5, 100.0, 2),
        (FEB, "provider", 3, 100.0, 1),
        (FEB, "owner", 3, 100.0, 1),
        (MAR, "provider", 1, None, None),
        (MAR, "owner", 1, None, None),
    ]
    assert_rows(run("provider_vs_owner_concentration"), expected)


def test_power_concentration_ignores_rewards(run):
    expected = [
        (MONDAY, 100, 4, 40.0, 100.0, 100.0, 1),
        (THURSDAY, 0, 0, None, None, None, None),
        (IDLE, 5, 1, 100.0, 100.0, 100.0, 1),
        (BLANK, 0, 0, None, None, None, None),
    ]
    assert_rows(run("power_concentration_daily"), expected)


def test_null_rewards_count_toward_window_frame_but_not_rolling_means(run):
    expected = [
        ("A", MONDAY, 1, 30.0, 30.0),
        ("A", THURSDAY, 2, 25.0, 25.0),
        ("A", IDLE, 3, 50 / 3, 25.0),
        ("B", MONDAY, 1, 30.0, 30.0),
        ("B", THURSDAY, 2, 55.0, 55.0),
        ("B", BLANK, 3, 55.0, 55.0),
        ("C", MONDAY, 1, 25.0, 25.0),
        ("C", THURSDAY, 2, 12.5, 12.5),
        (None, MONDAY, 1, 15.0, 15.0),
        ("Z", MONDAY, 1, None, None),
    ]
    assert_rows(run("owner_rolling_rewards"), expected)


def test_decline_is_null_when_latest_month_rewards_are_null(run):
    expected = [
        ("A", 2, JAN, FEB, 20.0, 30.0, JAN, 33),
        ("B", 3, JAN, MAR, None, 80.0, FEB, None),
        ("C", 2, JAN, FEB, 0.0, 25.0, JAN, 100),
        (None, 1, JAN, JAN, 15.0, 15.0, JAN, 0),
        ("Z", 1, JAN, JAN, None, None, None, None),
    ]
    assert_rows(run("owner_latest_vs_peak"), expected)


def test_expected_rewards_are_zero_for_days_without_power(run):
    expected = [
        (JAN, "A", 30.0, 20.0, 1.5),
        (JAN, "B", 30.0, 40.0, 0.75),
        (JAN, "C", 25.0, 20.0, 1.25),
        (JAN, None, 15.0, 20.0, 0.75),
        (JAN, "Z", 0.0, 0.0, None),
        (FEB, "A", 20.0, 0.0, None),
        (FEB, "B", 80.0, 0.0, None),
        (FEB, "C", 0.0, 0.0, None),
        (MAR, "B", 0.0, 0.0, None),
    ]
    assert_rows(run("owner_rewards_vs_power"), expected)


def test_cohort_size_and_retention_count_only_earning_owners(run):
    assert_rows(
        run("owner_cohort_retention"),
        [(JAN, JAN, 4, 4, 100.0), (JAN, FEB, 4, 2, 100.0)],
    )


def test_insiders_above_attack_threshold_need_no_extra_pledge(run):
    coalitions = [(0, 0.0, 33.0), (1, 47.0, 0.0), (5, 67.0, 0.0), (10, 67.0, 0.0)]
    expected = [
        (THURSDAY, size, 67.0, pledge, shortfall)
        for size, pledge, shortfall in coalitions
    ]
    assert_rows(run("insider_attack_cost"), expected)
