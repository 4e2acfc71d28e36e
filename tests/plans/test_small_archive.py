"""Tests for security metrics on two short cost sheets and six sectors, with hand-computed results."""

from datetime import timedelta

import pytest

from quorumscope.catalog import QUERIES
from quorumscope.sources.schemas import NETWORK_DAYS, SECTOR_PLEDGES, SHEET_FILES
from quorumscope.sources.sheets import HEADERS
from tests.support import assert_rows, day, write_table

DAY = timedelta(days=1)
FIRST, SECOND, THIRD, FOURTH = (day("2020-10-01") + 7 * week * DAY for week in range(4))
ATTACK_MULTIPLE = 33 / 67

# Date, cost in FIL and value locked in millions. The second sheet is unsorted and repeats a date.
SHEET_ROWS = {
    1: [(FIRST, 1e6, 10), (SECOND, 3e6, 20)],
    2: [(SECOND, 9e6, 0), (SECOND, 5e6, 0), (FIRST, 2e6, 0)],
}
# Date, value locked, collateral and power (equivalent to 67 million sectors).
NETWORK_ROWS = [
    (FIRST, 10e6, 6.7e6, 32 * 67_000_000),
    (THIRD, 40e6, 67e6, 32 * 67_000_000),
    (THIRD + DAY, 50e6, 67e6, 32 * 67_000_000),
    (FOURTH, None, None, None),
]
# Activation date, pledge, expiry date and power.
SECTOR_ROWS = [
    (FIRST - DAY, 6, None, 64),
    (FIRST, 1, THIRD, 32),
    (SECOND, None, None, 32),
    (SECOND, 9, SECOND, 0),
    (THIRD, 60, THIRD + 180 * DAY, 32),
    (None, 5, None, 32),
]


def as_csv(records: list[tuple]) -> str:
    return "\n".join(
        ",".join(map(str, cells)) for cells in [HEADERS.values(), *records]
    )


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("archive")
    write_table(
        data_dir,
        SHEET_FILES,
        [(n, None, as_csv(rows)) for n, rows in SHEET_ROWS.items()],
    )
    write_table(data_dir, NETWORK_DAYS, NETWORK_ROWS)
    write_table(data_dir, SECTOR_PLEDGES, SECTOR_ROWS)
    return lambda name: QUERIES[name](spark, str(data_dir))


def test_sheets_are_extrapolated_from_last_record_not_latest_date(run):
    expected = [
        (1, SECOND, THIRD, 6.0, 40.0, 6.67),
        (1, SECOND, FOURTH, None, None, None),
        (2, FIRST, THIRD, 2.0, 40.0, 20.0),
        (2, FIRST, FOURTH, None, None, None),
    ]
    assert_rows(run("sheet_files_extension"), expected)


def test_backtest_keeps_duplicate_target_dates_and_excludes_same_date_pairs(run):
    """Both sheets predict 2 for the second week; the reported values are 3, 9 and 5."""
    assert_rows(run("extension_backtest"), [(1, 3, 2, 0, 3, (1 + 7 + 3) / 3, 7.0)])


def test_estimate_gap_uses_last_record_per_sheet_and_date(run):
    expected = [
        (FIRST, 2, 1.0, 1.5, 2.0, 3.3, 2.2),
        (SECOND, 2, 3.0, 4.0, 5.0, None, None),
        (THIRD, 0, None, None, None, 33.0, None),
        (FOURTH, 0, None, None, None, None, None),
    ]
    assert_rows(run("sheet_vs_estimate_gap"), expected)


def test_trend_fit_requires_two_distinct_values_and_predicts_at_latest_known_value(run):
    expected = [(1, 2, -1.0, 0.2, 1.0, 9.0), (2, 3, None, None, None, None)]
    assert_rows(run("attack_cost_trend_fit"), expected)


def test_median_pledge_includes_expired_sectors_and_is_robust_to_outliers(run):
    """Pledges per 32 GiB are 3 and 1, with an outlier of 60 added in the third week."""
    expected = [
        (FIRST, 2, 2.0, 66.0, 10.0, 10 / 66),
        (THIRD, 3, 3.0, 99.0, 40.0, 40 / 99),
        (FOURTH, 3, 3.0, None, None, None),
    ]
    assert_rows(run("attack_cost_from_sector_pledges"), expected)


def test_runoff_excludes_sector_on_expiry_date_and_counts_it_as_expiring_within_180_days(
    run,
):
    weeks = [(FIRST, 2, 7.0, 1.0), (SECOND, 3, 7.0, 1.0), (THIRD, 3, 66.0, 60.0)]
    expected = [
        (
            date,
            sectors,
            pledge,
            expiring,
            pledge * ATTACK_MULTIPLE,
            (pledge - expiring) * ATTACK_MULTIPLE,
        )
        for date, sectors, pledge, expiring in weeks
    ]
    assert_rows(run("pledge_runoff"), expected)
