"""Tests for security metrics against hand-computed results. The malformed sheet is synthetic."""

import pytest

from quorumscope.plans.security import attack_cost, backtest, cleaning
from quorumscope.plans.summaries.peaks import security_summary
from quorumscope.sources.schemas import COST_SHEET, NETWORK_DAYS
from quorumscope.sources.sheets import read_cost_sheet
from quorumscope.sources.tables import Tables
from quorumscope.sql_definitions import sql_definition
from tests.support import assert_matches_sql, assert_rows, day, make_source_df

NETWORK_ROWS = [
    (day("2020-09-24"), 10e6, 5e6),
    (day("2020-10-01"), 99e6, 67e6),
    (day("2020-10-02"), 500e6, 400e6),
    (day("2020-10-08"), 50e6, 0),
    (day("2020-10-15"), 132e6, 134e6),
    (day("2020-10-22"), 132e6, 67e6),
    (day("2020-10-29"), 90e6, 67e6),
]
SHEET_CSV = """\
stateTime,Cost of the 33% attack (FIL),Total FIL Locked (M FIL),33% attack ROI (TVL/Cost)
2020-10-01,"20,000,000",-100,5
2020-10-02,"21,000,000",101,4.8
2020-10-08,#DIV/0!,100,1
2020-10-08,#REF!,100,1
2020-10-08,"22,000,000",,1
2020-10-08,"22,000,000",100,n/a
,"22,000,000",100,1
08/10/2020,"22,000,000",100,1
2020-10-08,"25,000,000",110,#DIV/0!
 2020-10-15 ,"30,004,000",120.004,4
"""


@pytest.fixture
def network(spark):
    return make_source_df(spark, NETWORK_DAYS, NETWORK_ROWS)


@pytest.fixture
def sheet(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(SHEET_CSV, encoding="utf-8-sig")
    return read_cost_sheet(spark, str(tmp_path / "sheet.csv"))


def test_estimate_keeps_only_thursdays_from_start_date(network):
    expected = [
        (day("2020-10-01"), 33.0, 99.0, 3.0, "approx"),
        (day("2020-10-08"), 0.0, 50.0, None, "approx"),
        (day("2020-10-15"), 66.0, 132.0, 2.0, "approx"),
        (day("2020-10-22"), 33.0, 132.0, 4.0, "approx"),
        (day("2020-10-29"), 33.0, 90.0, 2.73, "approx"),
    ]
    assert_rows(attack_cost.consensus_security(network), expected)


def test_summary_uses_earliest_date_for_tied_peaks(network):
    cost = (33.0, 66.0, day("2020-10-15"))
    tvl = (90.0, 132.0, day("2020-10-15"))
    roi = (2.73, 4.0, day("2020-10-22"))
    summary_df = security_summary(attack_cost.consensus_security(network), "approx")
    assert_rows(summary_df, [("approx", *cost, *tvl, *roi)])


def test_sheet_is_cleaned_and_extrapolated_from_last_row(sheet, network):
    expected = [
        (day("2020-10-01"), 20.0, 100.0, 5.0, "csv", "sheet", 1),
        (day("2020-10-08"), 25.0, 110.0, None, "csv", "sheet", 9),
        (day("2020-10-15"), 30.0, 120.0, 4.0, "csv", "sheet", 10),
        (day("2020-10-22"), 33.0, 132.0, 4.0, "csv", "extension", None),
        (day("2020-10-29"), 22.5, 90.0, 4.0, "csv", "extension", None),
    ]
    assert_rows(attack_cost.consensus_security(network, sheet), expected)


def test_rejected_records_report_first_validation_error(sheet):
    expected = [
        (3, "no_cost", "#DIV/0!"),
        (4, "bad_cost", "#REF!"),
        (5, "bad_locked", ""),
        (6, "bad_roi", "n/a"),
        (7, "no_date", ""),
        (8, "bad_date", "08/10/2020"),
    ]
    assert_rows(cleaning.get_rejected_records(sheet), expected)


@pytest.mark.parametrize(
    ("cost", "locked", "expected"),
    [
        ("30e6", "0", [(30.0, 4.4), (30.0, 3.0)]),
        ("0", "120", [(0.0, None), (0.0, None)]),
        ("n/a", "120", []),
    ],
)
def test_extrapolation_handles_zero_or_missing_anchor(
    spark, network, cost, locked, expected
):
    sheet_df = make_source_df(spark, COST_SHEET, [(1, "2020-10-15", cost, locked, "")])
    extension_df = attack_cost.security_from_sheet(sheet_df, network).filter(
        "origin = 'extension'"
    )
    assert_rows(extension_df.select("attack_cost_m", "roi"), expected)


def test_backtest_is_independent_of_block_size(spark, awkward_dir):
    cleaned_df = cleaning.clean_files(Tables(spark, awkward_dir).sheet_files())
    errors_df = backtest.extrapolation_errors(cleaned_df, block_rows=3)
    assert_matches_sql(errors_df, awkward_dir, sql_definition("extension_backtest"))
