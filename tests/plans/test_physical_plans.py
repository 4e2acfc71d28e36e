"""Tests for physical plan regressions that query results alone would not reveal."""

import pytest
from pyspark.sql import DataFrame

from quorumscope.catalog import QUERIES
from tests.support import LARGE_DATA_CONF, settings


@pytest.fixture
def final_plan(spark, sample_dir, capsys, monkeypatch):
    """Return a function that captures a query's executed plans, intermediate writes first."""
    plans = []

    def capture_plan(df: DataFrame) -> DataFrame:
        df.collect()
        df.explain()
        plans.append(capsys.readouterr().out.partition("\n+- == Initial Plan ==")[0])
        return df

    def explain_query(name: str) -> str:
        capture_plan(QUERIES[name](spark, sample_dir))
        return "".join(plans)

    df_class = type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: get_writer(capture_plan(df)))
    )
    return explain_query


def find_file_scans(plan: str, column: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and column in line]


@pytest.mark.parametrize(
    "name",
    [
        "reward_concentration",
        "nakamoto_monthly",
        "decentralization_summary",
        "top_owners_daily",
        "concentration_by_region",
        "owner_rolling_rewards",
        "owner_entry_exit",
        "owner_counts",
    ],
)
def test_fact_table_is_scanned_once_with_column_pruning_and_no_python_udfs(
    final_plan, name
):
    plan = final_plan(name)
    (scan,) = find_file_scans(plan, "block_rewards_fil#")
    assert "pledge_fil" not in scan
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_backfill_derives_run_dates_from_single_fact_table_scan(spark, final_plan):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert (
            len(
                find_file_scans(
                    final_plan("headline_backfill"), "provider_days.parquet"
                )
            )
            == 1
        )


def test_daily_top_k_applies_window_group_limit_before_shuffle(final_plan):
    plan = final_plan("top_k_shares_daily")
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_start_date_filter_is_pushed_down_to_network_scan(final_plan):
    (scan,) = find_file_scans(final_plan("attack_cost_estimate"), "locked_fil")
    assert "GreaterThanOrEqual(date,2020-10-01)" in scan


def test_sheets_are_parsed_once_in_jvm_and_extended_with_equi_join(final_plan):
    plan = final_plan("sheet_files_extension")
    assert plan.count("regexp_extract_all(ltrim(content") == 1
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize(
    ("name", "column", "scans"),
    [
        ("provider_coverage", "[date#", 1),
        ("pledge_runoff", "initial_pledge_fil#", 1),
        ("attack_cost_from_sector_pledges", "initial_pledge_fil#", 2),
        ("consensus_security_with_sheet", "cost_text#", 2),
    ],
)
def test_queries_avoid_redundant_source_scans(
    final_plan, monkeypatch, name, column, scans
):
    monkeypatch.setattr("quorumscope.operators.ladder.ExpandingLadder.crowded", 2)
    assert len(find_file_scans(final_plan(name), column)) == scans


def test_closing_date_filter_is_pushed_down_to_power_waterfall_scan(spark, final_plan):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        (scan,) = find_file_scans(final_plan("owner_power_bridge"), "qa_power_gib#")
    assert "In(date, [2020-07-31," in scan


def test_approx_heavy_owners_avoids_materializing_totals_and_joining_all_providers_twice(
    spark, sample_dir, monkeypatch, tmp_path
):
    monkeypatch.setattr("quorumscope.operators.joins.BROADCAST_ROWS", 0)
    with settings(spark, LARGE_DATA_CONF):
        monkeypatch.setattr(
            "quorumscope.scratch.shared_folder", lambda _: str(tmp_path)
        )
        QUERIES["approx_heavy_owners"](spark, sample_dir)
    scratch_dfs = [
        spark.read.parquet(str(folder)) for folder in tmp_path.glob("*/content")
    ]
    assert not any("rewards" in df.columns for df in scratch_dfs)
    candidate_count, total_count = sorted(
        df.count() for df in scratch_dfs if "copies" in df.columns
    )
    assert candidate_count < total_count
