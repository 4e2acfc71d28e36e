import json
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest

from quorumscope.jobs.report import ReportSources, publish_report, read_published_series
from quorumscope.plans.summaries.report import (
    SERIES_PERIOD_COLUMNS,
    ReportSettings,
    health_report,
)
from quorumscope.sources.schemas import (
    NETWORK_DAYS,
    PROVIDER_DAYS,
    PROVIDERS,
    SchemaError,
)
from quorumscope.sources.sheets import HEADERS
from quorumscope.sources.store import TableStore
from quorumscope.sources.tables import Tables
from quorumscope.sql_definitions import sql_definition
from tests.support import (
    assert_matches_sql,
    assert_rows,
    day,
    make_source_df,
    collect_rows,
    write_table,
)

RUN_TIME = datetime(2021, 3, 1, 6, tzinfo=UTC)


@pytest.fixture(scope="module")
def sources(spark, awkward_dir):
    return ReportSources.in_folder(Tables(spark, awkward_dir))


@pytest.fixture(scope="module")
def report(spark, sources, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("report"))
    publish_report(spark, sources, output_dir, RUN_TIME)
    return TableStore(spark, output_dir)


def test_report_records_method_and_timestamp(report):
    assert report.properties == {
        "method": "approx",
        "generated_at": "2021-03-01 06:00 UTC",
    }
    expected = [(name, "2021-03-01 06:00 UTC") for name in SERIES_PERIOD_COLUMNS]
    assert_rows(report.read("coverage").select("series", "generated_at"), expected)


@pytest.mark.parametrize("table", ["decentralization_summary", "stat_cards"])
def test_published_summaries_match_sql_definitions(report, awkward_dir, table):
    assert_matches_sql(report.read(table), awkward_dir, sql_definition(table))


def test_chart_data_is_written_as_single_json_lines_file(report):
    (file,) = Path(*report.folders("chart_series")).glob("part-*")
    records = map(json.loads, file.read_text(encoding="utf-8").splitlines())
    series = {record["name"]: record["values"] for record in records}
    assert len(series) == 13
    monthly_rows = zip(
        series["nkMonths"], series["nk33"], series["nkOwners"], strict=True
    )
    assert list(monthly_rows) == sorted(collect_rows(report.read("nakamoto")))


def test_interrupted_run_preserves_report_and_rerun_overwrites_it(
    spark, sources, report, tmp_path
):
    sheet_path = tmp_path / "sheet.csv"
    sheet_path.write_text(
        ",".join(HEADERS.values()) + '\n2021-02-25,"3,000,000",6,2', "utf-8-sig"
    )
    sources_with_sheet = replace(sources, cost_sheet=str(sheet_path))
    before = collect_rows(read_published_series(report))

    def interrupt_after_security(table: str) -> None:
        if table == "security":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        publish_report(
            spark, sources_with_sheet, report.root, on_written=interrupt_after_security
        )
    assert_rows(read_published_series(TableStore(spark, report.root)), before)
    assert TableStore(spark, report.root).obsolete_folders() == []

    publish_report(spark, sources_with_sheet, report.root)
    metrics = {"attack_cost_m": 3.0, "tvl_m": 6.0, "roi": 2.0}
    after = [row for row in before if row[0] != "security"]
    after += [("security", "2021-02-25", *metric, "csv") for metric in metrics.items()]
    assert_rows(read_published_series(TableStore(spark, report.root)), after)


def test_first_series_is_written_before_fact_table_scan(
    spark, sources, tmp_path, stored_steps
):
    def interrupt(table: str) -> None:
        raise InterruptedError(f"{table} after {len(stored_steps())} stored steps")

    with pytest.raises(InterruptedError, match="security after 0 stored steps"):
        publish_report(spark, sources, str(tmp_path), on_written=interrupt)


def test_late_interruption_rolls_back_and_rerun_preserves_edge_case_rows(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "report")
    monday = day("2024-01-01")
    thursday = day("2024-01-04")
    facts = [
        (monday, "p1", 3),
        (monday, "p1", 3),
        (monday, "p2", 1),
        (monday, "p3", None),
    ]
    write_table(data_dir, PROVIDER_DAYS, [*facts, (None, "p1", 9), (monday, None, 9)])
    write_table(
        data_dir,
        PROVIDERS,
        [("p1", "a"), *[("p2", None)] * 2, ("p3", "b"), (None, "c")],
    )
    write_table(
        data_dir, NETWORK_DAYS, [(thursday, None, None)] * 2 + [(None, 1e6, 1e6)]
    )
    sources = ReportSources.in_folder(Tables(spark, str(data_dir)))

    def interrupt_after_nakamoto(table: str) -> None:
        if table == "nakamoto":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        publish_report(spark, sources, output_dir, on_written=interrupt_after_nakamoto)
    interrupted_store = TableStore(spark, output_dir)
    assert list(interrupted_store) == interrupted_store.obsolete_folders() == []

    written_tables = []
    rerun_store = publish_report(
        spark, sources, output_dir, on_written=written_tables.append
    )
    assert sorted(written_tables) == list(rerun_store)
    assert_rows(
        rerun_store.read("concentration").select("date", "top1_30d"), [(monday, 75.0)]
    )
    assert_rows(rerun_store.read("nakamoto"), [("2024-01", 1, 3)])
    assert_rows(
        rerun_store.read("security"), [(thursday, None, None, None, "approx")] * 2
    )


def test_missing_column_fails_before_any_write(spark, sources, tmp_path):
    with pytest.raises(SchemaError, match="network_days: column locked_fil is missing"):
        publish_report(
            spark, replace(sources, network_days=sources.provider_days), str(tmp_path)
        )
    assert list(tmp_path.iterdir()) == []


def test_build_health_report_applies_custom_threshold_across_tables(spark, report):
    provider_ids = [f"p{n}" for n in range(10)]
    tables = health_report(
        make_source_df(
            spark,
            PROVIDER_DAYS,
            [(day("2024-01-01"), provider_id, 1) for provider_id in provider_ids],
        ),
        make_source_df(spark, PROVIDERS, zip(provider_ids, provider_ids, strict=True)),
        make_source_df(spark, NETWORK_DAYS, [(day("2024-01-04"), 102e6, 49e6)]),
        settings=ReportSettings(threshold=51),
    )
    assert sorted(tables) == list(report)
    assert_rows(tables["decentralization_summary"].select("nk", "top5"), [(6, 50.0)])
    assert_rows(tables["security_summary"].select("atk_cost", "roi"), [(51.0, 2.0)])
    card = tables["stat_cards"].filter("card = 'top5'")
    assert_rows(card, [("top5", "50.0%", "below 51% threshold", True)])
    assert_rows(tables["chart_series"].filter("name = 'nk51'"), [("nk51", 1, "[6]")])
