import csv
import re
from datetime import datetime

import pytest

from quorumscope.catalog import QUERIES
from quorumscope.cli import main
from quorumscope.functions.dates import format_utc_timestamp
from quorumscope.sources.schemas import (
    NETWORK_DAYS,
    PROVIDER_DAYS,
    PROVIDERS,
    REWARD_UPDATES,
)
from tests.support import day, write_table

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_one_line_per_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_report_publishes_from_staged_sources(awkward_dir, tmp_path, capsys):
    main(
        [
            "report",
            awkward_dir,
            str(tmp_path / "report"),
            "--staging",
            str(tmp_path / "staging"),
        ]
    )
    assert "from peak to latest" in capsys.readouterr().out
    main(["show", str(tmp_path / "staging")])
    assert capsys.readouterr().out.splitlines()[1:] == ["provider_days", "providers"]


def test_report_accepts_per_source_paths_and_custom_settings(tmp_path, capsys):
    friday = day("2019-01-04")
    options = {
        "--provider-days": write_table(
            tmp_path / "a", PROVIDER_DAYS, [(friday, "p", 1)], "daily"
        ),
        "--providers": write_table(tmp_path / "b", PROVIDERS, [("p", "A")], "register"),
        "--network-days": write_table(
            tmp_path / "c", NETWORK_DAYS, [(friday, 1, 49e6)], "totals"
        ),
        "--threshold": "51",
    }
    for series in ("concentration", "security"):
        options |= {f"--{series}-weekday": "fri", f"--{series}-start": "2019-01-01"}
    flags = [f"{flag}={value}" for flag, value in options.items()]
    main(["report", str(tmp_path / "report"), *flags])
    cards = capsys.readouterr().out
    assert "above 51% threshold" in cards and "51.0M" in cards
    with pytest.raises(SystemExit, match="--provider-days"):
        main(["report", str(tmp_path / "report")])


def test_time_dependent_queries_use_current_time(awkward_dir, capsys):
    started = format_utc_timestamp()
    main(["run", "series_coverage", awkward_dir])
    assert (
        started
        <= re.search(r"[\d-]+ [\d:]+ UTC", capsys.readouterr().out)[0]
        <= format_utc_timestamp()
    )
    main(["run", "load_source_snapshots", awkward_dir])
    assert capsys.readouterr().out.count("loaded") == 2


def test_run_saves_result_in_requested_format(awkward_dir, tmp_path):
    main(
        [
            "run",
            "attack_cost_estimate",
            awkward_dir,
            f"--save={tmp_path}/out",
            "--format=csv",
        ]
    )
    (file,) = (tmp_path / "out").glob("*.csv")
    assert {row["method"] for row in csv.DictReader(file.read_text().splitlines())} == {
        "approx"
    }


def test_stream_stops_after_processing_available_data(awkward_dir, tmp_path, capsys):
    update = (1, datetime(2024, 1, 9), day("2024-01-02"), "p1", 1.0)
    write_table(tmp_path / "landing", REWARD_UPDATES, [update])
    main(
        [
            "stream",
            "update_lateness",
            awkward_dir,
            f"{tmp_path}/landing",
            f"{tmp_path}/store",
        ]
    )
    main(["show", f"{tmp_path}/store", "lateness"])
    assert "2024-01-09" in capsys.readouterr().out


def test_invalid_schema_exits_with_error_message(tmp_path):
    write_table(tmp_path, PROVIDERS, [], name="network_days")
    with pytest.raises(SystemExit, match="network_days: column date is missing"):
        main(["run", "attack_cost_estimate", str(tmp_path)])


def test_missing_table_exits_with_error_message(tmp_path):
    with pytest.raises(SystemExit, match="provider_days.parquet"):
        main(["refresh", str(tmp_path), f"{tmp_path}/store", "--since=2024-01-01"])
