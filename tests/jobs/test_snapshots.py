from datetime import datetime, timedelta

import pytest

from quorumscope.jobs.snapshots import stage_sources
from quorumscope.sources.schemas import PROVIDER_DAYS, PROVIDERS, SchemaError
from quorumscope.sources.store import TableStore
from tests.support import assert_rows, write_table

OLD_PROVIDER_ROWS = [("p1", "A", "w", ["c", None], "north")] * 2 + [(None,) * 5]
NEW_PROVIDER_ROWS = [("p1", "B", None, [], None)]


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def stage(reopen, tmp_path):
    def stage_providers(rows: list[tuple], hour: float) -> str:
        path = write_table(tmp_path / f"hour {hour}", PROVIDERS, rows)
        now = datetime(2024, 1, 1) + timedelta(hours=hour)
        return stage_sources(reopen(), {PROVIDERS: path}, now)["providers"]

    return stage_providers


def test_snapshot_is_reused_for_twelve_hours_after_load(stage, reopen):
    assert (stage(OLD_PROVIDER_ROWS, 0), stage(NEW_PROVIDER_ROWS, 11.9)) == (
        "loaded",
        "reused",
    )
    assert reopen().version == 1
    assert_rows(reopen().read("providers"), OLD_PROVIDER_ROWS)
    assert stage(NEW_PROVIDER_ROWS, 12) == "loaded"
    assert_rows(reopen().read("providers"), NEW_PROVIDER_ROWS)


def test_uncommitted_snapshot_is_not_visible_or_reused(spark, stage, reopen):
    reopen().replace("providers", spark.range(3))
    assert "providers" not in reopen()
    assert stage(NEW_PROVIDER_ROWS, 0) == "loaded"


def test_source_with_invalid_schema_is_not_staged(reopen, tmp_path):
    with pytest.raises(SchemaError, match="owner_id is missing"):
        stage_sources(reopen(), {PROVIDERS: write_table(tmp_path, PROVIDER_DAYS, [])})
    assert reopen().version == 0
