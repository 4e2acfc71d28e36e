"""Fixtures for a local Spark session and test tables, including samples in ``TEST_DATA_DIR``."""

import os
from pathlib import Path

import pytest

from quorumscope.session import build_session
from quorumscope.sources.schemas import ANNEX_PROVIDER_DAYS, ANNEX_PROVIDERS
from tests.awkward import generate_edge_case_tables
from tests.support import write_table


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for source, rows in generate_edge_case_tables(seed=7).items():
        write_table(data_dir, source, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for source in (
        *generate_edge_case_tables(seed=7),
        ANNEX_PROVIDER_DAYS,
        ANNEX_PROVIDERS,
    ):
        write_table(data_dir, source, [])
    return str(data_dir)


@pytest.fixture
def stored_steps(spark, monkeypatch, tmp_path_factory):
    """Return a function that lists the intermediate tables materialized during the test."""
    scratch_dir = tmp_path_factory.mktemp("steps")
    monkeypatch.setattr("quorumscope.scratch.shared_folder", lambda _: str(scratch_dir))
    return lambda: [
        spark.read.parquet(str(path)) for path in scratch_dir.glob("*/content")
    ]
