from datetime import timedelta
from pathlib import Path

import pytest

from quorumscope.sources.runs import Run
from quorumscope.sources.schemas import NETWORK_DAYS
from quorumscope.sources.store import TableStore
from tests.support import assert_rows, day, make_source_df

JANUARY = [(day("2024-01-05"), 1.0, 1.0)]
FEBRUARY = [(day("2024-02-01"), 2.0, 2.0)]
RESTATED_ROWS = [(day("2024-02-01"), 3.0, 3.0)]


@pytest.fixture
def table(spark):
    return lambda rows: make_source_df(spark, NETWORK_DAYS, rows)


def read_all_table_files(spark, root: Path):
    return spark.read.option("recursiveFileLookup", True).parquet(str(root / "tables"))


def test_run_deletes_its_own_superseded_files(spark, table, tmp_path):
    run = Run(spark, str(tmp_path), grace=timedelta(0))
    with run.change() as store:
        store.replace("whole", table(FEBRUARY))
        store.replace_months("monthly", table(JANUARY + FEBRUARY))
    with run.change(edition=2) as store:
        store.replace("whole", table(RESTATED_ROWS))
        store.replace_months("monthly", table(RESTATED_ROWS), [202402])

    reader = TableStore(spark, str(tmp_path))
    assert (reader.properties, reader.obsolete_folders()) == ({"edition": 2}, [])
    assert_rows(reader.read("monthly"), JANUARY + RESTATED_ROWS)
    assert_rows(read_all_table_files(spark, tmp_path), JANUARY + RESTATED_ROWS * 2)


def test_superseded_files_are_retained_during_grace_period(
    spark, table, tmp_path, monkeypatch
):
    run = Run(spark, str(tmp_path), grace=timedelta(seconds=60))
    readers = []
    for seconds in (1, 1_000, 1_059, 1_060):
        assert all(Path(*reader.folders("t")).exists() for reader in readers)
        monkeypatch.setattr(
            "quorumscope.sources.runs.monotonic", lambda now=seconds: now
        )
        with run.change() as store:
            store.replace("t", table(JANUARY))
        readers.append(TableStore(spark, str(tmp_path)))
    assert [Path(*reader.folders("t")).exists() for reader in readers] == [
        False,
        True,
        True,
        True,
    ]


def test_previous_run_files_are_listed_as_obsolete_but_not_deleted(
    spark, table, tmp_path
):
    for rows in (FEBRUARY, RESTATED_ROWS):
        with Run(spark, str(tmp_path), grace=timedelta(0)).change() as store:
            previous_folders = store.folders("t")
            store.replace("t", table(rows))
    assert store.obsolete_folders() == previous_folders
    assert_rows(read_all_table_files(spark, tmp_path), FEBRUARY + RESTATED_ROWS)


def test_failed_transaction_rolls_back_writes(spark, table, tmp_path):
    run = Run(spark, str(tmp_path))
    with run.change() as store:
        store.replace("t", table(JANUARY))
    with pytest.raises(KeyboardInterrupt), run.change() as store:
        store.replace_months("t", table(FEBRUARY))
        raise KeyboardInterrupt
    assert_rows(TableStore(spark, str(tmp_path)).read("t"), JANUARY)
    assert_rows(read_all_table_files(spark, tmp_path), JANUARY)
