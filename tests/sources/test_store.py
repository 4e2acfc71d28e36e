import pytest
from pyspark.sql.functions import month

from quorumscope.sources.store import TableStore, list_month_partitions
from tests.support import assert_rows, day

JANUARY = [(day("2024-01-05"), 1), (day("2024-01-20"), 2)]
FEBRUARY = [(day("2024-02-01"), 3)]
MARCH = [(day("2024-03-09"), 4)]
UNDATED = [(None, 5)]


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: TableStore(spark, str(tmp_path / "a store"))


@pytest.fixture
def table(spark):
    return lambda rows: spark.createDataFrame(rows, "date date, n long")


def test_commits_are_atomic_and_readers_see_consistent_snapshot(reopen, table):
    writer = reopen()
    writer.replace("a", table(JANUARY))
    assert "a" not in reopen()
    writer.commit(edition=1)

    writer.replace("a", table(FEBRUARY))
    writer.replace("b", table(MARCH))
    snapshot_reader = reopen()
    writer.commit(note="second")

    assert list(snapshot_reader) == ["a"]
    assert_rows(snapshot_reader.read("a"), JANUARY)
    assert_rows(reopen().read("a"), FEBRUARY)
    assert_rows(reopen().read("b"), MARCH)
    assert reopen().properties == {"edition": 1, "note": "second"}


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_non_parquet_formats_round_trip(reopen, table, file_format):
    assert_rows(
        reopen().replace("t", table(JANUARY + UNDATED), file_format), JANUARY + UNDATED
    )


def test_replace_months_overwrites_or_clears_only_target_partitions(reopen, table):
    store = reopen()
    store.replace_months("t", table(JANUARY + FEBRUARY + UNDATED))
    store.commit()
    january_folders = store.folders("t", [202401])

    store = reopen()
    store.replace_months(
        "t", table(MARCH), list_month_partitions(table(FEBRUARY + MARCH))
    )
    store.commit()

    assert reopen().folders("t", [202401]) == january_folders
    assert_rows(reopen().read("t"), JANUARY + MARCH + UNDATED)
    assert_rows(reopen().read("t", [202402, 202403]), MARCH)


def test_replace_since_preserves_earlier_rows_in_same_partition(reopen, table):
    store = reopen()
    store.replace_months("t", table(JANUARY + FEBRUARY + UNDATED))
    store.replace_since("t", table(MARCH), since=day("2024-01-20"))
    assert_rows(store.read("t"), JANUARY[:1] + MARCH + UNDATED)


def test_append_preserves_existing_rows_and_compacts_partition(
    reopen, table, monkeypatch
):
    monkeypatch.setattr("quorumscope.sources.store.MAX_FOLDERS_PER_MONTH", 2)
    store, folder_counts = reopen(), []
    for rows in (JANUARY, JANUARY, JANUARY + MARCH):
        store.append("t", table(rows))
        folder_counts.append(len(store.folders("t", [202401])))
    assert folder_counts == [1, 2, 1]
    assert_rows(store.read("t"), JANUARY * 3 + MARCH)


def test_replace_where_preserves_rows_when_predicate_is_false_or_null(reopen, table):
    store = reopen()
    store.replace("t", table(JANUARY + FEBRUARY + UNDATED))
    store.replace_where("t", table(MARCH), month("date") == 1)
    assert_rows(store.read("t"), FEBRUARY + MARCH + UNDATED)


def test_empty_table_preserves_schema_and_missing_table_raises(reopen, table):
    store = reopen()
    store.replace_months("t", table([]))
    assert store.read("t").dtypes == table([]).dtypes
    with pytest.raises(LookupError, match="no table u"):
        store.read("u")


def test_conflicting_concurrent_commit_is_rejected(reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.commit(by="first")
    with pytest.raises(FileExistsError):
        second_writer.commit(by="second")
    assert reopen().properties == {"by": "first"}


def test_superseded_and_uncommitted_writes_are_listed_as_obsolete(reopen, table):
    store = reopen()
    store.replace("t", table(JANUARY))
    superseded_folders = store.folders("t")
    store.replace_months("t", table(FEBRUARY))
    store.commit()
    store.replace("u", table(MARCH))
    assert reopen().obsolete_folders() == superseded_folders + store.folders("u")


def test_only_overwritten_partition_is_listed_as_obsolete(reopen, table):
    store = reopen()
    store.replace_months("t", table(JANUARY + FEBRUARY))
    superseded_folders = store.folders("t", [202402])
    store.replace_months("t", table(FEBRUARY), [202402])
    assert store.obsolete_folders() == superseded_folders
