"""Test the reward and owner merges and the owner-day restatement against hand-computed results."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from quorumscope.jobs import owner_changes, reward_updates
from quorumscope.jobs.owner_days import (
    OWNER_DAYS,
    rebuild_owner_days,
    restate_owner_days,
)
from quorumscope.jobs.quality import run_quality_checks
from quorumscope.operators import joins
from quorumscope.plans.corrections import apply_updates
from quorumscope.sources.schemas import (
    NETWORK_DAYS,
    OWNER_CHANGES,
    PROVIDER,
    PROVIDER_DAYS,
    PROVIDERS,
    REWARD_UPDATES,
)
from quorumscope.sources.store import TableStore
from quorumscope.sources.tables import Tables
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows,
    day,
    make_source_df,
    collect_rows,
    settings,
)

JAN, FEB, MAR, APR = (day(f"2024-0{month}-10") for month in range(1, 5))
EARLY = datetime(2024, 5, 1)
LATE = datetime(2024, 5, 2)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def test_merge_reward_updates_upserts_and_deletes_rows(spark, store):
    unchanged_rows = [
        (JAN, "P1", 3.0),
        (JAN, None, 4.0),
        (None, "p1", 5.0),
        *[(APR, "p1", 6.0)] * 2,
    ]
    facts = [(JAN, "p1", 1), (JAN, "p1", 2), (FEB, "p1", 7), *unchanged_rows]
    updates = [
        (2, LATE, JAN, "p1", None),
        (3, EARLY, JAN, "p1", 10),
        (4, LATE, FEB, "p1", 11),
        (5, LATE, FEB, "p1", 12, True),
        (6, LATE, MAR, "p1", 13, False),
        (7, LATE, MAR, "absent", 14, True),
        (8, LATE, JAN, None, 15),
    ]
    reward_updates.store_provider_days(
        store, make_source_df(spark, PROVIDER_DAYS, facts)
    )
    reward_updates.merge_reward_updates(
        store, make_source_df(spark, REWARD_UPDATES, updates * 2)
    )
    expected = [
        (JAN, "p1", None, 2),
        (MAR, "p1", 13.0, 6),
        *((*row, None) for row in unchanged_rows),
    ]
    assert_rows(store.read(reward_updates.PROVIDER_DAYS), expected)


def test_merge_with_skewed_key_balances_tasks_and_limits_file_count(
    spark, store, sample_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    tables = Tables(spark, sample_dir)
    facts = tables.provider_days()
    facts = facts.union(facts.withColumns({"date": lit(JAN), PROVIDER: lit("pool")}))
    skewed_date_update = make_source_df(
        spark, REWARD_UPDATES, [(-1, LATE, JAN, "p1", 1)]
    )
    updates = tables.reward_updates().union(skewed_date_update)
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.files.maxPartitionBytes": "4m",
    }
    with settings(spark, LARGE_DATA_CONF | small_partition_conf):
        reward_updates.store_provider_days(store, facts.repartition(16))
        stored_df = store.read(reward_updates.PROVIDER_DAYS)
        reward_updates.merge_reward_updates(store, updates)
        merged_df = apply_updates(stored_df, store.read(reward_updates.WINNING_UPDATES))
        rows_per_task = dict(
            collect_rows(merged_df.groupBy(spark_partition_id()).count())
        ).values()

    partition_dirs = store.folders(reward_updates.PROVIDER_DAYS)
    files = [
        file
        for directory in partition_dirs
        for file in Path(directory).glob("*.parquet")
    ]
    rows_per_file = [pq.read_metadata(file).num_rows for file in files]
    assert (
        sum(rows_per_file)
        == sum(rows_per_task)
        > 8 * max(*rows_per_file, *rows_per_task)
    )
    assert len(files) < 3 * len(partition_dirs)


def test_merge_owner_changes_inserts_confirms_and_updates_owners(spark, store):
    providers = [
        ("same", "A"),
        ("same", "A"),
        ("split", "A"),
        ("split", "B"),
        ("sold", "A"),
    ]
    providers += [
        ("unknown", None),
        ("kept", "A"),
        ("kept", None),
        ("kept", "A"),
        (None, "A"),
    ]
    changes = [
        (1, "same", JAN, "Z", "A"),
        (2, "split", JAN, "B", "A"),
        (3, "sold", FEB, "A", None),
        (4, "sold", JAN, "A", "C"),
        (5, "new", JAN, None, "C"),
        (6, "new", JAN, None, "D"),
        (7, "unknown", JAN, None, None),
        (8, "kept", None, "A", "E"),
    ]
    owner_changes.write_owner_mapping(
        store, make_source_df(spark, PROVIDERS, providers)
    )
    owner_changes.merge_owner_changes(
        store, make_source_df(spark, OWNER_CHANGES, changes * 2)
    )
    expected = [
        ("same", "A", 1, "confirmed"),
        ("split", "A", 2, "updated"),
        ("sold", None, 3, "updated"),
        ("new", "D", 6, "inserted"),
        ("unknown", None, 7, "confirmed"),
        ("kept", "A", None, "kept"),
        ("kept", None, None, "kept"),
    ]
    assert_rows(store.read(owner_changes.MAPPING), expected)


@pytest.mark.parametrize("step", [1, -1], ids=["updates first", "transfers first"])
def test_restatement_updates_only_affected_owner_days_in_any_batch_order(
    spark, store, step
):
    facts = [
        (JAN, "p1", 1),
        (JAN, "p2", 2),
        (JAN, "p3", 3),
        (FEB, "p3", 4),
        (APR, "p3", 5),
    ]
    providers = [("p1", "A"), ("p1", "A"), ("p2", None), ("p3", "C"), ("p3", "C")]
    sources = make_source_df(spark, PROVIDER_DAYS, facts), make_source_df(
        spark, PROVIDERS, providers
    )
    updates = [(1, LATE, FEB, "p3", None), (2, LATE, MAR, "p1", 7)]
    first_batch, second_batch = [(updates, []), ([], [(1, "p1", APR, "A", None)])][
        ::step
    ]
    rebuild_owner_days(store, *sources)
    april_dirs = store.folders(OWNER_DAYS, [202404])

    for batch_updates, batch_changes in (first_batch, second_batch, first_batch):
        feeds = (
            make_source_df(spark, REWARD_UPDATES, batch_updates),
            make_source_df(spark, OWNER_CHANGES, batch_changes),
        )
        restate_owner_days(store, *sources, *feeds)

    unchanged_rows = [(JAN, "C", 6.0), (APR, "C", 10.0)]
    restated_rows = [(JAN, None, 3.0), (FEB, "C", None), (MAR, None, 7.0)]
    assert_rows(
        store.read(OWNER_DAYS).filter("written_in = 1").drop("written_in"),
        unchanged_rows,
    )
    assert_rows(
        store.read(OWNER_DAYS).filter("written_in > 1").drop("written_in"),
        restated_rows,
    )
    assert store.folders(OWNER_DAYS, [202404]) == april_dirs
    rebuild_owner_days(store, *sources)
    assert_rows(
        store.read(OWNER_DAYS).drop("written_in"), unchanged_rows + restated_rows
    )


def test_quality_checks_count_each_violation_type(spark):
    jan_1, jan_3, jan_5 = (day(f"2024-01-0{n}") for n in (1, 3, 5))
    facts = [
        *[(jan_1, "a", 1)] * 3,
        (jan_5, "A", None),
        (None, "a", None),
        (jan_3, None, 1),
    ]
    providers = [("a", "A"), ("a", "B"), ("b", "B"), ("b", None), (None, None)]
    network = [(jan_1, 1, 0), (jan_1, None, 0), (jan_5, 1, None), (None, 1, 1)]
    checks = run_quality_checks(
        make_source_df(spark, PROVIDER_DAYS, facts),
        make_source_df(spark, PROVIDERS, providers),
        make_source_df(spark, NETWORK_DAYS, network),
    )
    expected = {
        ("provider_days", 6): dict(
            null_date=1,
            null_id=1,
            null_reward=2,
            unmatched_id=1,
            repeated_key=2,
            absent_date=2,
        ),
        ("providers", 5): dict(
            null_id=1, null_owner=2, repeated_key=2, disputed_owner=1
        ),
        ("network_days", 4): dict(
            null_date=1, null_amount=2, zero_pledge=2, repeated_key=1, absent_date=3
        ),
    }
    rows = [
        (name, *check_result, n)
        for (name, n), counts in expected.items()
        for check_result in counts.items()
    ]
    assert_rows(checks, rows)
