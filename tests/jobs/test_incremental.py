"""Incremental jobs must produce the same results as a full run."""

import pytest
from pyspark.sql.functions import col

from quorumscope.jobs import owner_changes, reward_updates
from quorumscope.jobs.owner_days import OWNER_DAYS, refresh_owner_days
from quorumscope.sources.schemas import PROVIDER_DAYS, PROVIDERS
from quorumscope.sources.store import TableStore
from quorumscope.sources.tables import Tables
from quorumscope.sql_definitions import expand_includes, sql_definition
from tests.support import assert_matches_sql, assert_rows, day, make_source_df


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


def test_refresh_overwrites_only_dates_on_or_after_cutoff(spark, store):
    old_date = day("2024-01-09")
    cutoff = day("2024-01-10")
    deleted_date = day("2024-02-01")
    providers = make_source_df(spark, PROVIDERS, [("p1", "A"), ("p2", "B")])
    initial_df = make_source_df(
        spark,
        PROVIDER_DAYS,
        [(old_date, "p1", 1), (cutoff, "p2", 2), (deleted_date, "p1", 3)],
    )
    updated_df = make_source_df(
        spark, PROVIDER_DAYS, [(old_date, "p1", 9), (cutoff, "p1", 4)]
    )

    refresh_owner_days(store, initial_df, providers, cutoff)
    for version in (2, 3):
        refresh_owner_days(store, updated_df, providers, cutoff)
        assert_rows(
            store.read(OWNER_DAYS),
            [(old_date, "A", 1.0, 1), (cutoff, "A", 4.0, version)],
        )


def test_merge_reward_updates_handles_out_of_order_and_replayed_batches(store, tables):
    updates = tables.reward_updates()
    is_new = col("issued_at") >= "2020-10-05"
    reward_updates.store_provider_days(store, tables.provider_days())
    for batch in (
        updates.filter(is_new),
        updates.filter(~is_new),
        updates.filter(~is_new),
    ):
        reward_updates.merge_reward_updates(store, batch)

    merged_sql = sql_definition("merge_reward_updates")
    assert_matches_sql(
        store.read(reward_updates.PROVIDER_DAYS), tables.folder, merged_sql
    )
    quarantine_sql = """
        SELECT DISTINCT * FROM reward_updates WHERE date IS NULL OR storage_provider_id IS NULL
    """
    assert_matches_sql(
        store.read(reward_updates.QUARANTINE), tables.folder, quarantine_sql
    )

    reward_updates.store_provider_days(store, tables.provider_days())
    assert_matches_sql(
        store.read(reward_updates.PROVIDER_DAYS), tables.folder, merged_sql
    )


def test_merge_owner_changes_handles_out_of_order_and_replayed_batches(store, tables):
    changes = tables.owner_changes()
    is_new = col("effective_on") >= "2020-12-01"
    older_changes = changes.filter(~is_new.eqNullSafe(True))
    owner_changes.write_owner_mapping(store, tables.providers())
    for batch in (changes.filter(is_new), older_changes, older_changes):
        owner_changes.merge_owner_changes(store, batch)

    mapping_sql = expand_includes(
        "SELECT * EXCLUDE (action) FROM {{merge_owner_changes}}"
    )
    assert_matches_sql(
        store.read(owner_changes.MAPPING).drop("action"), tables.folder, mapping_sql
    )
    quarantine_sql = """
        SELECT DISTINCT * FROM owner_changes
        WHERE effective_on IS NULL OR storage_provider_id IS NULL
    """
    assert_matches_sql(
        store.read(owner_changes.QUARANTINE), tables.folder, quarantine_sql
    )
