"""Merge the correction feed into the stored provider-day table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from quorumscope.plans.corrections import apply_updates, has_key, get_latest_updates
from quorumscope.scratch import released_afterwards
from quorumscope.sizing import bounded_tasks
from quorumscope.sources.store import TableStore, list_month_partitions

PROVIDER_DAYS = "provider_days"
WINNING_UPDATES = "winning_updates"
QUARANTINE = "quarantined_updates"


@released_afterwards()
def store_provider_days(store: TableStore, provider_days: DataFrame) -> None:
    """Write the reported provider-days, reapplying any previously merged updates."""
    with bounded_tasks(store.spark, provider_days.count()):
        if WINNING_UPDATES in store:
            output_df = apply_updates(provider_days, store.read(WINNING_UPDATES))
        else:
            output_df = provider_days.withColumn("update_id", lit(None).cast("long"))
        store.replace_months(PROVIDER_DAYS, output_df)
    store.commit()


@released_afterwards()
def merge_reward_updates(store: TableStore, updates: DataFrame) -> None:
    """Upsert and delete stored provider-days, rewriting only the affected month partitions.

    Updates missing a date or provider are quarantined. The merge is idempotent, and the result does
    not depend on how the feed is batched or ordered.
    """
    affected_months = record_winners(store, updates)
    existing_df = store.read(PROVIDER_DAYS, affected_months)
    with bounded_tasks(store.spark, existing_df.count()):
        merged_df = apply_updates(
            existing_df, store.read(WINNING_UPDATES, affected_months)
        )
        store.replace_months(PROVIDER_DAYS, merged_df, affected_months)
    quarantine_updates(store, updates)
    store.commit()


def quarantine_updates(store: TableStore, updates: DataFrame) -> None:
    """Add updates missing a date or provider to the quarantine table and deduplicate it."""
    store.replace(
        QUARANTINE,
        store.together_with(QUARANTINE, updates.filter(~has_key())).distinct(),
    )


def record_winners(store: TableStore, updates: DataFrame) -> list[int]:
    """Upsert the latest update for each provider-day and return the affected months.

    Deletes are retained as tombstones, so a late-arriving older update cannot restore their rows.
    """
    affected_months = list_month_partitions(updates.filter(has_key()))
    candidates = store.together_with(WINNING_UPDATES, updates, affected_months)
    store.replace_months(
        WINNING_UPDATES, get_latest_updates(candidates), affected_months
    )
    return affected_months
