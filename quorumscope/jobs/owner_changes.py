"""Update the stored provider-to-owner mapping from the transfer log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from quorumscope.plans.attribution import count_provider_listings
from quorumscope.plans.owners.transfers import is_valid_change
from quorumscope.sources.schemas import OWNER, PROVIDER
from quorumscope.sources.store import TableStore

MAPPING = "provider_owners"
LATEST_CHANGES = "latest_changes"
QUARANTINE = "quarantined_changes"


def write_owner_mapping(store: TableStore, providers: DataFrame) -> None:
    """Write the distinct owners of each provider, reapplying any previously merged changes."""
    mapping = count_provider_listings(providers).select(
        PROVIDER,
        OWNER,
        lit(None).cast("long").alias("change_id"),
        lit("kept").alias("action"),
    )
    if LATEST_CHANGES in store:
        mapping = apply_changes(mapping, store.read(LATEST_CHANGES))
    store.replace(MAPPING, mapping)
    store.commit()


def merge_owner_changes(store: TableStore, changes: DataFrame) -> None:
    """Upsert each provider's latest transfer into the stored mapping.

    Changes missing a provider or date are quarantined. The latest change per provider is
    persisted, so the log can be replayed with any batching and in any order.
    """
    latest_changes = record_latest_changes(store, changes)
    store.replace(MAPPING, apply_changes(store.read(MAPPING), latest_changes))
    quarantine_changes(store, changes)
    store.commit()


def quarantine_changes(store: TableStore, changes: DataFrame) -> None:
    """Add changes missing a provider or date to the quarantine table and deduplicate it."""
    invalid_changes = store.together_with(
        QUARANTINE, changes.filter(~is_valid_change())
    )
    store.replace(QUARANTINE, invalid_changes.distinct())


def record_latest_changes(store: TableStore, changes: DataFrame) -> DataFrame:
    """Merge valid changes into the table of each provider's latest change, and return it."""
    valid_changes = changes.filter(is_valid_change()).drop("old_owner_id")
    latest_change_expr = F.max(
        struct("effective_on", "change_id", "new_owner_id")
    ).alias("change")
    latest_changes = (
        store.together_with(LATEST_CHANGES, valid_changes)
        .groupBy(PROVIDER)
        .agg(latest_change_expr)
    )
    return store.replace(LATEST_CHANGES, latest_changes.select(PROVIDER, "change.*"))


def apply_changes(mapping: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply one change per provider to the mapping, labeling each row with the ``action`` taken.

    The action is ``inserted`` for a new provider, ``confirmed`` if the change matches its only
    existing owner, ``updated`` for any other change, and ``kept`` if there is no change.
    """
    # The previous owner only matters for single-owner providers, so max is an arbitrary choice.
    previous_owners = mapping.groupBy(PROVIDER).agg(
        count("*").alias("owners_before"), F.max(OWNER).alias("owner_before")
    )
    is_same_owner = col("owner_before").eqNullSafe(col("new_owner_id"))
    action = (
        when(col("owners_before").isNull(), "inserted")
        .when((col("owners_before") == 1) & is_same_owner, "confirmed")
        .otherwise("updated")
    )
    changed = latest_changes.join(previous_owners, PROVIDER, "left").select(
        PROVIDER, col("new_owner_id").alias(OWNER), "change_id", action.alias("action")
    )
    unchanged = mapping.join(latest_changes, PROVIDER, "left_anti").withColumn(
        "action", lit("kept")
    )
    return changed.unionByName(unchanged)
