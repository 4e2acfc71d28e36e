"""Maintain the daily owner rewards table that underlies all decentralization metrics.

The ``written_in`` column holds the store version that computed each row. Corrections and
transfers are persisted in the store and also apply to all later computations.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, lit, struct, when

from quorumscope.jobs.owner_changes import LATEST_CHANGES, record_latest_changes
from quorumscope.jobs.reward_updates import WINNING_UPDATES, record_winners
from quorumscope.operators.joins import lookup_join
from quorumscope.plans import attribution
from quorumscope.plans.corrections import PROVIDER_DAY_KEY, corrected_weeks
from quorumscope.scratch import materialize, materialize_with_count, released_afterwards
from quorumscope.sources.schemas import OWNER, PROVIDER
from quorumscope.sources.store import TableStore, month_partition, list_month_partitions

OWNER_DAYS = "owner_days"


def rebuild_owner_days(
    store: TableStore, provider_days: DataFrame, providers: DataFrame
) -> None:
    """Recompute and overwrite the table from the full history."""
    mapping = get_current_mapping(store, providers)
    store.replace_months(OWNER_DAYS, _compute_owner_days(store, provider_days, mapping))
    store.commit()


def refresh_owner_days(
    store: TableStore, provider_days: DataFrame, providers: DataFrame, since: date
) -> None:
    """Recompute dates on or after ``since``, deleting rows in that range that no longer exist.

    Only those dates are read from the source, and only their month partitions are rewritten. The
    result matches a full rebuild as long as ``providers`` and the earlier dates have not changed.
    Falls back to a full rebuild if the table does not exist.
    """
    if OWNER_DAYS not in store:
        rebuild_owner_days(store, provider_days, providers)
        return
    mapping = get_current_mapping(store, providers)
    recent_days = _compute_owner_days(
        store, provider_days, mapping, col("date") >= since
    )
    store.replace_since(OWNER_DAYS, recent_days, since)
    store.commit()


@released_afterwards()
def restate_owner_days(
    store: TableStore,
    provider_days: DataFrame,
    providers: DataFrame,
    updates: DataFrame,
    changes: DataFrame,
) -> None:
    """Apply reward ``updates`` and ownership ``changes`` of any age to the stored table.

    ``provider_days`` and ``providers`` must be the sources the table was built from. Only affected
    owner-days are recomputed, and only their month partitions are rewritten; an owner-day with no
    remaining source rows is deleted. Transfers apply retroactively to all history. The feeds can
    be replayed with any batching and in any order.
    """
    previous_mapping = get_current_mapping(store, providers)
    record_latest_changes(store, changes)
    record_winners(store, updates)
    mapping = get_current_mapping(store, providers)
    mapping_diff, diff_count = materialize_with_count(
        diff_mappings(previous_mapping, mapping)
    )

    # Wrap the owner in a struct to get a null-safe join key.
    owner_key = struct(OWNER).alias("owner")
    mapping = mapping.select("*", owner_key)
    mapping_diff = mapping_diff.select("*", owner_key)
    updated_weeks = attribution.aggregate_provider_weeks(updates, {})
    affected_weeks = attribution.attribute_weeks_to_owners(
        updated_weeks, mapping, {}, "owner"
    )
    if diff_count:
        all_keys = provider_days.select(PROVIDER_DAY_KEY).union(
            store.read(WINNING_UPDATES).select(PROVIDER_DAY_KEY)
        )
        weeks = attribution.aggregate_provider_weeks(all_keys, {})
        affected_weeks = affected_weeks.union(
            attribution.attribute_weeks_to_owners(weeks, mapping_diff, {}, "owner")
        )
    affected_weeks = materialize(affected_weeks)
    months = list_month_partitions(attribution.unpivot_weeks(affected_weeks, [], {}))

    # Keep owner-days pivoted by week until they are written.
    affected_mapping = lookup_join(
        mapping, affected_weeks.groupBy("owner").count(), "owner"
    ).filter("count > 0")
    provider_weeks = _get_corrected_weeks(
        store, provider_days, month_partition().isin(months)
    )
    replacement_masks = affected_weeks.groupBy("week", "owner").agg(
        bit_or("reported").alias("replaced")
    )
    restated_weeks = replacement_masks.join(
        attribution.attribute_weeks_to_owners(
            provider_weeks, affected_mapping, holder="owner"
        ),
        ["week", "owner"],
        "left",
    ).withColumns(
        {f"written_in_{weekday}": lit(store.version + 1) for weekday in range(7)}
    )
    measures = {name: name for name in ("rewards", "written_in")}
    stored_days = store.read(OWNER_DAYS, months).select("*", owner_key)
    weeks = attribution.pivot_weeks(stored_days, "owner", measures)
    weeks = attribution.overlay_weeks(weeks, restated_weeks, "owner", measures)
    owner_days = attribution.unpivot_weeks(
        weeks.select("*", "owner.*"), [OWNER], measures
    )
    owner_days = owner_days.withColumn("written_in", col("written_in").cast("int"))
    store.replace_months(OWNER_DAYS, owner_days, months)
    store.commit()


def compare_owner_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two table versions, setting ``status`` to ``added``, ``removed`` or ``kept``."""
    old, new = (
        df.select(
            "date", OWNER, col("rewards").alias(name), lit(change).alias("change")
        )
        for df, name, change in (
            (before, "rewards_before", -1),
            (after, "rewards_after", 1),
        )
    )
    measures = {name: name for name in ("rewards_before", "rewards_after", "change")}
    weeks = attribution.pivot_weeks(
        old.unionByName(new, allowMissingColumns=True), OWNER, measures
    )
    status = when(col("change") > 0, "added").when(col("change") < 0, "removed")
    comparison = attribution.unpivot_weeks(weeks, [OWNER], measures)
    return comparison.withColumn("status", status.otherwise("kept")).drop("change")


def get_current_mapping(store: TableStore, providers: DataFrame) -> DataFrame:
    """Return the provider-to-owner mapping, with only the latest owner of transferred providers."""
    providers = providers.select(PROVIDER, OWNER)
    if LATEST_CHANGES not in store:
        return providers
    transferred = store.read(LATEST_CHANGES).select(
        PROVIDER, col("new_owner_id").alias(OWNER)
    )
    return providers.join(transferred, PROVIDER, "left_anti").unionByName(transferred)


def diff_mappings(left_mapping: DataFrame, right_mapping: DataFrame) -> DataFrame:
    """Return the provider-owner pairs whose row counts differ between two mappings."""
    left_counts = attribution.count_provider_listings(left_mapping)
    right_counts = attribution.count_provider_listings(right_mapping)
    return left_counts.subtract(right_counts).union(right_counts.subtract(left_counts))


def _compute_owner_days(
    store: TableStore,
    provider_days: DataFrame,
    mapping: DataFrame,
    date_filter: Column | None = None,
) -> DataFrame:
    provider_weeks = _get_corrected_weeks(
        store, provider_days, lit(True) if date_filter is None else date_filter
    )
    owner_days = attribution.unpivot_weeks(
        attribution.attribute_weeks_to_owners(provider_weeks, mapping), [OWNER]
    )
    return owner_days.withColumn("written_in", lit(store.version + 1))


def _get_corrected_weeks(
    store: TableStore, provider_days: DataFrame, date_filter: Column
) -> DataFrame:
    if WINNING_UPDATES not in store:
        return attribution.aggregate_provider_weeks(provider_days.filter(date_filter))
    return corrected_weeks(
        provider_days.filter(date_filter),
        store.read(WINNING_UPDATES).filter(date_filter),
    )
