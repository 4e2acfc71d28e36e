"""Tests for owner metrics against hand-computed results."""

from datetime import timedelta

import pytest

from quorumscope.plans.owners import activity, audit, lifecycle, transfers
from quorumscope.sources.schemas import OWNER_CHANGES, PROVIDER_DAYS, PROVIDERS
from tests.support import assert_rows, day, make_source_df

JAN_10 = day("2024-01-10")
FEB_7 = day("2024-02-07")
MAR_6 = day("2024-03-06")


def test_rewards_are_attributed_to_owner_as_of_reward_date(spark):
    changes = [
        (1, "sold", JAN_10, "A", "overruled that day"),
        (2, "sold", JAN_10, "ignored", "B"),
        (3, "sold", FEB_7, "ignored", "B"),
        (0, "sold", MAR_6, "B", None),
        (4, "disputed", None, "C", "undated"),
    ]
    snapshot = [
        ("sold", "ignored"),
        ("disputed", "C"),
        ("disputed", "C"),
        ("disputed", "D"),
    ]
    history_df = transfers.ownership_history(
        make_source_df(spark, OWNER_CHANGES, changes),
        make_source_df(spark, PROVIDERS, snapshot),
    )
    intervals = [("A", None, JAN_10), ("B", JAN_10, MAR_6), (None, MAR_6, None)]
    unchanged = [("disputed", owner, None, None) for owner in "CD"]
    assert_rows(history_df, [("sold", *interval) for interval in intervals] + unchanged)

    facts = [
        (JAN_10 - timedelta(days=1), "sold", 1),
        (JAN_10, "sold", 2),
        (MAR_6, "sold", 4),
    ]
    monthly_df = transfers.owner_months_as_of(
        make_source_df(spark, PROVIDER_DAYS, facts), history_df
    )
    assert_rows(monthly_df.drop("month"), [("A", 1.0), ("B", 2.0), (None, 4.0)])


@pytest.mark.parametrize("first", [JAN_10, day("1969-08-01")])
def test_coverage_gaps_count_only_reported_dates(spark, first):
    dates = [first + timedelta(days=2 * i) for i in range(200)]
    date_indices = {
        "steady": range(200),
        "short gaps": [3, 3, 9, 62, 63],
        "long gap": [60, 199],
    }
    rows = [
        (dates[i], provider)
        for provider, indices in date_indices.items()
        for i in indices
    ]
    expected = [
        ("steady", 200, 200, dates[0], dates[199], 0, 0),
        ("short gaps", 5, 4, dates[3], dates[63], 57, 52),
        ("long gap", 2, 2, dates[60], dates[199], 138, 138),
    ]
    assert_rows(
        activity.provider_coverage(make_source_df(spark, PROVIDER_DAYS, rows)), expected
    )


def test_empty_month_counts_as_exit_followed_by_reentry(spark):
    rewards = {1: {"A": 1.0, "B": 0.0}, 2: {"A": 1.0, "B": 1.0}, 4: {"A": 1.0}}
    rows = [
        (day(f"2024-0{m}-01"), *item)
        for m, owners in rewards.items()
        for item in owners.items()
    ]
    monthly_df = spark.createDataFrame(
        rows, "month date, owner_id string, rewards double"
    )
    expected = [
        ("2024-01", 1, 1, 0, 0, 0),
        ("2024-02", 2, 1, 1, 0, 0),
        ("2024-03", 0, 0, 0, 0, 2),
        ("2024-04", 1, 0, 0, 1, 0),
    ]
    assert_rows(lifecycle.entries_and_exits(monthly_df), expected)


def test_attribution_audit_reconciles_reported_rewards(spark):
    facts = [
        (JAN_10, "twice", 1),
        (JAN_10, "Twice", 10),
        (JAN_10, None, 100),
        (None, "twice", 1_000),
    ]
    providers_df = make_source_df(
        spark, PROVIDERS, [("twice", "A"), ("twice", None), (None, "A")]
    )
    audit_df = audit.attribution_audit(
        make_source_df(spark, PROVIDER_DAYS, facts), providers_df
    )
    assert_rows(audit_df, [("2024-01", 111.0, 2, 110.0, 1.0, 2.0, 1.0)])
