"""Tests for breach intervals, streaks, restatements and backfills against hand-computed results."""

from datetime import datetime, timedelta

from quorumscope.plans.decentralization.headline import find_breach_intervals
from quorumscope.plans.decentralization.league import top_tenure
from quorumscope.plans.decentralization.queries import restated_concentration
from quorumscope.plans.summaries.backfill import backfill_headlines
from quorumscope.sources.schemas import (
    NETWORK_DAYS,
    PROVIDER_DAYS,
    PROVIDERS,
    REWARD_UPDATES,
)
from tests.support import assert_rows, day, make_source_df, write_table

MONDAYS = [day("2024-01-01") + timedelta(weeks=week) for week in range(7)]


def test_breach_starts_at_exactly_33_percent_and_spans_missing_monday(spark):
    shares = {0: 32.99, 1: 33.0, 3: 40.0, 4: None, 5: 10.0, 6: 12.0}
    rows = [(MONDAYS[week], share) for week, share in shares.items()]
    intervals_df = find_breach_intervals(
        spark.createDataFrame(rows, "date date, top5_30d double")
    )
    expected = [
        (MONDAYS[0], MONDAYS[0], "below", 1, 32.99, False),
        (MONDAYS[1], MONDAYS[3], "at/above", 2, 40.0, False),
        (MONDAYS[4], MONDAYS[4], "unknown", 1, None, False),
        (MONDAYS[5], MONDAYS[6], "below", 2, 12.0, True),
    ]
    assert_rows(intervals_df, [("top5_30d", *interval) for interval in expected])


def test_longest_streak_spans_zero_reward_day_and_breaks_ties_by_earliest_start(spark):
    """Ten owners earn 5 on every date except the second. The null owner ranks 11th in a tie."""
    rows = [
        (date, f"o{n}", 5.0 * (date != MONDAYS[1]))
        for date in MONDAYS[:6]
        for n in range(10)
    ]
    rows += zip(MONDAYS, [None] * 6, [9.0, 0.0, 6.0, 5.0, 7.0, 8.0], strict=False)
    tenure_df = top_tenure(
        spark.createDataFrame(rows, "date date, owner_id string, rewards double")
    )
    expected = [
        (None, 4, 4, 4, MONDAYS[0], MONDAYS[5], 2, MONDAYS[0]),
        ("o4", 0, 1, 5, MONDAYS[0], MONDAYS[5], 5, MONDAYS[0]),
        ("o9", 0, 0, 1, MONDAYS[3], MONDAYS[3], 1, MONDAYS[3]),
    ]
    assert_rows(
        tenure_df.filter("owner_id IS NULL OR owner_id IN ('o4', 'o9')"), expected
    )


def test_correction_restates_affected_and_subsequent_mondays(spark, tmp_path):
    issued_at = datetime(2024, 3, 1)
    write_table(tmp_path, PROVIDERS, [("a", "A"), ("b", "B")])
    write_table(
        tmp_path,
        PROVIDER_DAYS,
        [(date, name, 1) for date in MONDAYS[:3] for name in "ab"],
    )
    updates = [(1, issued_at, MONDAYS[1], "a", 9), (2, issued_at, MONDAYS[1], "a", 4)]
    write_table(
        tmp_path, REWARD_UPDATES, [*updates, (3, issued_at, MONDAYS[3], "b", 1)]
    )
    restated_df = restated_concentration(spark, str(tmp_path))
    expected = [
        (MONDAYS[0], 50.0, 50.0, 2, False),
        (MONDAYS[1], 50.0, 65.0, 2, True),
        (MONDAYS[2], 50.0, 60.0, 2, True),
        (MONDAYS[3], None, 70.0, 1, True),
    ]
    actual_df = restated_df.select(
        "date", "top1_before", "top1_after", "owners_after", "changed"
    )
    assert_rows(actual_df, expected)


def test_backfill_applies_only_updates_issued_by_6am_next_day(spark):
    sun, mon, tue, wed, thu, fri = (
        day("2024-01-28") + timedelta(days=n) for n in range(6)
    )
    names = [f"p{n}" for n in range(10)]
    facts = [(sun, "unlisted", 1), *((mon, name, 1) for name in names), (thu, "p1", 5)]
    facts += [(tue, "p0", 0), (wed, "p0", 0), (fri, None, 1)]
    updates = [
        (1, datetime(2024, 1, 31, 6), mon, "p0", 11),
        (2, datetime(2024, 1, 31, 6, microsecond=1), mon, "p0", None, True),
        (3, datetime(2024, 2, 2, 12), thu, "p1", None, True),
    ]
    history_df = backfill_headlines(
        make_source_df(spark, PROVIDER_DAYS, facts),
        make_source_df(spark, PROVIDERS, zip(names, names, strict=True)),
        make_source_df(spark, NETWORK_DAYS, [(thu, 66e6, 67e6)]),
        make_source_df(spark, REWARD_UPDATES, updates * 2),
    )
    null_metrics = (None, None, None)
    estimated_metrics = (33.0, 66.0, 2.0)
    expected = [
        (sun, None, None, None, None, None, None, *null_metrics),
        (mon, "2024-01", 4, mon, 50.0, 100.0, 10, *null_metrics),
        (tue, "2024-01", 1, mon, 75.0, 100.0, 10, *null_metrics),
        (wed, "2024-01", 3, mon, 55.56, 100.0, 9, *null_metrics),
        (thu, "2024-02", 1, mon, 55.56, 100.0, 9, *estimated_metrics),
        (fri, "2024-01", 3, mon, 55.56, 100.0, 9, *estimated_metrics),
    ]
    assert_rows(history_df, expected)


def test_backfill_versions_only_updated_owner_days(spark, stored_steps):
    dates = [MONDAYS[0] + timedelta(offset) for offset in range(28)]
    names = [f"p{n}" for n in range(10)]
    history_df = backfill_headlines(
        make_source_df(
            spark, PROVIDER_DAYS, [(date, name, 1) for date in dates for name in names]
        ),
        make_source_df(spark, PROVIDERS, zip(names, names, strict=True)),
        make_source_df(spark, NETWORK_DAYS, []),
        make_source_df(
            spark,
            REWARD_UPDATES,
            [(1, datetime(2024, 1, 11, 6), dates[2], "p0", 1_000)],
        ),
    )
    expected = [(date, 4 if date < day("2024-01-10") else 1) for date in dates]
    assert_rows(history_df.select("date", "nk"), expected)
    assert max(df.count() for df in stored_steps() if "since" in df.columns) == 2


def test_backfill_handles_new_top_ten_owner_and_null_or_nonpositive_rewards(
    spark, stored_steps
):
    mon, tue, wed, thu = (MONDAYS[0] + timedelta(days=n) for n in range(4))
    names = [f"p{n}" for n in range(14)]
    facts = [
        *((mon, name, 5) for name in names[:10] * 2),
        (mon, "p10", 0),
        (mon, "p11", None),
    ]
    facts += [(mon, "p12", 1), (mon, "p13", -1), (None, "p0", 99)]
    facts += [(tue, None, 99), (wed, "unlisted", 99), (thu, "p10", 0)]
    updates = [
        (1, datetime(2024, 1, 3), mon, "p12", 101),
        (2, datetime(2024, 1, 4), mon, "p13", 0),
    ]
    updates += [
        (3, datetime(2024, 1, 2), mon, None, 99),
        (4, datetime(2024, 1, 2), None, "p0", 99),
    ]
    history_df = backfill_headlines(
        make_source_df(spark, PROVIDER_DAYS, facts),
        make_source_df(
            spark,
            PROVIDERS,
            [(None, "p0"), *zip(names, [None, *names[1:]], strict=True)],
        ),
        make_source_df(spark, NETWORK_DAYS, []),
        make_source_df(spark, REWARD_UPDATES, updates),
    )
    expected = [
        (mon, 4, 50.0, 100.0, 14),
        (tue, 1, 70.5, 95.5, 14),
        (wed, 1, 70.15, 95.02, 14),
        (thu, 1, 70.15, 95.02, 14),
    ]
    assert_rows(history_df.select("date", "nk", "top5", "top10", "owners"), expected)
    (per_run_df,) = (df for df in stored_steps() if df.columns == ["run", "value"])
    assert per_run_df.filter("value IS NULL OR value = 0").isEmpty()
