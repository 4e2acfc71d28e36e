"""Test that corrections and comparisons return daily results while shuffling at weekly grain."""

import re
from datetime import datetime

from quorumscope.jobs.owner_days import compare_owner_days
from quorumscope.plans.attribution import unpivot_weeks
from quorumscope.plans.corrections import corrected_weeks, get_latest_updates
from quorumscope.sources.schemas import PROVIDER, PROVIDER_DAYS, REWARD_UPDATES
from tests.support import assert_rows, day, make_source_df

MON, TUE, WED, THU, FRI = (day(f"2024-01-0{n}") for n in range(1, 6))


def test_compare_owner_days_shuffles_once_by_week(spark, capsys):
    schema = "date date, owner_id string, rewards double"
    before = spark.createDataFrame(
        [(MON, None, 1.0), (TUE, None, None), (MON, "a", 2.0)], schema
    )
    after = spark.createDataFrame(
        [(MON, None, 3.0), (WED, None, None), (MON, "a", None)], schema
    )
    diff_df = compare_owner_days(before, after)
    diff_df.explain()
    assert re.findall(r"Exchange hashpartitioning\((\w+)", capsys.readouterr().out) == [
        "week"
    ]
    expected = [(MON, None, 1.0, 3.0, "kept"), (MON, "a", 2.0, None, "kept")]
    expected += [(TUE, None, None, None, "removed"), (WED, None, None, None, "added")]
    assert_rows(diff_df, expected)


def test_corrected_weeks_applies_daily_updates_deletes_and_inserts(spark):
    issued_at = datetime(2024, 2, 1)
    facts = make_source_df(
        spark, PROVIDER_DAYS, [(date, "p", 1) for date in (MON, TUE, WED, THU)] * 2
    )
    updates = [(1, issued_at, TUE, "p", None), (2, issued_at, WED, "p", 5, True)]
    updates += [
        (3, issued_at, FRI, "p", 7),
        (4, issued_at, MON, "q", 8),
        (5, issued_at, MON, "r", 9, True),
    ]
    weeks = corrected_weeks(
        facts, get_latest_updates(make_source_df(spark, REWARD_UPDATES, updates))
    )
    expected = [(MON, "p", 2.0), (TUE, "p", None), (THU, "p", 2.0), (FRI, "p", 7.0)]
    assert_rows(unpivot_weeks(weeks, [PROVIDER]), [*expected, (MON, "q", 8.0)])
