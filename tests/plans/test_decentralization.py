"""Check decentralization metrics against hand-computed results and general invariants."""

import pytest
from pyspark.sql.functions import col, lit

from quorumscope.plans import attribution
from quorumscope.plans.decentralization import breakdowns, headline, league
from quorumscope.plans.summaries.peaks import decentralization_summary
from quorumscope.sources.schemas import PROVIDER_DAYS, PROVIDERS, REWARD
from quorumscope.sources.tables import Tables
from tests.support import assert_rows, day, make_source_df, collect_rows

OWNERS = {"p1": "A", "p2": "A", "p3": "B", "p4": "C", "p5": "D", "p6": None}
REWARDS = {
    "2024-01-01": {
        "p1": 30,
        "p2": 10,
        "p3": 30,
        "p4": 20,
        "p5": 0,
        "p6": 10,
        "unlisted": 500,
    },
    "2024-01-02": {"p1": 25, "p3": 25, "p4": 25, "p5": 25},
    "2024-01-03": {"p1": None, "p3": 50},
    "2024-01-04": {"p1": 0, "p3": 0},
    "2024-01-08": {"p1": 10, "p3": 30},
    "2024-02-05": {"p1": 25, "p3": 25, "p4": 25, "p5": 25},
    "2024-03-04": {"p1": 33, "p3": 33, "p4": 33, "p5": 1},
}


@pytest.fixture(scope="module")
def sources(spark):
    rows = [
        (day(date), *provider_reward)
        for date, rewards in REWARDS.items()
        for provider_reward in rewards.items()
    ]
    return make_source_df(spark, PROVIDER_DAYS, rows), make_source_df(
        spark, PROVIDERS, OWNERS.items()
    )


def months(spark, rewards_by_month: dict[str, dict]):
    rows = [
        (day(f"{month}-01"), owner, float(reward))
        for month, rewards in rewards_by_month.items()
        for owner, reward in rewards.items()
    ]
    return spark.createDataFrame(rows, "month date, owner_id string, rewards double")


def test_rolling_means_are_computed_before_filtering_to_mondays(sources):
    expected = [
        (day("2024-01-01"), 40.0, 100.0, 100.0, 5, 5.0),
        (day("2024-01-08"), 60.0, 100.0, 100.0, 2, 3.0),
        (day("2024-02-05"), 53.0, 100.0, 100.0, 4, 3.17),
        (day("2024-03-04"), 49.67, 100.0, 100.0, 4, 3.29),
    ]
    assert (
        collect_rows(
            headline.reward_concentration(attribution.aggregate_owner_days(*sources))
        )
        == expected
    )


def test_top_k_and_window_size_are_configurable(sources):
    concentration_df = headline.reward_concentration(
        attribution.aggregate_owner_days(*sources), ks=[2], rows=2
    )
    assert concentration_df.columns == ["date", "top2_2d", "owners_daily", "owners_2d"]
    assert [row[1] for row in collect_rows(concentration_df)] == [
        70.0,
        100.0,
        75.0,
        58.0,
    ]


def test_nakamoto_counts_ties_individually_with_inclusive_33_percent_threshold(sources):
    nakamoto_df = headline.nakamoto_monthly(
        attribution.aggregate_owner_months(*sources)
    )
    assert collect_rows(nakamoto_df) == [
        ("2024-01", 1, 5),
        ("2024-02", 2, 4),
        ("2024-03", 1, 4),
    ]


def test_summary_compares_latest_value_to_earliest_peak(sources):
    summary_df = decentralization_summary(
        headline.reward_concentration(attribution.aggregate_owner_days(*sources)),
        headline.nakamoto_monthly(attribution.aggregate_owner_months(*sources)),
    )
    assert_rows(
        summary_df, [(1, 2, "2024-02", "-50%", 100.0, 100.0, 4, 5, day("2024-01-01"))]
    )


def test_duplicate_providers_multiply_rewards_without_join_explosion(spark):
    n_copies = 200_000
    duplicates_df = spark.range(n_copies).select(
        lit("pool").alias("storage_provider_id")
    )
    facts_df = duplicates_df.withColumns(
        {"date": lit(day("2024-01-01")), REWARD: lit(0.5)}
    )
    owner_days_df = attribution.aggregate_owner_days(
        facts_df, duplicates_df.withColumn("owner_id", lit("A"))
    )
    assert_rows(owner_days_df, [(day("2024-01-01"), "A", n_copies * n_copies / 2)])


def test_concentration_is_invariant_to_row_splitting_and_repartitioning(
    spark, awkward_dir
):
    tables = Tables(spark, awkward_dir)
    provider_days_df = tables.provider_days()
    providers_df = tables.providers()
    halved_df = provider_days_df.withColumn(REWARD, col(REWARD) / 2)
    results = [
        collect_rows(
            headline.reward_concentration(
                attribution.aggregate_owner_days(facts_df, providers_df)
            )
        )
        for facts_df in (
            provider_days_df,
            halved_df.unionByName(halved_df).repartition(5),
        )
    ]
    assert results[0] == results[1]


def test_turnover_resets_after_month_without_coalition(spark):
    rewards_by_month = {
        "2024-01": {"A": 3, "B": 3, "C": 3, None: 3},
        "2024-02": {"B": 1, None: 2, "C": 1},
        "2024-03": {None: 0},
        "2024-04": {None: 1},
    }
    expected = [
        ("2024-01", 2, 0, 2, 0, None),
        ("2024-02", 1, 0, 1, 2, 25.0),
        ("2024-04", 1, 0, 1, 0, None),
    ]
    assert_rows(league.coalition_turnover(months(spark, rewards_by_month)), expected)


def test_inequality_indices_for_equal_single_and_no_earners(spark):
    rewards_by_month = {
        "2024-01": dict.fromkeys("ABCD", 5),
        "2024-02": {"A": 7, "B": 0, "C": -1},
        "2024-03": {"A": 0},
    }
    expected = [
        ("2024-01", 4, 0.25, 0.0, 2.0),
        ("2024-02", 1, 1.0, 0.0, 0.0),
        ("2024-03", 0, None, None, None),
    ]
    assert_rows(
        breakdowns.inequality_indices(months(spark, rewards_by_month)), expected
    )
