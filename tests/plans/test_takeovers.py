"""Tests for the power waterfall against hand-computed results."""

from quorumscope.plans.owners.power_bridge import power_waterfall
from quorumscope.plans.owners.transfers import ownership_history
from quorumscope.sources.schemas import OWNER_CHANGES, PROVIDER_DAYS, PROVIDERS
from tests.support import assert_rows, day, make_source_df

JAN_9, JAN_30, MAR_2, MAR_20, APR_1 = map(
    day, ["2024-01-09", "2024-01-30", "2024-03-02", "2024-03-20", "2024-04-01"]
)


def test_power_waterfall_separates_transfers_from_organic_growth(spark):
    power = {
        "kept": {JAN_9: 999, JAN_30: 10, MAR_20: 7},
        "sold": {JAN_30: 20, MAR_20: 25},
        "sold and stopped": {JAN_30: 40, MAR_2: 40},
        "bought and started": {JAN_9: 1, MAR_20: 80},
        "sold and bought back": {JAN_30: None, MAR_20: 160},
        "shared": {MAR_20: 320},
        "unlisted": {JAN_30: 5, MAR_20: 5},
        None: {APR_1: 5},
    }
    facts = [
        (date, name, 0, gib)
        for name, days in power.items()
        for date, gib in days.items()
    ]
    snapshot = [
        ("kept", "a"),
        ("kept", "a"),
        ("shared", "b"),
        ("shared", None),
        ("sold", "ignored"),
    ]
    changes = [
        (1, "sold", MAR_20, "a", "b"),
        (2, "sold and stopped", MAR_2, "a", "b"),
        (3, "bought and started", MAR_2, "b", "a"),
        (4, "sold and bought back", MAR_2, "a", "b"),
        (5, "sold and bought back", MAR_20, "b", "a"),
    ]
    facts = make_source_df(
        spark, PROVIDER_DAYS, [*facts, (MAR_20, "kept", 0, 7)], "qa_power_gib"
    )
    changes = make_source_df(spark, OWNER_CHANGES, changes)
    providers = make_source_df(spark, PROVIDERS, snapshot)
    assert_rows(
        power_waterfall(facts, ownership_history(changes, providers)),
        [
            ("2024-01", "a", 0, 0, 0, 70, 0, 0, 70),
            ("2024-03", "a", 70, 0, 20, 80, 40, 164, 254),
            ("2024-03", "b", 0, 25, 0, 320, 0, 0, 345),
            ("2024-03", None, 0, 0, 0, 320, 0, 0, 320),
            ("2024-04", "a", 254, 0, 0, 0, 254, 0, 0),
            ("2024-04", "b", 345, 0, 0, 0, 345, 0, 0),
            ("2024-04", None, 320, 0, 0, 0, 320, 0, 0),
        ],
    )
