"""Check that approximate queries match exact results within their stated error bounds."""

import math

import pytest

from quorumscope.catalog import QUERIES
from quorumscope.sql_definitions import expand_includes
from tests.support import collect_rows, fetch_sql_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir: str, sql: str) -> list[tuple]:
    return fetch_sql_rows(data_dir, expand_includes(sql))


def is_within_rank_tolerance(
    value: float, sorted_values: list[float], probability: float, tolerance: float
) -> bool:
    n = len(sorted_values)
    min_rank = math.floor((probability - tolerance) * n)
    max_rank = math.ceil((probability + tolerance) * n)
    return sorted_values[max(min_rank, 1) - 1] <= value <= sorted_values[max_rank - 1]


def test_approx_nakamoto_daily_is_within_error_bound(spark, data_dir):
    sql = (
        "SELECT * EXCLUDE (grain) FROM {{nakamoto_threshold_sweep}} WHERE grain = 'day'"
    )
    estimates = sorted(collect_rows(QUERIES["approx_nakamoto_daily"](spark, data_dir)))
    for (*key, estimate, owners), (*exact_key, exact_coefficient, exact_owners) in zip(
        estimates, sorted(run_exact_query(data_dir, sql)), strict=True
    ):
        assert (key, owners) == (exact_key, exact_owners)
        assert estimate == exact_coefficient or abs(
            estimate - exact_coefficient
        ) <= math.ceil(0.02 * exact_coefficient)


def test_approx_reward_quantiles_are_within_rank_tolerance(spark, data_dir):
    sql = """
        SELECT strftime(date, '%Y-%m'), list(rewards ORDER BY rewards)
        FROM {{owner_rewards_daily}} WHERE rewards > 0 GROUP BY ALL
    """
    rewards_by_month = dict(run_exact_query(data_dir, sql))
    estimates = collect_rows(QUERIES["approx_reward_quantiles"](spark, data_dir))
    assert len(estimates) == len(rewards_by_month)
    for month, n, max_reward, *quantiles in estimates:
        assert (n, max_reward) == (
            len(rewards_by_month[month]),
            rewards_by_month[month][-1],
        )
        for quantile, probability in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert is_within_rank_tolerance(
                quantile, rewards_by_month[month], probability, 0.005
            )


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_approx_heavy_owners_finds_heavy_hitters_within_error_bound(
    spark, data_dir, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("quorumscope.operators.joins.BROADCAST_ROWS", broadcast_rows)
    sql = """
        SELECT ym, owner_id, 100 * won / sum(won) OVER month, sum(won) OVER month
        FROM (
            SELECT strftime(date, '%Y-%m') AS ym, owner_id, sum(block_rewards_fil) AS won
            FROM {{attributed_rows}} WHERE block_rewards_fil > 0 GROUP BY ALL
        )
        WINDOW month AS (PARTITION BY ym)
    """
    exact = {row[:2]: row[2:] for row in run_exact_query(data_dir, sql)}
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(QUERIES["approx_heavy_owners"](spark, data_dir))
    }
    assert estimates.keys() >= {key for key, (share, _) in exact.items() if share >= 1}
    for key, (estimate, total) in estimates.items():
        exact_share, exact_total = exact[key]
        assert exact_share >= 0.8
        assert exact_share - 0.2 < estimate <= exact_share + 1e-9
        assert total == pytest.approx(exact_total)
