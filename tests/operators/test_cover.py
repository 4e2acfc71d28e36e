import random

import pyarrow as pa
import pytest

from quorumscope.operators.cover import SHORTLIST_SIZE, MAX_SUMMARY_RANKS, greedy_cover
from quorumscope.scratch import materialize
from tests.support import assert_rows


def sequential_greedy_cover(
    coverage: set[tuple], period: int, required_weight: int
) -> list[tuple]:
    rows, selected = [row for row in coverage if row[0] == period], []
    while required_weight > 0 and rows:
        gains = {
            row[1]: sum(other[3] for other in rows if other[1] == row[1])
            for row in rows
        }
        best_holder = min(gains, key=lambda holder: (-gains[holder], holder))
        covered = {item for _, holder, item, _ in rows if holder == best_holder}
        rows, required_weight = [
            row for row in rows if row[2] not in covered
        ], required_weight - gains[best_holder]
        selected.append((period, best_holder, gains[best_holder]))
    return selected


@pytest.mark.parametrize(
    ("shortlist", "ranks"), [(SHORTLIST_SIZE, MAX_SUMMARY_RANKS), (48, 100)]
)
def test_greedy_cover_matches_sequential_reference_regardless_of_pass_count(
    spark, shortlist, ranks
):
    rng = random.Random(6)
    holders = [*(f"h{n}" for n in range(27)), "", "😀", "ｱ"]
    coverage = {
        (period, holder, item, 1 + item % (period + 1))
        for period in range(4)
        for item in range(60)
        for holder in rng.sample(holders, rng.randint(1, 4))
    }
    coverage |= {(4, holder, 0, 2**60) for holder in holders} | {
        (4, "😀", 1, 1),
        (4, "ｱ", 2, 1),
    }
    required_weights = {0: 45, 1: 1, 2: 90, 3: 1_000, 4: 2**60 + 2, 5: 1}
    table = pa.table(list(zip(*coverage)), ["period", "holder", "item", "weight"])

    selected_df = greedy_cover(
        materialize(spark.createDataFrame(table)), required_weights, shortlist, ranks
    )

    assert_rows(
        selected_df,
        [
            row
            for case in required_weights.items()
            for row in sequential_greedy_cover(coverage, *case)
        ],
    )
