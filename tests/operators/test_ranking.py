import random
from itertools import accumulate

from pyspark.sql.functions import asc, desc_nulls_last

from quorumscope.operators.ranking import rank_all
from tests.support import LARGE_DATA_CONF, assert_rows, settings


def test_ranks_and_running_totals_span_range_partitions(spark):
    rng = random.Random(5)
    amounts = [None, None, 0.0, 0.0, 0.0, -1.0, *(float(n) for n in range(1, 5))]
    rows = [
        (rng.choice("aaaaaabc"), holder, rng.choice(amounts)) for holder in range(900)
    ]
    expected = []
    for key in "abc":
        group = sorted(
            (r for r in rows if r[0] == key), key=lambda r: (r[2] is None, -(r[2] or 0))
        )
        running_totals = list(accumulate(amount or 0.0 for _, _, amount in group))
        group_totals = (len(group), running_totals[-1])
        expected += [
            (*row, n + 1, running_totals[n], *group_totals)
            for n, row in enumerate(group)
        ]

    with settings(spark, LARGE_DATA_CONF):
        df = spark.createDataFrame(rows, "key string, holder long, amount double")
        ranked_df = rank_all(
            df, ["key"], [desc_nulls_last("amount"), asc("holder")], "amount"
        )
        assert_rows(ranked_df, expected)
