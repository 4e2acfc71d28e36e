import pytest

from quorumscope.operators.joins import skew_safe_lookup_join
from tests.support import LARGE_DATA_CONF, assert_rows, settings


@pytest.mark.parametrize("busy_rows", [10, 60, 1_000])
def test_lookup_matches_left_join_regardless_of_hot_key_threshold(spark, busy_rows):
    keys = (
        ["busy"] * 50
        + ["busy but absent"] * 40
        + ["quiet", "quiet", "quiet and absent"]
    )
    lookup = {"busy": 1, "quiet": 2, "unused": 3}
    df = spark.createDataFrame(
        [(key, n) for n, key in enumerate(keys)], "key string, n long"
    )
    lookup_df = spark.createDataFrame(list(lookup.items()), "key string, entry long")
    with settings(spark, LARGE_DATA_CONF):
        joined_df = skew_safe_lookup_join(df, lookup_df, "key", busy_rows)
        assert_rows(
            joined_df, [(key, n, lookup.get(key)) for n, key in enumerate(keys)]
        )


def test_per_key_counts_are_computed_only_for_hot_buckets(spark, stored_steps):
    df = spark.range(5_000).toDF("key")
    lookup_df = df.selectExpr("key", "-key AS value")
    assert (
        skew_safe_lookup_join(df, lookup_df, "key", 50).filter("value = -key").count()
        == 5_000
    )
    assert stored_steps() == []
    skewed_df = df.union(spark.range(50).selectExpr("7L AS key"))
    assert (
        skew_safe_lookup_join(skewed_df, lookup_df, "key", 50)
        .filter("value = -key")
        .count()
        == 5_050
    )
    assert [
        row.key for hot_keys_df in stored_steps() for row in hot_keys_df.collect()
    ] == [7]
