from pyspark.sql.functions import array, col, get, lit, when

from quorumscope.operators.concentration import top_k_shares
from quorumscope.operators.ranking import filter_top_k_candidates
from tests.support import assert_rows, collect_rows


def test_candidate_pruning_preserves_shares_with_ties_nulls_and_small_groups(spark):
    row_id, date = col("id"), col("date")
    amounts = array(
        row_id, row_id % 3, lit(None), when(row_id < 30, row_id), 900 - row_id
    )
    df = (
        spark.range(10_003)
        .withColumn("date", when(row_id < 10_000, row_id % 5).otherwise(5).cast("int"))
        .withColumn("amount", get(amounts, date % 5).cast("double"))
    )
    candidates_df = filter_top_k_candidates(df, "date", "id", "amount", 10)
    expected = collect_rows(top_k_shares(df, ["date"], "amount", [1, 10]))
    assert_rows(top_k_shares(df, ["date"], "amount", [1, 10], candidates_df), expected)
    assert 10 <= candidates_df.filter(date == 0).count() < 30


def test_shares_from_candidates_use_two_scans_and_count_all_holders(
    spark, tmp_path, capsys
):
    rows = [
        (1, "a", 6.0),
        (1, "a", 6.0),
        (1, None, 8.0),
        (1, "b", None),
        (2, "a", None),
    ]
    rows += [(None, "a", 1.0), *((3, f"o{n}", float(n < 5)) for n in range(100))]
    spark.createDataFrame(rows, "date int, id string, amount double").write.parquet(
        f"{tmp_path}/t"
    )
    parquet_df = spark.read.parquet(f"{tmp_path}/t")
    candidates_df = filter_top_k_candidates(parquet_df, "date", "id", "amount", 2)
    shares_df = top_k_shares(parquet_df, ["date"], "amount", [1, 2], candidates_df)
    expected = [
        (1, 4, 20.0, 40.0, 70.0),
        (2, 1, None, None, None),
        (3, 100, 5.0, 20.0, 40.0),
    ]
    assert_rows(shares_df, expected)
    shares_df.explain()
    assert (
        capsys.readouterr().out.partition("== Initial Plan ==")[0].count("FileScan")
        == 2
    )
