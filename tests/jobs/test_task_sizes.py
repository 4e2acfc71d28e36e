"""Test that merge task sizes stay bounded even when session settings would produce large tasks."""

from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, lit, rand

from quorumscope.jobs import reward_updates
from quorumscope.sources.schemas import PROVIDER, REWARD, REWARD_UPDATES
from quorumscope.sources.store import TableStore
from tests.support import day, make_source_df, collect_rows


def test_large_partition_is_written_and_merged_with_bounded_rows_per_task(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("quorumscope.sizing.ROWS_PER_TASK", 5_000)
    store = TableStore(spark, str(tmp_path))
    date = day("2024-01-10")
    original_conf = spark.conf.getAll
    facts = spark.range(60_000, numPartitions=30).select(
        lit(date).alias("date"), F.hex("id").alias(PROVIDER), rand(1).alias(REWARD)
    )

    def count_rows_per_file() -> list[int]:
        counts_df = (
            store.read(reward_updates.PROVIDER_DAYS).groupBy(input_file_name()).count()
        )
        return [n for _, n in collect_rows(counts_df)]

    reward_updates.store_provider_days(store, facts)
    assert max(count_rows_per_file()) <= 10_000
    delete_record = (1, datetime(2024, 2, 1), date, "A", None, True)
    reward_updates.merge_reward_updates(
        store, make_source_df(spark, REWARD_UPDATES, [delete_record])
    )
    assert sum(count_rows_per_file()) == 59_999 > max(count_rows_per_file())
    assert spark.conf.getAll == original_conf
