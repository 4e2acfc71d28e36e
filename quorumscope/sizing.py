"""Size shuffle partitions by row count for tables with narrow rows."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK = 1_000_000
# Approximate compressed shuffle size of a row with a date, an ID and an amount.
_SHUFFLED_ROW_BYTES = 16
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@contextmanager
def bounded_tasks(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Split this block's shuffles of up to ``n_rows`` into tasks of about ``ROWS_PER_TASK`` rows.

    Spark sizes tasks by compressed bytes, but narrow rows need far more memory to sort. It also
    never splits the partitions of a non-skewed join. Existing finer-grained settings are preserved.
    """
    previous_conf = {
        key: spark.conf.get(key, None)
        for key in (_ADVISORY_PARTITION_SIZE_KEY, _INITIAL_PARTITIONS_KEY)
    }
    n_partitions = int(
        previous_conf[_INITIAL_PARTITIONS_KEY]
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    task_bytes = ROWS_PER_TASK * _SHUFFLED_ROW_BYTES
    if previous_conf[_ADVISORY_PARTITION_SIZE_KEY]:
        task_bytes = min(
            task_bytes, _parse_byte_size(previous_conf[_ADVISORY_PARTITION_SIZE_KEY])
        )
    spark.conf.set(_ADVISORY_PARTITION_SIZE_KEY, task_bytes)
    spark.conf.set(
        _INITIAL_PARTITIONS_KEY, max(n_partitions, math.ceil(n_rows / ROWS_PER_TASK))
    )
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _parse_byte_size(size: str) -> int:
    size = size.strip().lower().removesuffix("b")
    return int(size.rstrip("kmgtp")) * 1024 ** ("kmgtp".find(size[-1]) + 1)
