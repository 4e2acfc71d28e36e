"""Join strategies for skewed data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod

from quorumscope.scratch import materialize_with_count

# A key is hot if its row count exceeds both this threshold and 1 / MAX_HOT_KEYS of all rows.
HOT_KEY_ROW_THRESHOLD = 10_000
MAX_HOT_KEYS = 2_000
# Rows are first counted per hash bucket, so that no task needs a counter for every distinct key.
NUM_KEY_BUCKETS = 2**16
# Row limit for broadcasting a narrow table (a few id and numeric columns): some tens of MB.
BROADCAST_ROWS = 500_000


def join_calendar(
    rows: DataFrame, calendar: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join a table aggregated to one row, or a small fixed number, per date or month.

    Such a table does not grow with the fact table, so it is safe to broadcast. Without the hint,
    Spark would shuffle ``rows`` by period, sending all rows of a large period to a single task.
    """
    return rows.join(broadcast(calendar), on, how)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize a narrow ``table`` and add a broadcast hint if it is within the row limit."""
    materialized, n_rows = materialize_with_count(table)
    return broadcast(materialized) if n_rows <= BROADCAST_ROWS else materialized


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str, n_rows: int | None = None
) -> DataFrame:
    """Left-join ``rows`` to a narrow ``table`` with at most one row per ``key``.

    The table is materialized and counted unless ``n_rows`` is given and within the broadcast limit.
    Small tables are broadcast, and large ones use ``skew_safe_lookup_join`` so that no hot key
    overloads a task.
    """
    if n_rows is None or n_rows > BROADCAST_ROWS:
        table, n_rows = materialize_with_count(table)
    if n_rows <= BROADCAST_ROWS:
        return rows.join(broadcast(table), key, "left")
    return skew_safe_lookup_join(rows, table, key)


def skew_safe_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Left-join ``rows`` to a ``table`` with at most one row per ``key``, which must not be null.

    The number of hot keys is bounded, so their lookup entries are broadcast to avoid shuffling
    their rows. All other rows use a regular join. ``rows`` is counted first and should therefore
    be materialized.
    """
    total_rows = rows.count()
    if total_rows <= hot_key_threshold:
        return rows.join(table, key, "left")
    is_hot = col("count") > max(hot_key_threshold, total_rows // MAX_HOT_KEYS)
    bucket = pmod(F.hash(key), lit(NUM_KEY_BUCKETS))
    hot_buckets = [
        row[0] for row in rows.groupBy(bucket).count().filter(is_hot).collect()
    ]
    if not hot_buckets:
        return rows.join(table, key, "left")
    key_counts = rows.filter(bucket.isin(hot_buckets)).groupBy(key).count()
    hot_keys, n_hot_keys = materialize_with_count(key_counts.filter(is_hot).select(key))
    if not n_hot_keys:
        return rows.join(table, key, "left")

    hot_keys = broadcast(hot_keys)
    hot_lookup = broadcast(table.join(hot_keys, key, "left_semi"))
    hot_joined = rows.join(hot_keys, key, "left_semi").join(hot_lookup, key, "left")
    cold_joined = rows.join(hot_keys, key, "left_anti").join(table, key, "left")
    return hot_joined.unionByName(cold_joined)
