"""Exact deduplication that resolves the most frequent texts without a shuffle.

A Misra-Gries summary finds candidate heavy-hitter digests, and an exact count verifies them. The id
to keep for each is broadcast, so their duplicates are resolved map-side. The remaining digests,
whose groups are then known to be small, are shuffled. Only DataFrame operations are used.

Texts match if they are identical after ASCII lowercasing; null equals the empty string. The row
with the largest ``doc_id`` is kept, with null ids ranked last.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    floor,
    lower,
    monotonically_increasing_id,
    nth_value,
    sha2,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from quorumscope.llm.bloom import split_by_ids
from quorumscope.llm.text import ascii_lower, row_hash, text_or_empty
from quorumscope.operators.projection import with_columns_no_pushdown
from quorumscope.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Summary size. Bounds both broadcasts and limits each shuffled group to 1/counters of the rows.
DEFAULT_NUM_COUNTERS = 10_000
# Rows per block. Each block is summarized separately before the summaries are merged.
BLOCK_ROWS = 1 << 20


def find_exact_duplicates(
    documents: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Identical rows each count toward ``group_size`` and get the same ``kept`` flag. Null and empty
    texts form one group, other columns are ignored, and empty input returns no rows. Text can be up
    to Spark's 2 GB value limit.
    """
    grouped_df, _ = _group_by_digest(documents, counters)
    return grouped_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Keep one row per distinct text, preserving all columns regardless of name.

    Ties on ``doc_id`` are broken by the smallest row hash, so the result does not depend on input
    order. Duplicate groups are found using only ids and digests, to avoid shuffling unique texts.
    """
    grouped_df, heavy_hitters = _group_by_digest(documents, counters)
    unique_df, candidates = split_by_ids(
        documents, grouped_df.filter(col("group_size") > 1)
    )
    packed_df = candidates.select("doc_id", "text", struct("*").alias("row"))
    is_eligible = col("group_size").isNull() | col("doc_id").eqNullSafe(col("keep_id"))
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(desc("doc_id"), row_hash())
    )
    return unique_df.union(
        with_columns_no_pushdown(packed_df, {"digest": _text_digest()})
        .join(heavy_hitters, "digest", "left")
        .filter(is_eligible)
        .withColumn("place", row_number)
        .filter(col("place") == 1)
        .select("row.*")
    )


def find_heavy_hitters(digests: DataFrame, n_rows: int, counters: int) -> DataFrame:
    """Find duplicated digests that account for more than 1/(counters + 1) of the rows.

    Returns at most ``counters`` digests, each with its ``keep_id`` and ``group_size``.
    """
    keyed_df = digests.withColumn("key", xxhash64("digest"))
    candidates = broadcast(misra_gries(keyed_df, counters))
    return materialize(
        keyed_df.join(candidates, "key", "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(col("group_size") > max(1, n_rows // (counters + 1)))
    )


def misra_gries(
    df: DataFrame, counters: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return up to ``counters`` values of ``key``, with a ``count`` at most n/(counters + 1) too low.

    This is the mergeable Misra-Gries summary (Agarwal et al., 2012). Instead of decrementing all
    counters by one on overflow, it subtracts the (counters + 1)-th largest count: once per block of
    consecutive rows, and again after merging the blocks. The error bound holds regardless of how
    rows are assigned to blocks.
    """
    count = col("count")
    block_window = (
        Window.partitionBy("block")
        .orderBy(count.desc())
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    row_id = monotonically_increasing_id()
    block_summaries = (
        df.select("key", floor(row_id / block_rows).alias("block"))
        .repartition("block")
        .groupBy("block", "key")
        .count()
        .withColumn(
            "count",
            count - zeroifnull(nth_value(count, counters + 1).over(block_window)),
        )
        .filter(count > 0)
    )
    merged_df = block_summaries.groupBy("key").agg(F.sum(count).alias("count"))
    top_keys, metrics = materialize_with_metrics(
        merged_df.orderBy(count.desc()).limit(counters + 1),
        keys=F.count("*"),
        least=F.min(count),
    )
    decrement = metrics["least"] if metrics["keys"] > counters else 0
    return top_keys.withColumn("count", count - decrement).filter(count > 0)


def _group_by_digest(
    documents: DataFrame, counters: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row ``doc_id``, ``digest``, ``keep_id``, ``group_size``, and the heavy hitters."""
    digests, n_rows = materialize_with_count(
        documents.select("doc_id", _text_digest().alias("digest"))
    )
    heavy_hitters = broadcast(find_heavy_hitters(digests, n_rows, counters))
    digest_window = Window.partitionBy("digest")
    frequent_df = digests.join(heavy_hitters, "digest")
    infrequent_df = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return frequent_df.unionByName(infrequent_df), heavy_hitters


def _text_digest() -> Column:
    return unhex(sha2(ascii_lower(text_or_empty()), 256))
