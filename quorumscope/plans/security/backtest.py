"""Backtest extrapolating a sheet's attack cost in proportion to total value locked (TVL).

Every row of a file is used as the anchor for every later row. Each prediction is rounded before
comparison, so there is no closed form and each must be computed, but predictions are never
materialized as Spark rows. Duplicate rows are collapsed into counts, each file is split into
blocks of bounded size, and each task aggregates batches of block pairs directly into partial sums
per horizon. A typical sheet is a single block paired only with itself, while the blocks of a very
large sheet are distributed across the cluster.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    count_distinct,
    explode,
    flatten,
    floor,
    lit,
    row_number,
    sequence,
    size,
    unix_date,
    zeroifnull,
)

from quorumscope.functions.arrays import round_exact
from quorumscope.scratch import materialize_with_metrics

BLOCK_ROWS = 512
# Target number of row pairs per task, and per in-memory chunk within a task.
_PAIRS_PER_TASK = 20_000_000
_PAIRS_PER_CHUNK = 250_000

_PARTIAL_SUMS_SCHEMA = (
    "file_id long, weeks_ahead long, cases long, too_high long, too_low long, "
    "abs_error double, max_abs_error double"
)


def extrapolation_errors(
    sheet_rows: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return prediction error counts and magnitudes per horizon (weeks from anchor to target)."""
    partial_sums = _block_pairs(sheet_rows, block_rows).mapInArrow(
        _aggregate_batches, _PARTIAL_SUMS_SCHEMA
    )
    return partial_sums.groupBy(
        F.col("weeks_ahead").cast("int").alias("weeks_ahead")
    ).agg(
        F.sum("cases").alias("cases"),
        count_distinct("file_id").alias("files"),
        F.sum("too_high").alias("too_high"),
        F.sum("too_low").alias("too_low"),
        (F.sum("abs_error") / F.sum("cases")).alias("mean_abs_error"),
        F.max("max_abs_error").alias("max_abs_error"),
    )


def _block_pairs(sheet_rows: DataFrame, block_rows: int) -> DataFrame:
    """Pair each file's blocks as ``anchors`` and ``targets``, flattened (day, cost, tvl, count)."""
    point_cols = ["date", "attack_cost_m", "tvl_m"]
    # Each file is read as a single text value, so its distinct rows are known to fit in one task.
    file_window = Window.partitionBy("file_id").orderBy(*point_cols)
    value_cols = [
        unix_date("date"),
        F.col("attack_cost_m"),
        F.col("tvl_m"),
        F.col("count"),
    ]
    blocks = (
        sheet_rows.groupBy("file_id", *point_cols)
        .count()
        .withColumn("block", floor((row_number().over(file_window) - 1) / block_rows))
        .groupBy("file_id", "block")
        .agg(
            flatten(collect_list(array(*(c.cast("double") for c in value_cols)))).alias(
                "rows"
            )
        )
    )
    n_rows = size("rows") / len(value_cols)
    blocks, metrics = materialize_with_metrics(
        blocks, pairs=zeroifnull(F.sum(n_rows * (n_rows + F.col("block") * block_rows)))
    )
    anchors = blocks.toDF("file_id", "block", "anchors")
    same_block_pairs = anchors.withColumns(
        {"target_block": F.col("block"), "targets": F.col("anchors")}
    )
    cross_block_pairs = (
        blocks.toDF("file_id", "target_block", "targets")
        .filter(F.col("target_block") > 0)
        .withColumn("block", explode(sequence(lit(0), F.col("target_block") - 1)))
        .join(anchors, ["file_id", "block"])
    )
    # Block pairs are small but expensive to process, so size partitions by row pairs, not bytes.
    n_partitions = int(metrics["pairs"] // _PAIRS_PER_TASK) + 1
    pairs = same_block_pairs.unionByName(cross_block_pairs).repartition(
        n_partitions, "file_id", "block", "target_block"
    )
    return pairs.select("file_id", "anchors", "targets")


def _aggregate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_ids = (
            np.cumsum(_sizes(batch["anchors"]) * _sizes(batch["targets"]))
            // _PAIRS_PER_CHUNK
        )
        _, starts, lengths = np.unique(chunk_ids, return_index=True, return_counts=True)
        for start, length in zip(starts, lengths, strict=True):
            yield _aggregate_errors(batch.slice(start, length))


def _sizes(blocks: pa.ListArray) -> np.ndarray:
    return blocks.value_lengths().to_numpy().astype(np.int64) // 4


def _aggregate_errors(pairs: pa.RecordBatch) -> pa.RecordBatch:
    """Aggregate prediction errors into one ``_PARTIAL_SUMS_SCHEMA`` row per file and horizon."""
    anchors, targets = (
        pairs[side].flatten().to_numpy() for side in ("anchors", "targets")
    )
    anchor_day, anchor_cost, anchor_tvl, anchor_counts = anchors.reshape(-1, 4).T
    target_day, target_cost, target_tvl, target_counts = targets.reshape(-1, 4).T

    # Pair each anchor with the contiguous range of targets in the same block pair.
    n_targets = _sizes(pairs["targets"])
    pair_idx = np.repeat(np.arange(len(pairs)), _sizes(pairs["anchors"]))
    anchor_idx = np.repeat(np.arange(len(pair_idx)), n_targets[pair_idx])
    target_idx = (
        np.arange(len(anchor_idx))
        + (np.cumsum(n_targets)[pair_idx] - np.cumsum(n_targets[pair_idx]))[anchor_idx]
    )
    is_later_target = anchor_day[anchor_idx] < target_day[target_idx]
    anchor_idx = anchor_idx[is_later_target]
    target_idx = target_idx[is_later_target]

    tvl_ratio = np.divide(
        target_tvl[target_idx],
        anchor_tvl[anchor_idx],
        out=np.ones(len(anchor_idx)),
        where=anchor_tvl[anchor_idx] != 0,
    )
    error = round_exact(anchor_cost[anchor_idx] * tvl_ratio) - target_cost[target_idx]
    weights = (anchor_counts[anchor_idx] * target_counts[target_idx]).astype(np.int64)
    group_keys = {
        "file_id": pairs["file_id"].take(pair_idx[anchor_idx]),
        "weeks_ahead": (target_day[target_idx] - anchor_day[anchor_idx]).astype(
            np.int64
        )
        // 7,
    }
    sum_cols = {
        "cases": weights,
        "too_high": weights * (error > 0),
        "too_low": weights * (error < 0),
        "abs_error": weights * np.abs(error),
    }
    cases = pa.table({**group_keys, **sum_cols, "max_abs_error": np.abs(error)})
    aggregated = cases.group_by(list(group_keys), use_threads=False).aggregate(
        [*((name, "sum") for name in sum_cols), ("max_abs_error", "max")]
    )
    return pa.record_batch(
        [col.combine_chunks() for col in aggregated.columns], cases.column_names
    )
