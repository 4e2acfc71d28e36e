"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

Each order interpolates its maximum-likelihood estimate with the next lower order, down to a uniform
distribution over the vocabulary plus one unknown token:

    P_n(w | h) = weight * count(h, w) / count(h) + (1 - weight) * P_(n-1)(w | shorter h)

The weight depends on the order and on a bucket of ``count(h)``, and is zero for an unseen context.
Expectation-maximisation fits the weights, lowest order first, using leave-one-out counts: each
tuning document is excluded from the counts used to predict it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from quorumscope.llm import ngram_counts
from quorumscope.llm.ngram_counts import Chunk
from quorumscope.llm.text import text_or_empty
from quorumscope.scratch import early_shuffle_cleanup

# Context counts use two buckets per doubling, with bucket 0 reserved for unseen contexts.
NUM_BUCKETS = 128
# Held-out events are binned by likelihood ratio, with this many bins per doubling. Clipping ratios
# to between 2**-64 and 2**64 bounds the histogram used for fitting, regardless of corpus size.
_RATIO_STEPS = 16
_MAX_RATIO = 2.0**64
_TOLERANCE = 1e-7
_CHUNKS_PER_TASK = 8
# A chunk ID holds its position within its task in this many low bits, and the task index above them.
_POSITION_BITS = 33

_HISTOGRAM_SCHEMA = "cell double, events long, ratios double"
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double, perplexity double"
)


@dataclass(frozen=True, eq=False)
class InterpolatedModel:
    """Training corpus statistics and per-bucket weights for each order fitted so far."""

    tokens: int
    documents: int
    vocabulary: int
    weights: tuple[np.ndarray, ...] = ()

    @property
    def uniform(self) -> float:
        """The uniform token probability that the lowest order is interpolated with."""
        return 1 / (self.vocabulary + 1)

    def estimates(
        self, chunk: Chunk, chunk_counts: pa.Table, deleted: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield per-token n-gram counts, context buckets and unsmoothed estimates by order."""
        context_counts = np.repeat(self.tokens - deleted * chunk.lengths, chunk.lengths)
        for counts in chunk.counts(chunk_counts, without_own=deleted):
            yield counts, bucketize_context_counts(context_counts), counts / np.maximum(
                context_counts, 1
            )
            context_counts = chunk.previous(counts, at_start=self.documents - deleted)


def score_documents(
    documents: DataFrame,
    training: Column,
    order: int = 3,
    tuning_share: float = 0.1,
    chunk_bytes: int = ngram_counts.CHUNK_BYTES,
    pool_size: int = ngram_counts.POOL_SIZE,
) -> DataFrame:
    """Train on all rows where ``training`` is true, then score every row, including duplicates.

    Tokens are the words, with A to Z lowercased, plus an end token; a null or empty text has only
    the end token. ``score`` is the log10 probability of the text, and ``base_score`` is the same
    under a unigram model with add-one smoothing. ``n_known`` is how many of its ``n_tokens`` occur
    among the ``train_tokens``. Without training rows every score is 0. Other columns are ignored
    unless ``training`` references them, and empty input returns no rows. A text may have up to
    250 million words.

    A ``tuning_share`` fraction of the training documents, sampled by a hash of ``doc_id``, serves
    as held-out data for fitting the weights. Partitioning, ``chunk_bytes`` and ``pool_size`` affect
    the result only through rounding errors.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = documents.sparkSession
    training = training.eqNullSafe(True)
    sample_value = pmod(xxhash64(F.col("doc_id").cast("long")), lit(1 << 20)) / (
        1 << 20
    )
    texts = documents.select(
        (training & (sample_value < tuning_share)).alias("tuning"),
        F.col("doc_id").cast("long"),
        training.alias("training"),
        text_or_empty().cast("binary").alias("text"),
    )

    with early_shuffle_cleanup(spark):
        chunks = ngram_counts.build_token_chunks(texts, chunk_bytes)
        size_aggs = map(_sum_or_zero, ("n_tokens", "train_tokens", "train_documents"))
        n_chunks, n_tokens, *training_sizes = chunks.agg(count("*"), *size_aggs).first()
        n_shards = math.ceil(n_tokens / ngram_counts.SHARD_NGRAMS)
        n_shards = max(n_shards, spark.sparkContext.defaultParallelism)
        counts_by_order = []
        for n in range(1, order + 1):
            counts_by_order.append(
                ngram_counts.count_ngrams(chunks, n, n_chunks, n_shards, pool_size)
            )
            if n == 1:
                (vocabulary_size,) = (
                    counts_by_order[0].agg(_sum_or_zero("n_distinct")).first()
                )
                model = InterpolatedModel(*training_sizes, vocabulary_size)
            model = replace(
                model,
                weights=(
                    *model.weights,
                    _fit_next_order_weights(model, chunks, counts_by_order),
                ),
            )

    return _map_chunks(
        chunks,
        counts_by_order,
        lambda chunk, counts: _score_chunk(model, chunk, counts),
        _SCORE_SCHEMA,
    )


def bucketize_context_counts(context_counts: np.ndarray) -> np.ndarray:
    """Map each context count to its log-scale bucket."""
    return ((2 * np.log2(np.maximum(context_counts, 1))).astype(np.uint8) + 1) * (
        context_counts > 0
    )


def fit_weights(
    buckets: np.ndarray, ratios: np.ndarray, event_counts: np.ndarray
) -> np.ndarray:
    """Fit one order's per-bucket interpolation weights by expectation-maximisation.

    In ``buckets[i]``, ``event_counts[i]`` held-out tokens were ``ratios[i]`` times as likely under
    this order as under the next lower one. A pseudocount of 0.5 per component keeps weights away
    from 0 and 1. Buckets without events are interpolated from their neighbours, and with no events
    at all the weights default to 0.5. Bucket 0 (unseen contexts) always has weight 0.
    """
    totals = np.bincount(buckets, event_counts, NUM_BUCKETS)
    weights = np.full(NUM_BUCKETS, 0.5)
    max_delta = 1.0
    while max_delta > _TOLERANCE:
        weighted_ratios = weights[buckets] * ratios
        expected_counts = np.bincount(
            buckets,
            event_counts * weighted_ratios / (weighted_ratios + 1 - weights[buckets]),
            NUM_BUCKETS,
        )
        new_weights = (expected_counts + 0.5) / (totals + 1)
        weights, max_delta = new_weights, np.abs(new_weights - weights).max()
    if len(observed_buckets := np.flatnonzero(totals)):
        weights = np.interp(
            np.arange(NUM_BUCKETS), observed_buckets, weights[observed_buckets]
        )
    weights[0] = 0.0
    return weights


def _fit_next_order_weights(
    model: InterpolatedModel, chunks: DataFrame, counts_by_order: list[DataFrame]
) -> np.ndarray:
    """Fit the weights for the next order of ``model`` in one pass over the tuning chunks."""

    def build_held_out_histogram(chunk: Chunk, chunk_counts: pa.Table) -> pa.Table:
        order_estimates = model.estimates(chunk, chunk_counts, deleted=True)
        lower_order_probs = model.uniform
        for weights, (_, buckets, estimates) in zip(model.weights, order_estimates):
            lower_order_probs = lower_order_probs + weights[buckets] * (
                estimates - lower_order_probs
            )
        _, buckets, estimates = next(order_estimates)
        ratios = (estimates / lower_order_probs)[buckets > 0]
        buckets = buckets[buckets > 0]
        scaled_log_ratios = _RATIO_STEPS * np.log2(
            ratios.clip(1 / _MAX_RATIO, _MAX_RATIO)
        )
        cells, inverse = np.unique(
            np.rint(scaled_log_ratios) * NUM_BUCKETS + buckets, return_inverse=True
        )
        ratio_sums = np.bincount(inverse, ratios).astype(float)
        return pa.table(
            {"cell": cells, "events": np.bincount(inverse), "ratios": ratio_sums}
        )

    tuning_counts = [order_counts.filter("tuning") for order_counts in counts_by_order]
    histogram = (
        _map_chunks(
            chunks.filter("tuning"),
            tuning_counts,
            build_held_out_histogram,
            _HISTOGRAM_SCHEMA,
        )
        .groupBy("cell")
        .sum("events", "ratios")
        .collect()
    )
    cells, event_counts, ratio_sums = np.array(sorted(histogram)).reshape(-1, 3).T
    return fit_weights(
        cells.astype(np.int64) % NUM_BUCKETS, ratio_sums / event_counts, event_counts
    )


def _score_chunk(
    model: InterpolatedModel, chunk: Chunk, chunk_counts: pa.Table
) -> pa.Table:
    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, chunk.starts)

    probabilities = model.uniform
    for n, (counts, buckets, estimates) in enumerate(
        model.estimates(chunk, chunk_counts)
    ):
        probabilities = probabilities + model.weights[n][buckets] * (
            estimates - probabilities
        )
        if n == 0:
            n_known = sum_by_document(np.sign(counts))
            add_one_probs = (counts + 1) / (model.tokens + model.vocabulary + 1)
            base_score = sum_by_document(np.log10(add_one_probs))
    score = sum_by_document(np.log10(probabilities))
    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "held_out": ~chunk.training,
            "n_tokens": chunk.lengths,
            "n_known": n_known,
            "train_tokens": np.full(len(score), model.tokens),
            "base_score": base_score,
            "score": score,
            "perplexity": 10 ** (-score / chunk.lengths),
        }
    )


def _map_chunks(
    chunks: DataFrame,
    counts_by_order: list[DataFrame],
    func: Callable[[Chunk, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each chunk and its n-gram counts.

    Each source task's chunks are distributed round-robin over a number of partitions based on the
    chunk count. This is as balanced as the input splits, whereas hash partitioning could cause skew
    by placing large chunks together.
    """
    source_task = shiftright("chunk", _POSITION_BITS)
    position = F.col("chunk") % (1 << _POSITION_BITS)
    max_source_task, max_position = chunks.agg(
        *(zeroifnull(F.max(col)) for col in (source_task, position))
    ).first()
    fan_out = max_position // _CHUNKS_PER_TASK + 1
    partition_id = (source_task * fan_out + position % fan_out).cast("int")
    n_partitions = (max_source_task + 1) * fan_out

    def repartition_and_group(df: DataFrame) -> GroupedData:
        repartitioned = df.withColumn("task", partition_id).repartitionById(
            n_partitions, "task"
        )
        return repartitioned.groupBy("task", "chunk")

    return (
        repartition_and_group(chunks)
        .cogroup(repartition_and_group(reduce(DataFrame.unionByName, counts_by_order)))
        .applyInArrow(
            lambda chunk_table, chunk_counts: func(
                Chunk.read(chunk_table), chunk_counts
            ),
            schema,
        )
    )


def _sum_or_zero(column: str) -> Column:
    return coalesce(F.sum(column), lit(0))
