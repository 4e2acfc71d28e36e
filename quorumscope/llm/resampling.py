"""Sample documents that resemble a set of target texts (importance resampling, Xie et al., 2023).

The corpus and the targets are each modelled as a bag of hashed word n-grams. A document's weight is
the mean log ratio of the two models over its n-grams. Adding Gumbel noise and taking the top scores
(Gumbel top-k) samples without replacement, in proportion to the ratios.

Texts are read twice and never shuffled. Only per-bucket statistics are collected and broadcast, and
the number of buckets is configurable.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    concat_ws,
    conv,
    desc,
    floor,
    lit,
    log,
    sha2,
    substring,
    when,
)

from quorumscope.llm.batches import batch_rows_by_size, iter_rows, to_spark_schema
from quorumscope.llm.prefix_crc import iter_ngram_crcs
from quorumscope.llm.text import text_hash, text_or_empty
from quorumscope.operators.ranking import rank_all

# Store logarithms as fixed-point thousandths so that sums do not depend on summation order.
LOG_SCALE = 1000
# Limits the size of the broadcast log ratios, which take eight bytes per bucket.
MAX_BUCKETS = 1 << 22
_BATCH_BYTES = 1 << 21

_WEIGHT_SCHEMA = pa.schema(
    dict.fromkeys(
        ["doc_id", "text_hash", "n_words", "n_features", "weight"], pa.int64()
    )
)


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Settings for hashing n-grams of 1 to ``max_words`` words into ``buckets`` with CRC-32.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The
    words of an n-gram are joined with a space before hashing.
    """

    max_words: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"features need a word or more, and 1 to {MAX_BUCKETS} buckets"
            )


def importance_resample(
    documents: DataFrame,
    targets: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 0,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Sample ``percent`` of the eligible rows (rounded down), weighted towards ``targets``.

    Rows with at least ``min_words`` words are eligible. Every input row is returned with the
    ``compute_importance_weights`` columns, a ``score`` (its weight plus noise derived from ``seed``
    and ``doc_id``), a ``kept`` flag and, if sampled, its ``rank``. Ties are broken by ascending ID,
    nulls last. A null ID gets the same noise as an empty one.

    Null texts are treated as empty. Duplicate rows all count towards the model and get consecutive
    ranks. Other columns are ignored, empty input returns no rows, and empty ``targets`` produce a
    uniform model. Text size is limited only by Spark's 2 GB value limit.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    log_ratios = compute_bucket_log_ratios(
        count_features(documents, features), count_features(targets, features)
    )
    scored = compute_importance_weights(documents, log_ratios, features).withColumns(
        {
            "score": col("weight") + _gumbel_noise(seed),
            "eligible": (col("n_words") >= min_words).cast("long"),
        }
    )
    sort_order = [
        desc("eligible"),
        desc("score"),
        asc_nulls_last("doc_id"),
        asc("text_hash"),
    ]
    is_sampled = 100 * col("rnk") <= percent * col("group_total")
    return rank_all(scored, [], sort_order, "eligible").select(
        *_WEIGHT_SCHEMA.names,
        "score",
        when(is_sampled, col("rnk")).alias("rank"),
        is_sampled.alias("kept"),
    )


def count_features(
    texts: DataFrame, features: HashedNgramFeatures = HashedNgramFeatures()
) -> np.ndarray:
    """Count the n-grams in each hash bucket across the whole ``text`` column."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for rows in batch_rows_by_size(iter_rows(batches), _BATCH_BYTES):
            for _, crcs, _ in iter_ngram_crcs(
                [text for (text,) in rows], features.max_words
            ):
                np.add.at(counts, crcs % features.buckets, 1)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )

    partial_counts = texts.select(text_or_empty().cast("binary")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(features.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def compute_bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's add-one smoothed target-to-corpus log ratio, scaled and rounded down."""
    corpus = corpus_counts + 1.0
    target = target_counts + 1.0
    ratios = target * corpus.sum() / (corpus * target.sum())
    return np.array(
        [math.floor(LOG_SCALE * math.log(ratio)) for ratio in ratios.tolist()]
    )


def compute_importance_weights(
    documents: DataFrame,
    log_ratios: np.ndarray,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_words``, ``n_features`` and ``weight`` for each row.

    The weight is the mean of ``log_ratios`` over the document's features, rounded down, or 0 if it
    has no features.
    """
    broadcast_log_ratios = documents.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_partition_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batch_rows_by_size(iter_rows(batches), _BATCH_BYTES):
            doc_ids, text_hashes, texts = zip(*rows)
            counts = np.zeros((features.max_words, len(texts)), np.int64)
            sums = np.zeros(len(texts), np.int64)
            for n_words, crcs, text_indices in iter_ngram_crcs(
                texts, features.max_words
            ):
                counts[n_words - 1] += np.bincount(text_indices, minlength=len(texts))
                np.add.at(
                    sums,
                    text_indices,
                    broadcast_log_ratios.value.take(crcs % features.buckets),
                )
            n_features = counts.sum(axis=0)
            weights = sums // np.maximum(n_features, 1)
            yield pa.record_batch(
                [doc_ids, text_hashes, counts[0], n_features, weights], _WEIGHT_SCHEMA
            )

    texts = documents.select(
        col("doc_id").cast("long"), text_hash(), text_or_empty().cast("binary")
    )
    return texts.mapInArrow(compute_partition_weights, to_spark_schema(_WEIGHT_SCHEMA))


def _gumbel_noise(seed: int) -> Column:
    key = concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string"))
    hash_value = conv(substring(sha2(key, 256), 1, 8), 16, 10).cast("long")
    return floor(-LOG_SCALE * log(-log((hash_value + 0.5) / 2.0**32)))
