"""Look up training-set n-gram counts for every token in a corpus.

The counts grow with the corpus, so they are neither pruned nor broadcast. Documents are stored in
chunks of bounded size. Each chunk sends its distinct n-grams once, with their local counts, to the
shards that own their 64-bit hashes. A shard sums the counts and responds in request order, so
responses need no keys. Even a word that makes up a third of the corpus is only one entry per chunk.

The number of chunks also grows, so chunks are hashed into pools of bounded size. A pool merges its
members' requests, sends them as if it were a single chunk, and splits the responses among its
members. Pools are merged recursively until one remains, as in a tree aggregation. This limits a
shard's fan-in to one pool's members, however frequent a word is. Each level shuffles the requests
again, so shards are processed in as many passes as there are levels. This keeps peak disk usage a
constant fraction of the corpus size.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from quorumscope.functions.arrays import splitmix64_finalize
from quorumscope.llm import varint
from quorumscope.llm.batches import (
    ROW_OVERHEAD_BYTES,
    to_record_batch,
    binary_slices,
    concat_binary_values,
    iter_rows,
    to_spark_schema,
)
from quorumscope.llm.hashing import find_run_starts, hash_words
from quorumscope.scratch import new_intermediate_path

# Larger chunks shuffle fewer n-grams, but their arrays no longer fit in the CPU cache.
CHUNK_BYTES = 5_000_000
# Approximate maximum number of n-grams sent to a shard, which bounds its memory usage.
SHARD_NGRAMS = 1_500_000
# Approximate number of members per pool. One level covers about 150 GB of text, and two cover 5 PB.
POOL_SIZE = 1 << 15

# Sentinel hashes for the start-of-text context and the end-of-text token.
_START, _END = np.uint64(1), np.uint64(2)
_HASH_BYTES = 8

_CHUNK_SCHEMA = pa.schema(
    {
        "tuning": pa.bool_(),
        "doc_ids": pa.list_(pa.int64()),
        "training": pa.list_(pa.bool_()),
        "lengths": pa.list_(pa.int64()),
        "vocabulary": pa.binary(),
        "tokens": pa.binary(),
        "n_tokens": pa.int64(),
        "train_tokens": pa.int64(),
        "train_documents": pa.int64(),
    }
)
_REQUEST_SCHEMA = "chunk long, tuning boolean, shard int, ngrams binary, counts binary"
_RESPONSE_SCHEMA = (
    "chunk long, tuning boolean, shard int, totals binary, n_distinct long"
)


@dataclass(frozen=True, eq=False)
class Chunk:
    """The concatenated token hashes of a batch of documents."""

    doc_ids: pa.Array
    training: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    @classmethod
    def read(cls, rows: pa.RecordBatch | pa.Table, index: int = 0) -> "Chunk":
        """Decode one row of ``build_token_chunks`` output."""
        vocabulary = np.frombuffer(rows["vocabulary"][index].as_py(), np.uint64)
        token_ids = varint.decode(
            np.frombuffer(rows["tokens"][index].as_buffer(), np.uint8)
        )
        return cls(
            rows["doc_ids"][index].values,
            rows["training"][index].values.to_numpy(zero_copy_only=False),
            rows["lengths"][index].values.to_numpy(),
            vocabulary[token_ids],
        )

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each document."""
        return np.cumsum(self.lengths) - self.lengths

    def previous(self, values: np.ndarray, at_start: object) -> np.ndarray:
        """Lag ``values`` by one token, using ``at_start`` for each document's first token."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = at_start
        return shifted

    def ngrams(self) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each token, for n = 1, 2 and so on."""
        hashes = self.tokens
        while True:
            yield hashes
            hashes = splitmix64_finalize(self.previous(hashes, _START)) + self.tokens

    def counts(
        self, responses: pa.Table, without_own: bool = False
    ) -> Iterator[np.ndarray]:
        """Yield training counts of the n-grams ending at each token, per ``n`` in ``responses``.

        ``without_own`` subtracts the occurrences in the token's own document.
        """
        responses = responses.sort_by("shard")
        for n, ngrams in zip(
            range(1, pc.max(responses["n"]).as_py() + 1), self.ngrams()
        ):
            responses_for_n = responses.filter(pc.equal(responses["n"], n))
            totals = varint.decode(concat_binary_values(responses_for_n["totals"]))
            ngram_ids = np.unique(ngrams, return_inverse=True)[1]
            yield totals[ngram_ids] - (
                self._own_counts(ngram_ids) if without_own else 0
            )

    def _own_counts(self, ngram_ids: np.ndarray) -> np.ndarray:
        doc_indices = np.repeat(np.arange(len(self.lengths)), self.lengths)
        pair_keys = doc_indices * len(ngram_ids) + ngram_ids
        _, inverse, counts = np.unique(
            pair_keys, return_inverse=True, return_counts=True
        )
        return counts[inverse]


def build_token_chunks(texts: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Tokenize rows of ``tuning``, ``doc_id``, ``training`` and binary ``text`` into chunks.

    Tuning documents go into separate chunks so that they can be read independently. The result is
    materialized to keep the chunks and their ids stable.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = defaultdict(list)
        buffer_bytes = Counter()

        def flush(tuning: bool) -> pa.RecordBatch:
            del buffer_bytes[tuning]
            return to_record_batch(
                [(tuning, *_encode_chunk(*zip(*buffers.pop(tuning))))], _CHUNK_SCHEMA
            )

        for tuning, *document in iter_rows(batches):
            buffers[tuning].append(document)
            buffer_bytes[tuning] += len(document[-1]) + ROW_OVERHEAD_BYTES
            if buffer_bytes[tuning] >= chunk_bytes:
                yield flush(tuning)
        yield from map(flush, sorted(buffers))

    return _materialize_by_tuning(
        texts.select("tuning", "doc_id", "training", "text")
        .mapInArrow(tokenize, to_spark_schema(_CHUNK_SCHEMA))
        .withColumn("chunk", monotonically_increasing_id())
    )


def count_ngrams(
    chunks: DataFrame, n: int, n_chunks: int, n_shards: int, pool_size: int = POOL_SIZE
) -> DataFrame:
    """Count n-grams and return the materialized responses for ``Chunk.counts``.

    The ``n_distinct`` column sums to the number of distinct training n-grams. The ``n_shards`` are
    divided among the pools needed to hold ``n_chunks``.
    """
    if pool_size < 2:
        raise ValueError("pool_size must be at least 2")
    n_pools = max(1, math.ceil(n_chunks / pool_size))
    shards_per_pool = math.ceil(n_shards / n_pools)
    n_passes = 1
    while pool_size**n_passes < n_chunks:
        n_passes += 1

    def run_pass(pass_index: int) -> DataFrame:
        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in range(len(batch)):
                    yield _build_chunk_requests(
                        batch.slice(index, 1), n, shards_per_pool, pass_index, n_passes
                    )

        requests = chunks.mapInArrow(build_requests, _REQUEST_SCHEMA)
        return _materialize_by_tuning(
            _resolve_pooled_requests(requests, n_pools, shards_per_pool, pool_size)
        )

    return reduce(DataFrame.unionByName, map(run_pass, range(n_passes))).withColumn(
        "n", lit(n)
    )


def _materialize_by_tuning(df: DataFrame) -> DataFrame:
    path = new_intermediate_path(df.sparkSession)
    df.write.partitionBy("tuning").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _resolve_pooled_requests(
    requests: DataFrame, n_pools: int, n_shards: int, pool_size: int
) -> DataFrame:
    """Return one response per request. ``requests`` must already be split into ``n_shards``."""
    if n_pools == 1:
        by_shard = requests.repartitionById(n_shards, "shard").groupBy("shard")
        return by_shard.applyInArrow(_resolve_requests, _RESPONSE_SCHEMA)
    n_parent_pools = math.ceil(n_pools / pool_size)
    split_factor = math.ceil(n_pools / n_parent_pools)

    def build_pooled_requests(member_requests: pa.Table) -> pa.Table:
        ngrams, counts, _ = _merge_requests(member_requests)
        requester = {"chunk": member_requests["pool"][0], "tuning": False}
        return pa.Table.from_batches(
            [_build_shard_requests(requester, ngrams, counts, n_shards * split_factor)]
        )

    pool = pmod(xxhash64("chunk"), lit(n_pools))
    partitioned = requests.withColumn("pool", pool).repartition(
        n_pools * n_shards, "pool", "shard"
    )
    pools = partitioned.groupBy("pool", "shard")
    pooled_requests = pools.applyInArrow(build_pooled_requests, _REQUEST_SCHEMA)
    pooled_responses = (
        _resolve_pooled_requests(
            pooled_requests, n_parent_pools, n_shards * split_factor, pool_size
        )
        .withColumn("wider_shard", floor(col("shard") / split_factor).cast("int"))
        .repartition(n_pools * n_shards, "chunk", "wider_shard")
        .groupBy("chunk", "wider_shard")
    )
    return pools.cogroup(pooled_responses).applyInArrow(
        _split_pooled_responses, _RESPONSE_SCHEMA
    )


def _encode_chunk(
    doc_ids: Sequence[int], training: Sequence[bool], texts: Sequence[bytes]
) -> tuple:
    documents = [np.append(hash_words(text), _END) for text in texts]
    lengths = np.array([len(tokens) for tokens in documents])
    # Ids are assigned by first occurrence, so frequent words get small ids and short varints.
    encoded = pa.array(np.concatenate(documents)).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy().tobytes()
    tokens = varint.encode(encoded.indices.to_numpy())[0].tobytes()
    totals = int(lengths.sum()), int(lengths @ np.array(training)), sum(training)
    return doc_ids, training, lengths, vocabulary, tokens, *totals


def _build_chunk_requests(
    row: pa.RecordBatch, n: int, n_shards: int, pass_index: int, n_passes: int
) -> pa.RecordBatch:
    chunk = Chunk.read(row)
    occurrences = next(islice(chunk.ngrams(), n - 1, None))
    in_pass = _assign_shards(occurrences, n_shards) * n_passes // n_shards == pass_index
    ngrams, counts = np.unique(occurrences[in_pass], return_counts=True)
    non_training_ngrams = occurrences[
        in_pass & np.repeat(~chunk.training, chunk.lengths)
    ]
    non_training_ngrams, non_training_counts = np.unique(
        non_training_ngrams, return_counts=True
    )
    counts[ngrams.searchsorted(non_training_ngrams)] -= non_training_counts
    requester = {name: row[name][0] for name in ("chunk", "tuning")}
    return _build_shard_requests(requester, ngrams, counts, n_shards)


def _build_shard_requests(
    requester: Mapping[str, object],
    ngrams: np.ndarray,
    counts: np.ndarray,
    n_shards: int,
) -> pa.RecordBatch:
    """Split sorted distinct n-grams and their counts by hash range into one row per shard."""
    shards = _assign_shards(ngrams, n_shards)
    shard_starts = find_run_starts(shards)
    bounds = np.append(shard_starts, len(ngrams))
    data, byte_bounds = varint.encode(counts)
    return pa.record_batch(
        {
            **{
                name: pa.repeat(value, len(shard_starts))
                for name, value in requester.items()
            },
            "shard": shards[shard_starts],
            "ngrams": binary_slices(ngrams, bounds),
            "counts": binary_slices(data, byte_bounds[bounds]),
        }
    )


def _assign_shards(ngrams: np.ndarray, n_shards: int) -> np.ndarray:
    return ((ngrams >> 32) * n_shards >> 32).astype(np.int32)


def _merge_requests(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams, their summed counts, and each entry's index into them."""
    requested_ngrams = concat_binary_values(requests["ngrams"]).view(np.uint64)
    ngrams, inverse = np.unique(requested_ngrams, return_inverse=True)
    counts = varint.decode(concat_binary_values(requests["counts"]))
    return ngrams, np.bincount(inverse, weights=counts).astype(np.int64), inverse


def _resolve_requests(requests: pa.Table) -> pa.Table:
    _, totals, inverse = _merge_requests(requests)
    return _build_responses(requests, totals[inverse], np.count_nonzero(totals))


def _split_pooled_responses(requests: pa.Table, pooled_responses: pa.Table) -> pa.Table:
    _, _, inverse = _merge_requests(requests)
    totals = varint.decode(
        concat_binary_values(pooled_responses.sort_by("shard")["totals"])
    )
    return _build_responses(
        requests, totals[inverse], pc.sum(pooled_responses["n_distinct"]).as_py()
    )


def _build_responses(
    requests: pa.Table, totals: np.ndarray, n_distinct: int
) -> pa.Table:
    """Split ``totals`` into one response row per request. Only the first holds ``n_distinct``."""
    request_sizes = pc.binary_length(requests["ngrams"]).to_numpy() // _HASH_BYTES
    data, byte_bounds = varint.encode(totals)
    return (
        requests.select(["chunk", "tuning", "shard"])
        .append_column(
            "totals",
            binary_slices(data, byte_bounds[np.append(0, np.cumsum(request_sizes))]),
        )
        .append_column(
            "n_distinct", pa.array(np.pad([n_distinct], (0, len(requests) - 1)))
        )
    )
