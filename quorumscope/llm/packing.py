"""Pack documents into training sequences, preserving order and keeping padding low.

A sequence can end at a document boundary with no penalty, at a sentence boundary with a small one,
or inside a long sentence with a large one. Dynamic programming selects the splits that minimize
padding plus penalties, in time linear in the number of candidate splits.

The sorted corpus is range-partitioned at document boundaries into runs of roughly equal size, one
per task. Texts are shuffled once and tokenized once.
"""

import math
from array import array
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    floor,
    from_json,
    get,
    greatest,
    lit,
    octet_length,
    repeat,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from quorumscope.llm.batches import (
    ROW_OVERHEAD_BYTES,
    binary_slices,
    batch_rows_by_size,
    release_freed_memory,
    iter_rows,
    to_spark_schema,
)
from quorumscope.llm.bloom import split_by_ids
from quorumscope.llm.text import text_hash, text_or_empty
from quorumscope.llm.tokenizer import Encoder, read_vocabulary
from quorumscope.operators.ranking import rank_all
from quorumscope.scratch import materialize

RUN_BYTES = 1 << 23
# Past this limit, runs grow in size rather than in number, which bounds the list of boundaries.
MAX_RUNS = 100_000
# Approximate maximum amount of text that a task packs at once, which bounds its memory usage.
_BATCH_CHARS = 10 << 20
# Sort key that defines the packing order.
_SORT_COLUMNS = ("place", "doc_id", "text_hash")

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "padding": pa.int64(),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequences of at most ``window`` tokens. Penalties are in padding tokens.

    A short sequence whose length is a power of two needs no padding. It still provides less context
    than a full one, which ``short_penalty`` accounts for.
    """

    window: int = 2048
    end_id: int = 1
    sentence_penalty: int = 48
    mid_sentence_penalty: int = 128
    short_penalty: int = 128

    def __post_init__(self) -> None:
        if (
            self.window < 1
            or not 0 <= self.sentence_penalty <= self.mid_sentence_penalty
        ):
            raise ValueError(
                "the window must be positive, and the penalties rise from zero"
            )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    config: PackingConfig = PackingConfig(),
    order: Column | str = "doc_id",
    run_bytes: int = RUN_BYTES,
) -> DataFrame:
    """Pack documents into sequences and return one row per piece of a document in a sequence.

    A document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` in total; a null
    or empty text is just ``end_id``. A piece holds ``length`` tokens from ``start``, stored as
    little-endian 32-bit ``ids``. ``offset`` is its position in the sequence. The sequence's
    ``padding`` fills the window, or is zero if the sequence length is a power of two.

    ``sequence_id`` increases with ``order`` but is not consecutive. Nulls sort first, and ties are
    broken by ``doc_id`` and text hash, so a skewed sort key is still spread across tasks. Duplicate
    rows are all packed, consecutively. The output is deterministic. Other columns not used by
    ``order`` are ignored, and empty input returns no pieces. A text is limited to 500 million
    tokens.
    """
    texts = documents.select(
        order,
        col("doc_id").cast("long"),
        text_hash(),
        octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES,
        text_or_empty(),
    ).toDF(*_SORT_COLUMNS, "size", "text")
    vocabulary = texts.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer_path)
    )

    def pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, rows in groupby(iter_rows(batches), key=itemgetter(0)):
            yield from _pack_run(rows, run << 32, Encoder(vocabulary.value), config)
            release_freed_memory()

    return (
        _repartition_by_run(texts, run_bytes)
        .sortWithinPartitions(*_SORT_COLUMNS)
        .select("run", "doc_id", "text")
        .mapInArrow(pack_runs, to_spark_schema(_PIECE_SCHEMA))
    )


def with_shuffle_order(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and ``place``, a deterministic pseudorandom sort key.

    Duplicate rows each get a distinct key, regardless of input partitioning. Counting them shuffles
    only the texts of duplicate ids, and each task sends each such text once. Null text is treated
    as empty, other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    unique_id_rows, duplicate_id_rows = split_by_ids(
        texts, texts.groupBy("doc_id").count().filter("count > 1")
    )
    duplicate_counts = materialize(duplicate_id_rows.groupBy("doc_id", "text").count())
    return (
        unique_id_rows.withColumn("count", lit(1))
        .unionByName(duplicate_counts)
        .withColumn("copy", explode(sequence(lit(1), col("count").cast("int"))))
        .select(
            "doc_id", "text", xxhash64("doc_id", text_hash(), "copy").alias("place")
        )
    )


def build_padded_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return padded little-endian 32-bit ``ids`` and ``piece_lengths`` for each ``sequence_id``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate(
        col("pieces.ids"), lit(b""), lambda acc, ids: concat(acc, ids)
    )
    pad_hex = lit(pad_id.to_bytes(4, "little").hex())
    return (
        pieces.groupBy("sequence_id", "padding")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concat(token_ids, unhex(repeat(pad_hex, col("padding").cast("int")))).alias(
                "ids"
            ),
            col("pieces.length").alias("piece_lengths"),
        )
    )


def find_optimal_splits(
    places: Sequence[int],
    penalties: Sequence[int],
    window: int,
    short_penalty: float = math.inf,
) -> list[int]:
    """Return the splits among the candidate offsets ``places`` that minimize padding plus penalties.

    The first and last offsets are always included. Padding is the total padded length minus the
    token count, which is constant. A split therefore costs one window plus its penalty, added to
    the cheapest split at most one window earlier. That split is the head of a monotonic queue in
    which both offsets and costs increase. If the previous split is a power-of-two distance away,
    the sequence costs only that length plus ``short_penalty`` instead of a full window.
    """
    short_lengths = [
        1 << bit
        for bit in range(window.bit_length())
        if (1 << bit) + short_penalty < window
    ]
    # Keep only a length per offset for backtracking. Costs are evicted once they leave the window.
    lengths = array("q", [0])
    min_costs = {places[0]: 0}
    queue = deque([(0, places[0])])
    window_offsets = deque([places[0]])
    for offset, penalty in zip(places[1:], penalties[1:]):
        while window_offsets[0] < offset - window:
            del min_costs[window_offsets.popleft()]
        while queue[0][1] < offset - window:
            queue.popleft()
        cost, start = queue[0]
        cost += window
        for length in short_lengths:
            if (
                offset - length in min_costs
                and min_costs[offset - length] + length + short_penalty < cost
            ):
                cost = min_costs[offset - length] + length + short_penalty
                start = offset - length
        min_costs[offset] = cost = cost + penalty
        lengths.append(offset - start)
        window_offsets.append(offset)
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, offset))

    splits = [places[-1]]
    while splits[-1] != places[0]:
        splits.append(splits[-1] - lengths[bisect_left(places, splits[-1])])
    return splits[::-1]


def _repartition_by_run(texts: DataFrame, run_bytes: int) -> DataFrame:
    """Repartition by ``run`` using exact cumulative sizes, as sampled ranges vary between calls."""
    sort_key = struct(*_SORT_COLUMNS)
    run_size = greatest(lit(run_bytes), ceil(col("group_total") / MAX_RUNS))
    run_starts = (
        rank_all(texts.drop("text"), [], list(map(col, _SORT_COLUMNS)), "size")
        .groupBy(floor((col("running_total") - col("size")) / run_size))
        .agg(F.min(sort_key).alias("first"))
        .agg(sort_array(collect_list("first")).alias("firsts"))
    )
    ((n_runs, boundaries_json),) = run_starts.select(
        size("firsts"), to_json("firsts")
    ).collect()
    if n_runs <= 1:
        return texts.withColumn("run", lit(0)).repartition(1)
    # Spark parses this once into a constant. A joined array would be copied into every row.
    boundaries = from_json(lit(boundaries_json), run_starts.schema["firsts"].dataType)
    texts_with_run = texts.withColumn(
        "run", _find_floor_index(sort_key, boundaries, n_runs)
    )
    return texts_with_run.repartitionById(n_runs, "run")


def _find_floor_index(value: Column, sorted_array: Column, length: int) -> Column:
    """Binary search for the index of the last element of an array that is at most ``value``."""

    def advance(index: Column, step: Column) -> Column:
        return when(get(sorted_array, index + step) <= value, index + step).otherwise(
            index
        )

    steps = [1 << bit for bit in reversed(range(length.bit_length()))]
    return aggregate(lit(steps), lit(0), advance)


def _pack_run(
    rows: Iterator[tuple],
    next_sequence_id: int,
    encoder: Encoder,
    config: PackingConfig,
) -> Iterator[pa.RecordBatch]:
    for batch in batch_rows_by_size(rows, _BATCH_CHARS):
        _, doc_ids, texts = zip(*batch)
        release_freed_memory()
        pieces = _pack_batch(doc_ids, texts, next_sequence_id, encoder, config)
        next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
        yield pieces


def _pack_batch(
    doc_ids: Sequence[int],
    texts: Sequence[str],
    first_sequence_id: int,
    encoder: Encoder,
    config: PackingConfig,
) -> pa.RecordBatch:
    ids, doc_bounds, sentence_ends = _tokenize(texts, encoder, config.end_id)
    release_freed_memory()
    offsets, penalties = map(
        memoryview, _find_candidate_splits(doc_bounds, sentence_ends, config)
    )
    splits = np.array(
        find_optimal_splits(offsets, penalties, config.window, config.short_penalty)
    )
    lengths = np.diff(splits)
    padding = np.where(lengths & (lengths - 1), config.window - lengths, 0)

    piece_bounds = np.union1d(doc_bounds, splits)
    piece_starts = piece_bounds[:-1]
    doc_indices = doc_bounds.searchsorted(piece_starts, "right") - 1
    sequence_indices = splits.searchsorted(piece_starts, "right") - 1
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()).take(doc_indices),
        "start": piece_starts - doc_bounds[doc_indices],
        "length": np.diff(piece_bounds),
        "ids": binary_slices(ids, piece_bounds),
        "doc_tokens": np.diff(doc_bounds)[doc_indices],
        "sequence_id": first_sequence_id + sequence_indices,
        "offset": piece_starts - splits[sequence_indices],
        "padding": padding[sequence_indices],
    }
    return pa.record_batch(columns, schema=_PIECE_SCHEMA)


def _tokenize(
    texts: Sequence[str], encoder: Encoder, end_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated token ids, document boundary offsets and sentence end offsets."""
    all_ids = array("I")
    sentence_ends = []
    doc_bounds = [0]
    for ids in encoder.encode_each(texts):
        sentence_ends.append(len(all_ids) + encoder.sentence_ends(ids))
        all_ids.frombytes(ids.tobytes())
        all_ids.append(end_id)
        doc_bounds.append(len(all_ids))
    return (
        np.asarray(all_ids, "<u4"),
        np.array(doc_bounds),
        np.concatenate(sentence_ends),
    )


def _find_candidate_splits(
    doc_bounds: np.ndarray, sentence_ends: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted candidate split offsets, at most one window apart, and their penalties."""
    boundaries = np.sort(np.concatenate([doc_bounds, sentence_ends]))
    # Allow splitting a sentence if keeping it whole could cost more padding than the extra penalty.
    max_unsplit_length = min(
        config.window, config.mid_sentence_penalty - config.sentence_penalty
    )
    stride = math.gcd(config.window, 16)
    mid_sentence_offsets = [
        np.arange(boundaries[index] + stride, boundaries[index + 1], stride)
        for index in np.flatnonzero(np.diff(boundaries) > max_unsplit_length)
    ]
    offsets = np.concatenate([doc_bounds, sentence_ends, *mid_sentence_offsets])
    penalties = np.repeat(
        [0, config.sentence_penalty, config.mid_sentence_penalty],
        [len(doc_bounds), len(sentence_ends), len(offsets) - len(boundaries)],
    )
    sort_indices = np.argsort(offsets)
    return offsets[sort_indices], penalties[sort_indices]
