"""Byte-level BPE encoding and decoding of documents, implemented as tree reductions.

A typical document is reduced within one task, without a shuffle. Very long documents are split into
segments, ignoring word boundaries, which are encoded in parallel and then merged. See
``token_monoid`` for why the split points do not affect the result.
"""

import base64
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
)

from quorumscope.llm.batches import batch_rows_by_size, iter_rows
from quorumscope.llm.text import text_hash, text_or_empty
from quorumscope.llm.token_monoid import TokenMonoid

# Texts longer than this many characters are split across tasks.
SEGMENT_CHARS = 1 << 20
_BATCH_SIZE = 1 << 21


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(f"{ranks_file} does not rank every single byte")
    return ranks


def encode_documents(
    documents: DataFrame, ranks_file: str, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Tokenize each row, returning ``doc_id`` and token ``ids`` packed as little-endian uint32.

    The ids match ``tiktoken`` without special tokens, regardless of ``segment_chars``. Only the
    driver reads ``ranks_file``; executors do not need a copy.

    Null or empty text produces no tokens, and invalid UTF-8 is replaced with U+FFFD. Every input
    row produces one output row, including duplicate rows and duplicate or null document ids. Other
    columns are ignored, and empty input returns no rows. A text can have up to 500 million tokens,
    the 2 GB limit for a single value.
    """
    if segment_chars < 1:
        raise ValueError("segment_chars must be positive")
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    is_long = (octet_length("text") > segment_chars) & (length("text") > segment_chars)
    token_ids = _encode_column(make_valid_utf8("text"), ranks)
    short_encoded_df = texts.filter(~is_long).select("doc_id", token_ids.alias("ids"))
    return short_encoded_df.unionByName(
        _encode_in_segments(texts.filter(is_long), ranks, segment_chars)
    )


def decode_documents(encoded_df: DataFrame, ranks_file: str) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, replacing it if it already exists.

    Null ``ids`` are treated as empty. ``decoded`` is null if a token id is unknown or the last one
    is truncated.
    """

    def decode(monoid: TokenMonoid, token_ids: bytes) -> bytes | None:
        try:
            return monoid.decode(array("I", token_ids))
        except (KeyError, ValueError):
            return None

    ranks = encoded_df.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))
    return encoded_df.withColumn(
        "decoded", _map_with_monoid(decode, coalesce("ids", lit(b"")), ranks)
    )


def _encode_in_segments(
    texts: DataFrame, ranks: Broadcast, segment_chars: int
) -> DataFrame:
    """Encode texts by segment, deduplicating rows first so no group exceeds one document."""

    def merge_segments(segments: pa.Table) -> pa.Table:
        segment_tokens = [
            array("I", ids.as_py()) for ids in segments.sort_by("number")["ids"]
        ]
        token_ids = TokenMonoid(ranks.value).reduce(segment_tokens).tobytes()
        return (
            segments.select(["doc_id", "count"])
            .slice(0, 1)
            .append_column("ids", [[token_ids]])
        )

    segment_pattern = lit(f"(?s).{{1,{segment_chars}}}+")
    text_segments = regexp_extract_all(make_valid_utf8("text"), segment_pattern, 0)
    key_columns = ["doc_id", "text_hash"]
    return (
        texts.withColumn("text_hash", text_hash())
        .select(*key_columns, posexplode(text_segments).alias("number", "segment"))
        .groupBy(*key_columns, "number", "segment")
        .count()
        .select(
            *key_columns,
            "number",
            "count",
            _encode_column(col("segment"), ranks).alias("ids"),
        )
        .groupBy(*key_columns)
        .applyInArrow(merge_segments, "doc_id long, count long, ids binary")
        .withColumn("copy", explode(sequence(lit(1), "count")))
        .select("doc_id", "ids")
    )


def _encode_column(text: Column, ranks: Broadcast) -> Column:
    return _map_with_monoid(
        lambda monoid, value: monoid.encode(value).tobytes(), text, ranks
    )


def _map_with_monoid(
    convert: Callable[..., bytes | None], column: Column, ranks: Broadcast
) -> Column:
    """Apply ``convert(monoid, value)`` to a non-null column, in batches of a few megabytes."""

    @arrow_udf("binary")
    def convert_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        monoid = TokenMonoid(ranks.value)
        rows = iter_rows(pa.record_batch({"value": values}) for values in arrays)
        for batch in batch_rows_by_size(rows, _BATCH_SIZE):
            yield pa.array([convert(monoid, value) for (value,) in batch], pa.binary())

    return convert_udf(column)
