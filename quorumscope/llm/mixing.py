"""Mix sources according to target weights, in blocks of a fixed number of words.

Each source's documents are concatenated in id order and split into blocks. A ``Schedule`` assigns a
block to each slot of each output shard, and a join on block index finds the words for that slot.
Only sizes are shuffled until text is requested, and then each selected text is shuffled once. A
source that dominates the corpus is distributed across tasks like any other.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    concat_ws,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from quorumscope.llm.bloom import split_by_ids
from quorumscope.llm.schedule import Schedule, allocate_capped_targets
from quorumscope.llm.text import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    to_keyed_rows,
    let,
    row_hash,
    row_key,
    text_hash,
    text_or_empty,
)
from quorumscope.operators.ranking import rank_all
from quorumscope.scratch import materialize, materialize_with_count

# Weights are configured per source. This limit bounds the source list and its broadcast.
MAX_SOURCES = 500_000

Weights = Mapping[str | None, float]


@dataclass(frozen=True)
class SourceMix:
    """A mix of ``documents``, with each row's ``layout`` and the word ``spans`` for each slot."""

    documents: DataFrame
    layout: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's ``size`` and words ``taken``, with its source's size and ``target``."""
        words_taken = self.spans.groupBy("source_number", "rnk").agg(
            F.sum("n_words").alias("taken")
        )
        return self.layout.join(words_taken, ["source_number", "rnk"], "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "source",
        )

    def mixed_documents(self) -> DataFrame:
        """Return one row per document and epoch in which it is sampled, with the input columns.

        Fully sampled documents are unchanged. Otherwise the text is the concatenation of the
        sampled spans, and ``n_chars``, if present, is its length. Rows with the same id, text and
        source all take their other columns from the row with the smallest row hash.
        """
        parts = col("parts")
        epoch_parts = F.filter(parts, lambda part: part["epoch"] == col("epoch"))
        text = concat_ws("", epoch_parts["text"])
        row = col("row").withField("text", text)
        if "n_chars" in self.documents.columns:
            length = F.length(text).cast(self.documents.schema["n_chars"].dataType)
            is_full_text = text == col("row.text")
            row = when(is_full_text, col("row")).otherwise(
                row.withField("n_chars", length)
            )
        by_epoch = self._parts().withColumn(
            "epoch", explode(array_distinct(parts["epoch"]))
        )
        return by_epoch.select(inline(array(row)))

    def blocks(self) -> DataFrame:
        """Return ``source``, ``n_words`` and concatenated ``text`` per ``shard`` and ``slot``."""
        sorted_parts = sort_array(collect_list(struct("rnk", "text")))
        return (
            self._parts()
            .select("row.source", inline("parts"))
            .groupBy("shard", "slot", "source")
            .agg(
                F.sum("n_words").alias("n_words"),
                concat_ws("\n", sorted_parts["text"]).alias("text"),
            )
        )

    def _parts(self) -> DataFrame:
        """Return each sampled ``row``, with its spans and their text as ``parts``."""
        span = struct("first_word", "n_words", "epoch", "shard", "slot", "rnk")
        by_row = self.spans.groupBy("row_key", "source_key", "rnk")
        spans = materialize(by_row.agg(sort_array(collect_list(span)).alias("spans")))
        _, sampled_documents = split_by_ids(
            self.documents, spans.select("row_key.doc_id")
        )
        rows = to_keyed_rows(sampled_documents).withColumn(
            "source_key", _source_join_key("row.source")
        )

        def build_parts(words: Column) -> Column:
            def add_text(span: Column) -> Column:
                first_word, n_words = (
                    span[name].cast("int") for name in ("first_word", "n_words")
                )
                span_words = F.slice(words, first_word + 1, n_words)
                return span.withField("text", concat_ws("", span_words))

            return transform("spans", add_text)

        # Each word keeps its trailing whitespace. The first also keeps its leading whitespace.
        words_with_whitespace = regexp_extract_all(
            col("row.text"),
            lit(f"{WHITESPACE_PATTERN}*+{WORD_PATTERN}{WHITESPACE_PATTERN}*"),
            0,
        )
        join_keys = ["row_key", "source_key"]
        joined = (
            rows.groupBy(join_keys)
            .agg(min_by("row", row_hash()).alias("row"))
            .join(spans, join_keys)
        )
        return joined.select(
            "row", let(words_with_whitespace, build_parts).alias("parts")
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights | Callable[[Sequence[str | None]], Weights],
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> SourceMix:
    """Sample ``share`` of the corpus's words, allocated across ``source`` values by ``weights``.

    ``weights`` may be a callable that receives the distinct sources in code-point order. Null is a
    valid source and sorts last. Sources without a weight are not sampled. No word is sampled more
    than ``max_epochs`` times, and any shortfall is redistributed by weight. Every source meets its
    target to the nearest word.

    Null and empty texts have size 0 and are never sampled. Duplicate rows are separate documents,
    and rows with equal or null ids are ordered by text hash. The mix is deterministic for a given
    ``seed``, regardless of input partitioning. Other columns may have any names, and empty input
    gives an empty mix. A text is limited to about 100 million words, because its word array must
    fit in a single 2 GB value.
    """
    if min(share, max_epochs, seed) < 0 or min(block_words, shard_blocks) < 1:
        raise ValueError(
            "sizes must be positive, and share, max_epochs and seed not negative"
        )
    spark = documents.sparkSession
    doc_sizes = materialize(
        documents.select(
            "doc_id",
            text_hash().alias("text_hash"),
            col("source").cast("string"),
            regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
        )
    )
    source_names, source_sizes = _collect_source_sizes(doc_sizes)
    weights_by_source = weights(source_names) if callable(weights) else weights
    source_weights = [weights_by_source.get(name, 0) for name in source_names]
    targets = allocate_capped_targets(
        source_sizes, source_weights, share * sum(source_sizes), max_epochs
    )

    sources = spark.createDataFrame(
        pa.table(
            {
                "name": pa.array(source_names, pa.string()),
                "source_number": pa.array(range(len(source_names)), pa.int64()),
                "source_size": pa.array(source_sizes, pa.int64()),
                "target": pa.array(map(float, targets), pa.float64()),
            }
        )
    )
    joined = doc_sizes.join(broadcast(sources), col("source").eqNullSafe(col("name")))
    sort_keys = [col("doc_id"), col("text_hash")]
    layout = materialize(
        rank_all(joined.drop("name"), ["source_number"], sort_keys, "size")
    )

    rounded_targets = np.array([round(target) for target in targets], np.int64)
    schedule = Schedule(
        np.array(source_sizes, np.int64),
        rounded_targets,
        block_words,
        shard_blocks,
        seed,
    )
    # Materialize the slots, or Spark estimates their size from the batch count and broadcasts them.
    slots = materialize(schedule.slots(spark))
    return SourceMix(documents, layout, _compute_word_spans(layout, slots, block_words))


def _collect_source_sizes(doc_sizes: DataFrame) -> tuple[list[str | None], list[int]]:
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("size"))
    totals, n_sources = materialize_with_count(totals)
    if n_sources > MAX_SOURCES:
        raise ValueError(
            f"{n_sources} sources are too many to weigh one by one; group them first"
        )
    rows = sorted(totals.collect(), key=lambda row: (row.source is None, row.source))
    return [row.source for row in rows], [row.size for row in rows]


def _compute_word_spans(
    layout: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    """Return the span (``first_word``, ``n_words``) for each slot and document in its block."""
    doc_end = col("running_total")
    doc_start = doc_end - col("size")
    blocks = sequence(
        floor(doc_start / block_words), floor((doc_end - 1) / block_words)
    )
    block_start = col("block") * block_words
    span_start = greatest(doc_start, block_start)
    span_end = least(doc_end, block_start + col("block_size"))
    return (
        layout.filter(col("size") > 0)
        .withColumn("block", explode(blocks))
        .join(slots, ["source_number", "block"])
        .filter(span_end > span_start)
        .select(
            "shard",
            "slot",
            "epoch",
            "source_number",
            "rnk",
            row_key(),
            _source_join_key("source").alias("source_key"),
            (span_start - doc_start).alias("first_word"),
            (span_end - span_start).alias("n_words"),
        )
    )


def _source_join_key(column: str) -> Column:
    """Return a null-safe join key for the source column."""
    return struct(col(column).cast("string").alias("source"))
