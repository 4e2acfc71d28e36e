"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. Its result is
materialized as Parquet in the cluster's shared storage, so no stage is recomputed when an
executor is lost. Every stage except the last preserves its input columns, regardless of their
names, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from quorumscope.llm.exact_duplicates import drop_exact_duplicates
from quorumscope.llm.mixing import mix_sources
from quorumscope.llm.near_duplicates import near_duplicates
from quorumscope.llm.packing import (
    pack_documents,
    build_padded_sequences,
    with_shuffle_order,
)
from quorumscope.llm.quality import evaluate_quality
from quorumscope.llm.queries import (
    read_table,
    repeating_weights,
    resolve_tokenizer_path,
    with_checksums,
)
from quorumscope.llm.text import filter_by_verdicts
from quorumscope.scratch import early_shuffle_cleanup, materialize
from quorumscope.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop null or empty texts and those failing the quality rules. Duplicates share a verdict."""
    return filter_by_verdicts(
        docs, evaluate_quality(docs, read_table(spark, data_dir, "labels"))
    )


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% five-word shingle similarity).

    Rows with no words or no id are retained, as are duplicates of a retained row.
    """
    return filter_by_verdicts(
        docs, near_duplicates(docs, shingle_words=5, threshold=0.8)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample by source weight. A document appears up to three times, in full or in part.

    Null counts as a source, texts with no words are excluded, and duplicate rows count separately.
    """
    return mix_sources(docs, repeating_weights).mixed_documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows, treating null text as empty, and return each segment's ids and position.

    A deterministic shuffle interleaves the sources and spreads out copies of the same document.
    """
    return with_checksums(
        pack_documents(
            with_shuffle_order(docs), resolve_tokenizer_path(), order="place"
        )
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    with early_shuffle_cleanup(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, data_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write the padded sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args(argv)
    build_padded_sequences(run(build_session(), args.data_dir)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
