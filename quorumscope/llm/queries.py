"""Queries that run the corpus operators with production settings on a data directory's tables."""

import os
import posixpath
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr, sha2, to_json

from quorumscope.llm.byte_pairs import decode_documents, encode_documents
from quorumscope.llm.exact_duplicates import find_exact_duplicates
from quorumscope.llm.language import identify_languages, train_language_filters
from quorumscope.llm.language_model import score_documents
from quorumscope.llm.licenses import scan_licenses
from quorumscope.llm.mixing import Weights, mix_sources
from quorumscope.llm.near_duplicates import near_duplicates
from quorumscope.llm.packing import pack_documents
from quorumscope.llm.quality import evaluate_quality
from quorumscope.llm.resampling import importance_resample
from quorumscope.llm.text import in_fold
from quorumscope.llm.url_filter import ALLOW, BLOCK, UrlRule

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_NAME = "byte_bpe_50k.json"
RANKS_NAME = "byte_bpe_50k.tiktoken"
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def repeating_weights(sources: Sequence[str | None]) -> Weights:
    """Assign ``SOURCE_WEIGHTS`` to the sources in round-robin order."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def resolve_tokenizer_path(
    tokenizer_dir: str | None = None, name: str = TOKENIZER_NAME
) -> str:
    """Return the path to a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Insert the CRC-32 of ``ids`` at that column's position and move ``ids`` to the end."""
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        *(checksum if name == "ids" else name for name in chunks.columns), "ids"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's quality metrics and apply the rules calibrated for its language."""
    documents, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return evaluate_quality(documents, labels).drop(
        "text_hash", "stratum", "n_lines", "n_capitals"
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over three-word shingles."""
    documents = read_table(spark, sf_dir, "documents")
    return near_duplicates(documents, shingle_words=3, threshold=0.85).drop("text_hash")


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using filters trained with one of four folds held out."""
    documents = read_table(spark, sf_dir, "documents")
    is_holdout = in_fold(2, folds=4)
    predictions = identify_languages(
        documents, train_language_filters(documents.filter(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document using a trigram model trained with one of seven folds held out."""
    return score_documents(
        read_table(spark, sf_dir, "documents"), training=~in_fold(2, folds=7)
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document word usage in a reweighted source mix the same size as the corpus."""
    return mix_sources(
        read_table(spark, sf_dir, "documents"), repeating_weights
    ).usage()


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the license notices in each document, with their spans serialized as JSON."""
    notices = scan_licenses(read_table(spark, sf_dir, "documents"))
    return notices.withColumn("spans", to_json("spans"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed sequences of up to 2,048 tokens."""
    chunks = pack_documents(
        read_table(spark, sf_dir, "documents"), resolve_tokenizer_path()
    )
    return with_checksums(chunks).drop("ids")


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents with identical text and identify the one to keep in each group."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"))


def token_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs and decoded bytes."""
    ranks_file = resolve_tokenizer_path(name=RANKS_NAME)
    encoded = encode_documents(read_table(spark, sf_dir, "documents"), ranks_file)
    return decode_documents(encoded, ranks_file).select(
        "doc_id",
        expr("octet_length(ids) div 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_like_draw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark and rank in a 25% sample."""
    documents, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    resampled = importance_resample(
        documents, benchmark, percent=25, min_words=20, seed=7
    )
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")
