import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from quorumscope.llm.prefix_crc import iter_ngram_crcs, compute_prefix_crcs, shift_crcs
from quorumscope.llm.queries import benchmark_like_draw
from quorumscope.llm.resampling import HashedNgramFeatures, importance_resample
from quorumscope.llm.text import filter_by_verdicts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    lower_ascii,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, assert_rows, collect_rows, settings

RESULT_COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def ngrams(text: str | None, n: int) -> list[bytes]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    return [" ".join(words[i : i + n]).encode() for i in range(len(words) - n + 1)]


def brute_force_resampling(
    rows, targets, percent=25, min_words=20, seed=7, features=HashedNgramFeatures()
) -> list[list]:
    def hash_ngrams(text: str | None) -> list[int]:
        all_ngrams = (
            ngram for n in range(1, features.max_words + 1) for ngram in ngrams(text, n)
        )
        return [zlib.crc32(ngram) % features.buckets for ngram in all_ngrams]

    corpus_counts = Counter(
        bucket for _, text, *_ in rows for bucket in hash_ngrams(text)
    )
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    corpus_total, target_total = (
        counts.total() + features.buckets for counts in (corpus_counts, target_counts)
    )
    ratios = (
        (target_counts[bucket] + 1)
        * corpus_total
        / ((corpus_counts[bucket] + 1) * target_total)
        for bucket in range(features.buckets)
    )
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    results, eligible = [], []
    for doc_id, text, *_ in rows:
        doc_buckets = hash_ngrams(text)
        weight = sum(log_ratios[bucket] for bucket in doc_buckets) // max(
            1, len(doc_buckets)
        )
        key = f"{seed}:{'' if doc_id is None else doc_id}"
        uniform = (int(hashlib.sha256(key.encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        gumbel_noise = math.floor(-1000 * math.log(-math.log(uniform)))
        results.append([doc_id, len(doc_buckets), weight, weight + gumbel_noise, None])
        if len(ngrams(text, 1)) >= min_words:
            eligible.append(results[-1])
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: len(eligible) * percent // 100], 1):
        row[4] = rank
    return results


def test_substring_crc_can_be_derived_from_prefix_crcs():
    rng = random.Random(1)
    data = rng.randbytes(300_000)
    prefix_crcs = compute_prefix_crcs(np.frombuffer(data, np.uint8), crc=99)
    assert all(
        prefix_crcs[n] == zlib.crc32(data[:n], 99) for n in (*range(200), len(data))
    )
    lengths = np.array([0, 1, 63, 64, 65, 4_095, 4_096, 262_143, 262_144, 290_001])
    starts = np.array([rng.randrange(9_000) for _ in lengths])
    substring_crcs = prefix_crcs[starts + lengths] ^ shift_crcs(
        prefix_crcs[starts], lengths
    )
    assert substring_crcs.tolist() == [
        zlib.crc32(data[start : start + n]) for start, n in zip(starts, lengths)
    ]


@pytest.mark.parametrize("max_words", [1, 2, 4])
@pytest.mark.parametrize("window_bytes", [1, 7, 64, 10_000])
def test_ngram_crcs_are_correct_across_window_boundaries(max_words, window_bytes):
    texts = [
        "",
        "One",
        "?!",
        " a_b--C\x00d  É😀 9 ",
        "x" * 150 + "," * 150 + "y z",
        "",
        "last two",
    ]
    batches = iter_ngram_crcs(
        [text.encode() for text in texts], max_words, window_bytes
    )
    actual = [
        (doc_index, n, crc)
        for n, crcs, doc_indices in batches
        for crc, doc_index in zip(crcs, doc_indices)
    ]
    assert sorted(actual) == sorted(
        (doc_index, n, zlib.crc32(ngram))
        for doc_index, text in enumerate(texts)
        for n in range(1, max_words + 1)
        for ngram in ngrams(text, n)
    )


@pytest.mark.parametrize("targets", [[generate_text("repeated", 40), None, ""], []])
def test_edge_case_rows_match_brute_force(spark, targets):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "x" * 1_000_000),
        *((n, generate_text(n, n)) for n in range(15, 40)),
    ]
    options = {
        "percent": 90,
        "seed": 3,
        "features": HashedNgramFeatures(max_words=3, buckets=977),
    }
    documents_df = with_conflicting_columns(create_corpus_df(spark, rows)).repartition(
        3
    )
    with settings(spark, LARGE_DATA_CONF):
        result_df = importance_resample(
            documents_df, create_corpus_df(spark, enumerate(targets)), **options
        )
        assert_rows(
            result_df.select(RESULT_COLUMNS),
            brute_force_resampling(rows, targets, **options),
        )


def test_score_ties_are_broken_by_lowest_doc_id(spark):
    rows = [(n, generate_text("same", 20)) for n in range(600)]
    expected = brute_force_resampling(rows, ["other"])
    assert len({score for *_, score, rank in expected if rank}) < 150
    result_df = importance_resample(
        create_corpus_df(spark, rows), create_corpus_df(spark, [(0, "other")]), seed=7
    )
    assert_rows(result_df.select(RESULT_COLUMNS), expected)


def test_resampling_shifts_corpus_towards_target_distribution(spark):
    def generate_topic_text(topic: str, seed: int) -> str:
        return generate_text(seed, 60, vocabulary=20).replace("w", topic)

    topics = ["rare" if n % 10 == 0 else "common" for n in range(1_000)]
    documents_df = create_corpus_df(
        spark,
        [(n, generate_topic_text(topic, n), topic) for n, topic in enumerate(topics)],
    )
    targets_df = create_corpus_df(
        spark, [(n, generate_topic_text("rare", -n)) for n in range(100)]
    )
    sampled_df = filter_by_verdicts(
        documents_df, importance_resample(documents_df, targets_df, percent=5)
    )
    topic_counts = Counter(row.lang for row in sampled_df.collect())
    assert topic_counts.total() == 50 and topic_counts["rare"] >= 42


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            importance_resample(
                create_corpus_df(spark, []), create_corpus_df(spark, [(1, "a target")])
            )
        )
        == []
    )


def test_resampling_sample_data_matches_brute_force(spark, sample_dir):
    targets = [text for _, text in read_sample_rows(sample_dir, "benchmark")]
    result_df = benchmark_like_draw(spark, sample_dir)
    assert result_df.dtypes == [(name, "bigint") for name in RESULT_COLUMNS]
    assert_rows(
        result_df, brute_force_resampling(read_sample_rows(sample_dir), targets)
    )
