import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quorumscope.llm import varint
from quorumscope.llm.language_model import fit_weights, score_documents
from quorumscope.llm.queries import language_model_scores
from quorumscope.llm.text import in_fold
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    is_in_fold,
    lower_ascii,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, collect_rows

START, END = object(), object()


def tokenize(text: str | None) -> list:
    return [*split_words(lower_ascii(text)), END]


def expected_base_scores(rows) -> list[tuple]:
    training_texts = (text for doc_id, text, *_ in rows if not is_in_fold(doc_id, 2, 7))
    counts = Counter(token for text in training_texts for token in tokenize(text))
    total, expected = counts.total(), []
    for doc_id, text, *_ in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        held_out = is_in_fold(doc_id, 2, 7)
        expected.append(
            (
                doc_id,
                held_out,
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                score,
            )
        )
    return expected


def brute_force_scores(texts: list[str], n_training: int) -> list[float]:
    """Score texts with an in-memory trigram model tuned by leave-one-document-out interpolation."""

    def extract_ngrams(text: str, n: int) -> list[tuple]:
        tokens = [START] * (n - 1) + tokenize(text)
        return [
            (tuple(tokens[i - n + 1 : i]), tokens[i]) for i in range(n - 1, len(tokens))
        ]

    def count_ngrams(corpus: list[str], n: int) -> tuple[Counter, Counter]:
        ngrams = [ngram for text in corpus for ngram in extract_ngrams(text, n)]
        return Counter(ngrams), Counter(context for context, _ in ngrams)

    def estimate_probs(
        text: str, n: int, totals: tuple, excluded_texts: list[str]
    ) -> tuple:
        excluded_counts = count_ngrams(excluded_texts, n)
        ngram_counts = np.array(
            [
                totals[0][ngram] - excluded_counts[0][ngram]
                for ngram in extract_ngrams(text, n)
            ]
        )
        context_counts = np.array(
            [
                totals[1][context] - excluded_counts[1][context]
                for context, _ in extract_ngrams(text, n)
            ]
        )
        buckets = [
            int(2 * math.log2(count)) + 1 if count else 0 for count in context_counts
        ]
        return np.array(buckets), ngram_counts / np.maximum(context_counts, 1)

    training_texts = texts[:n_training]
    uniform_prob = 1 / (len(count_ngrams(training_texts, 1)[0]) + 1)
    tuning_probs, scoring_probs = [uniform_prob] * n_training, [uniform_prob] * len(
        texts
    )
    for n in (1, 2, 3):
        totals = count_ngrams(training_texts, n)
        held_out_estimates = [
            estimate_probs(text, n, totals, [text]) for text in training_texts
        ]
        buckets = np.concatenate([buckets for buckets, _ in held_out_estimates])
        ratios = np.concatenate(
            [
                probs / lower_probs
                for (_, probs), lower_probs in zip(held_out_estimates, tuning_probs)
            ]
        )
        weights = fit_weights(buckets, ratios, np.sign(buckets))
        full_estimates = [estimate_probs(text, n, totals, []) for text in texts]
        tuning_probs, scoring_probs = (
            [
                weights[b] * probs + (1 - weights[b]) * lower_probs
                for (b, probs), lower_probs in zip(estimates, lower_order)
            ]
            for estimates, lower_order in (
                (held_out_estimates, tuning_probs),
                (full_estimates, scoring_probs),
            )
        )
    return [np.log10(probs).sum() for probs in scoring_probs]


def generate_markov_text(seed: int) -> str:
    """Generate synthetic text from a noisy second-order Markov chain."""
    rng, token_ids = random.Random(seed), [0, 1]
    for _ in range(rng.randrange(60)):
        token_ids.append(
            rng.randrange(25) if rng.random() < 0.3 else (sum(token_ids[-2:]) + 1) % 25
        )
    return " ".join(f"w{token_id}" for token_id in token_ids[2:])


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 2**62)))
def test_varint_round_trip(values):
    encoded, offsets = varint.encode(np.array(values, np.int64))
    assert varint.decode(encoded).tolist() == values
    assert (
        varint.decode(encoded[offsets[len(values) // 2] :]).tolist()
        == values[len(values) // 2 :]
    )


def test_expectation_maximisation_recovers_known_weights():
    """The higher-order model gives one of four outcomes probability 1; the lower order is uniform."""
    event_counts = (
        np.array([0.2 + 0.8 / 4, 0.8 * 3 / 4, 0.9 + 0.1 / 4, 0.1 * 3 / 4]) * 1e6
    )
    weights = fit_weights(
        np.array([1, 1, 3, 3]), np.array([4.0, 0.0, 4.0, 0.0]), event_counts
    )
    assert weights[:5] == pytest.approx([0, 0.2, 0.55, 0.9, 0.9], abs=1e-4)


@pytest.mark.parametrize("pool_size", [100, 8], ids=["one pool", "several pools"])
def test_scores_match_brute_force_across_many_chunks(spark, pool_size):
    texts = [generate_markov_text(seed) for seed in range(300)]
    docs_df = create_corpus_df(spark, enumerate(texts)).repartition(5)
    scores_df = score_documents(
        docs_df,
        col("doc_id") < 250,
        tuning_share=1.0,
        chunk_bytes=3_000,
        pool_size=pool_size,
    )
    actual = [
        score for _, score in sorted(collect_rows(scores_df.select("doc_id", "score")))
    ]
    assert actual == pytest.approx(brute_force_scores(texts, 250), rel=5e-3)


def test_edge_case_rows_get_exact_base_scores(spark):
    rows = [*((n, generate_markov_text(n)) for n in range(40)), *EDGE_CASE_ROWS]
    docs_df = with_conflicting_columns(create_corpus_df(spark, rows))
    scores_df = score_documents(docs_df, ~in_fold(2, 7), order=2).cache()
    assert_rows(scores_df.drop("score", "perplexity"), expected_base_scores(rows))
    assert all(
        -math.inf < score < 0 for (score,) in collect_rows(scores_df.select("score"))
    )
    scores_df.unpersist()


@pytest.mark.parametrize("rows", [[], [(1, "never seen")]])
def test_scores_are_zero_without_training_rows(spark, rows):
    scores_df = score_documents(
        create_corpus_df(spark, rows), lit(None).cast("boolean")
    )
    assert_rows(scores_df, [(1, True, 3, 0, 0, 0.0, 0.0, 1.0) for _ in rows])


def test_model_outperforms_baseline_on_held_out_sample_documents(spark, sample_dir):
    scores_df = language_model_scores(spark, sample_dir)
    assert_rows(
        scores_df.drop("score", "perplexity"),
        expected_base_scores(read_sample_rows(sample_dir)),
    )
    model_score, base_score = (
        scores_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert model_score > base_score
