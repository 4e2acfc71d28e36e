import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex

from quorumscope.llm import language
from quorumscope.llm.language import (
    estimate_containment,
    identify_languages,
    train_language_filters,
)
from quorumscope.llm.queries import language_predictions
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    is_in_fold,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows

# Enough synthetic languages to require a multi-byte bitmask. Most share the same alphabet.
ALPHABETS = {f"latin{n}": "abcdefghijklmnop" for n in range(9)}
ALPHABETS |= {"cyrillic": "абвгдежзиклмноп", "han": "山川日月木水火土金人口手心"}


def generate_text(lang: str, seed: int, n_words: int) -> str:
    syllable_rng = random.Random(lang)
    word_rng = random.Random(seed)
    syllables = ["".join(syllable_rng.choices(ALPHABETS[lang], k=3)) for _ in range(12)]
    return " ".join("".join(word_rng.choices(syllables, k=2)) for _ in range(n_words))


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (n, generate_text(lang, n, 200), lang) for lang in ALPHABETS for n in range(20)
    ]
    mislabelled = (99, generate_text("latin0", 99, 100), "latin1")
    return with_conflicting_columns(
        create_corpus_df(spark, [*rows, mislabelled, (1, "abc"), (2, None, "none")])
    )


@pytest.fixture(scope="module")
def filters(training):
    return train_language_filters(training)


def test_identifies_unseen_documents_using_full_text(spark, filters):
    cases = [(generate_text(lang, -1, 8).upper(), lang) for lang in ALPHABETS]
    cases.append(
        (
            f"{generate_text('latin3', 1, 20_000)} {generate_text('latin4', 2, 400_000)}",
            "latin4",
        )
    )
    docs_df = create_corpus_df(
        spark, [(n, text, "wrong") for n, (text, _) in enumerate(cases)]
    )
    predictions = sorted(collect_rows(identify_languages(docs_df, filters)))
    assert [lang for _, lang, _ in predictions] == [lang for _, lang in cases]
    assert all(0.8 < score <= 1 for *_, score in predictions)


def test_returns_prediction_for_every_edge_case_row(spark, filters):
    rows = [*EDGE_CASE_ROWS, (1, "12 345 !?"), (2, "😀 ́")]
    predictions = collect_rows(
        identify_languages(
            with_conflicting_columns(create_corpus_df(spark, rows)), filters
        )
    )
    assert [doc_id for doc_id, *_ in predictions] == [doc_id for doc_id, *_ in rows]
    assert [row for row in predictions if row[1] not in ALPHABETS] == [
        (doc_id, "und", 0.0) for doc_id in (-5, -4, -3, 1, 2)
    ]


def test_tie_breaking_prefers_language_with_more_training_text(spark):
    rows = [(1, "same words", "a"), (2, "same words", "b"), (2, "same words", "b")]
    docs_df = create_corpus_df(spark, rows)
    predictions_df = identify_languages(docs_df, train_language_filters(docs_df))
    assert_rows(predictions_df, [(doc_id, "b", 1.0) for doc_id, *_ in rows])


def test_containment_corrects_for_false_positives_in_overloaded_filters(training):
    overloaded_filters = train_language_filters(training, slot_bits=10)
    assert overloaded_filters.false_positive_rates.min() > 0.2
    unseen_text = "".join(
        random.Random(2).choices([chr(0xAC00 + n) for n in range(500)], k=50_000)
    )
    assert (
        estimate_containment(
            [unseen_text],
            overloaded_filters.slices,
            overloaded_filters.false_positive_rates,
        ).max()
        < 0.03
    )


def test_filters_match_exact_ngram_sets(spark, sample_dir):
    def extract_ngrams(text: str) -> list[str]:
        letters = regex.sub(r"[^\p{L}\p{M}]", " ", f" {text} ").lower()
        ngrams = (
            letters[i : i + n]
            for n in language.NGRAM_ORDERS
            for i in range(len(letters) - n + 1)
        )
        return [ngram for ngram in ngrams if "  " not in ngram]

    rows = [row for row in read_sample_rows(sample_dir) if extract_ngrams(row[1])]
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows[::2]:
        counts[lang].update(extract_ngrams(text))
    filters = train_language_filters(create_corpus_df(spark, rows[::2]))
    fp_rates = filters.false_positive_rates
    totals = {label: counts[label].total() for label in counts}
    assert fp_rates.max() < 0.005

    def is_typical(ngram: str, label: str) -> bool:
        max_frequency = max(counts[other][ngram] / totals[other] for other in counts)
        return counts[label][ngram] / totals[label] >= max(4e-6, max_frequency / 8)

    exact_sets = [set(counts[label]) for label in filters.languages]
    exact_sets += [
        {ngram for ngram in counts[label] if is_typical(ngram, label)}
        for label in filters.languages
    ]
    estimates = estimate_containment([row[1] for row in rows], filters.slices, fp_rates)
    predictions = collect_rows(
        identify_languages(create_corpus_df(spark, rows), filters)
    )
    for row, estimate, (_, predicted_lang, _) in zip(
        rows, estimates, predictions, strict=True
    ):
        doc_ngrams = extract_ngrams(row[1])
        exact_containment = np.array(
            [
                sum(map(ngram_set.__contains__, doc_ngrams)) / len(doc_ngrams)
                for ngram_set in exact_sets
            ]
        )
        # A language bitmask may have false positives, but never false negatives.
        assert all(estimate * (1 - fp_rates) + fp_rates >= exact_containment - 1e-12)
        scores = exact_containment.reshape(2, -1).mean(axis=0)
        assert (
            scores[filters.languages.index(predicted_lang)]
            >= scores.max() - fp_rates.max()
        )


def test_identifies_language_fully_quoted_in_larger_language_corpus(spark):
    quoted_text = generate_text("latin0", 1, 500)
    rows = [
        (1, quoted_text, "small"),
        (2, f"{generate_text('latin1', 2, 10_000)} {quoted_text}", "large"),
    ]
    docs_df = create_corpus_df(spark, rows)
    predictions_df = identify_languages(docs_df, train_language_filters(docs_df))
    assert_rows(predictions_df.drop("score"), [(1, "small"), (2, "large")])


def test_filter_size_is_capped_at_max_bytes(training, monkeypatch):
    monkeypatch.setattr(language, "MAX_FILTER_BYTES", 5_000)
    assert train_language_filters(training).slices.shape == (3, 1_024)


def test_containment_is_independent_of_window_size_and_batching(filters, monkeypatch):
    texts = [
        generate_text("han", 1, 30),
        "",
        "a",
        "... ...",
        generate_text("latin2", 1, 30),
    ]
    model = filters.slices, filters.false_positive_rates
    per_text_estimates = np.concatenate(
        [estimate_containment([text], *model) for text in texts]
    )
    monkeypatch.setattr(language, "_WINDOW_CHARS", 7)
    assert np.array_equal(estimate_containment(texts, *model), per_text_estimates)


def test_handles_empty_prediction_and_training_input(spark, filters):
    assert collect_rows(identify_languages(create_corpus_df(spark, []), filters)) == []
    empty_filters = train_language_filters(create_corpus_df(spark, []))
    assert_rows(
        identify_languages(create_corpus_df(spark, [(1, "word")]), empty_filters),
        [(1, "und", 0.0)],
    )


def test_held_out_sample_documents_are_identified(spark, sample_dir):
    true_labels = {doc_id: lang for doc_id, _, lang, *_ in read_sample_rows(sample_dir)}
    predictions = language_predictions(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: is_in_fold(doc_id, 2, 4) for doc_id in true_labels
    }
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.96
    )
