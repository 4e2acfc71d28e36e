"""Misspellings in the license notices below are intentional."""

import random
import re

import pytest

from quorumscope.llm.licenses import (
    NOTICES,
    SPDX_IDS,
    Notice,
    NoticeFinder,
    normalize,
    scan_licenses,
)
from quorumscope.llm.queries import license_notices
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    lower_ascii,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows

BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]
PHRASE_LABELS = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def expected_base_result(doc_id: int | None, text: str | None, *_) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    matches = [
        (start, label)
        for phrase, label in PHRASE_LABELS.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def preserves_meaning(candidate: str, notice: Notice) -> bool:
    if notice.name:
        return f" {normalize(notice.name.encode())} " in f" {candidate} "
    candidate_words = candidate.split()
    notice_words = normalize(notice.phrase.encode()).split()
    return not len(candidate_words) == len(notice_words) <= 3 or all(
        a[0] == b[0] for a, b in zip(candidate_words, notice_words)
    )


def find_license_labels(
    text: str, finder: NoticeFinder = NoticeFinder(NOTICES)
) -> set[str]:
    return {match.notice.label for match in finder.find(normalize(text.encode()))}


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the MPL license.", {"mpl"}),
        ("under the BSL License", set()),
        ("Apache License, Version 1.1", set()),
        ("all flights reserved today", set()),
        ("All rights reversed", {"copyleft"}),
        ("SPDX-License-Identifier: GPL-3.0-only", {"gpl"}),
        ("SPDX-Licence-Identifier: LGPL-2.1-or-later", {"lgpl"}),
        ("GNU Leser General Public Licence", {"lgpl"}),
        ("free of charge, to any person obtaining a copy of the Font Software", set()),
    ],
)
def test_similar_notices_are_not_mislabelled(text, labels):
    assert find_license_labels(text) == labels


def test_notices_do_not_match_other_license_names_or_phrases():
    label_by_name = {name: label for label, name in SPDX_IDS.items()}
    unknown_names = [
        "Apache-1.1",
        "APSL",
        "BSL",
        "CDDL",
        "EPL",
        "EUPL",
        "ISC",
        "OFL",
        "SSPL",
        "1.0",
    ]
    for notice in NOTICES:
        assert find_license_labels(notice.phrase) == {notice.label}
        for name in [*label_by_name, *unknown_names] if notice.name else []:
            assert find_license_labels(notice.phrase.replace(notice.name, name)) <= {
                label_by_name.get(name)
            }


def test_base_phrases_match_brute_force_on_edge_case_rows(spark):
    texts = [
        "CC_BY cc\nby cc cc by",
        "acc by cc bye cc by ©all rights reserved",
        "é General--Public\tLICENSE; All Rights Reserved",
        f"{generate_text(1, 100_000)} all rights reserved",
        "cc by " * 5_000,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result_df = scan_licenses(with_conflicting_columns(create_corpus_df(spark, rows)))
    assert_rows(
        result_df.select(BASE_COLUMNS), [expected_base_result(*row) for row in rows]
    )


def test_span_offsets_refer_to_original_text(spark):
    text = (
        "Ünïcode 😀 first.\n(Released  UNDER the M1T licence!) Al rights   reserved..."
    )
    (row,) = scan_licenses(create_corpus_df(spark, [(1, text)])).collect()
    assert [
        (span.label, text[span.start : span.end], span.edits) for span in row.spans
    ] == [
        ("mit", "UNDER the M1T licence", 2),
        ("reserved", "Al rights   reserved", 1),
    ]
    assert (row.base_labels, row.labels, row.score) == ("", "mit,reserved", 1 - 1 / 19)


def test_superficially_similar_texts_get_no_label(spark):
    texts = [
        "under the ISC license",
        "a transmit license",
        "the general public likes it",
        None,
    ]
    result_df = scan_licenses(create_corpus_df(spark, enumerate(texts))).select(
        "labels", "score", "spans"
    )
    assert_rows(result_df, [("", 0.0, [])] * len(texts))


@pytest.mark.parametrize("notice", NOTICES, ids=lambda notice: notice.phrase)
def test_seed_search_matches_brute_force_within_max_edits(notice):
    rng = random.Random(notice.phrase)
    finder = NoticeFinder([notice])
    phrase = normalize(notice.phrase.encode())
    for _ in range(25):
        corrupted = list(phrase)
        for _ in range(notice.max_edits + rng.randrange(2)):
            position = rng.randrange(len(corrupted))
            corrupted[position : position + rng.randrange(2)] = rng.choice(
                ["", "é", "e", " "]
            )
        words = f"some {''.join(corrupted)} here".split()
        spans = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        candidates = (
            span for span in spans if abs(len(span) - len(phrase)) <= notice.max_edits
        )
        candidates = (span for span in candidates if preserves_meaning(span, notice))
        min_distance = min(
            (edit_distance(span, phrase) for span in candidates), default=len(phrase)
        )
        expected = [min_distance] if min_distance <= notice.max_edits else []
        assert [
            match.edits for match in finder.find(" ".join(words))
        ] == expected, words


def test_empty_input_returns_no_rows_and_short_notice_raises(spark):
    assert collect_rows(scan_licenses(create_corpus_df(spark, []))) == []
    with pytest.raises(ValueError, match="too short"):
        scan_licenses(create_corpus_df(spark, []), [Notice("mit", "MIT", 2)])


def test_sample_notices_match_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir)
    result_df = license_notices(spark, sample_dir)
    assert_rows(
        result_df.select(BASE_COLUMNS), [expected_base_result(*row) for row in rows]
    )
    labels = dict(collect_rows(result_df.select("doc_id", "labels")))
    assert all(
        "mit" in labels[doc_id] for doc_id, text, *_ in rows if "MIT License" in text
    )
