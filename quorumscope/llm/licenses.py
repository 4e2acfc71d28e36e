"""Fuzzy matching of short licence notices, tolerant of typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds, at least one of which must match exactly.
A single Aho-Corasick pass finds all seeds. Only the few characters around each seed are then
verified with the ``regex`` library's fuzzy matching. No shuffle is required.

Texts and notices are normalized to words joined by single spaces, with A to Z lowercased. A word is
a run of ASCII letters, digits and non-ASCII characters.

A single edit can turn one licence into another, so three rules prevent mislabelling: a licence's
short name or version must be intact, the words of a very short notice must keep their initials, and
when notices compete for a span, the closest match wins.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quorumscope.llm.batches import (
    to_record_batch,
    batch_rows_by_size,
    iter_rows,
    to_spark_schema,
)
from quorumscope.llm.text import text_or_empty

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_BATCH_BYTES = 1 << 22
# Letters that OCR commonly misreads as digits.
_OCR_SUBSTITUTIONS = {"b": "8", "i": "1", "l": "1", "o": "0", "s": "5"}
# Phrases of up to this many words are prone to false fuzzy matches in ordinary prose.
_SHORT_PHRASE_WORDS = 3


@dataclass(frozen=True)
class Notice:
    """A ``phrase`` that indicates a ``label``, allowing up to ``max_edits`` single-character edits.

    The words in ``name`` must match exactly, apart from OCR letter-to-digit substitutions.
    """

    label: str
    phrase: str
    max_edits: int = 0
    name: str = ""


# Phrases that are always searched for, as exact consecutive words.
BASE_NOTICES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)

# Each licence's SPDX identifier, without the version unless that is part of its label.
SPDX_IDS = {
    "agpl": "AGPL",
    "apache-2.0": "Apache-2.0",
    "bsd": "BSD",
    "cc-by": "CC-BY",
    "cc-by-nc": "CC-BY-NC",
    "cc-by-nd": "CC-BY-ND",
    "cc-by-sa": "CC-BY-SA",
    "cc0": "CC0",
    "gfdl": "GFDL",
    "gpl": "GPL",
    "lgpl": "LGPL",
    "mit": "MIT",
    "mpl": "MPL",
    "public-domain": "Unlicense",
}

# Standard short notices for common licences.
NOTICES = (
    *(
        Notice(label, template.format(spdx_id), 2, spdx_id)
        for label, spdx_id in SPDX_IDS.items()
        for template in ("SPDX-License-Identifier: {}", "under the {} License")
    ),
    Notice("agpl", "GNU Affero General Public License", 2),
    Notice("apache-2.0", "Apache License, Version 2.0", 2, "2.0"),
    Notice("bsd", "Redistribution and use in source and binary forms", 4),
    Notice("cc-by", "Creative Commons Attribution", 3),
    Notice("cc-by-nc", "CC BY-NC"),
    Notice("cc-by-nc", "Attribution-NonCommercial", 2),
    Notice("cc-by-nd", "CC BY-ND"),
    Notice("cc-by-nd", "Attribution-NoDerivatives", 2),
    Notice("cc-by-sa", "CC BY-SA"),
    Notice("cc-by-sa", "Attribution-ShareAlike", 2),
    Notice("cc0", "CC0 1.0 Universal", 1, "CC0"),
    Notice("copyleft", "All rights reversed"),
    Notice("gfdl", "GNU Free Documentation License", 3),
    Notice("gpl", "GNU General Public License", 3),
    Notice("lgpl", "GNU Lesser General Public License", 2),
    Notice("lgpl", "GNU Library General Public License", 2),
    Notice("mit", "MIT License"),
    Notice("mit", "free of charge, to any person obtaining a copy of this software", 4),
    Notice("mpl", "Mozilla Public License", 2),
    Notice("public-domain", "released into the public domain", 3),
    Notice("reserved", "All rights reserved", 2),
)

_SPAN_TYPE = pa.struct(
    {"label": pa.string(), "start": pa.int64(), "end": pa.int64(), "edits": pa.int32()}
)
_REPORT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_base": pa.int64(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "base_labels": pa.string(),
        "labels": pa.string(),
        "score": pa.float64(),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def scan_licenses(
    documents: DataFrame, notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """Scan each full text for notices, returning one row per input row, including duplicates.

    ``n_base`` counts the ``BASE_NOTICES`` matches; ``first_word`` and ``last_word`` are the
    zero-based start positions of the first and last of them among the ``n_words`` words.
    ``base_labels`` holds their labels, and ``labels`` adds those matched from ``notices``; both are
    distinct, sorted and comma-separated. ``spans`` lists every match with zero-based, end-exclusive
    character offsets into the original text. ``score`` is the fraction of unedited characters in
    the best match. Without a match, as in a null or empty text, the labels are empty, the word
    positions are null and the score is 0.

    Notices that tie for a span are all reported. Other columns are ignored, and empty input returns
    no rows. A text may be up to Spark's 2 GB value limit.
    """
    for notice in notices:
        if not 0 <= 2 * notice.max_edits < len(normalize(notice.phrase.encode())):
            raise ValueError(f"too short for its edits: {notice}")

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder([*BASE_NOTICES, *notices])
        for rows in batch_rows_by_size(iter_rows(batches), _BATCH_BYTES):
            yield to_record_batch(
                [(doc_id, *_build_report_row(text, finder)) for doc_id, text in rows],
                _REPORT_SCHEMA,
            )

    texts = documents.select(col("doc_id").cast("long"), text_or_empty().cast("binary"))
    return texts.mapInArrow(scan_partition, to_spark_schema(_REPORT_SCHEMA))


def normalize(text: bytes) -> str:
    """Return the words of UTF-8 text joined by single spaces, with A to Z lowercased."""
    return b" ".join(text.translate(_NORMALIZATION_TABLE).split()).decode(
        errors="replace"
    )


class Match(NamedTuple):
    """A notice matched from ``start`` to ``end`` in a normalized text."""

    start: int
    end: int
    edits: int
    similarity: float
    notice: Notice


class NoticeFinder:
    """Finds whole-word spans within the allowed edit distance of a notice."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        self._phrases = {
            notice: normalize(notice.phrase.encode()) for notice in notices
        }
        self._guards = {
            notice: _build_guard_pattern(notice, phrase)
            for notice, phrase in self._phrases.items()
        }
        self._patterns = {}
        seed_index = defaultdict(list)
        for notice, phrase in self._phrases.items():
            fuzzy_pattern = f"(?:{regex.escape(phrase)}){{e<={notice.max_edits}}}"
            self._patterns[notice] = regex.compile(fuzzy_pattern, regex.BESTMATCH)
            n_seeds = notice.max_edits + 1
            for start, end in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seed_index[phrase[start:end]].append((notice, end))
        self._seeds = ahocorasick.Automaton()
        for seed, occurrences in seed_index.items():
            self._seeds.add_word(seed, occurrences)
        self._seeds.make_automaton()

    def find(self, text: str) -> list[Match]:
        """Return sorted matches in normalized text, keeping the best of each notice's overlaps."""
        expected_starts = defaultdict(set)
        for last_index, occurrences in self._seeds.iter(text):
            for notice, seed_end in occurrences:
                expected_starts[notice].add(last_index + 1 - seed_end)
        matches = []
        for notice, starts in expected_starts.items():
            notice_matches: list[Match] = []
            for match in sorted(
                {self._verify(text, notice, start) for start in starts} - {None}
            ):
                if not notice_matches or match.start >= notice_matches[-1].end:
                    notice_matches.append(match)
                elif match.edits < notice_matches[-1].edits:
                    notice_matches[-1] = match
            matches += notice_matches
        return sorted(
            _resolve_overlapping_matches(matches),
            key=lambda match: (*match[:2], match.notice.label),
        )

    def _verify(self, text: str, notice: Notice, expected_start: int) -> Match | None:
        """Return the best match near a seed, if any. Each edit shifts a boundary by at most one."""
        length = len(self._phrases[notice])
        max_edits = notice.max_edits

        def get_nearby_offsets(offset: int) -> range:
            return range(
                max(0, offset - max_edits), min(len(text), offset + max_edits) + 1
            )

        starts = [
            i
            for i in get_nearby_offsets(expected_start)
            if i == 0 or text[i - 1] == " "
        ]
        ends = [
            i
            for i in get_nearby_offsets(expected_start + length)
            if i == len(text) or text[i] == " "
        ]
        spans = [
            (start, end)
            for start in starts
            for end in ends
            if self._guards[notice].match(text[start:end])
        ]
        candidates = (
            self._patterns[notice].fullmatch(text, start, end)
            for start, end in spans
            if start < end
        )
        best_match = min(
            filter(None, candidates),
            key=lambda match: sum(match.fuzzy_counts),
            default=None,
        )
        if best_match is None:
            return None
        edits = sum(best_match.fuzzy_counts)
        return Match(*best_match.span(), edits, 1 - edits / length, notice)


def _build_guard_pattern(notice: Notice, phrase: str) -> re.Pattern:
    """Build the pattern that a candidate span must satisfy before fuzzy matching.

    The span must contain the notice's name, if it has one. Otherwise, for a short phrase, a span
    with the same word count must have the same initials.
    """

    def to_ocr_pattern(text: str) -> str:
        return "".join(
            f"[{letter}{_OCR_SUBSTITUTIONS.get(letter, '')}]" for letter in text
        )

    words = phrase.split()
    if notice.name:
        return re.compile(
            f"(.* )?{to_ocr_pattern(normalize(notice.name.encode()))}( |$)"
        )
    if len(words) > _SHORT_PHRASE_WORDS:
        return re.compile("")
    initials_pattern = " ".join(f"{to_ocr_pattern(word[0])}[^ ]*" for word in words)
    return re.compile(f"{initials_pattern}|(?!{' '.join(['[^ ]+'] * len(words))}$)")


def _resolve_overlapping_matches(matches: list[Match]) -> Iterator[Match]:
    """Drop matches covered by a better match with a different label, always keeping base matches.

    Matches are ranked by fewest edits, then by longest span.
    """
    active_matches: list[Match] = []
    for match in sorted(
        matches, key=lambda match: (match.start, -match.end, match.edits)
    ):
        active_matches = [
            earlier for earlier in active_matches if earlier.end > match.start
        ]
        rank = match.edits, match.start - match.end
        is_superseded = any(
            other.notice.label != match.notice.label
            and other.end >= match.end
            and (other.edits, other.start - other.end) < rank
            for other in active_matches
        )
        if match.notice in BASE_NOTICES or not is_superseded:
            yield match
        active_matches.append(match)


def _build_report_row(text: bytes, finder: NoticeFinder) -> tuple:
    normalized = normalize(text)
    matches = finder.find(normalized)
    if not matches:
        return normalized.count(" ") + bool(normalized), 0, None, None, "", "", 0.0, []

    word_starts = _word_spans(normalized)[:, 0]
    original_spans = _word_spans(text.decode(errors="replace"))
    spans = {}
    base_word_indices = []
    base_labels = set()
    for match in matches:
        start_word, end_word = word_starts.searchsorted(
            [match.start, match.end]
        ).tolist()
        start = int(original_spans[start_word, 0])
        end = int(original_spans[end_word - 1, 1])
        spans[match.notice.label, start, end] = match.edits
        if match.notice in BASE_NOTICES:
            base_word_indices.append(start_word)
            base_labels.add(match.notice.label)
    return (
        len(word_starts),
        len(base_word_indices),
        min(base_word_indices, default=None),
        max(base_word_indices, default=None),
        ",".join(sorted(base_labels)),
        ",".join(sorted({match.notice.label for match in matches})),
        max(match.similarity for match in matches),
        [(*span, edits) for span, edits in spans.items()],
    )


def _word_spans(text: str) -> np.ndarray:
    return np.fromiter(
        (word.span() for word in _WORD_PATTERN.finditer(text)), np.dtype((np.int64, 2))
    )
