"""Language identification using Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. All filters share the same hash functions and are
stored bit-sliced: a slot holds one bit per language, so the AND of an n-gram's slots is the bitmask
of all languages that contain it. A text is assigned to the language with the most hits, after
correcting for each filter's false positives.

In a large corpus, quotations put nearly every short n-gram into every language. Each language
therefore has a second filter of its typical n-grams, where a match counts as an additional hit.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, count

from quorumscope.functions.arrays import splitmix64_finalize
from quorumscope.llm.batches import (
    to_record_batch,
    batch_rows_by_size,
    iter_rows,
    to_spark_schema,
)
from quorumscope.llm.hashing import ROLLING_HASH_MULTIPLIER, generate_hash_multipliers
from quorumscope.llm.text import text_or_empty
from quorumscope.scratch import materialize, materialize_with_count

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 4)
NUM_HASH_FUNCTIONS = 3
# Minimum slots per n-gram in the fullest filter, for a 0.5% false-positive rate.
SLOTS_PER_NGRAM = 16
# Size cap for the broadcast filters. Beyond it the false-positive rate rises, which is corrected for.
MAX_FILTER_BYTES = 1 << 27
MAX_LANGUAGES = 1 << 14

_MULTIPLIERS = generate_hash_multipliers(NUM_HASH_FUNCTIONS)
_BATCH_CHARS = 1 << 21
_WINDOW_CHARS = 1 << 15
_SEPARATOR_CODE = ord(" ")
# Row m lists the bits of the one-byte mask m.
_MASK_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_PREDICTION_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "lang_pred": pa.string(), "score": pa.float64()}
)


@dataclass(frozen=True, eq=False)
class LanguageFilters:
    """Bit-sliced Bloom filters, where filter i is bit ``i % 8`` of ``slices[i // 8]``.

    ``languages`` is sorted by training volume, largest first. The first half of the filters holds
    all n-grams of each language, and the second half holds their typical n-grams.
    """

    languages: tuple[str, ...]
    slices: np.ndarray
    false_positive_rates: np.ndarray


def train_language_filters(
    documents: DataFrame,
    min_share: float = 4e-6,
    max_share_ratio: float = 8.0,
    slot_bits: int | None = None,
) -> LanguageFilters:
    """Build per-language Bloom filters from the full ``text`` of each row with a non-null ``lang``.

    An n-gram is also typical of a language if it makes up at least ``min_share`` of its n-grams,
    unless its share in another language is over ``max_share_ratio`` times as high. Duplicate rows
    are counted each time. Each filter has ``2 ** slot_bits`` slots, sized from the n-gram counts by
    default. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = documents.select("lang", text_or_empty()).filter(col("lang").isNotNull())
    ngram_counts = materialize(
        labelled.mapInArrow(_count_ngrams, "lang string, ngram long, n long")
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
    )
    language_stats, n_languages = materialize_with_count(
        ngram_counts.groupBy("lang").agg(
            F.sum("n").alias("total"), count("*").alias("ngrams")
        )
    )
    if n_languages > MAX_LANGUAGES:
        raise ValueError(f"{n_languages} languages are too many to have a filter each")
    share = col("n") / col("total")
    max_share = F.max(share).over(Window.partitionBy("ngram"))
    is_typical = ((share >= min_share) & (share * max_share_ratio >= max_share)).alias(
        "is_typical"
    )
    ngrams = ngram_counts.join(broadcast(language_stats), "lang").select(
        "lang", "ngram", is_typical
    )

    language_stats = sorted(
        language_stats.collect(), key=lambda row: (-row.total, row.lang)
    )
    languages = tuple(row.lang for row in language_stats)
    n_slices = -(-2 * n_languages // 8)
    if slot_bits is None:
        target_slots = SLOTS_PER_NGRAM * max(
            (row.ngrams for row in language_stats), default=1
        )
        slot_bits = min(
            target_slots, MAX_FILTER_BYTES // max(1, n_slices) // 2
        ).bit_length()

    def emit_bit_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, hashes, typical_mask = batch.columns
            filter_indices = (
                pc.index_in(labels, pa.array(languages)).to_numpy().astype(np.int64)
            )
            filter_indices = np.append(
                filter_indices, filter_indices[np.asarray(typical_mask)] + n_languages
            )
            hashes = np.append(hashes, hashes.filter(typical_mask)).view(np.uint64)
            for slots in _hash_to_slots(hashes, slot_bits):
                bit_offsets = (
                    filter_indices // 8 << slot_bits | slots
                ) * 8 + filter_indices % 8
                yield pa.record_batch(
                    {"word": bit_offsets // 64, "bits": 1 << bit_offsets % 64}
                )

    bit_masks = ngrams.mapInArrow(emit_bit_masks, "word long, bits long")
    bitmap_words = bit_masks.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    slices = np.zeros((n_slices, 1 << slot_bits), np.uint8)
    slices.ravel().view("<i8")[bitmap_words["word"].to_numpy()] = bitmap_words[
        "bits"
    ].to_numpy()
    fill_ratios = np.array(
        [np.mean(slices[i // 8] >> i % 8 & 1) for i in range(2 * n_languages)]
    )
    return LanguageFilters(languages, slices, fill_ratios**NUM_HASH_FUNCTIONS)


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (that language's hit rate) for each row.

    Predictions use only the text, read in full, and need no shuffle. A text that is null or has no
    letters is ``und`` with score 0, as is every text if no language was trained. Ties go to the
    language with the most training text. Duplicate rows are preserved, other columns are ignored,
    and empty input returns no rows. A text may be up to Spark's 2 GB value limit.
    """
    languages = filters.languages
    false_positive_rates = filters.false_positive_rates
    broadcast_slices = documents.sparkSession.sparkContext.broadcast(filters.slices)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batch_rows_by_size(iter_rows(batches), _BATCH_CHARS):
            scores = estimate_containment(
                [text for _, text in rows], broadcast_slices.value, false_positive_rates
            )
            scores = np.mean(np.hsplit(scores, 2), axis=0)
            predictions = [
                (
                    (doc_id, languages[doc_scores.argmax()], doc_scores.max())
                    if languages and any(map(str.isalpha, text))
                    else (doc_id, UNDETERMINED, 0.0)
                )
                for (doc_id, text), doc_scores in zip(rows, scores)
            ]
            yield to_record_batch(predictions, _PREDICTION_SCHEMA)

    texts = documents.select(col("doc_id").cast("long"), text_or_empty())
    return texts.mapInArrow(predict, to_spark_schema(_PREDICTION_SCHEMA))


def estimate_containment(
    texts: Sequence[str], slices: np.ndarray, false_positive_rates: np.ndarray
) -> np.ndarray:
    """Estimate the fraction of each text's n-grams contained in each filter.

    A filter with false-positive rate f has a hit rate of s + f * (1 - s) for a true fraction s.
    """
    slot_bits = slices.shape[1].bit_length() - 1
    hits = np.zeros((len(texts), len(slices), 8))
    totals = np.zeros(len(texts))
    for ngrams, text_indices in _iter_ngram_hashes(texts):
        text_range = slice(text_indices[0], text_indices[-1] + 1)
        n_texts = text_range.stop - text_range.start
        bin_offsets = (text_indices - text_range.start) * 256
        slots_per_hash = _hash_to_slots(ngrams, slot_bits)
        for slice_index, bits in enumerate(slices):
            masks = np.bitwise_and.reduce([bits[slots] for slots in slots_per_hash])
            mask_counts = np.bincount(bin_offsets + masks, minlength=n_texts * 256)
            hits[text_range, slice_index] += (
                mask_counts.reshape(n_texts, 256) @ _MASK_BITS
            )
        totals[text_range] += np.diff(
            text_indices.searchsorted(np.arange(text_range.start, text_range.stop + 1))
        )
    hit_rates = (
        hits.reshape(len(texts), -1)[:, : len(false_positive_rates)]
        / np.maximum(totals, 1)[:, None]
    )
    return np.clip(
        (hit_rates - false_positive_rates) / np.maximum(1 - false_positive_rates, 1e-9),
        0,
        1,
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batch_rows_by_size(iter_rows(batches), _BATCH_CHARS):
        texts_by_language = defaultdict(list)
        for language, text in rows:
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            windows = ((ngrams,) for ngrams, _ in _iter_ngram_hashes(texts))
            for window_batch in batch_rows_by_size(windows, _BATCH_CHARS):
                ngrams, counts = np.unique(
                    np.concatenate(window_batch, axis=1), return_counts=True
                )
                columns = [
                    pa.repeat(language, len(counts)),
                    ngrams.view(np.int64),
                    counts,
                ]
                yield pa.record_batch(columns, names=["lang", "ngram", "n"])


def _iter_ngram_hashes(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and their text indices, one character window at a time.

    Each text is padded with a separator on both sides. N-grams with consecutive separators are
    dropped, which also excludes any that would span two texts.
    """
    joined = f" {'  '.join(texts)} "
    text_offsets = np.cumsum([0, *(len(text) + 2 for text in texts)])
    for start in range(0, len(joined), _WINDOW_CHARS):
        codes = _normalize_code_points(
            joined[start : start + _WINDOW_CHARS + max(NGRAM_ORDERS) - 1]
        )
        lengths = np.diff(text_offsets.clip(start, start + _WINDOW_CHARS))
        text_indices = np.repeat(np.arange(len(texts)), lengths)
        is_letter = codes != _SEPARATOR_CODE
        has_letter = is_letter[:-1] | is_letter[1:]
        hashes = codes
        is_valid = np.arange(len(codes)) < _WINDOW_CHARS
        for order in range(2, max(NGRAM_ORDERS) + 1):
            hashes = hashes[:-1] * ROLLING_HASH_MULTIPLIER + codes[order - 1 :]
            is_valid = is_valid[:-1] & has_letter[order - 2 :]
            if order in NGRAM_ORDERS and len(starts := np.flatnonzero(is_valid)):
                yield hashes[starts], text_indices[starts]


def _normalize_code_points(text: str) -> np.ndarray:
    """Return lowercase code points, mapping all but letters and combining marks to a separator."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)
    distinct_codes = np.flatnonzero(np.bincount(codes))
    lookup_table = np.empty(distinct_codes[-1] + 1, np.uint64)
    lookup_table[distinct_codes] = [
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LM"
            else _SEPARATOR_CODE
        )
        for character in map(chr, distinct_codes.tolist())
    ]
    return lookup_table[codes]


def _hash_to_slots(ngrams: np.ndarray, slot_bits: int) -> list[np.ndarray]:
    hashes = splitmix64_finalize(ngrams)
    return [
        (hashes * multiplier >> (64 - slot_bits)).view(np.int64)
        for multiplier in _MULTIPLIERS
    ]
