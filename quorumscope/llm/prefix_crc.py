"""Compute the CRC-32 of every word n-gram in a batch of texts without materializing the n-grams.

A CRC is a polynomial remainder over GF(2), so ``crc(a + b) == shift(crc(a), len(b)) ^ crc(b)``.
After normalizing the texts so that each word is followed by one space, every n-gram is a substring.
Its CRC is the prefix CRC at its end XORed with the shifted prefix CRC at its start.
"""

import string
import zlib
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import accumulate

import numpy as np

_SPACE = ord(" ")
# Lowercase A-Z and replace every non-alphanumeric ASCII character with a space.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)

# Scan texts in windows of this size to bound the memory used by prefix CRCs.
WINDOW_BYTES = 1 << 18
_LANE_BYTES = 64
# Byte-wise CRC lookup table: the value to XOR into the register when its low byte is shifted out.
_CRC_TABLE = np.array(
    [zlib.crc32(bytes([byte])) ^ zlib.crc32(b"\0") for byte in range(256)], np.uint32
)
# Shift distances are split into digits of this many bits, with one lookup table per digit value.
_DIGIT_BITS = 6


def iter_ngram_crcs(
    texts: Sequence[bytes], max_words: int, window_bytes: int = WINDOW_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(n, CRCs, text indices)`` batches covering all n-grams of up to ``max_words`` words.

    A word is a run of ASCII letters, digits and non-ASCII bytes. N-grams never span two texts.
    """
    normalized = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(_NORMALIZATION_TABLE), np.uint8
    )
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    # Carry the start offsets, prefix CRCs and text indices of the last few words across windows.
    starts = np.zeros(max_words, np.int64)
    start_crcs = np.zeros(max_words, np.uint32)
    text_indices, crc = np.full(max_words - 1, -1), 0

    for offset in range(0, len(normalized) - 1, window_bytes):
        window = normalized[offset : offset + window_bytes + 1]
        in_word = window != _SPACE
        data = window[1:][in_word[1:] | in_word[:-1]]
        prefix_crcs = compute_prefix_crcs(data, crc)
        ends = np.flatnonzero(data == _SPACE)
        raw_ends = offset + np.flatnonzero(in_word[:-1] & ~in_word[1:])
        starts = np.append(starts, ends + 1)
        start_crcs = np.append(start_crcs, prefix_crcs[ends + 1])
        text_indices = np.append(
            text_indices, text_ends.searchsorted(raw_ends, "right")
        )

        end_crcs = prefix_crcs[ends]
        end_text_indices = text_indices[max_words - 1 :]
        for word_offset in range(max_words):
            first_words = slice(word_offset, word_offset + len(ends))
            crcs = end_crcs ^ shift_crcs(
                start_crcs[first_words], ends - starts[first_words]
            )
            in_same_text = text_indices[first_words] == end_text_indices
            yield max_words - word_offset, crcs[in_same_text], end_text_indices[
                in_same_text
            ]

        starts = starts[len(ends) :] - len(data)
        start_crcs = start_crcs[len(ends) :]
        text_indices = text_indices[len(ends) :]
        crc = int(prefix_crcs[-1])


def compute_prefix_crcs(data: np.ndarray, crc: int = 0) -> np.ndarray:
    """Return ``zlib.crc32(data[:n], crc)`` for every n from 0 to ``len(data)`` inclusive.

    The data is split into short lanes, and each vectorized step advances all lanes by one byte.
    """
    lanes = np.pad(data, (0, _LANE_BYTES - len(data) % _LANE_BYTES)).reshape(
        -1, _LANE_BYTES
    )
    lane_start_crcs = accumulate(
        lanes, lambda acc, lane: zlib.crc32(lane, acc), initial=crc
    )
    registers = np.empty((_LANE_BYTES, len(lanes)), np.uint32)
    register = ~np.fromiter(lane_start_crcs, np.uint32, len(lanes))
    for step, next_bytes in enumerate(lanes.T):
        registers[step] = register
        register = (
            _CRC_TABLE.take(register.astype(np.uint8) ^ next_bytes) ^ register >> 8
        )
    return ~registers.T.ravel()[: len(data) + 1]


def shift_crcs(
    crcs: np.ndarray, distances: np.ndarray, digit_index: int = 0
) -> np.ndarray:
    """Multiply each CRC by ``x ** (8 * distance)`` modulo the CRC polynomial."""
    tables = _build_shift_tables(digit_index)
    table_offsets = (distances & (len(tables) - 1)) * tables[0].size
    result = np.zeros(len(crcs), np.uint32)
    for byte_index in range(4):
        result ^= tables.take(
            table_offsets + (byte_index << 8 | crcs >> 8 * byte_index & 0xFF)
        )
    if len(pending := np.flatnonzero(distances >> _DIGIT_BITS)):
        result[pending] = shift_crcs(
            result[pending], distances[pending] >> _DIGIT_BITS, digit_index + 1
        )
    return result


@cache
def _build_shift_tables(digit_index: int) -> np.ndarray:
    """Build the CRC shift lookup tables for one digit position of the distance.

    Entry ``[digit, 256 * n + byte]`` is ``byte``, as the n-th byte of a CRC, shifted by the distance
    that ``digit`` represents at this position. Shifting is linear, so the four bytes of a CRC can
    be shifted independently and XORed together.
    """

    def shift_one_unit(crcs: np.ndarray, _: int) -> np.ndarray:
        if digit_index:
            crcs = shift_crcs(
                crcs, np.full(len(crcs), (1 << _DIGIT_BITS * digit_index) - 1)
            )
        return _CRC_TABLE[crcs & 0xFF] ^ crcs >> 8

    unshifted = np.concatenate(
        [np.arange(256, dtype=np.uint32) << 8 * n for n in range(4)]
    )
    return np.stack(
        [*accumulate(range(1, 1 << _DIGIT_BITS), shift_one_unit, initial=unshifted)]
    )
