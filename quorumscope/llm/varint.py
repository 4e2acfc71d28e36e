"""Varint (LEB128) encoding for arrays of non-negative integers, using seven bits per byte."""

import numpy as np


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and the value offsets, from 0 to the total byte length."""
    lengths = np.ones(len(values), np.int64)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= 1 << bits
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        data[positions] = values & 0x7F
        pending = np.flatnonzero(values > 0x7F)
        data[positions[pending]] |= 0x80
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return data, offsets


def decode(data: np.ndarray) -> np.ndarray:
    """Decode the concatenated bytes of any number of ``encode`` calls."""
    positions = np.flatnonzero(data < 0x80)
    values = data[positions].astype(np.int64)
    # Read each value backwards. Index -1 wraps to the last byte, which has no continuation bit.
    pending = np.flatnonzero(data[positions - 1] >= 0x80)
    positions = positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 0x7F
        has_more = data[positions - 1] >= 0x80
        pending = pending[has_more]
        positions = positions[has_more] - 1
    return values
