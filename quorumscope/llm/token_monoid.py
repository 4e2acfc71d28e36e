"""Byte-level BPE encodings as a monoid: ``join(encode(a), encode(b)) == encode(a + b)``.

A join re-encodes only a window around the boundary between its inputs. Two properties guarantee
that the ids outside the window remain valid:

- Whether ``SPLIT_PATTERN`` splits at a position depends on four characters before it and two after.
- Ids are the encoding of a regex match if and only if every adjacent pair is the encoding of its
  own bytes. Otherwise, the first merge across a token boundary would also occur in that pair alone.

The old and new ids can therefore be spliced at an *anchor*: a token that both encodings have at the
same offset, far enough from both the join boundary and the window's edge. Every adjacent pair in
the result then comes from an encoding that had the correct context for it.
"""

from array import array
from collections.abc import Mapping, Sequence

import tiktoken

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Maximum leaf size in the recursion tree: characters when encoding, ids when decoding.
LEAF_SIZE = 2048
# Maximum byte length of four UTF-8 characters.
_MARGIN = 16


class TokenMonoid:
    """Encodes, joins and decodes arrays of uint32 token ids using the given merge ``ranks``."""

    def __init__(self, ranks: Mapping[bytes, int], leaf_size: int = LEAF_SIZE) -> None:
        self._leaf_size = leaf_size
        self._leaves = tiktoken.Encoding(
            "leaves", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._sizes = {rank: len(token) for token, rank in ranks.items()}
        self._mid_character = {
            rank for token, rank in ranks.items() if token[0] & 0xC0 == 0x80
        }
        # A regex match that is already a token skips merging, so the window must exceed any token.
        self._least_reach = max(self._sizes.values()) + 2 * _MARGIN

    def encode(self, text: str) -> array:
        """Encode text by recursively encoding and joining its halves."""
        if len(text) <= self._leaf_size:
            return self._encode_leaf(text)
        middle = len(text) // 2
        return self.join(self.encode(text[:middle]), self.encode(text[middle:]))

    def decode(self, ids: array) -> bytes:
        """Recursively decode token ids to bytes. Raises ``KeyError`` for an unknown id."""
        if len(ids) <= self._leaf_size:
            return self._leaves.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def reduce(self, parts: Sequence[array]) -> array:
        """Combine the encodings of consecutive texts into the encoding of their concatenation."""
        if len(parts) <= 1:
            return parts[0] if parts else array("I")
        middle = len(parts) // 2
        return self.join(self.reduce(parts[:middle]), self.reduce(parts[middle:]))

    def join(self, left: array, right: array) -> array:
        """Join two encodings, doubling each side of the window until it contains an anchor.

        In a long run of one character, a shift at the boundary can move every later token. In that
        case the re-encoded ids are committed and the window slides forward to bound its size.
        """
        joined, consumed = left[:], 0
        lookbehind = lookahead = self._least_reach
        while consumed < len(right):
            start = self._window_edge(joined, range(len(joined) - 1, 0, -1), lookbehind)
            stop = self._window_edge(right, range(consumed, len(right)), lookahead)
            before = joined[start:]
            after = right[consumed:stop]
            window = self._encode_leaf(self.decode(before + after).decode())

            first_anchor = self._anchor(before, window) if start else (0, 0)
            if first_anchor is None:
                lookbehind *= 2
                continue
            n_old, n_new = first_anchor
            joined[start + n_old :] = window[n_new:]

            if last_anchor := self._anchor(after[::-1], window[::-1]):
                n_old, n_new = last_anchor
                joined[-n_new:] = right[stop - n_old :]
                break
            consumed = stop
            lookahead = min(2 * lookahead, self._least_reach + self._leaf_size)
        return joined

    def _encode_leaf(self, text: str) -> array:
        return array("I", self._leaves.encode_ordinary(text))

    def _window_edge(self, ids: array, indices: range, min_bytes: int) -> int:
        """Scan ``indices`` for the first character boundary at least ``min_bytes`` away."""
        for index in indices:
            if min_bytes <= 0 and ids[index] not in self._mid_character:
                return index
            min_bytes -= self._sizes[ids[index]]
        return indices.stop

    def _anchor(self, old: array, new: array) -> tuple[int, int] | None:
        """Find the first anchor's index in each encoding. ``old`` ends at the join boundary."""
        sizes = self._sizes
        limit = sum(map(sizes.get, old)) - _MARGIN
        n_old = n_new = old_offset = new_offset = 0
        while old_offset + sizes[old[n_old]] <= limit:
            if old_offset == new_offset >= _MARGIN and old[n_old] == new[n_new]:
                return n_old, n_new
            if old_offset <= new_offset:
                old_offset = old_offset + sizes[old[n_old]]
                n_old = n_old + 1
            else:
                new_offset = new_offset + sizes[new[n_new]]
                n_new = n_new + 1
        return None
