"""Tokenization and sentence boundary detection based on a ``tokenizers`` file."""

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import compress
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from quorumscope.llm.batches import (
    binary_slices,
    concat_binary_values,
    batch_rows_by_size,
)

# Pattern that the byte-level pre-tokenizer applies before merging.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The pattern always splits before a space followed by non-whitespace. These are the leading bytes
# of UTF-8 characters that cannot be whitespace.
_WORD_BYTES = bytes(
    byte for byte in range(0x21, 0x100) if byte not in b"\xc2\xe1\xe2\xe3"
)
_IS_WORD_BYTE = np.isin(np.arange(0x100), list(_WORD_BYTES))
_FIRST_SPLIT_PATTERN = re.compile(b" [%s]|\\Z" % re.escape(_WORD_BYTES))
# Splitting texts and encoding words use about 10x the input size in memory, so keep batches small.
_BATCH_BYTES = 1 << 18
_BATCH_WORDS = 1 << 14

_SENTENCE_TERMINATORS = (".", "!", "?", "…")
_SENTENCE_TERMINATORS_WITHOUT_SPACE = ("\n", "。", "！", "？")
_CLOSING_PUNCTUATION = "\"')]”’»"


def read_vocabulary(tokenizer_path: str) -> dict:
    """Load an ``Encoder`` vocabulary as broadcastable data, so executors do not need the file."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(definition)
    texts = [
        tokenizer.decode([token_id]) for token_id in range(tokenizer.get_vocab_size())
    ]
    raw_tokens = map(tokenizer.id_to_token, range(len(texts)))
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return {
        "definition": definition,
        "ranks": _get_mergeable_ranks(json.loads(definition)),
        "added_tokens": [token.content for token in added_tokens],
        "n_bytes": np.array([len(raw_token or "") for raw_token in raw_tokens]),
        "is_stop": np.array(
            [
                text.rstrip(_CLOSING_PUNCTUATION).endswith(_SENTENCE_TERMINATORS)
                for text in texts
            ]
        ),
        "is_break": np.array(
            [text.endswith(_SENTENCE_TERMINATORS_WITHOUT_SPACE) for text in texts]
        ),
        "is_spaced": np.array([text[:1].isspace() for text in texts]),
    }


class _Words(NamedTuple):
    """A batch of texts, split before each space that is followed by a word byte.

    The resulting ``words`` encode to the same ids regardless of context. ``heads`` holds the prefix
    before each text's first word, and ``text_ends`` the cumulative word count at each text's end.
    """

    heads: list[str]
    words: pa.Array
    text_ends: np.ndarray

    @staticmethod
    def of(rows: Sequence[tuple[bytes]]) -> "_Words":
        heads = [text[: _FIRST_SPLIT_PATTERN.search(text).start()] for (text,) in rows]
        tails = [text[len(head) :] for (text,), head in zip(rows, heads)]
        # Append a sentinel word so the arrays are never empty.
        data = np.frombuffer(b"".join([*tails, b" ."]), np.uint8)
        starts = np.flatnonzero((data[:-1] == ord(" ")) & _IS_WORD_BYTE[data[1:]])
        return _Words(
            [head.decode() for head in heads],
            binary_slices(data, np.append(starts, len(data))),
            starts.searchsorted(np.cumsum([len(tail) for tail in tails])),
        )


class Encoder:
    """Produces the same token ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Plain byte-level BPE uses ``tiktoken``, which applies the same merges about four times as fast.
    Other tokenizers, and texts that ``tiktoken`` cannot handle, fall back to the ``tokenizers``
    library.
    """

    def __init__(self, vocabulary: dict) -> None:
        self._vocabulary = vocabulary
        self._fast = vocabulary["ranks"] and tiktoken.Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=vocabulary["ranks"],
            special_tokens={},
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode a single text to token ids."""
        if self._is_plain(text):
            try:
                return self._fast.encode_to_numpy(text, disallowed_special=())
            except ValueError:
                # tiktoken's regex engine overflows its stack on about a million consecutive spaces.
                pass
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def encode_each(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, encoding repeated words only once."""
        is_plain = [self._is_plain(text) for text in texts]
        plain_encodings = self._encode_by_words(compress(texts, is_plain))
        for text, plain in zip(texts, is_plain):
            yield next(plain_encodings) if plain else self.encode(text)

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the token offsets of interior sentence boundaries.

        A sentence ends at a newline, a CJK terminator, or a terminator followed by whitespace.
        """
        vocab = self._vocabulary
        before = ids[:-1]
        after = ids[1:]
        is_end = vocab["is_break"][before] | (
            vocab["is_stop"][before] & vocab["is_spaced"][after]
        )
        return np.flatnonzero(is_end) + 1

    def _is_plain(self, text: str) -> bool:
        added_tokens = self._vocabulary["added_tokens"]
        return bool(self._fast) and not any(token in text for token in added_tokens)

    def _encode_by_words(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Deduplicate words across all texts, then encode and reassemble them in batches."""
        batches = [
            *map(
                _Words.of,
                batch_rows_by_size(((text.encode(),) for text in texts), _BATCH_BYTES),
            )
        ]
        # Arrow's default pool would keep freed memory unavailable to NumPy until the worker exits.
        pool = pa.system_memory_pool()
        dict_encoded = pc.dictionary_encode(
            pa.chunked_array([batch.words for batch in batches]), memory_pool=pool
        )
        distinct = dict_encoded.chunks[-1].dictionary
        slices = (
            distinct[i:][:_BATCH_WORDS] for i in range(0, len(distinct), _BATCH_WORDS)
        )
        distinct_ids = pa.concat_arrays([*map(self._encode_words, slices)], pool)
        for chunk in dict_encoded.chunks:
            heads, _, text_ends = batches.pop(0)
            word_ids = pc.take(distinct_ids, chunk.indices, memory_pool=pool)
            tails = np.split(
                word_ids.values.to_numpy(), word_ids.offsets.to_numpy()[text_ends]
            )
            yield from (
                np.append(self.encode(head), tail) for head, tail in zip(heads, tails)
            )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        ids = self.encode(
            concat_binary_values(pa.chunked_array([words])).tobytes().decode()
        )
        token_ends = np.cumsum(self._vocabulary["n_bytes"][ids])
        word_ends = token_ends.searchsorted(np.cumsum(pc.binary_length(words)), "right")
        return pa.LargeListArray.from_arrays(np.append(0, word_ends), ids)

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._vocabulary["definition"])
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _get_mergeable_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE with ids in merge order, else ``None``."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
    ):
        return None

    # The byte-level alphabet maps printable bytes to themselves and the rest to U+0100 onwards.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(0x100) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {
        chr(0x100 + index): byte for index, byte in enumerate(non_printable)
    }

    vocab = model["vocab"]
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if not char_to_byte.keys() <= vocab.keys() or merged != sorted(
        set(merged), key=vocab.get
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged]
    }
