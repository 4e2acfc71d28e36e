import os
import random
import tracemalloc
import zlib
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quorumscope.llm.packing import (
    PackingConfig,
    find_optimal_splits,
    pack_documents,
    build_padded_sequences,
)
from quorumscope.llm.queries import packed_pieces, resolve_tokenizer_path
from quorumscope.llm.tokenizer import Encoder, read_vocabulary
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\x1c\x85\xa0\u1680\u2003\u3000",
    "  ",
    "'ll",
    " a",
    " é",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    vocabulary = read_vocabulary(resolve_tokenizer_path())
    assert vocabulary["ranks"]
    return Encoder(vocabulary)


def measure_peak_bytes(func) -> int:
    """Return the peak memory used by Python objects and NumPy arrays while ``func`` runs."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def group_by_sequence(pieces_df, window: int) -> list[list]:
    """Group pieces by sequence, asserting that they are contiguous and correctly padded."""
    sorted_pieces = sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    sequences = [
        list(group)
        for _, group in groupby(sorted_pieces, key=lambda piece: piece.sequence_id)
    ]
    for sequence in sequences:
        *offsets, length = np.cumsum(
            [0, *(piece.length for piece in sequence)]
        ).tolist()
        assert [piece.offset for piece in sequence] == offsets
        assert length <= window
        assert sequence[0].padding == (
            0 if length.bit_count() == 1 else window - length
        )
    return sequences


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.text() | st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=4,
    )
)
def test_fast_encoder_matches_reference_tokenizer(encoder, ids_of, texts):
    assert [ids.tolist() for ids in encoder.encode_each(texts)] == list(
        map(ids_of, texts)
    )


def test_encoder_falls_back_to_tokenizer_for_unsupported_input(encoder, ids_of):
    long_whitespace_text = " " * 1_100_000 + "end"
    assert next(encoder.encode_each([long_whitespace_text])).tolist() == ids_of(
        long_whitespace_text
    )
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(tokenizer_path)
        .encode("Other WORDS.", add_special_tokens=False)
        .ids
    )
    assert (
        next(
            Encoder(read_vocabulary(tokenizer_path)).encode_each(["Other WORDS."])
        ).tolist()
        == expected
    )


def test_batched_encoding_has_bounded_peak_memory(encoder, ids_of):
    texts = [
        generate_text(n, 300, vocabulary=500) if n % 7 else EDGE_CASE_FRAGMENTS[n % 13]
        for n in range(400)
    ]
    expected, texts = list(map(ids_of, texts)) * 10, texts * 10
    list(encoder.encode_each(EDGE_CASE_FRAGMENTS))

    def encode_and_verify() -> None:
        for ids, expected_ids in zip(encoder.encode_each(texts), expected, strict=True):
            assert (ids.dtype, ids.tolist()) == (np.uint32, expected_ids)

    assert measure_peak_bytes(encode_and_verify) < 3 * sum(map(len, texts))


def test_split_search_has_bounded_memory_per_candidate():
    positions = memoryview(np.arange(50_000) * 16)
    penalties = memoryview(np.zeros(50_000, np.int64))
    assert measure_peak_bytes(
        lambda: find_optimal_splits(positions, penalties, 2048, 128)
    ) < 16 * len(positions)


@pytest.mark.parametrize("short_penalty", [np.inf, 9, 0])
@pytest.mark.parametrize("seed", range(20))
def test_optimal_split_cost_matches_quadratic_dp(seed, short_penalty):
    rng, window = random.Random(seed), 40
    positions = np.cumsum(
        [0, *(rng.randint(1, 2 * seed + 1) for _ in range(150))]
    ).tolist()
    penalties = {position: rng.choice([0, 5, 5, 60]) for position in positions}

    def sequence_cost(start: int, end: int) -> float:
        padding = window - (end - start) if end - start <= window else np.inf
        is_power_of_two = (end - start).bit_count() == 1 and end - start <= window
        return penalties[end] + (
            min(padding, short_penalty) if is_power_of_two else padding
        )

    min_costs = {0: 0}
    for end in positions[1:]:
        min_costs[end] = min(
            prefix_cost + sequence_cost(start, end)
            for start, prefix_cost in min_costs.items()
        )
    splits = find_optimal_splits(
        positions, list(penalties.values()), window, short_penalty
    )
    assert (splits[0], splits[-1]) == (0, positions[-1])
    assert (
        sum(sequence_cost(*bounds) for bounds in pairwise(splits))
        == min_costs[positions[-1]]
    )


def test_packing_preserves_document_order_regardless_of_partitioning(spark, ids_of):
    rows = [(n, generate_text(n, 7 * n)) for n in range(60)] + [(70, "unbroken " * 900)]
    rows += [row for row in EDGE_CASE_ROWS if row[0] != 9_004]
    documents_df = with_conflicting_columns(create_corpus_df(spark, rows))
    config = PackingConfig(window=250)

    def pack(df):
        return group_by_sequence(
            pack_documents(df, resolve_tokenizer_path(), config, run_bytes=20_000), 250
        )

    sequences = pack(documents_df)
    assert sequences == pack(documents_df.repartition(3))
    assert len({sequence[0].sequence_id >> 32 for sequence in sequences}) > 3
    actual = [
        (piece.doc_id, piece.doc_tokens, piece.start + offset, token)
        for sequence in sequences
        for piece in sequence
        for offset, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    ]
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    tokenized = [(doc_id, [*ids_of(text), 1]) for doc_id, text, *_ in sorted_rows]
    assert actual == [
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenized
        for token in enumerate(ids)
    ]


@pytest.mark.parametrize("shared_id", [None, 7])
def test_skewed_doc_id_is_split_across_runs(spark, shared_id):
    rows = [
        (shared_id if n % 2 else 2**62 + n, generate_text(n, 50)) for n in range(200)
    ]
    pieces_df = pack_documents(
        create_corpus_df(spark, rows), resolve_tokenizer_path(), run_bytes=5_000
    )
    first_pieces = pieces_df.filter("start = 0").collect()
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert (
        max(Counter(piece.sequence_id >> 32 for piece in first_pieces).values()) <= 13
    )


def test_run_boundaries_are_constant_in_query_plan(spark, capsys):
    pack_documents(
        create_corpus_df(spark, enumerate("abc")), resolve_tokenizer_path(), run_bytes=1
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert not any(node in plan.lower() for node in ("json", "subquery", "join"))


def test_packing_supports_custom_sort_column(spark):
    rows = [(1, "a", "en", "web"), (2, "b", "en", "books"), (3, "c", "en", None)]
    pieces_df = pack_documents(
        create_corpus_df(spark, rows),
        resolve_tokenizer_path(),
        order="source",
        run_bytes=1,
    )
    assert [piece.doc_id for (piece,) in group_by_sequence(pieces_df, 2048)] == [
        3,
        2,
        1,
    ]


def test_packing_prefers_document_over_sentence_boundaries_and_pads_sequences(
    spark, ids_of
):
    texts = ["a b c d.", "e. f g h i j k.", "l m n o p q. r s t u v w."]
    config = PackingConfig(window=10, sentence_penalty=2, mid_sentence_penalty=50)
    pieces_df = pack_documents(
        create_corpus_df(spark, enumerate(texts)), resolve_tokenizer_path(), config
    )
    sequences = sorted(collect_rows(build_padded_sequences(pieces_df, pad_id=7)))
    assert [np.frombuffer(ids, "<u4").tolist() for _, ids, _ in sequences] == [
        [*ids_of("a b c d."), 1, 7, 7, 7, 7],
        [*ids_of("e. f g h i j k."), 1],
        [*ids_of("l m n o p q."), 7, 7, 7],
        [*ids_of(" r s t u v w."), 1],
    ]


def test_power_of_two_lengths_avoid_padding(spark):
    pieces_df = pack_documents(
        create_corpus_df(spark, [(1, " a" * 1023), (2, " a" * 511)]),
        resolve_tokenizer_path(),
    )
    assert collect_rows(pieces_df.select("sequence_id", "length", "padding")) == [
        (0, 1024, 0),
        (1, 512, 0),
    ]


def test_empty_input_returns_no_pieces(spark):
    assert (
        collect_rows(
            pack_documents(create_corpus_df(spark, []), resolve_tokenizer_path())
        )
        == []
    )


def test_sample_pieces_have_correct_checksums_and_low_padding(
    spark, sample_dir, ids_of
):
    token_ids_by_doc = {
        row[0]: np.array([*ids_of(row[1]), 1], "<u4")
        for row in read_sample_rows(sample_dir)
    }
    sequences = group_by_sequence(packed_pieces(spark, sample_dir), 2048)
    pieces = [piece for sequence in sequences for piece in sequence]
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
    n_tokens = sum(map(len, token_ids_by_doc.values()))
    assert (
        sum(piece.length for piece in pieces) == n_tokens > 0.97 * 2048 * len(sequences)
    )
