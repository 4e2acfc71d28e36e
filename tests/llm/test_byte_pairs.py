import hashlib
import random
from array import array

import pytest
import tiktoken
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from quorumscope.llm.byte_pairs import decode_documents, encode_documents, read_ranks
from quorumscope.llm.queries import (
    RANKS_NAME,
    token_round_trips,
    resolve_tokenizer_path,
)
from quorumscope.llm.token_monoid import SPLIT_PATTERN, TokenMonoid
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows

# Special cases of the split pattern, plus characters of one to four UTF-8 bytes.
ATOMS = [
    *" \n\t\xa0　'lsrevaab01-=.é山😀",
    "'ll",
    "'re",
    " the",
    "\r\n",
    "<|endoftext|>",
]
RUNS = st.builds(
    str.__mul__, st.sampled_from(ATOMS), st.sampled_from([1, 1, 1, 1, 2, 3, 7, 200])
)
TEXTS = st.lists(RUNS, max_size=60).map("".join)


def make_reference_encoder(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: array("I", encoding.encode_ordinary(text or ""))


@pytest.fixture(scope="module")
def ranks_file() -> str:
    return resolve_tokenizer_path(name=RANKS_NAME)


@pytest.fixture(scope="module", params=[RANKS_NAME, "byte_bpe_multi_50k.tiktoken"])
def encoders(request):
    ranks = read_ranks(resolve_tokenizer_path(name=request.param))
    return TokenMonoid(ranks, leaf_size=50), make_reference_encoder(ranks)


@search_settings(max_examples=100, deadline=None, database=None)
@given(TEXTS, TEXTS, TEXTS)
def test_join_is_associative_and_matches_encoding_of_concatenated_text(
    encoders, text_a, text_b, text_c
):
    monoid, encode = encoders
    a, b, c = map(encode, (text_a, text_b, text_c))
    expected = encode(text_a + text_b + text_c)
    assert (
        monoid.join(monoid.join(a, b), c)
        == monoid.join(a, monoid.join(b, c))
        == expected
    )
    assert monoid.join(a, monoid.reduce([])) == monoid.join(monoid.reduce([]), a) == a
    assert monoid.encode(text_a + text_b + text_c) == expected
    assert monoid.decode(expected) == (text_a + text_b + text_c).encode()


def test_join_matches_reference_at_every_split_point(encoders):
    monoid, encode = encoders
    text = "".join(random.Random(1).choices(ATOMS, k=700))
    for offset in range(len(text) + 1):
        assert monoid.join(encode(text[:offset]), encode(text[offset:])) == encode(
            text
        ), offset


@pytest.mark.parametrize(
    "unit", ["a", "ab", "-", " ", "\n", "0", "山", "😀", "'s", "ÃÂ"]
)
def test_token_boundary_shift_propagates_through_long_repeated_sequence(encoders, unit):
    monoid, encode = encoders
    text = f"x {unit * 5_001}x"
    assert monoid.encode(text) == encode(text)


@pytest.mark.parametrize("seed", range(20))
def test_encode_matches_reference_for_random_merge_ranks(seed):
    """Random ranks cover tokens unreachable by merging and merges that rank before their parts."""
    rng = random.Random(seed)
    merged_tokens = [
        "".join(rng.choices("ab ", [5, 5, 1], k=rng.randint(2, 6))) for _ in range(60)
    ]
    tokens = dict.fromkeys(
        [*(bytes([byte]) for byte in range(256)), *map(str.encode, merged_tokens)]
    )
    ranks = {token: rank for rank, token in enumerate(tokens)}
    text = "".join(rng.choices("ab ", [seed + 2, seed + 2, 1], k=3_000))
    assert TokenMonoid(ranks, leaf_size=7).encode(text) == make_reference_encoder(
        ranks
    )(text)


def test_join_window_expands_backwards_to_cover_all_affected_tokens():
    """Later pairs rank first, so appending one letter changes every preceding pair."""
    letters = [chr(code_point) for code_point in range(0x100, 0x180)]
    pairs = [left + right for left, right in zip(letters, letters[1:])]
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *map(str.encode, letters + pairs[::-1]),
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encode = make_reference_encoder(ranks)
    text = "".join(letters)
    assert not set(encode(text[:-1])) & set(encode(text))
    assert TokenMonoid(ranks).join(encode(text[:-1]), encode(text[-1])) == encode(text)


@pytest.mark.parametrize("segment_chars", [1 << 21, 301])
def test_edge_case_rows_round_trip_with_single_or_multiple_segments(
    spark, ranks_file, segment_chars
):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "<|endoftext|>"),
        (2, "😀a" * 2_000),
        (None, generate_text("no id either", 90)),
    ]
    documents = with_conflicting_columns(create_corpus_df(spark, rows))
    encoded = encode_documents(documents, ranks_file, segment_chars)
    encode = make_reference_encoder(read_ranks(ranks_file))
    expected = [
        (doc_id, encode(text).tobytes(), (text or "").encode())
        for doc_id, text, *_ in rows
    ]
    assert_rows(decode_documents(encoded, ranks_file), expected)


def test_multi_million_character_regex_match_round_trips(spark, ranks_file):
    text = " " * 2_500_000 + "end"
    decoded = decode_documents(
        encode_documents(create_corpus_df(spark, [(1, text)]), ranks_file), ranks_file
    )
    ranks = read_ranks(ranks_file)
    token_ids = array("I", [ranks[b" "]] * 2_499_999 + [ranks[b" end"]])
    assert collect_rows(decoded) == [(1, token_ids.tobytes(), text.encode())]


def test_handles_invalid_utf8_and_malformed_token_ids(spark, ranks_file):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    decoded = decode_documents(
        encode_documents(invalid_utf8_df, ranks_file), ranks_file
    )
    assert decoded.first().decoded == "a�".encode()
    rows = [
        (1, None, "old"),
        (2, b"\xff\xff\xff\x00", "old"),
        (3, b"\x40\0\0\0\1", "old"),
    ]
    malformed_df = spark.createDataFrame(
        rows, "doc_id long, ids binary, decoded string"
    )
    assert_rows(
        decode_documents(malformed_df, ranks_file).drop("ids"),
        [(1, b""), (2, None), (3, None)],
    )


def test_empty_input_returns_no_rows(spark, ranks_file):
    encoded = encode_documents(create_corpus_df(spark, []), ranks_file)
    assert collect_rows(decode_documents(encoded, ranks_file)) == []


def test_sample_digests_match_reference_encoder(spark, sample_dir, ranks_file):
    encode = make_reference_encoder(read_ranks(ranks_file))
    expected = []
    for doc_id, text, *_ in read_sample_rows(sample_dir):
        digests = (
            hashlib.sha256(data).hexdigest() for data in (encode(text), text.encode())
        )
        expected.append((doc_id, len(encode(text)), *digests))
    assert_rows(token_round_trips(spark, sample_dir), expected)
