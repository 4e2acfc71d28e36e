import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from quorumscope.llm import hyperminhash
from quorumscope.llm.near_duplicates import near_duplicates
from quorumscope.llm.prefix_filter import bucket_by_rare_shingles
from quorumscope.llm.queries import near_duplicate_groups
from quorumscope.operators import joins
from quorumscope.operators.tiles import tiles_across_components
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    lower_ascii,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, collect_rows


def brute_force_near_duplicates(
    rows, shingle_words: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = []
    inverted_index = defaultdict(list)
    for row_index, (doc_id, text, *_) in enumerate(rows):
        words = split_words(lower_ascii(text))
        starts = range(max(1, len(words) - shingle_words + 1))
        shingle_sets.append(
            {tuple(words[n : n + shingle_words]) for n in starts} - {()}
        )
        for shingle in shingle_sets[-1] if doc_id is not None else ():
            inverted_index[shingle].append(row_index)

    groups = [{row_index} for row_index in range(len(rows))]
    for i, shingles in enumerate(shingle_sets):
        overlaps = Counter(j for shingle in shingles for j in inverted_index[shingle])
        for j, overlap in overlaps.items() if rows[i][0] is not None else ():
            is_similar = 100 * overlap >= threshold_pct * (
                len(shingles) + len(shingle_sets[j]) - overlap
            )
            if is_similar and groups[i] is not groups[j]:
                merged = groups[i] | groups[j]
                groups = [
                    merged if n in merged else group for n, group in enumerate(groups)
                ]
    min_ids = [min(rows[row_index][0] for row_index in group) for group in groups]
    return [
        (row[0], len(s), min_id, row[0] == min_id)
        for row, s, min_id in zip(rows, shingle_sets, min_ids)
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def random_hash_set(rng: np.random.Generator, size: int) -> np.ndarray:
    return rng.integers(2**64, size=size, dtype=np.uint64)


def test_threshold_pairs_transitive_chains_and_edge_cases_match_brute_force(spark):
    texts = []
    for n in range(40):
        words = generate_text(n, 22 + 20 * n).split()
        threshold_length = 19 + 17 * n
        texts += [" ".join(words), " ".join(words[: threshold_length - n % 2]).upper()]
    chain_words = generate_text("chain", 700).split()
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 500, 12)]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, texts[0]),
        (9_005, EDGE_CASE_ROWS[-1][1] + " more"),
    ]
    docs_df = with_conflicting_columns(create_corpus_df(spark, rows))
    result_df = near_duplicates(docs_df, shingle_words=3, threshold=0.85)
    expected = brute_force_near_duplicates(rows, 3, 85)
    assert [is_kept for *_, is_kept in expected[:4]] == [True, False, True, True]
    assert_rows(result_df.drop("text_hash"), expected)


def test_large_cluster_matches_brute_force_with_small_tiles_and_no_broadcast(
    spark, monkeypatch
):
    """Most documents are too dissimilar to match the cluster centre, but some match each other."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    rng = random.Random(5)
    template = generate_text("template", 200)
    variants = [apply_random_edits(template, rng.randrange(9), rng) for _ in range(300)]
    texts = [
        *variants,
        *(apply_random_edits(text, 4, rng) for text in variants[:80]),
        *[template] * 100,
    ]
    texts += [f"{template} {generate_text(n, 10 + n)}" for n in range(60)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result_df = near_duplicates(create_corpus_df(spark, rows), block_shingles=20_000)
    assert_rows(result_df.drop("text_hash"), brute_force_near_duplicates(rows, 5, 80))


def test_templated_pages_skip_tiling_without_missing_duplicates(spark, monkeypatch):
    rng = random.Random(2)
    template = generate_text("template", 100)
    tile_row_counts = []
    texts = [f"{template} {generate_text(n, 15)}" for n in range(500)]
    texts += [
        apply_random_edits(text, 1 + n % 3, rng) for n, text in enumerate(texts[:30])
    ]

    def spy_on_tiles(*args):
        tiles_df = tiles_across_components(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(
        "quorumscope.llm.near_duplicates.tiles_across_components", spy_on_tiles
    )
    rows = list(enumerate(texts))
    result_df = near_duplicates(create_corpus_df(spark, rows), 3, 0.85)
    expected = brute_force_near_duplicates(rows, 3, 85)
    assert sum(not is_kept for *_, is_kept in expected) >= 20
    assert_rows(result_df.drop("text_hash"), expected)
    assert sum(tile_row_counts) < len(texts) / 5


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(17, 20)])
def test_prefix_filter_assigns_every_similar_pair_a_shared_bucket(spark, threshold):
    rng = random.Random(3)
    shingle_sets = [
        set(rng.choices(range(30), range(1, 31), k=rng.randint(1, 60)))
        for _ in range(400)
    ]
    rows = [
        (node, np.array(list(shingles), np.int64).tobytes())
        for node, shingles in enumerate(shingle_sets)
    ]
    shingles_df = spark.createDataFrame(rows, "node long, shingles binary")
    buckets = defaultdict(set)
    for row in bucket_by_rare_shingles(shingles_df, threshold).collect():
        buckets[row.node].add(row.bucket)
    pairs = combinations(enumerate(shingle_sets), 2)
    similar_pairs = [
        (a, b) for (a, x), (b, y) in pairs if len(x & y) >= threshold * len(x | y)
    ]
    assert len(similar_pairs) > 10 and all(
        buckets[a] & buckets[b] for a, b in similar_pairs
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(near_duplicates(create_corpus_df(spark, []))) == []


def test_sample_groups_match_brute_force(spark, sample_dir):
    expected = brute_force_near_duplicates(read_sample_rows(sample_dir), 3, 85)
    assert_rows(near_duplicate_groups(spark, sample_dir), expected)


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    min_hash = int("00000011" + "0001" + "1010101010" + "1" * 42, 2)
    registers = hyperminhash.compute_sketch(
        np.array([min_hash, min_hash + 2**55], np.uint64)
    )
    assert np.flatnonzero(registers).tolist() == [3]
    assert divmod(registers[3], 2**10) == (3 + 1, 0b1010101010)


@pytest.mark.parametrize("sizes", [(100, 100), (3_000, 500), (5_000, 5_000)])
def test_expected_collisions_match_observed_for_disjoint_sets(sizes):
    rng = np.random.default_rng(1)
    left_sketches, right_sketches = (
        np.array(
            [
                hyperminhash.compute_sketch(np.sort(random_hash_set(rng, size)))
                for _ in range(400)
            ]
        )
        for size in sizes
    )
    observed = (
        ((left_sketches[:, None] == right_sketches) & (right_sketches != 0))
        .sum(axis=2)
        .mean()
    )
    (expected,) = hyperminhash.expected_collisions(sizes[0], np.array(sizes[1:]))
    assert observed == pytest.approx(expected, rel=0.1)


@pytest.mark.parametrize("union", [5, 20, 200, 4_000])
def test_threshold_pairs_share_lsh_band_and_meet_min_jaccard_estimate(union):
    rng = np.random.default_rng(union)
    band_params = hyperminhash.choose_bands(0.8, 5e-6)
    estimates = []
    for _ in range(1_000):
        full_set = random_hash_set(rng, union)
        subset = full_set[: union * 4 // 5]
        full_sketch, subset_sketch = (
            hyperminhash.compute_sketch(np.sort(values))
            for values in (full_set, subset)
        )
        assert any(
            hyperminhash.band_keys(full_sketch, *band_params)
            == hyperminhash.band_keys(subset_sketch, *band_params)
        )
        sizes = np.array([len(subset)])
        estimates.extend(
            hyperminhash.estimate_jaccard(
                full_sketch, union, subset_sketch[None], sizes
            )
        )
    assert min(estimates) >= hyperminhash.min_jaccard_estimate(0.8, 5e-6)
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.005)
