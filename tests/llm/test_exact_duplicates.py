import hashlib
import random
from collections import Counter, defaultdict

import pytest

from quorumscope.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicates,
    misra_gries,
)
from quorumscope.llm.queries import exact_duplicate_groups
from quorumscope.sql_definitions import sql_definition
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    lower_ascii,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows, collect_rows

ROWS = [
    (n, "Hot Text" if n % 3 == 0 else f"text {n % 170}") for n in range(600)
] + EDGE_CASE_ROWS


def brute_force_exact_duplicates(rows) -> list[tuple]:
    ids_by_digest = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_digest[hashlib.sha256(lower_ascii(text).encode()).hexdigest()].append(
            doc_id
        )
    expected = []
    for digest, ids in ids_by_digest.items():
        keep_id = max(set(ids) - {None}, default=None)
        expected += [
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        ]
    return expected


@pytest.mark.parametrize("counters", [1, 5, 10_000])
def test_groups_are_independent_of_heavy_hitter_selection(spark, counters):
    docs_df = with_conflicting_columns(create_corpus_df(spark, ROWS))
    assert_rows(
        find_exact_duplicates(docs_df, counters), brute_force_exact_duplicates(ROWS)
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs_df = with_conflicting_columns(create_corpus_df(spark, ROWS))
    deduped_df = drop_exact_duplicates(docs_df, counters=5)
    assert deduped_df.dtypes == docs_df.dtypes
    expected_groups = {
        (keep_id, digest)
        for _, keep_id, _, _, digest in brute_force_exact_duplicates(ROWS)
    }
    assert_rows(
        deduped_df.select("doc_id", "digest"),
        [(keep_id, "extra") for keep_id, _ in expected_groups],
    )


@pytest.mark.parametrize("block_rows", [50, 10_000])
def test_misra_gries_summary_respects_size_and_error_bounds(spark, block_rows):
    rng, counters = random.Random(1), 9
    keys = [int(rng.paretovariate(0.7)) for _ in range(3_000)]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key long")
    summary = dict(collect_rows(misra_gries(keys_df, counters, block_rows)))
    assert 0 < len(summary) <= counters
    for key, count in Counter(keys).items():
        assert 0 <= count - summary.get(key, 0) <= len(keys) / (counters + 1)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_exact_duplicates(create_corpus_df(spark, []))) == []


def test_sample_groups_match_sql_definition(spark, sample_dir):
    groups_df = exact_duplicate_groups(spark, sample_dir)
    assert_matches_sql(groups_df, sample_dir, sql_definition("exact_duplicate_groups"))
