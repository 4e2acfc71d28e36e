from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from quorumscope.llm import bloom
from quorumscope.llm.bloom import split_by_ids
from tests.llm.support import EDGE_CASE_ROWS, create_corpus_df, with_conflicting_columns
from tests.support import collect_rows


def ids_of(rows) -> Counter:
    return Counter(doc_id for (doc_id,) in collect_rows(rows.select("doc_id")))


@pytest.mark.parametrize(
    ("max_blocks", "fewest", "most"),
    [(bloom.MAX_BLOCKS, 1, 180), (16, 2_000, 9_000), (11, 18_000, 18_000)],
)
def test_smaller_filter_has_more_false_positives_but_no_false_negatives(
    spark, monkeypatch, max_blocks, fewest, most
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    documents = spark.range(20_000).toDF("doc_id")
    lookup_ids = documents.filter("doc_id % 10 = 3").select(col("doc_id").cast("int"))
    unmatched, candidates = map(ids_of, split_by_ids(documents, lookup_ids))
    assert unmatched + candidates == Counter(range(20_000))
    assert all(doc_id % 10 != 3 for doc_id in unmatched)
    assert fewest <= candidates.total() - 2_000 <= most


@pytest.mark.parametrize("named", [[], [None], [9_003, 9_003, 2**62, 77]])
def test_split_preserves_all_edge_case_rows_and_columns(spark, named):
    documents = with_conflicting_columns(create_corpus_df(spark, EDGE_CASE_ROWS))
    documents = documents.withColumns({"bits": lit(1), "possibly_listed": lit(False)})
    unmatched, candidates = split_by_ids(
        documents, create_corpus_df(spark, [(doc_id,) for doc_id in named])
    )
    assert unmatched.dtypes == candidates.dtypes == documents.dtypes
    assert Counter(collect_rows(unmatched.union(candidates))) == Counter(
        collect_rows(documents)
    )
    assert ids_of(candidates) == Counter(
        row[0] for row in EDGE_CASE_ROWS if row[0] in named
    )


def test_empty_input_returns_two_empty_splits(spark):
    splits = split_by_ids(create_corpus_df(spark, []), create_corpus_df(spark, [(1,)]))
    assert [collect_rows(df) for df in splits] == [[], []]
