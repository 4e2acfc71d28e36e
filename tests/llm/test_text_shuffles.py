"""Check how many text rows are shuffled, using executed-plan metrics with broadcast joins disabled."""

from collections import Counter
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quorumscope.llm import bloom, packing
from quorumscope.llm.exact_duplicates import drop_exact_duplicates
from quorumscope.llm.mixing import mix_sources
from quorumscope.llm.text import filter_by_verdicts, text_hash
from quorumscope.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows, settings

ROWS = [(n, generate_text(n, 20), "en", f"source{n % 2}") for n in range(2_000)]


@pytest.fixture(autouse=True)
def nothing_fits_a_broadcast(spark) -> Iterator[None]:
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def collect_ids_and_text_shuffle_count(df: DataFrame) -> tuple[list[int], int]:
    """Return the sorted document IDs and the row count written by shuffles with a text column."""

    def count_shuffled_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_shuffled_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_shuffled_rows(node.plan())
        children = node.children()
        upstream_rows = sum(
            count_shuffled_rows(children.apply(i)) for i in range(children.size())
        )
        if (
            node.nodeName() == "Exchange"
            and "text:string" in node.schema().catalogString()
        ):
            return upstream_rows + node.metrics().apply("shuffleRecordsWritten").value()
        return upstream_rows

    ids = sorted(row.doc_id for row in df.collect())
    return ids, count_shuffled_rows(df._jdf.queryExecution().executedPlan())


def reject_every_tenth(documents_df: DataFrame) -> DataFrame:
    is_kept = col("doc_id") % 10 != 0
    return documents_df.select(
        "doc_id", text_hash().alias("text_hash"), is_kept.alias("kept")
    )


def test_filtering_shuffles_mostly_rejected_texts(spark):
    documents_df = create_corpus_df(spark, ROWS)
    filtered_df = filter_by_verdicts(documents_df, reject_every_tenth(documents_df))
    ids, n_shuffled = collect_ids_and_text_shuffle_count(filtered_df)
    assert ids == [n for n in range(2_000) if n % 10]
    assert 200 <= n_shuffled <= 230


def test_filtering_matches_on_both_doc_id_and_text_hash(spark):
    rows = [
        (1, "good"),
        (1, "bad"),
        (1, "bad"),
        (None, "good"),
        (None, None),
        (2, "bad"),
    ]
    rejected_df = create_corpus_df(spark, rows[1:3] + rows[4:5])
    verdicts_df = rejected_df.withColumns(
        {"text_hash": text_hash(), "kept": lit(False)}
    )
    filtered_df = filter_by_verdicts(
        with_conflicting_columns(create_corpus_df(spark, rows)), verdicts_df
    )
    assert_rows(
        filtered_df.select("doc_id", "text"), [(1, "good"), (None, "good"), (2, "bad")]
    )


def test_exact_dedup_avoids_shuffling_unique_texts_and_hot_key_duplicates(spark):
    duplicate_rows = [(2_000 + n, ROWS[n][1]) for n in range(50)]
    hot_key_rows = [(3_000 + n, "the same notice") for n in range(1_000)]
    deduplicated_df = drop_exact_duplicates(
        create_corpus_df(spark, ROWS + duplicate_rows + hot_key_rows), counters=10
    )
    ids, n_shuffled = collect_ids_and_text_shuffle_count(deduplicated_df)
    assert ids == [*range(50, 2_050), 3_999]
    assert 51 <= n_shuffled <= 130


def test_saturated_bloom_filter_false_positives_do_not_affect_results(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 2)
    documents_df = create_corpus_df(
        spark, ROWS + [(2_000 + n, ROWS[n][1]) for n in range(150)]
    )
    ids, n_shuffled = collect_ids_and_text_shuffle_count(
        drop_exact_duplicates(documents_df)
    )
    assert ids == list(range(150, 2_150)) and n_shuffled > 500
    filtered_df = filter_by_verdicts(documents_df, reject_every_tenth(documents_df))
    ids, n_shuffled = collect_ids_and_text_shuffle_count(filtered_df)
    assert ids == [n for n in range(2_150) if n % 10] and n_shuffled > 400


def test_mixing_shuffles_selected_texts_once(spark):
    mix = mix_sources(materialize(create_corpus_df(spark, ROWS)), {"source1": 1})
    ids, n_shuffled = collect_ids_and_text_shuffle_count(mix.mixed_documents())
    assert ids == sorted([*range(1, 2_000, 2)] * 2)
    assert 1_000 <= n_shuffled <= 1_020


def test_ordering_shuffles_heavily_duplicated_text_once_per_task(spark, monkeypatch):
    monkeypatch.setattr(packing, "materialize", lambda df: df)
    rows = ROWS + ROWS[:1] * 1_000
    documents_df = materialize(create_corpus_df(spark, rows).repartition(4))
    ids, n_shuffled = collect_ids_and_text_shuffle_count(
        packing.with_shuffle_order(documents_df)
    )
    assert ids == sorted(row[0] for row in rows)
    assert 1 <= n_shuffled <= 4


def test_duplicates_get_unique_sort_keys_regardless_of_input_order(spark):
    rows = [*ROWS[:200], *ROWS[:50] * 2, *EDGE_CASE_ROWS, (None, None), (None, "")]
    forward_result, reversed_result = (
        Counter(
            collect_rows(
                packing.with_shuffle_order(with_conflicting_columns(documents_df))
            )
        )
        for documents_df in (
            create_corpus_df(spark, rows),
            create_corpus_df(spark, rows[::-1]).repartition(5),
        )
    )
    assert forward_result == reversed_result
    assert len({sort_key for _, _, sort_key in forward_result}) == len(rows)
    assert Counter(row[:2] for row in forward_result) == Counter(
        (row[0], row[1] or "") for row in rows
    )
    assert collect_rows(packing.with_shuffle_order(create_corpus_df(spark, []))) == []
