from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quorumscope.scratch import materialize
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_rows

CLEAN_DOCS = [(n, generate_text(n, 120), "en", f"source{n % 3}") for n in range(300)]
LOW_QUALITY_DOCS = [
    (400 + n, generate_text(-n, 80).replace(" ", "$$$ "), "en", "web")
    for n in range(10)
]
EXACT_COPY = (500, CLEAN_DOCS[0][1].replace("w", "W", 3), "en", "web")
NEAR_COPY = (501, CLEAN_DOCS[1][1] + " and one more clause", "en", "web")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write labels for all clean and half the low-quality documents, plus an empty documents table."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = {
        "doc_id": [row[0] for row in CLEAN_DOCS + LOW_QUALITY_DOCS[:5]],
        "quality": [1] * len(CLEAN_DOCS) + [0] * 5,
    }
    pq.write_table(pa.table(labels), corpus_dir / "labels.parquet")
    pq.write_table(DOCUMENT_SCHEMA.empty_table(), corpus_dir / "documents.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    docs_df = with_conflicting_columns(
        create_corpus_df(
            spark,
            [*CLEAN_DOCS, *LOW_QUALITY_DOCS, EXACT_COPY, NEAR_COPY, *EDGE_CASE_ROWS],
        )
    )
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    *stage_rows, segments = (df.collect() for df in stage_dfs)
    raw, filtered, exact_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in rows) for rows in stage_rows
    )

    too_short_ids = [row[0] for row in EDGE_CASE_ROWS if len(split_words(row[1])) < 50]
    assert raw - filtered == Counter(
        [*too_short_ids, *(row[0] for row in LOW_QUALITY_DOCS)]
    )
    assert filtered - exact_deduped == Counter([0, 9_003])
    assert exact_deduped - near_deduped == Counter([501])

    words_in, words_out = (
        sum(len(split_words(row.text)) for row in rows) for rows in stage_rows[3:]
    )
    assert words_out == pytest.approx(words_in, abs=3)
    assert mixed.keys() <= near_deduped.keys() and max(mixed.values()) == 3
    first_segments = [segment for segment in segments if segment.start == 0]
    assert Counter(segment.doc_id for segment in first_segments) == mixed
    assert sum(segment.length for segment in segments) == sum(
        segment.doc_tokens for segment in first_segments
    )


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("exact_dedup", [-4, -3, -1, 9_001, 9_002, 9_003, 9_004, 9_004, None, 2**62]),
        ("near_dedup", [row[0] for row in EDGE_CASE_ROWS if row[0] != -1]),
        ("packing", [row[0] for row in EDGE_CASE_ROWS]),
    ],
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, data_dir, name, ids):
    docs_df = with_conflicting_columns(create_corpus_df(spark, EDGE_CASE_ROWS))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    output_docs_df = result_df.filter("start = 0") if name == "packing" else result_df
    assert Counter(
        doc_id for (doc_id,) in collect_rows(output_docs_df.select("doc_id"))
    ) == Counter(ids)


@pytest.mark.parametrize("name", ["exact_dedup", "source_mixing"])
def test_tie_breaking_is_independent_of_input_order(spark, data_dir, name):
    rows = [(1, "same text", lang, "web") for lang in "abcd"]
    stage = dict(corpus_pipeline.STAGES)[name]
    forward_df, reversed_df = (
        stage(spark, create_corpus_df(spark, rows[::step]), data_dir)
        for step in (1, -1)
    )
    assert collect_rows(forward_df) == collect_rows(reversed_df) != []


def test_packing_separates_repeated_documents(spark, data_dir):
    segments_df = corpus_pipeline.pack_sequences(
        spark, create_corpus_df(spark, CLEAN_DOCS * 3), data_dir
    )
    first_segments = sorted(
        collect_rows(
            segments_df.filter("start = 0").select("sequence_id", "offset", "doc_id")
        )
    )
    assert len(first_segments) == 3 * len(CLEAN_DOCS)
    assert (
        sum(
            previous[-1] == current[-1]
            for previous, current in pairwise(first_segments)
        )
        < 10
    )


def test_empty_input_passes_through_all_stages(spark, data_dir, tmp_path):
    corpus_pipeline.main([data_dir, str(tmp_path / "sequences")])
    assert collect_rows(spark.read.parquet(str(tmp_path / "sequences"))) == []
