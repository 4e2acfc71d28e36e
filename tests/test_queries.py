"""End-to-end query tests on the sample, edge-case and empty datasets."""

import pytest

from quorumscope.catalog import QUERIES
from tests.support import collect_rows

# Estimates and models have no exact expected result. Their own tests check bounds and accuracy.
QUERIES_WITHOUT_SQL = [
    name
    for name, query in QUERIES.items()
    if name.startswith("approx_") or query.__module__.startswith("quorumscope.models")
]
# These queries depend on the current time and are covered by the CLI tests.
TIME_DEPENDENT_QUERIES = ["series_coverage", "load_source_snapshots"]
QUERIES_WITH_SQL = [
    name for name in QUERIES if name not in QUERIES_WITHOUT_SQL + TIME_DEPENDENT_QUERIES
]


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_estimates_and_models_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert collect_rows(QUERIES[name](spark, empty_dir)) == []
