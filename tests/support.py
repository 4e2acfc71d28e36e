"""Helpers for building test inputs and comparing results with expected rows or reference SQL."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quorumscope.sources.schemas import Source

day = date.fromisoformat

# Make small inputs behave like large ones: no partition coalescing or size-based broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}
_ARROW_TYPES = {
    "date": pa.date32(),
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(source: Source, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the source's schema.

    Required columns come first. Omitted trailing columns are null.
    """
    columns = source.required | source.optional
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=False)) for row in rows], schema
    )


def make_source_df(
    spark: SparkSession, source: Source, rows: Iterable[Sequence], *extra_cols: str
) -> DataFrame:
    """Build a DataFrame matching reader output, with the required columns and ``extra_cols``."""
    return source.conform(
        spark.createDataFrame(make_arrow_table(source, rows)), extra_cols
    )


def write_table(
    data_dir: Path, source: Source, rows: Iterable[Sequence], name: str = ""
) -> str:
    """Write rows to a single Parquet file, named after the source by default."""
    data_dir.mkdir(parents=True, exist_ok=True)
    path = data_dir / f"{name or source.name}.parquet"
    pq.write_table(make_arrow_table(source, rows), path)
    return str(path)


def sql_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with sql_connection(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, with a float tolerance to allow for summation order."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match a SQL query on the tables in ``data_dir``."""
    with sql_connection(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types, strict=True))
        assert_rows(df, expected.fetchall())


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: Sequence) -> list:
    return [
        (
            (0,)
            if value is None
            else (1, round(value, 6) if isinstance(value, float) else value)
        )
        for value in row
    ]


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session settings for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
