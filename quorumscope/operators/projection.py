"""Helpers for projecting, filtering and reshaping DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping to its key."""
    return [column.alias(name) for name, column in columns.items()]


def filter_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows with no nulls in ``columns``. Unlike ``dropna``, this is pushed down to Parquet.

    Also apply it to join keys before reusing a DataFrame. Otherwise Spark infers the filter on the
    joined branch only, and then computes the two differing branches separately.
    """
    return df.filter(reduce(and_, (col(name).isNotNull() for name in columns)))


def union_with_label(dfs: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column that holds each one's key."""
    labelled = (df.select(lit(key).alias(label_col), "*") for key, df in dfs.items())
    return reduce(DataFrame.unionByName, labelled)


def explode_variants(variants: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator expression that emits one row per variant. Field names must match."""
    return inline(array(*(struct(*alias_columns(variant)) for variant in variants)))


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown through expensive expressions.

    Spark pushes a filter below a projection by inlining the projected expressions, once per
    reference. It cannot push a filter below the generator that produces its inputs.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    computed_cols = {name: col(name) for name in columns}
    return df.withColumns(dict(columns)).select(
        *passthrough_cols, explode_variants([computed_cols])
    )
