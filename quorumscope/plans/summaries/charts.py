"""Serialize the report's weekly and monthly series to JSON arrays for charting."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import FractionalType, IntegralType, StructField

from quorumscope.functions.text import phrase, format_plain_decimal
from quorumscope.operators.projection import alias_columns, explode_variants
from quorumscope.parameters import ATTACK_THRESHOLD
from quorumscope.plans.security.attack_cost import series_order

# Map each chart array name to its source column. {} is a placeholder for the threshold.
CONCENTRATION_ARRAYS = {
    "decDates": "date",
    "top1": "top1_30d",
    "top5": "top5_30d",
    "top10": "top10_30d",
    "ownersDaily": "owners_daily",
    "owners30d": "owners_30d",
}
NAKAMOTO_ARRAYS = {"nkMonths": "ym", "nk{}": "nk{}", "nkOwners": "owners"}
SECURITY_ARRAYS = {
    "atkDates": "date",
    "attack_cost_fil": "attack_cost_m",
    "tvl_fil": "tvl_m",
    "roi_fil": "roi",
}


def chart_series(
    concentration: DataFrame,
    nakamoto: DataFrame,
    security: DataFrame,
    threshold: int = ATTACK_THRESHOLD,
) -> DataFrame:
    """Return one row of ``name``, ``points`` and ``json_text`` for each of the thirteen arrays."""
    nakamoto_arrays = {
        name.format(threshold): column.format(threshold)
        for name, column in NAKAMOTO_ARRAYS.items()
    }
    return (
        to_json_arrays(concentration, col("date"), CONCENTRATION_ARRAYS)
        .unionByName(to_json_arrays(nakamoto, col("ym"), nakamoto_arrays))
        .unionByName(to_json_arrays(security, series_order(security), SECURITY_ARRAYS))
    )


def to_json_arrays(
    series: DataFrame, sort_key: Column, array_columns: Mapping[str, str]
) -> DataFrame:
    """Serialize series columns to JSON arrays, preserving nulls so the arrays stay aligned."""
    json_values = {
        name: _to_json_value(series.schema[column])
        for name, column in array_columns.items()
    }
    samples = sort_array(
        collect_list(struct(sort_key.alias("order"), *alias_columns(json_values)))
    )
    return series.agg(samples.alias("samples")).select(
        explode_variants(
            {
                "name": lit(name),
                "points": size("samples").cast("long"),
                "json_text": phrase("[", array_join(col("samples")[name], ", "), "]"),
            }
            for name in array_columns
        )
    )


def _to_json_value(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, FractionalType):
        text = format_plain_decimal(value)
    elif isinstance(field.dataType, IntegralType):
        text = phrase(value)
    else:
        text = phrase('"', value, '"')
    return coalesce(text, lit("null"))
