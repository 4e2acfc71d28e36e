"""Parse cost-sheet CSV text into numbered records.

Spark's CSV reader maps all files to one header by position and does not guarantee record order.
Cost sheets have varying columns and their last record matters, so each file is parsed with regular
expressions inside the JVM and mapped to its own header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    get,
    length,
    lit,
    ltrim,
    nullifzero,
    posexplode_outer,
    regexp_extract_all,
    replace,
    reverse,
    size,
    substring,
    transform,
    when,
)

from quorumscope.operators.projection import with_columns_no_pushdown
from quorumscope.sources.schemas import COST_SHEET
from quorumscope.sources.tables import read_source

# Maps each output column to its CSV header.
HEADERS = {
    "state_time": "stateTime",
    "cost_text": "Cost of the 33% attack (FIL)",
    "locked_text": "Total FIL Locked (M FIL)",
    "roi_text": "33% attack ROI (TVL/Cost)",
}

# Possessive quantifiers keep matching linear and stack depth constant regardless of cell length.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_BYTE_ORDER_MARK = "\ufeff"


def parse_sheet_records(files_df: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into one row per record, keeping the other columns.

    ``record_no`` numbers the records after the header from 1, skipping empty lines. The four columns
    in ``HEADERS`` are returned as raw strings, or null if missing from the file or the record.
    """
    passthrough_cols = [name for name in files_df.columns if name != "content"]
    text = ltrim("content", lit(_BYTE_ORDER_MARK))
    records_df = (
        _repartition_if_needed(files_df)
        .select(
            *passthrough_cols,
            regexp_extract_all(text, lit(_RECORD_PATTERN), 0).alias("records"),
        )
        .withColumn("header", transform(_split_cells(get("records", 0)), _unquote))
        .withColumns(
            {name: _last_index(col("header"), title) for name, title in HEADERS.items()}
        )
        .select(
            *passthrough_cols,
            *HEADERS,
            posexplode_outer("records").alias("record_no", "record"),
        )
        .filter(col("record_no") > 0)
    )
    split_df = records_df.select(
        *passthrough_cols,
        col("record_no").cast("long"),
        *HEADERS,
        _split_cells(col("record")).alias("cells"),
    )
    cell_exprs = {name: _unquote(get("cells", col(name))) for name in HEADERS}
    return with_columns_no_pushdown(split_df, cell_exprs).drop("cells")


def read_cost_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read one sheet as ``line_no`` and four string columns, from CSV or a ``.parquet`` table."""
    if path.rstrip("/").endswith(".parquet"):
        return read_source(spark, COST_SHEET, path)
    file_df = spark.read.text(path, wholetext=True).toDF("content")
    if len(file_df.inputFiles()) > 1:
        raise ValueError(
            f"{path} holds several files, but a cost sheet is a single one"
        )
    return parse_sheet_records(file_df).withColumnRenamed("record_no", "line_no")


def _split_cells(record: Column) -> Column:
    return regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_CELL_PATTERN}),"), 1
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"') & cell.endswith('"'), unquoted).otherwise(cell)


def _last_index(header: Column, title: str) -> Column:
    return (size(header) - nullifzero(array_position(reverse(header), title))).cast(
        "int"
    )


def _repartition_if_needed(files_df: DataFrame) -> DataFrame:
    """Repartition to parallelize parsing when there are fewer input files than cores."""
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df.repartition(parallelism)
        if len(files_df.inputFiles()) < parallelism
        else files_df
    )
