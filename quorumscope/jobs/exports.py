"""Chart data as UTF-8 JSON lines, one object of ``name``, ``points`` and ``values`` per array."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import format_string, regexp_extract

from quorumscope.sources.store import TableStore

CHART_SERIES = "chart_series"

_LINE_TEMPLATE = '{"name": "%s", "points": %s, "values": %s}'
_LINE_PATTERN = r'^\{"name": "(\w+)", "points": (\d+), "values": (.*)\}$'


def format_chart_lines(series: DataFrame) -> DataFrame:
    """Format ``chart_series`` rows as JSON lines in one partition, for a single file."""
    line = format_string(_LINE_TEMPLATE, "name", "points", "json_text")
    return series.select(line.alias("value")).repartition(1)


def export_chart_series(store: TableStore, series: DataFrame) -> None:
    """Publish the chart series as a standalone export, replacing the previous one in the store."""
    store.replace(CHART_SERIES, format_chart_lines(series), file_format="text")
    store.commit()


def read_chart_series(store: TableStore) -> DataFrame:
    """Read the stored series as ``name``, ``points`` and the raw ``json_text``."""
    name, points, values = (
        regexp_extract("value", _LINE_PATTERN, group) for group in (1, 2, 3)
    )
    return store.read(CHART_SERIES).select(
        name.alias("name"),
        points.cast("long").alias("points"),
        values.alias("json_text"),
    )
