"""Reference SQL definitions of the metrics, in DuckDB's dialect.

Each is stored in a ``sql`` folder next to the Spark code it describes. They are written for clarity
rather than scale, which makes them an independent check. A ``{{name}}`` placeholder includes
another definition as a subquery.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def sql_definition(name: str) -> str:
    """Load a definition as one runnable statement over views named after the source tables."""
    files = list(Path(__file__).parent.rglob(f"sql/{name}.sql"))
    if len(files) != 1:
        raise LookupError(f"expected one SQL definition of {name}, found {len(files)}")
    return expand_includes(files[0].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with that definition as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{sql_definition(match[1])})", sql)
