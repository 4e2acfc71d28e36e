"""Query registry. Each query takes a session and a data directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from quorumscope.jobs import queries as jobs
from quorumscope.models import queries as models
from quorumscope.plans.decentralization import queries as decentralization
from quorumscope.plans.owners import queries as owners
from quorumscope.plans.security import queries as security
from quorumscope.plans.summaries import queries as summaries

Query = Callable[[SparkSession, str], DataFrame]


def collect_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules`` by name, excluding imported ones."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = collect_queries(decentralization, owners, security, summaries, jobs, models)
