"""Materialize intermediate results on shared storage so that they survive executor loss.

Each result is written to a folder created by this module. The folder is deleted when the enclosing
``released_afterwards`` block exits or, outside one, on application exit. Nothing else is deleted.
"""

import posixpath
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_intermediates: ContextVar[list | None] = ContextVar(
    "made_in_block", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return _local_temp_dir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. It is not cleaned up automatically."""
    return posixpath.join(shared_folder(spark), f"{prefix}-{uuid4().hex}")


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique path registered for cleanup with the other intermediate results."""
    folder = new_scratch_path(spark, "intermediate")
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    intermediates = _scoped_intermediates.get()
    if intermediates is None:
        fs.deleteOnExit(path)
    else:
        intermediates.append((fs, path))
    return posixpath.join(folder, "content")


@contextmanager
def released_afterwards() -> Iterator[None]:
    """Delete this block's intermediate results on exit. The block must write its output first."""
    intermediates = []
    token = _scoped_intermediates.set(intermediates)
    try:
        yield
    finally:
        _scoped_intermediates.reset(token)
        for fs, path in intermediates:
            fs.delete(path, True)


@contextmanager
def early_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each write in this block as soon as it completes.

    Otherwise they remain until the next garbage collection, and a chain of materialized steps
    needs disk space for all of its shuffles at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read them back, truncating the lineage.

    Unlike ``checkpoint()``, this gives Spark accurate size statistics. A checkpoint keeps the
    plan's estimate, which in a loop can drift low enough for a large table to be broadcast.
    """
    folder = new_intermediate_path(rows.sparkSession)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the result with the ``aggregates`` computed over it.

    An ``Observation`` would avoid the small extra job, but in Spark 4.1 it makes the session
    unserializable, which prevents fitted Spark ML models from being applied in that session.
    """
    materialized = materialize(rows)
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialized, materialized.agg(*agg_exprs).collect()[0].asDict()


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its row count."""
    materialized = materialize(rows)
    return materialized, materialized.count()


@cache
def _local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="quorumscope-")
