"""Run a streaming job on a landing folder with exactly-once file processing."""

import posixpath
from datetime import timedelta
from functools import reduce
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from quorumscope.sources.folder import HadoopFolder
from quorumscope.sources.runs import READER_GRACE_PERIOD, Run
from quorumscope.sources.schemas import Source
from quorumscope.sources.store import TableStore


class StreamJob(Protocol):
    """Defines a streaming job's source, result table and micro-batch processing.

    A job may read several feeds, each from a subfolder of the landing folder named after the feed.
    Its batches then have one struct column per feed, which is null in rows from other feeds.
    """

    source: ClassVar[Source | tuple[Source, ...]]
    result: ClassVar[str]

    def absorb(self, store: TableStore, batch_df: DataFrame) -> None:
        """Apply ``batch_df`` to the store without committing."""


def start_stream(
    spark: SparkSession,
    job: StreamJob,
    landing_path: str,
    output_path: str,
    trigger_interval: str | None = None,
    max_files_per_batch: int | None = None,
    grace_period: timedelta = READER_GRACE_PERIOD,
) -> StreamingQuery:
    """Stream Parquet files from ``landing_path`` through ``job`` into the store at ``output_path``.

    With a ``trigger_interval``, such as ``"10 minutes"``, the stream runs until stopped. Otherwise,
    it ends after processing all available files. Restarting with the same ``output_path`` resumes
    from the checkpoint. While running, it deletes its own superseded writes after ``grace_period``.
    """
    existing_result = TableStore(spark, output_path).properties.get(
        "stream", job.result
    )
    if existing_result != job.result:
        raise ValueError(
            f"{output_path} belongs to the stream that keeps {existing_result}"
        )
    run = Run(spark, output_path, grace_period)
    return (
        _read_landing_stream(spark, job.source, landing_path, max_files_per_batch)
        .writeStream.foreachBatch(
            lambda df, batch_id: commit_batch_once(job, output_path, df, batch_id, run)
        )
        .option("checkpointLocation", posixpath.join(output_path, "checkpoint"))
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .start()
    )


def process_available_files(
    spark: SparkSession,
    job: StreamJob,
    landing_path: str,
    output_path: str,
    max_files_per_batch: int | None = None,
) -> TableStore:
    """Process all currently available files and return the store."""
    query = start_stream(
        spark, job, landing_path, output_path, max_files_per_batch=max_files_per_batch
    )
    query.awaitTermination()
    return TableStore(spark, output_path)


def commit_batch_once(
    job: StreamJob,
    output_path: str,
    batch_df: DataFrame,
    batch_id: int,
    run: Run | None = None,
) -> None:
    """Commit a batch idempotently, recording its ID so that a replay after a restart is skipped."""
    last_batch_id = TableStore(batch_df.sparkSession, output_path).properties.get(
        "batch_id", -1
    )
    if batch_id == last_batch_id:
        return
    if batch_id != last_batch_id + 1:
        raise ValueError(
            f"{output_path} ends with batch {last_batch_id}, but its checkpoint is at {batch_id}"
        )
    run = run or Run(batch_df.sparkSession, output_path)
    with run.change(stream=job.result, batch_id=batch_id) as store:
        job.absorb(store, batch_df)


def _read_landing_stream(
    spark: SparkSession,
    source: Source | tuple[Source, ...],
    landing_path: str,
    max_files: int | None,
) -> DataFrame:
    """Read all feeds as one stream, so they share a checkpoint and the store has a single writer."""
    if isinstance(source, Source):
        reader = spark.readStream.schema(source.ddl).option("recursiveFileLookup", True)
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(landing_path)
    feed_dfs = []
    for feed in source:
        folder = posixpath.join(landing_path, feed.name)
        # The folder may not exist if the feed has not delivered any files yet.
        HadoopFolder(spark, folder).create()
        feed_df = _read_landing_stream(spark, feed, folder, max_files)
        feed_dfs.append(feed_df.select(struct("*").alias(feed.name)))
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), feed_dfs
    )
