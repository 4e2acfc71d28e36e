"""Atomic multi-table commits on plain Parquet folders.

``mode("overwrite")`` deletes the old table before the new one exists and cannot span tables, so an
interrupted job would expose partial results to readers. Instead, every write goes to a new folder,
and a small manifest, written last, lists the folders that make up each table::

    <root>/tables/<table>/<write id>/[part=<yyyymm>/]*.parquet
    <root>/manifests/<version>.json

Readers use the latest manifest. A job that stops before ``commit`` has no visible effect and is
safe to rerun. The store never deletes data: a ``runs.Run`` cleans up its own obsolete writes, and
``obsolete_folders`` lists everything eligible for retention cleanup.
"""

import json
import posixpath
from collections.abc import Collection, Iterator
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, year
from pyspark.sql.types import StructType

from quorumscope.sources.folder import HadoopFolder

MAX_FOLDERS_PER_MONTH = 16
# The partition for rows with a null date, and for all rows of an unpartitioned table.
_NULL_MONTH_PARTITION = 0


def month_partition(day: Column | str = "date") -> Column:
    """Return the month partition value for a date, such as 202403."""
    return coalesce(year(day) * 100 + F.month(day), lit(_NULL_MONTH_PARTITION))


def list_month_partitions(df: DataFrame, day: str = "date") -> list[int]:
    """Collect the distinct month partitions of ``df``. The date range bounds the result size."""
    return sorted(
        row[0] for row in df.select(month_partition(day)).distinct().collect()
    )


class TableStore:
    """The latest committed snapshot of ``root``, plus this instance's uncommitted writes.

    A store supports one writer at a time. If another writer has committed concurrently, ``commit``
    raises ``FileExistsError``. This is a best-effort check, not a lock: where a rename can overwrite,
    as on local disks and object storage, one of two simultaneous commits can still be lost.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._manifests = HadoopFolder(spark, self._path("manifests"))
        latest = self._manifests.names("*.json")[-1:]
        manifest = json.loads(self._manifests.read_text(*latest)) if latest else {}
        self.version: int = manifest.get("version", 0)
        self.properties: dict[str, Any] = manifest.get("properties", {})
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self.written_folders: list[str] = []

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def months(self, name: str) -> list[int]:
        """Return a table's month partitions, sorted."""
        return sorted(self._parts(name))

    def written_months(self, name: str) -> list[int]:
        """Return a table's month partitions that this instance appended to or rewrote, sorted."""
        written = set(self.written_folders)
        return [
            month
            for month in self.months(name)
            if written & {*self.folders(name, [month])}
        ]

    def folders(self, name: str, months: Collection[int] | None = None) -> list[str]:
        """Return a table's data folders, optionally limited to the given months."""
        return [
            self._path(folder)
            for month, folders in sorted(self._parts(name).items())
            if months is None or month in months
            for folder in folders
        ]

    def read(self, name: str, months: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally only the given months. Later writes do not affect the result."""
        if name not in self:
            raise LookupError(f"{self.root} holds no table {name}")
        metadata = self._tables[name]
        schema = StructType.fromJson(metadata["schema"])
        folders = self.folders(name, months)
        if not folders:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(null_cols)
        return self.spark.read.load(
            folders, format=metadata["format"], schema=schema, header=True
        )

    def together_with(
        self, name: str, df: DataFrame, months: Collection[int] | None = None
    ) -> DataFrame:
        """Union ``df`` with a table's stored rows, or return ``df`` if the table does not exist."""
        return self.read(name, months).unionByName(df) if name in self else df

    def replace(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite an entire table and return it as written."""
        folder = self._new_folder(name)
        df.write.save(self._path(folder), format=file_format, header=True)
        self._record(name, df, {_NULL_MONTH_PARTITION: [folder]}, file_format)
        return self.read(name)

    def replace_where(self, name: str, df: DataFrame, condition: Column) -> None:
        """Rewrite a small table, replacing the rows that match ``condition`` with ``df``."""
        if name in self:
            df = self.read(name).filter(~condition.eqNullSafe(True)).unionByName(df)
        self.replace(name, df)

    def replace_months(
        self,
        name: str,
        df: DataFrame,
        months: Collection[int] | None = None,
        day: str = "date",
    ) -> None:
        """Drop the given month partitions (all by default), then append ``df`` partitioned by month.

        Rebalancing produces well-sized files by coalescing small partitions into one task and
        splitting large ones across many.
        """
        folder = self._new_folder(name)
        rebalanced_df = df.withColumn("part", month_partition(day)).hint(
            "rebalance", "part"
        )
        rebalanced_df.write.partitionBy("part").parquet(self._path(folder))

        existing = self._parts(name) if months is not None else {}
        partitions = {
            month: folders for month, folders in existing.items() if month not in months
        }
        for partition_dir in HadoopFolder(self.spark, self._path(folder)).names(
            "part=*"
        ):
            month = int(partition_dir.removeprefix("part="))
            partitions[month] = [
                *partitions.get(month, []),
                posixpath.join(folder, partition_dir),
            ]
            self.written_folders.append(self._path(folder, partition_dir))
        self._record(name, df, partitions, "parquet")

    def replace_since(
        self, name: str, df: DataFrame, since: date, day: str = "date"
    ) -> None:
        """Replace all rows dated on or after ``since``. Earlier months are not read or rewritten."""
        start_month = since.year * 100 + since.month
        if name in self:
            df = self.read(name, [start_month]).filter(col(day) < since).unionByName(df)
        affected_months = [month for month in self.months(name) if month >= start_month]
        self.replace_months(name, df, affected_months, day)

    def append(self, name: str, df: DataFrame, day: str = "date") -> None:
        """Append rows to a month-partitioned table, compacting only fragmented partitions."""
        partitions = self._parts(name)
        fragmented = [
            month
            for month in partitions
            if len(partitions[month]) >= MAX_FOLDERS_PER_MONTH
        ]
        self.replace_months(
            name, self.together_with(name, df, fragmented), fragmented, day
        )

    def commit(self, **properties: Any) -> None:
        """Atomically publish all writes since the last commit and record ``properties``."""
        version = self.version + 1
        properties = self.properties | properties
        manifest = {
            "version": version,
            "properties": properties,
            "tables": self._tables,
        }
        self._manifests.create_text(f"{version:012d}.json", json.dumps(manifest))
        self.version, self.properties = version, properties

    def obsolete_folders(self) -> list[str]:
        """List folders of superseded and abandoned writes, safe to delete while no job is running."""
        live = {folder for name in self for folder in self.folders(name)}
        live_parents = {posixpath.dirname(folder) for folder in live}
        obsolete = []
        for table_dir in self._children(self._path("tables")):
            for write_dir in self._children(table_dir):
                folders = (
                    self._children(write_dir, "part=*")
                    if write_dir in live_parents
                    else [write_dir]
                )
                obsolete += [folder for folder in folders if folder not in live]
        return obsolete

    def _children(self, path: str, pattern: str = "*") -> list[str]:
        return [
            posixpath.join(path, name)
            for name in HadoopFolder(self.spark, path).names(pattern)
        ]

    def _parts(self, name: str) -> dict[int, list[str]]:
        return dict(self._tables[name]["parts"]) if name in self else {}

    def _record(
        self,
        name: str,
        df: DataFrame,
        partitions: dict[int, list[str]],
        file_format: str,
    ) -> None:
        schema = df.schema.toNullable().jsonValue()
        self._tables[name] = {
            "format": file_format,
            "schema": schema,
            "parts": [*partitions.items()],
        }

    def _path(self, *parts: str) -> str:
        return posixpath.join(self.root, *parts)

    def _new_folder(self, name: str) -> str:
        folder = posixpath.join("tables", name, uuid4().hex)
        self.written_folders.append(self._path(folder))
        return folder
