"""Table store transactions with per-run cleanup.

A run deletes only folders it wrote itself: those from a failed transaction and those superseded by
its own later commits. Output from earlier runs is never deleted, because those paths can only be
verified against the store's own files. Use ``TableStore.obsolete_folders`` to list them.
"""

import posixpath
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from time import monotonic
from typing import Any

from pyspark.sql import SparkSession

from quorumscope.scratch import released_afterwards
from quorumscope.sources.store import TableStore

# How long to retain a superseded version so that active readers can finish.
READER_GRACE_PERIOD = timedelta(hours=1)


class Run:
    """A sequence of transactions on the store at ``root``, such as one streaming run's batches."""

    def __init__(
        self, spark: SparkSession, root: str, grace: timedelta = READER_GRACE_PERIOD
    ) -> None:
        self._spark = spark
        self._root = root
        self._grace = grace.total_seconds()
        # Map each folder written by this run to when it became unreferenced (None if still in use).
        self._unneeded_since: dict[str, float | None] = {}

    @contextmanager
    def change(self, **properties: Any) -> Iterator[TableStore]:
        """Commit the block's writes with ``properties``, or roll them back if the block fails.

        A commit that raises may still have been applied, so its writes are not rolled back.
        """
        store = TableStore(self._spark, self._root)
        try:
            with released_afterwards():
                yield store
        except BaseException:
            self._remove(store.written_folders)
            raise
        store.commit(**properties)
        self._unneeded_since |= dict.fromkeys(store.written_folders)
        self._remove_superseded(store)

    def _remove_superseded(self, store: TableStore) -> None:
        referenced = {folder for table in store for folder in store.folders(table)}
        referenced |= set(map(posixpath.dirname, referenced))
        now, expired = monotonic(), []
        for folder in self._unneeded_since.keys() - referenced:
            self._unneeded_since[folder] = superseded_at = (
                self._unneeded_since[folder] or now
            )
            if now - superseded_at >= self._grace:
                expired.append(folder)
        self._remove(expired)

    def _remove(self, owned_folders: Iterable[str]) -> None:
        hadoop_path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")
        fs = hadoop_path(self._root).getFileSystem(
            self._spark._jsc.hadoopConfiguration()
        )
        for folder in owned_folders:
            fs.delete(hadoop_path(folder), True)
            self._unneeded_since.pop(folder, None)
