"""Read and write small metadata files on any file system that Spark can write to."""

import posixpath
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching a glob, or an empty list if the folder is missing."""
        entries = self._files.globStatus(self._child(pattern)) or []
        return sorted(entry.getPath().getName() for entry in entries)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        if not self._files.exists(path := self._hadoop_path(self._path)):
            self._files.mkdirs(path)

    def read_text(self, name: str) -> str:
        """Read the full contents of a UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._child(f"draft-{uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def _child(self, name: str):
        return self._hadoop_path(posixpath.join(self._path, name))
