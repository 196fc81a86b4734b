"""File system operations not covered by Spark's readers and writers.

They use the Hadoop FileSystem API, so they support the same file systems and credentials as Spark.
"""

from __future__ import annotations

import os
import uuid
from contextlib import closing
from fnmatch import fnmatch

from pyspark.sql import SparkSession


class Location:
    """A file or directory, identified by a path or URI."""

    def __init__(self, spark: SparkSession, uri: str | os.PathLike) -> None:
        self.spark = spark
        self.uri = os.fspath(uri).rstrip("/")
        self.name = self.uri.rpartition("/")[2]
        self._hadoop = spark._jsc.hadoopConfiguration()
        self._path = self._java("org.apache.hadoop.fs.Path")(self.uri)
        self._fs = self._path.getFileSystem(self._hadoop)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def qualified(self) -> str:
        """Return the absolute path with the scheme and authority Spark resolves it to, without percent-encoding."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, content: bytes) -> bool:
        """Atomically create this file with the given content. Return False if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(content)
        return not self.exists() and self._fs.rename(temp_path, self._path)

    def parquet_columns(self) -> list[str]:
        """Return the column names of the first Parquet file at or under this path, without running a Spark job."""
        if not self.exists():
            return []
        files = self._fs.listFiles(self._path, True)
        while files.hasNext():
            status = files.next()
            if fnmatch(status.getPath().getName(), "[!._]*.parquet"):
                footer = self._java(
                    "org.apache.parquet.hadoop.ParquetFileReader"
                ).readFooter(self._hadoop, status)
                schema = footer.getFileMetaData().getSchema()
                return [
                    schema.getFieldName(index)
                    for index in range(schema.getFieldCount())
                ]
        return []

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


class OwnedFolder(Location):
    """A uniquely named directory created by this run. The library never deletes anything else."""

    def __init__(self, parent: Location, label: str) -> None:
        super().__init__(parent.spark, f"{parent.uri}/{label}-{uuid.uuid4().hex}")
        if self.exists() or not self._fs.mkdirs(self._path):
            raise OSError(f"Can't create the new folder {self.uri}")

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
