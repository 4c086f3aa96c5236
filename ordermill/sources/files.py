"""File utilities for any Hadoop-compatible file system: HDFS, object storage or local disk."""

import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_VISIBLE_FILES_GLOB = "[!._]*"


def literal_path(path: str) -> str:
    """Escape glob characters so Spark readers treat the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer with dictionary encoding disabled for bigint and double columns.

    For ids and amounts, this makes writes a third faster without increasing file size. No _SUCCESS
    marker is written, since readers are only ever given fully written folders.
    """
    high_cardinality_columns = (
        name for name, dtype in df.dtypes if dtype in ("bigint", "double")
    )
    options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name in high_cardinality_columns
    }
    options["mapreduce.fileoutputcommitter.marksuccessfuljobs"] = "false"
    return df.write.format("parquet").options(**options)


class Folder:
    """A folder accessed via the Hadoop FileSystem API with the session's credentials and config."""

    def __init__(self, spark: SparkSession, location: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._to_path(location)
        self.file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self.file_system.makeQualified(path)
        self.location: str = self.path.toString()

    def names(self, pattern: str = _VISIBLE_FILES_GLOB, skip: int = 0) -> list[str]:
        """Return sorted entry names matching a glob, or an empty list if the folder is missing."""
        entries = self._entries(pattern)
        return [entries[i].getPath().getName() for i in range(skip, len(entries))]

    def last_name(self) -> str | None:
        """Return the last entry of `names` without fetching the others from the JVM."""
        entries = self._entries(_VISIBLE_FILES_GLOB)
        return entries[-1].getPath().getName() if len(entries) else None

    def read_text(self, name: str) -> str:
        """Read a file in this folder as text."""
        stream = self.file_system.open(self._to_path(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise FileExistsError if it already exists."""
        target_path = self._to_path(self.path, name)
        temp_path = self._to_path(self.path, f".draft-{uuid4().hex}")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.file_system.exists(target_path) or not self.file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def _entries(self, pattern: str) -> Sequence:
        glob_path = self._to_path(f"{literal_path(self.location)}/{pattern}")
        return self.file_system.globStatus(glob_path) or []
