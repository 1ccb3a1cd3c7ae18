"""File operations that Spark's readers and writers do not provide.

These use the session's Hadoop file systems, so they support any path that Spark can read.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def get_scan_files(scan_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the ``uri`` of each input file that Spark listed for a scan, and the file count.

    Unlike ``inputFiles``, this does not fetch the names from the JVM one by one.
    """
    spark = scan_df.sparkSession
    uris = scan_df._jdf.inputFiles()
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uri_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(uris)
    uri_dataset = spark._jsparkSession.createDataset(uri_seq, string_encoder)
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri"), len(uris)


class FileSystemClient:
    """A client for the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified path as an encoded URI."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def any_match(self, pattern: str) -> bool:
        return bool(self._glob(pattern))

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        return [status.getPath().getName() for status in self._sorted_entries(folder)]

    def last_name(self, folder: str) -> str | None:
        """Return the entry name that sorts last in a folder, without fetching the others."""
        entries = self._sorted_entries(folder)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def _sorted_entries(self, folder: str) -> Sequence:
        return self._glob(f"{escape_glob(folder)}/*")

    def _glob(self, pattern: str) -> Sequence:
        return self._system.globStatus(self._path(pattern)) or []

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new file; an existing file is never overwritten."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode(errors="replace"))
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def rename(self, src: str, dst: str) -> bool:
        return self._system.rename(self._path(src), self._path(dst))

    def move(self, src: str, dst: str) -> None:
        """Rename a path, raising ``OSError`` on failure."""
        if not self.rename(src, dst):
            raise OSError(f"could not move {src} to {dst}")

    def modified_at(self, path: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._path(path)).getModificationTime()

    def newest_entry_at(self, folder: str) -> int:
        """Return the latest ``modified_at`` among a folder's entries, or 0 if it has none."""
        return max(
            (status.getModificationTime() for status in self._sorted_entries(folder)),
            default=0,
        )

    def remove_own(self, path: str) -> None:
        """Recursively delete a uniquely named folder that the caller created in this run."""
        self._system.delete(self._path(path), True)
