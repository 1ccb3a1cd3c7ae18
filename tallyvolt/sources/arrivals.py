"""Streaming reads of directories that continuously receive Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyvolt.storage.files import escape_glob

# By default a file stream ignores files more than a week older than the newest one it has seen.
# That would skip late-arriving copies, which keep their original modification time.
_UNLIMITED_FILE_AGE = "100000d"


def file_stream_options(max_files_per_batch: int | None) -> dict[str, str]:
    """Return stream reader options that pick up files recursively, regardless of age."""
    options = {"recursiveFileLookup": "true", "maxFileAge": _UNLIMITED_FILE_AGE}
    if max_files_per_batch is not None:
        options["maxFilesPerTrigger"] = str(max_files_per_batch)
    return options


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream all existing and new Parquet files under ``folder``, including subfolders."""
    reader = spark.readStream.schema(schema).options(
        **file_stream_options(max_files_per_batch)
    )
    return reader.parquet(escape_glob(folder))
