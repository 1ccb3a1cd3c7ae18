"""The landing area: one folder per mode that receives tar archives of XML documents."""

from __future__ import annotations

from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    count_if,
    current_timezone,
    lit,
    regexp_replace,
    substr,
    substring_index,
    timestamp_millis,
    when,
)
from pyspark.sql.types import StructType

from tallyvolt.functions.paths import decode_uri_path
from tallyvolt.layout import LANDING_SCHEMA, MODE
from tallyvolt.operators.archives import ARCHIVE_SUFFIX, file_length, is_archive
from tallyvolt.operators.frames import create_small_df
from tallyvolt.sources.arrivals import file_stream_options
from tallyvolt.sources.mode_folders import ModeFolders
from tallyvolt.sources.tar_ranges import SPLIT_BYTES, TarRangeReader
from tallyvolt.storage.files import FileSystemClient, escape_glob, get_scan_files

ARCHIVE_PATTERN = f"*{ARCHIVE_SUFFIX}"
LISTING_SCHEMA = StructType(LANDING_SCHEMA.fields[:3]).add("length", "long")
FILE_IDENTITY_COLUMNS = ["file_path", "modified_at", "length"]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_SPLITS_PER_LISTING_TASK = 256


@dataclass(frozen=True)
class LandingArea:
    """Reads the ``<root>/<mode>`` folders. Archives over ``split_bytes`` are split across tasks."""

    spark: SparkSession
    root: str
    mode_folders: ModeFolders = field(default_factory=ModeFolders)
    split_bytes: int = SPLIT_BYTES

    @property
    def ranges(self) -> TarRangeReader:
        """A reader that indexes, unpacks and fetches members from archives in a ``listing``."""
        return TarRangeReader(self.spark, self.root, self.split_bytes)

    def folder(self, mode: str) -> str:
        return f"{self.root}/{self.mode_folders.of(mode)}"

    def has_archives(self, mode: str, pattern: str = ARCHIVE_PATTERN) -> bool:
        """Return whether any file matches ``pattern``, even if empty, corrupt or already loaded."""
        return FileSystemClient(self.spark, self.root).any_match(
            f"{escape_glob(self.folder(mode))}/{pattern}"
        )

    def listing(self, mode: str | None = None) -> DataFrame:
        """Return the same metadata as ``files`` without reading file contents."""
        return self._files(mode, with_bytes=False).select(*LISTING_SCHEMA.names)

    def files(self, mode: str | None = None) -> DataFrame:
        """Read files for one or all modes, with root-relative paths and UTC modification times."""
        return self._files(mode, with_bytes=True)

    def _files(self, mode: str | None, with_bytes: bool) -> DataFrame:
        folder = self.root if mode is None else self.folder(mode)
        if not FileSystemClient(self.spark, folder).exists(folder):
            return self._as_landing_files(
                create_small_df(self.spark, [], _BINARY_FILE_SCHEMA)
            )
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        files_df = reader.load(escape_glob(folder))
        listing_df = coalesce_for_listing(files_df)
        return self._as_landing_files(
            self._with_empty_files(files_df if with_bytes else listing_df, listing_df)
        )

    def _with_empty_files(
        self, files_df: DataFrame, listing_df: DataFrame
    ) -> DataFrame:
        """Add rows for zero-byte files, which Spark lists but omits from the scan output."""
        scan_files_df, file_count = get_scan_files(files_df)
        if file_count == listing_df.count():
            return files_df
        paths_df = scan_files_df.select(
            regexp_replace(decode_uri_path(col("uri")), r"\A(\w+:)///", "$1/")
        )
        fs = FileSystemClient(self.spark, self.root)
        empty_paths_df = paths_df.subtract(listing_df.select("path"))
        mtimes = [(path, fs.modified_at(path)) for (path,) in empty_paths_df.collect()]
        mtimes_df = create_small_df(self.spark, mtimes, "path string, millis long")
        return files_df.union(
            mtimes_df.select("path", timestamp_millis("millis"), lit(0), lit(b""))
        )

    def stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream archives for all modes as they arrive, regardless of modification time.

        Creates the root folder if missing, so the stream can start before the first delivery.
        """
        FileSystemClient(self.spark, self.root).make_folder(self.root)
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        options = file_stream_options(max_files_per_batch)
        reader = reader.options(pathGlobFilter=ARCHIVE_PATTERN, **options)
        return self._as_landing_files(reader.load(escape_glob(self.root)))

    def _as_landing_files(self, files_df: DataFrame) -> DataFrame:
        root = FileSystemClient(self.spark, self.root).qualified(self.root)
        relative_path = substr("path", lit(len(root) + 2))
        local_time = col("modificationTime").cast("timestamp_ntz")
        return files_df.select(
            relative_path.alias("file_path"),
            self.mode_folders.mode_in(substring_index(relative_path, "/", 1)).alias(
                MODE
            ),
            convert_timezone(current_timezone(), lit("UTC"), local_time).alias(
                "modified_at"
            ),
            col("content").alias("file_bytes"),
            "length",
        )


def coalesce_for_listing(files_df: DataFrame) -> DataFrame:
    """Coalesce a file scan into fewer partitions for metadata-only queries.

    Spark sizes partitions as if every file will be read, leaving only a few paths per task.
    """
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    num_splits = files_df.select(lit(1)).rdd.getNumPartitions()
    return files_df.coalesce(
        max(parallelism, ceil(num_splits / _SPLITS_PER_LISTING_TASK))
    )


def list_archives(landing_df: DataFrame) -> DataFrame:
    """Summarize pending archives (count, size and age) and count other files, per mode."""
    length = file_length(landing_df)
    landed_at = when(is_archive(), col("modified_at"))
    return (
        landing_df.groupBy(MODE)
        .agg(
            count_if(is_archive()).alias("archives"),
            count_if(~is_archive()).alias("other_files"),
            F.sum(when(is_archive(), length).otherwise(0)).alias("archive_bytes"),
            F.min(landed_at).alias("oldest"),
            F.max(landed_at).alias("newest"),
        )
        .withColumn("input_waiting", col("archives") > 0)
    )
