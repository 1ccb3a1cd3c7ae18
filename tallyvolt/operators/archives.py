"""Extract tar archives stored as DataFrame rows, one archive at a time on the executors."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    left,
    length,
    substring_index,
    try_validate_utf8,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyvolt.operators.tar_walk import (
    MEMBER_SUFFIX,
    to_record_batches,
    scan_tar_bytes,
)

ARCHIVE_SUFFIX = ".tar"

_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "member_no": pa.int32(),
        "run_mode": pa.string(),
        "member_name": pa.string(),
        "size_bytes": pa.int64(),
        "content": pa.binary(),
        "damage": pa.string(),
    }
)
ENTRY_COLUMNS = tuple(_ENTRY_SCHEMA.names)

# Pickle this module by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def is_archive() -> Column:
    """Return whether a landing file is an archive. Files still being written use another suffix."""
    return col("file_path").endswith(ARCHIVE_SUFFIX)


def file_length(landing_df: DataFrame) -> Column:
    """Return the file size in bytes, using the file listing's ``length`` column if available."""
    return col("length") if "length" in landing_df.columns else length("file_bytes")


def only_archives(landing_df: DataFrame) -> DataFrame:
    """Filter landing files to archives by suffix, without inspecting their content."""
    return landing_df.where(is_archive())


def unpack_archives(landing_df: DataFrame, with_content: bool = True) -> DataFrame:
    """Return one entry per XML member, plus one error entry per corrupt archive.

    Complete members that precede any corruption are numbered from 1 in archive order.
    ``xml_text`` is null if ``content`` is not valid UTF-8. Use ``members`` and
    ``find_corrupt_archives`` to separate the two entry types. Corrupt files never fail the job.
    """
    archives_df = only_archives(landing_df).select(
        "file_path", "run_mode", "file_bytes"
    )
    unpack_fn = partial(_unpack_batches, with_content=with_content)
    return decode_xml_content(
        archives_df.mapInArrow(unpack_fn, from_arrow_schema(_ENTRY_SCHEMA))
    )


def decode_xml_content(entries_df: DataFrame) -> DataFrame:
    """Decode ``content`` into ``xml_text``, which is null for invalid UTF-8."""
    return entries_df.withColumn(
        "xml_text", try_validate_utf8(col("content").cast("string"))
    )


def members(entries_df: DataFrame) -> DataFrame:
    """Return the XML member entries, excluding error entries."""
    return entries_df.where(col("damage").isNull()).drop("damage")


def member_key() -> Column:
    """Parse the key from a member named ``<key>.xml`` in any directory; null for other names."""
    file_name = substring_index("member_name", "/", -1)
    stem = left(file_name, length(file_name) - len(MEMBER_SUFFIX))
    key = stem.try_cast("long")
    return when(key.cast("string") == stem, key)


def find_corrupt_archives(entries_df: DataFrame) -> DataFrame:
    """Return the archives that could not be read through both trailing zero blocks, and why."""
    return entries_df.where(col("damage").isNotNull()).select(
        "file_path", "run_mode", "damage"
    )


def _unpack_batches(
    batches: Iterator[pa.RecordBatch], with_content: bool
) -> Iterator[pa.RecordBatch]:
    def iter_entries() -> Iterator[dict]:
        for path, mode, data in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            metadata = {"file_path": path.as_py(), "run_mode": mode.as_py()}
            scan = scan_tar_bytes(data.as_py())
            yield from (metadata | member for member in scan.members(with_content))
            if scan.damage is not None:
                yield metadata | {
                    "damage": f"{scan.damage} (after {scan.count} XML members)"
                }

    yield from to_record_batches(iter_entries(), _ENTRY_SCHEMA)
