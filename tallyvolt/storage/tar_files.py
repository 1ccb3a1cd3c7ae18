"""Pack XML documents into tar archives on the executors.

Each task attempt writes uniquely named draft (uncommitted) archives. Spark keeps the output of
exactly one attempt per task, so the drafts listed in that output contain every document exactly
once, and only those are published.
"""

from __future__ import annotations

import sys
import tarfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, closing
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyvolt.operators.tar_walk import header_checksum
from tallyvolt.storage.task_files import resolve_filesystem

MAX_MEMBERS = 10_000
MAX_BYTES = 128 << 20

_TEMP_SUFFIX = ".tmp"
_BUFFER_BYTES = 1 << 20
_BLANK_HEADER = tarfile.TarInfo("").tobuf(tarfile.USTAR_FORMAT)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_drafts(
    source_df: DataFrame,
    drafts_uri: str,
    prefix: str,
    max_members: int = MAX_MEMBERS,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Write each non-null ``xml_text`` to a draft archive as ``<nsu>.xml``, without a shuffle.

    Returns the remaining source columns plus the ``archive_name`` of each row's draft, which starts
    with ``prefix``. Every evaluation writes new drafts, so materialize the result before using it.
    """
    binary_df = source_df.withColumn("xml_text", col("xml_text").cast("binary"))
    schema = StructType(list(source_df.drop("xml_text").schema)).add(
        "archive_name", "string"
    )
    return binary_df.mapInArrow(
        partial(_pack_archives, drafts_uri, prefix, max_members, max_bytes), schema
    )


def publish_drafts(packed_df: DataFrame, drafts_uri: str, folder_uri: str) -> int:
    """Move the draft archives listed in ``packed_df`` to ``folder_uri`` and return their count."""
    archive_names_df = packed_df.select("archive_name").dropna().distinct()
    move_fn = partial(_move_archives, drafts_uri=drafts_uri, folder_uri=folder_uri)
    return archive_names_df.mapInArrow(move_fn, archive_names_df.schema).count()


class _TarWriter:
    """Writes the same bytes as tarfile, but reuses a header template for every member."""

    def __init__(self, stream: pa.NativeFile):
        self.members = self.size = 0
        self._stream = stream

    def add(self, name: bytes, content: bytes) -> None:
        header = bytearray(_BLANK_HEADER)
        header[: len(name)] = name
        header[124:135] = b"%011o" % len(content)
        header[148:154] = b"%06o" % header_checksum(header)
        self.size += self._stream.write(
            header + content + bytes(-len(content) % tarfile.BLOCKSIZE)
        )
        self.members += 1

    def close(self) -> None:
        eof_marker_size = 2 * tarfile.BLOCKSIZE
        self._stream.write(
            bytes(eof_marker_size + -(self.size + eof_marker_size) % tarfile.RECORDSIZE)
        )


def _pack_archives(
    drafts_uri: str,
    prefix: str,
    max_members: int,
    max_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def is_full(writer: _TarWriter) -> bool:
        return writer.members >= max_members or writer.size >= max_bytes

    fs, drafts_dir = resolve_filesystem(drafts_uri)
    archive_name, writer = None, None
    with ExitStack() as stack:
        for batch in batches:
            archive_names = []
            for key, content in zip(
                batch["nsu"].to_pylist(), batch["xml_text"].to_pylist()
            ):
                if content is None:
                    archive_names.append(None)
                    continue
                if writer is None or is_full(writer):
                    stack.close()
                    archive_name = f"{prefix}{key}-{uuid.uuid4().hex}.tar"
                    path = f"{drafts_dir}/{archive_name}{_TEMP_SUFFIX}"
                    stream = fs.open_output_stream(path, None, _BUFFER_BYTES)
                    writer = stack.enter_context(
                        closing(_TarWriter(stack.enter_context(stream)))
                    )
                writer.add(f"{key}.xml".encode(), content)
                archive_names.append(archive_name)
            yield batch.drop_columns("xml_text").append_column(
                "archive_name", pa.array(archive_names, pa.string())
            )


def _move_archives(
    batches: Iterator[pa.RecordBatch], drafts_uri: str, folder_uri: str
) -> Iterator[pa.RecordBatch]:
    fs, drafts_dir = resolve_filesystem(drafts_uri)
    _, target_dir = resolve_filesystem(folder_uri)
    for batch in batches:
        for name in batch["archive_name"].to_pylist():
            moved_by_previous_attempt = fs.get_file_info(f"{target_dir}/{name}").is_file
            if not moved_by_previous_attempt:
                fs.move(f"{drafts_dir}/{name}{_TEMP_SUFFIX}", f"{target_dir}/{name}")
        yield batch
