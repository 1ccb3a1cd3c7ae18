"""Read landed tar files in parallel by byte range, without loading a whole archive in one task.

A tar file has no central directory: each header only gives the offset of the next. Large files are
divided into splits, and each task scans from the first candidate header in its split. A candidate
can be a false positive, e.g. inside a nested archive. If a scan ends at a header that no scan
started from, a follow-up scan starts there. Only scans that form a contiguous chain from offset 0
are kept. The result is a member index, which is then used to fetch content.
"""

from __future__ import annotations

import sys
import tarfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from math import ceil
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallyvolt.operators.archives import (
    ENTRY_COLUMNS,
    only_archives,
    decode_xml_content,
)
from tallyvolt.operators.frames import create_small_df, union_by_name
from tallyvolt.operators.tar_walk import (
    ReadAheadReader,
    TarScanner,
    to_record_batches,
    find_candidate_header,
    read_sparse_member,
)
from tallyvolt.storage.files import FileSystemClient
from tallyvolt.storage.task_files import resolve_filesystem
from tallyvolt.storage.workspace import ScratchDir

SPLIT_BYTES = 64 << 20
# Target input size per task. Smaller splits are combined up to this once every core has a task.
TASK_BYTES = 64 << 20

# Maximum gap between members that are coalesced into one read, and maximum size of that read.
_GAP_BYTES, _READ_BYTES = 2 << 10, 4 << 20
_MEMBER_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "run_mode": pa.string(),
        "modified_at": pa.timestamp("us"),
        "length": pa.int64(),
        "member_no": pa.int32(),
        "member_name": pa.string(),
        "data_offset": pa.int64(),
        "size_bytes": pa.int64(),
        "sparse_header": pa.int64(),
        "damage": pa.string(),
        "content": pa.binary(),
    }
)
_ORIGIN = _MEMBER_SCHEMA.names[:4]
INDEX_COLUMNS = _MEMBER_SCHEMA.names[:-1]
# Each scan emits its members, followed by a summary row with the member count and end state.
_SPLIT_SCAN_SCHEMA = pa.schema(
    [
        *_MEMBER_SCHEMA,
        *((name, pa.int64()) for name in ("begin", "members", "next_header")),
    ]
)

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class TarRangeReader:
    """Reads the archives under ``root`` in splits of ``split_bytes`` distributed across tasks.

    A *listing* has the ``file_path``, ``run_mode``, ``modified_at`` and ``length`` of landed files.
    The job fails if a file's length has changed since it was listed, as its offsets are invalid.
    """

    spark: SparkSession
    root: str
    split_bytes: int = SPLIT_BYTES

    def __post_init__(self):
        if self.split_bytes <= 0 or self.split_bytes % tarfile.BLOCKSIZE:
            raise ValueError(
                f"split_bytes must be a positive multiple of {tarfile.BLOCKSIZE}"
            )

    def index(self, listing_df: DataFrame, scratch_dir: ScratchDir) -> DataFrame:
        """Return each XML member's ``data_offset`` and size, plus one summary row per archive.

        The summary row has a null ``member_no`` and reports any corruption in ``damage``.
        """
        return union_by_name(
            self._read(listing_df, scratch_dir, with_content=False)
        ).select(*INDEX_COLUMNS)

    def unpack(
        self, listing_df: DataFrame, scratch_dir: ScratchDir, with_content: bool = True
    ) -> DataFrame:
        """Return the same entries as ``unpack_archives``. Single-split files are read only once."""
        entries_df = union_by_name(self._read(listing_df, scratch_dir, with_content))
        entries_df = entries_df.where(isnotnull("member_no") | isnotnull("damage"))
        return decode_xml_content(entries_df.select(*ENTRY_COLUMNS))

    def fetch(self, members_df: DataFrame) -> DataFrame:
        """Add ``content`` to the given index rows without reading the rest of each archive.

        The input is evaluated twice, so materialize it first if it is expensive to compute.
        """
        aggregates = F.count("*"), F.sum(col("size_bytes") + tarfile.BLOCKSIZE)
        num_tasks = self._tasks(*members_df.agg(*aggregates).first())
        chunk_id = floor(col("data_offset") / min(self.split_bytes, _READ_BYTES))
        partitioned_df = members_df.select(*INDEX_COLUMNS).repartition(
            num_tasks, "file_path", chunk_id
        )
        sorted_df = partitioned_df.sortWithinPartitions("file_path", "data_offset")
        return sorted_df.mapInArrow(
            partial(_fetch_members, self._uri()), _to_spark_schema(_MEMBER_SCHEMA)
        )

    def _read(
        self, listing_df: DataFrame, scratch_dir: ScratchDir, with_content: bool
    ) -> Iterator[DataFrame]:
        archives_df = only_archives(listing_df).select(*_ORIGIN)
        is_large = col("length") > self.split_bytes
        num_splits = greatest(F.ceil(col("length") / self.split_bytes), lit(1))
        start_offsets = sequence(
            lit(0), (num_splits - 1) * self.split_bytes, lit(self.split_bytes)
        )
        totals_df = archives_df.groupBy(is_large).agg(
            F.sum(num_splits), F.sum("length")
        )
        yield create_small_df(self.spark, [], _to_spark_schema(_MEMBER_SCHEMA))
        for is_large_group, *totals in totals_df.collect():
            splits_df = archives_df.where(is_large == is_large_group).withColumn(
                "start", explode(start_offsets)
            )
            splits_df = splits_df.repartition(self._tasks(*totals))
            if not is_large_group:
                yield _renumber_members(self._walks(splits_df, with_content), lit(0))
                continue
            index_df = scratch_dir.keep(self._chained(splits_df, scratch_dir))
            yield index_df.where(isnull("member_no"))
            members_df = index_df.where(isnotnull("member_no"))
            yield self.fetch(members_df) if with_content else members_df

    def _chained(self, splits_df: DataFrame, scratch_dir: ScratchDir) -> DataFrame:
        scans_df = scratch_dir.keep(self._walks(splits_df, guess=True))
        while True:
            summaries_df = scans_df.where(isnotnull("members"))
            next_headers_df = summaries_df.select(
                *_ORIGIN, col("next_header").alias("start")
            ).where("start > 0")
            scan_starts_df = summaries_df.select(
                "file_path", col("begin").alias("start")
            )
            unscanned_df = scratch_dir.keep(
                next_headers_df.distinct().join(
                    scan_starts_df, ["file_path", "start"], "left_anti"
                )
            )
            if not (count := unscanned_df.count()):
                break
            partitioned_df = unscanned_df.repartition(
                self._tasks(count, count * self.split_bytes)
            )
            scans_df = scans_df.unionByName(
                scratch_dir.keep(self._walks(partitioned_df))
            )
        sorted_scans = sort_array(
            collect_list(struct("begin", "next_header", "members"))
        )
        chains_df = summaries_df.groupBy("file_path").agg(
            _chain_split_scans(sorted_scans).alias("links")
        )
        chained_df = scans_df.join(
            chains_df.select("file_path", inline("links")), ["file_path", "begin"]
        )
        return _renumber_members(chained_df, col("before"))

    def _walks(
        self, splits_df: DataFrame, with_content: bool = False, guess: bool = False
    ) -> DataFrame:
        scan_fn = partial(
            _scan_splits, self._uri(), self.split_bytes, with_content, guess
        )
        return splits_df.mapInArrow(scan_fn, _to_spark_schema(_SPLIT_SCAN_SCHEMA))

    def _tasks(self, num_ranges: int, total_bytes: int | None) -> int:
        cores = self.spark.sparkContext.defaultParallelism
        return max(
            min(cores, num_ranges),
            ceil((total_bytes or 1) / max(self.split_bytes, TASK_BYTES)),
        )

    def _uri(self) -> str:
        return FileSystemClient(self.spark, self.root).uri(self.root)


def _to_spark_schema(schema: pa.Schema) -> StructType:
    return from_arrow_schema(schema, prefer_timestamp_ntz=True)


def _chain_split_scans(scans: Column) -> Column:
    """Return the scans that chain from offset 0, each with its count of preceding members.

    ``scans`` must be sorted by ``begin``.
    """

    def extend_chain(acc: Column, scan: Column) -> Column:
        link = struct(scan["begin"].alias("begin"), acc["count"].alias("before"))
        extended = struct(
            scan["next_header"].alias("offset"),
            (acc["count"] + scan["members"]).alias("count"),
            array_append(acc["links"], link).alias("links"),
        )
        return when(scan["begin"] == acc["offset"], extended).otherwise(acc)

    acc_type = "struct<offset: long, count: long, links: array<struct<begin: long, before: long>>>"
    return aggregate(
        scans, struct(lit(0), lit(0), array()).cast(acc_type), extend_chain
    )["links"]


def _renumber_members(scans_df: DataFrame, preceding_count: Column) -> DataFrame:
    """Offset member numbers by ``preceding_count`` and keep only the last scan's summary row."""
    count = (preceding_count + col("members")).cast("string")
    updates = {
        "member_no": (preceding_count + col("member_no")).cast("int"),
        "damage": concat("damage", lit(" (after "), count, lit(" XML members)")),
    }
    return (
        scans_df.where(isnull("next_header"))
        .withColumns(updates)
        .select(*_MEMBER_SCHEMA.names)
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _open_archive(fs: FileSystem, path: str, length: int) -> pa.NativeFile:
    file = fs.open_input_file(path)
    if file.size() != length:
        file.close()
        raise OSError(f"{path} has changed since it was listed with {length} bytes")
    return file


def _scan_splits(
    uri: str,
    split_bytes: int,
    with_content: bool,
    guess: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_filesystem(uri)

    def scan_split(split: dict) -> Iterator[dict]:
        begin, size = split["start"], split["length"]
        stop = min((begin // split_bytes + 1) * split_bytes, size)
        with _open_archive(fs, f"{root}/{split['file_path']}", size) as file:
            stream = ReadAheadReader(file)
            if (
                guess
                and begin
                and (begin := find_candidate_header(stream, begin, stop)) is None
            ):
                return
            scanner = TarScanner(stream, size, begin, stop)
            metadata = split | {"begin": begin}
            yield from (metadata | member for member in scanner.members(with_content))
        summary = {
            "members": scanner.count,
            "next_header": scanner.next_header,
            "damage": scanner.damage,
        }
        yield metadata | summary

    yield from to_record_batches(
        chain.from_iterable(map(scan_split, _iter_rows(batches))), _SPLIT_SCAN_SCHEMA
    )


def _fetch_members(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_filesystem(uri)

    def read_members() -> Iterator[dict]:
        for (path, length), members in groupby(
            _iter_rows(batches), itemgetter("file_path", "length")
        ):
            with _open_archive(fs, f"{root}/{path}", length) as file:
                for group in _group_adjacent_members(members):
                    yield from _read_member_contents(file, group)

    yield from to_record_batches(read_members(), _MEMBER_SCHEMA)


def _member_end_offset(member: dict) -> int:
    return min(member["data_offset"] + member["size_bytes"], member["length"])


def _group_adjacent_members(members: Iterable[dict]) -> Iterator[list[dict]]:
    group: list[dict] = []
    for member in members:
        exceeds_gap = (
            group and member["data_offset"] - _member_end_offset(group[-1]) > _GAP_BYTES
        )
        if (
            exceeds_gap
            or group
            and _member_end_offset(member) - group[0]["data_offset"] > _READ_BYTES
        ):
            yield group
            group = []
        group.append(member)
    yield group


def _read_member_contents(file: pa.NativeFile, members: list[dict]) -> Iterator[dict]:
    start = members[0]["data_offset"]
    data = file.read_at(_member_end_offset(members[-1]) - start, start)
    for member in members:
        content = data[
            member["data_offset"] - start : _member_end_offset(member) - start
        ]
        if member["sparse_header"] is not None:
            content = read_sparse_member(ReadAheadReader(file), member["sparse_header"])
        yield member | {"content": content}
