"""Write and read web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a folder with ``bundles/*.warc.zst`` and a Parquet ``index`` that maps each record id
to its bundle, frame and offset in the frame. Fetching a record decompresses only one frame.

Executors write bundles through PyArrow file systems, using unique file names per task attempt.
Spark commits the index rows of exactly one attempt per task, and only indexed files are part of
the archive, so a lost executor leaves at worst an orphan file.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, length, sha1, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tallyvolt.llm.parcels import build_record_batch
from tallyvolt.llm.seekable import SeekableReader, SeekableWriter
from tallyvolt.llm.steps import BROADCAST_ROWS, job_steps, materialize
from tallyvolt.llm.texts import text_or_empty
from tallyvolt.operators.joins import skew_lookup_join
from tallyvolt.storage.files import FileSystemClient, escape_glob
from tallyvolt.storage.task_files import resolve_filesystem

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 256 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_URL_SAFE_CHARACTERS = "%/:=&?~#+!$,;'@()*[]"
_BLANK_LINE = b"\r\n\r\n"
_BYTES_PER_BATCH = 8 << 20
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    path: str,
    fetched_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1_000,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Write one record per page into a new archive, and return its index.

    Identical HTML payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    highest id (then URL, with nulls lowest) becomes the response record, and the others become
    revisit records without a payload.

    Null HTML is written as an empty payload, a null URL as ``about:blank``, and characters invalid
    in a URI are percent-encoded. Large pages are never split. Duplicate rows produce identical
    records with the same record id. Empty input gives an empty index, and other columns are ignored.
    """
    spark = pages.sparkSession
    payload = text_or_empty("html").cast("binary")
    page_id = col("page_id").cast("long").alias("page_id")
    payloads = pages.select(
        page_id, "url", payload.alias("payload"), sha1(payload).alias("digest")
    )
    by_digest = payloads.where(length("payload") >= min_revisit_bytes).groupBy("digest")
    response = F.max(struct("page_id", "url")).alias("response")
    responses = by_digest.agg(response, count("*").alias("n"))
    fs = FileSystemClient(spark, path)
    if fs.exists(f"{path}/index"):
        raise FileExistsError(f"{path} already holds an archive")
    fs.make_folder(f"{path}/bundles")
    write_fn = partial(
        _write_bundles,
        folder_uri=fs.uri(f"{path}/bundles"),
        date=fetched_at,
        frame_bytes=frame_bytes,
        bundle_bytes=bundle_bytes,
    )
    with job_steps(spark) as checkpoints:
        duplicate_digests, num_digests = checkpoints.keep_counted(
            responses.where("n > 1").drop("n")
        )
        if num_digests <= BROADCAST_ROWS:
            joined = payloads.join(broadcast(duplicate_digests), "digest", "left")
        else:
            joined = skew_lookup_join(payloads, duplicate_digests, "digest", "left")
        return materialize(
            joined.mapInArrow(write_fn, from_arrow_schema(_INDEX_SCHEMA)),
            f"{path}/index",
        )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        escape_glob(f"{path}/index")
    )


def read_records(index: DataFrame, path: str) -> DataFrame:
    """Read the records referenced by ``index``, which may be any subset of the archive's index.

    Response records include a ``payload``, verified against its digest. Revisit records have no
    payload, but report its size and digest and reference the page and record that store it.
    """
    spark = index.sparkSession
    locations = index.select("bundle", "frame", "offset", "length")
    # Set the partition count explicitly: index rows are tiny but the records they point to are not.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_locations = locations.repartition(
        num_partitions, "bundle", "frame"
    ).sortWithinPartitions(*locations.columns)
    read_fn = partial(
        _read_records, folder_uri=FileSystemClient(spark, path).uri(f"{path}/bundles")
    )
    return sorted_locations.mapInArrow(read_fn, from_arrow_schema(_RECORD_SCHEMA))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch.slice(start, 256).to_pylist()


def _write_bundles(
    batches: Iterator[pa.RecordBatch],
    folder_uri: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
) -> Iterator[pa.RecordBatch]:
    fs, folder = resolve_filesystem(folder_uri)
    pages = _rows(batches)
    for first_page in pages:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        index_rows = []
        with fs.open_output_stream(f"{folder}/{bundle}", compression=None) as stream:
            writer = SeekableWriter(stream, frame_bytes)
            for page in chain([first_page], pages):
                record_id, record = _record(page, date)
                index_rows.append(
                    (
                        record_id,
                        page["page_id"],
                        bundle,
                        *writer.add(record),
                        len(record),
                    )
                )
                if writer.written >= bundle_bytes:
                    break
            writer.finish()
        yield _batch(index_rows, _INDEX_SCHEMA)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return build_record_batch(schema, **dict(zip(schema.names, zip(*rows))))


def _record_id(page: dict, digest: str) -> str:
    name = repr((page["page_id"], page["url"], digest))
    return uuid.uuid5(uuid.NAMESPACE_URL, name).urn


def _target_uri(page: dict) -> str:
    return quote(page["url"], _URL_SAFE_CHARACTERS) if page["url"] else _PLACEHOLDER_URL


def _record(page: dict, date: str) -> tuple[str, bytes]:
    payload = page["payload"]
    digest = page["digest"]
    response = page["response"]
    record_id = _record_id(page, digest)
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d%b" % (len(payload), _BLANK_LINE)
    warc_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Page-ID": page["page_id"],
    }
    if response is None or response == {"page_id": page["page_id"], "url": page["url"]}:
        block += payload
    else:
        warc_headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_record_id(response, digest)}>",
            "WARC-Refers-To-Target-URI": _target_uri(response),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": response["page_id"],
        }
    warc_headers |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}" for name, value in warc_headers.items() if value is not None
    )
    return (
        record_id,
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE,
    )


def _read_records(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    fs, folder = resolve_filesystem(folder_uri)
    rows, buffered_bytes = [], 0
    for bundle, locations in groupby(_rows(batches), itemgetter("bundle")):
        with fs.open_input_file(f"{folder}/{bundle}") as stream:
            reader = SeekableReader(stream)
            for location in locations:
                start, end = location["offset"], location["offset"] + location["length"]
                rows.append(_parse_record(reader.frame(location["frame"])[start:end]))
                buffered_bytes += location["length"]
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield _batch(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield _batch(rows, _RECORD_SCHEMA)


def _parse_header(data: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields, skipping the start line, and the body that follows them."""
    header, _, body = data.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _parse_record(record: bytes) -> tuple:
    warc_headers, body = _parse_header(record)
    http_headers, payload = _parse_header(body[: int(warc_headers["Content-Length"])])
    digest = base64.b32decode(warc_headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_response = warc_headers["WARC-Type"] == "response"
    if is_response and hashlib.sha1(payload).digest() != digest:
        raise ValueError(
            f"the payload of {warc_headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        warc_headers.get(name) for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return (
        warc_headers["WARC-Record-ID"].strip("<>"),
        page_id and int(page_id),
        warc_headers["WARC-Target-URI"],
        warc_headers["WARC-Type"],
        refers_to and int(refers_to),
        None if is_response else warc_headers["WARC-Refers-To"].strip("<>"),
        len(payload) if is_response else int(http_headers["Content-Length"]),
        digest.hex(),
        payload if is_response else None,
    )
