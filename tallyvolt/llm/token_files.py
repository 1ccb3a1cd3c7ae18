"""Write and read a corpus as binary files of token ids, in document order.

A token folder contains ``files/*.pfor`` (``token_format.py``) and a Parquet ``manifest`` with each
file's ``start`` offset in the global token stream. Texts are shuffled once, range-partitioned by
id, and each task streams its partition through the tokenizer into files. The prefix sum that
computes the offsets runs over just one row per file.

Each task attempt writes to unique file names, and only files listed in the manifest are part of
the dataset, so a lost executor leaves at worst an orphan file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from tallyvolt.llm.parcels import records
from tallyvolt.llm.patched_blocks import BLOCK_VALUES
from tallyvolt.llm.prefix_sums import with_exclusive_prefix_sum
from tallyvolt.llm.steps import job_steps, choose_num_partitions, materialize
from tallyvolt.llm.texts import text_hash, text_or_empty, total_text_bytes
from tallyvolt.llm.token_format import (
    DOCUMENT_DTYPE,
    CorruptTokenFileError,
    TokenFileReader,
    TokenFileWriter,
)
from tallyvolt.llm.tokenizing import TextEncoder
from tallyvolt.llm.word_batches import rebatch
from tallyvolt.storage.files import FileSystemClient, escape_glob
from tallyvolt.storage.task_files import resolve_filesystem

TEXT_BYTES_PER_TASK = 128 << 20
TEXT_BYTES_PER_BATCH = 4 << 20
IDS_PER_BATCH = 1 << 20

_TEXTS_PER_BATCH = 50_000
_MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string()}
    | dict.fromkeys(
        ["first_id", "last_id", "n_documents", "n_tokens", "n_bytes"], pa.int64()
    )
)
_DOCUMENT_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "n_tokens"], pa.int64()) | {"ids": pa.binary()}
)
_CORRUPTION_SCHEMA = pa.schema(
    {"file": pa.string(), "doc_id": pa.int64(), "damage": pa.string()}
)


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    percentile: float = 90,
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Tokenize all texts into a new token folder, ordered by ``doc_id``, and return its manifest.

    Each block is packed at the bit width that fits ``percentile`` percent of its token ids, and the
    writer rolls over to a new file at ``file_bytes``. Neither setting affects the decoded data.

    A null or empty text is encoded as just the end id, and long texts are never split or truncated.
    Null ids sort last, ties on the id are broken by text hash, and duplicate rows are all written.
    Empty input produces an empty manifest, and other columns are ignored.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    spark = docs.sparkSession
    fs = FileSystemClient(spark, path)
    if fs.exists(f"{path}/manifest"):
        raise FileExistsError(f"{path} already holds token files")
    fs.make_folder(f"{path}/files")

    # Including the input partition id lets even identical rows spread over several range partitions.
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "split"]
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_hash().alias("text_hash"),
        spark_partition_id().alias("split"),
        text_or_empty().alias("text"),
    )
    num_partitions = choose_num_partitions(
        spark, total_text_bytes(docs), TEXT_BYTES_PER_TASK
    )
    sorted_texts = texts.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    write_fn = partial(
        _write_files,
        folder_uri=fs.uri(f"{path}/files"),
        encoder=broadcast_encoder,
        percentile=percentile,
        file_bytes=file_bytes,
    )
    file_stats = sorted_texts.select("doc_id", "text").mapInArrow(
        write_fn, from_arrow_schema(_MANIFEST_SCHEMA)
    )
    try:
        with job_steps(spark) as checkpoints:
            manifest = with_exclusive_prefix_sum(
                checkpoints.keep(file_stats), [], ["file"], "n_tokens", checkpoints
            )
            return materialize(
                manifest.withColumnRenamed("before", "start"), f"{path}/manifest"
            )
    finally:
        broadcast_encoder.unpersist()


def read_token_files(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` from a token folder.

    ``start`` is the total token count of all preceding documents, and ``ids`` holds little-endian
    uint32 values. Given an inclusive ``id_range``, only the files and blocks containing those
    documents are read. A checksum mismatch fails the job with an error identifying the block.
    """
    read_fn = partial(
        _read_files, FileSystemClient(spark, path).uri(f"{path}/files"), id_range
    )
    return _partition_by_file(spark, path, id_range).mapInArrow(
        read_fn, from_arrow_schema(_DOCUMENT_SCHEMA)
    )


def find_corruption(spark: SparkSession, path: str) -> DataFrame:
    """Report any corruption that would fail a read, as ``file``, ``doc_id`` and ``damage`` rows.

    A ``missing`` file or an unreadable ``index`` produces one row with a null id. Otherwise there
    is one row per document with tokens in a corrupt ``block``. No blocks are decoded.
    """
    check_fn = partial(_check_files, FileSystemClient(spark, path).uri(f"{path}/files"))
    return _partition_by_file(spark, path).mapInArrow(
        check_fn, from_arrow_schema(_CORRUPTION_SCHEMA)
    )


def _partition_by_file(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    schema = from_arrow_schema(_MANIFEST_SCHEMA).add("start", "long")
    manifest = spark.read.schema(schema).parquet(escape_glob(f"{path}/manifest"))
    if id_range:
        manifest = manifest.where(manifest.last_id >= id_range[0])
        manifest = manifest.where(manifest.first_id <= id_range[1])
    return manifest.select("file", "start").repartitionByRange(
        max(manifest.count(), 1), "start"
    )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder_uri: str,
    encoder: Broadcast[TextEncoder],
    percentile: float,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    fs, folder = resolve_filesystem(folder_uri)
    pending_batches = rebatch(batches, TEXT_BYTES_PER_BATCH, _TEXTS_PER_BATCH)
    for file_index, first_batch in enumerate(pending_batches):
        # File names sort in document order.
        name = f"{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex}.pfor"
        with fs.open_output_stream(f"{folder}/{name}", compression=None) as stream:
            writer = TokenFileWriter(stream, percentile)
            for batch in chain([first_batch], pending_batches):
                token_ids, token_counts = encoder.value.encode(batch["text"])
                doc_ids = batch["doc_id"].fill_null(0).to_numpy()
                has_id = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
                writer.add(
                    records(
                        DOCUMENT_DTYPE,
                        doc_id=doc_ids,
                        has_id=has_id,
                        n_tokens=token_counts,
                    ),
                    token_ids,
                )
                if writer.written >= file_bytes:
                    break
            documents = writer.finish()
        non_null_ids = documents["doc_id"][documents["has_id"]]
        id_range = (
            (non_null_ids[0], non_null_ids[-1]) if len(non_null_ids) else (None, None)
        )
        row = (
            name,
            *id_range,
            len(documents),
            int(documents["n_tokens"].sum()),
            writer.written,
        )
        yield pa.RecordBatch.from_pylist(
            [dict(zip(_MANIFEST_SCHEMA.names, row))], _MANIFEST_SCHEMA
        )


@contextmanager
def _open_token_file(folder_uri: str, name: str) -> Iterator[TokenFileReader]:
    fs, folder = resolve_filesystem(folder_uri)
    with fs.open_input_file(f"{folder}/{name}") as stream:
        try:
            yield TokenFileReader(stream)
        except CorruptTokenFileError as error:
            raise CorruptTokenFileError(f"{name}: {error}") from None


def _check_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for name in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
        try:
            with _open_token_file(folder_uri, name) as reader:
                corruption_type, doc_ids = "block", _find_corrupt_documents(reader)
        except FileNotFoundError:
            corruption_type, doc_ids = "missing", [None]
        except CorruptTokenFileError:
            corruption_type, doc_ids = "index", [None]
        yield pa.record_batch(
            [[name] * len(doc_ids), doc_ids, [corruption_type] * len(doc_ids)],
            schema=_CORRUPTION_SCHEMA,
        )


def _find_corrupt_documents(reader: TokenFileReader) -> pa.Array:
    corrupt_blocks = reader.damaged_blocks()
    first_blocks = reader.bounds[:-1] // BLOCK_VALUES
    last_blocks = (reader.bounds[1:] - 1) // BLOCK_VALUES
    is_corrupt = np.searchsorted(corrupt_blocks, first_blocks) < np.searchsorted(
        corrupt_blocks, last_blocks, "right"
    )
    return _ids_of(reader.documents[is_corrupt])


def _ids_of(documents: np.ndarray) -> pa.Array:
    return pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])


def _read_files(
    folder_uri: str, id_range: tuple[int, int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with _open_token_file(folder_uri, entry["file"]) as reader:
            first, end = 0, len(reader.documents)
            if id_range:
                non_null_ids = reader.documents["doc_id"][reader.documents["has_id"]]
                first, end = map(non_null_ids.searchsorted, id_range, ("left", "right"))
            while first < end:
                stop = min(
                    reader.bounds.searchsorted(reader.bounds[first] + IDS_PER_BATCH),
                    end,
                )
                yield _read_documents(reader, first, stop, entry["start"])
                first = stop


def _read_documents(
    reader: TokenFileReader, first: int, stop: int, start: int
) -> pa.RecordBatch:
    documents = reader.documents[first:stop]
    token_offsets = reader.bounds[first : stop + 1]
    token_ids = reader.ids(token_offsets[0], token_offsets[-1])
    byte_offsets = pa.array(
        (token_offsets - token_offsets[0]) * token_ids.itemsize, pa.int32()
    ).buffers()[1]
    columns = [
        _ids_of(documents),
        start + token_offsets[:-1],
        np.diff(token_offsets),
        pa.Array.from_buffers(
            pa.binary(), len(documents), [None, byte_offsets, pa.py_buffer(token_ids)]
        ),
    ]
    return pa.record_batch(columns, schema=_DOCUMENT_SCHEMA)
