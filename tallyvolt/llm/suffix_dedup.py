"""Exact substring deduplication across documents, based on suffix sorting.

Prefix doubling (``prefix_doubling.py``) finds the repeats. It costs several shuffles per byte, so
two lossless prefilters run first. Exact duplicate texts are detected without sorting. Then
*anchors*, short content-defined substrings, are looked up across the corpus: an anchor unique to
one document rules out every substring that contains it. Only the remaining segments are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_min,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    isnotnull,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyvolt.llm.fragments import find_shared_keys
from tallyvolt.llm.parcels import build_record_batch, run_starts
from tallyvolt.llm.prefix_doubling import INITIAL_PREFIX_WIDTH, find_repeated_spans
from tallyvolt.llm.steps import (
    CheckpointStore,
    join_as_struct,
    job_steps,
    materialize_result,
    temp_column_name,
    expand_struct,
)
from tallyvolt.llm.texts import scrambled, text_hash, text_or_empty
from tallyvolt.operators.joins import skew_lookup_join

# Longer segments are split into overlapping chunks to keep block sizes balanced.
MAX_SEGMENT_STRINGS = 16_384

_SEED_BYTES = 4
_SEED_MULTIPLIER = np.uint32(0x9E3779B1)
_SEGMENT_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "text_hash", "start", "likeness"], pa.int64())
    | {"content": pa.binary()}
)
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_duplicate_substrings(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``, the UTF-8 text with duplicate substrings removed.

    A byte is removed if it is part of a ``min_bytes``-long substring that also occurs in the
    original text of a document with a smaller ``doc_id``. Spans are maximal, sorted and
    end-exclusive. They may split a multibyte character, so the remaining text is returned as binary.

    Null and empty texts yield empty bytes, and long texts are never truncated. Rows with the same
    id are not deduplicated against each other, and rows with a null id are excluded from matching.
    Empty input returns no rows, and existing columns with the output names are overwritten.
    """
    if min_bytes < 2 * INITIAL_PREFIX_WIDTH:
        raise ValueError(f"min_bytes must be at least {2 * INITIAL_PREFIX_WIDTH}")
    eligible_docs = docs.where(
        isnotnull("doc_id") & (octet_length("text") >= min_bytes)
    )
    texts = eligible_docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
    with job_steps(docs.sparkSession) as checkpoints:
        duplicates, distinct_bytes = _find_exact_duplicates(texts, checkpoints)
        segments = _build_candidate_segments(
            texts, duplicates, distinct_bytes, min_bytes, checkpoints
        )
        spans = find_repeated_spans(segments, min_bytes, checkpoints).unionByName(
            duplicates
        )
        sorted_spans = sort_array(collect_set(struct("start", "end")))
        spans_by_text = spans.groupBy("doc_id", "text_hash").agg(
            sorted_spans.alias("spans")
        )
        removals = materialize_result(
            spans_by_text.withColumn("spans", _merged(col("spans"))), "repeats"
        )

    temp_column = temp_column_name()
    joined = join_as_struct(docs, removals, _text_join_keys(), temp_column)
    removed_spans = coalesce(col(temp_column)["spans"], array().cast(_SPANS_TYPE))
    kept_bytes = _remove_spans(text_or_empty().cast("binary"), removed_spans)
    results = struct(
        removed_spans.alias("removed_spans"), kept_bytes.alias("kept_bytes")
    )
    return expand_struct(joined, results).drop(temp_column)


def _text_join_keys() -> dict[str, Column]:
    return {"doc_id": col("doc_id"), "text_hash": text_hash()}


def _find_exact_duplicates(
    texts: DataFrame, checkpoints: CheckpointStore
) -> tuple[DataFrame, int]:
    """Return a full-text span per duplicate of a smaller id, and the total bytes of distinct text."""
    digests = texts.select(
        "doc_id",
        text_hash().alias("text_hash"),
        unhex(sha2("text", 256)).alias("digest"),
        octet_length("text").cast("long").alias("end"),
    )
    digests = checkpoints.keep(digests)
    first_ids = checkpoints.keep(
        digests.groupBy("digest", "end").agg(F.min("doc_id").alias("first"))
    )
    duplicates = skew_lookup_join(digests, first_ids, ["digest", "end"]).where(
        "doc_id > first"
    )
    spans = duplicates.select(
        "doc_id", "text_hash", lit(0).cast("long").alias("start"), "end"
    )
    return checkpoints.keep(spans), first_ids.agg(F.sum("end")).first()[0] or 0


def _build_candidate_segments(
    texts: DataFrame,
    duplicates: DataFrame,
    distinct_bytes: int,
    length: int,
    checkpoints: CheckpointStore,
) -> DataFrame:
    originals = join_as_struct(
        texts, duplicates, _text_join_keys(), "copy", "left_anti"
    )
    expected_keys = 2 * distinct_bytes // (_anchor_length(length) - _SEED_BYTES + 1)
    key_fn = partial(_anchor_keys, length=length)
    with job_steps(checkpoints.spark) as lookup_checkpoints:
        nodes, node_keys = find_shared_keys(
            originals, key_fn, expected_keys, lookup_checkpoints, merge_alike=False
        )
        keys_by_node = node_keys.groupBy("node").agg(collect_list("key").alias("keys"))
        # Pick one representative node for each set of duplicate rows.
        doc_nodes = nodes.groupBy("doc_id", "text_hash").agg(
            F.min("node").alias("node")
        )
        shared_keys = checkpoints.keep(
            doc_nodes.join(keys_by_node, "node").drop("node")
        )

    candidates = join_as_struct(
        texts, shared_keys, _text_join_keys(), "shared", "inner"
    ).select(
        "doc_id",
        "shared.text_hash",
        "shared.keys",
        col("text").cast("binary").alias("text"),
    )
    extract_fn = partial(_extract_segments, length=length)
    segments = checkpoints.keep(
        candidates.mapInArrow(extract_fn, from_arrow_schema(_SEGMENT_SCHEMA))
    )
    checkpoints.release(shared_keys)
    return segments


def _anchor_length(length: int) -> int:
    """Return the largest anchor length that guarantees an anchor in every ``length``-byte window."""
    return (length + _SEED_BYTES + 1) // 2


def _find_anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of substrings whose minimum four-byte seed is at either end.

    These are the closed syncmers of Edgar (2021).
    """
    width = _anchor_length(length)
    seeds = (
        np.ndarray(len(text) - _SEED_BYTES + 1, "<u4", text, strides=(1,))
        * _SEED_MULTIPLIER
    )
    window_min = seeds
    window_size = 1
    seeds_per_anchor = width - _SEED_BYTES + 1
    while window_size < seeds_per_anchor:
        step = min(window_size, seeds_per_anchor - window_size)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        window_size = window_size + step
    positions = np.flatnonzero(
        (window_min == seeds[: len(window_min)])
        | (window_min == seeds[seeds_per_anchor - 1 :])
    )
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    hashes = np.uint64(0)
    for offset in (*range(0, width - 8, 8), width - 8):
        hashes = scrambled(words[positions + offset] + hashes)
    return positions, hashes


def _anchor_keys(text: bytes, length: int) -> np.ndarray:
    hashes = np.sort(_find_anchors(text, length)[1])
    return hashes[run_starts(hashes)]


def _extract_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, seen = [], set()
        doc_keys = zip(batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist())
        for doc_key, anchor_keys, text_scalar in zip(
            doc_keys, batch["keys"], batch["text"]
        ):
            if doc_key in seen:
                continue
            seen.add(doc_key)
            text = text_scalar.as_py()
            shared_hashes = np.sort(anchor_keys.values.to_numpy().view(np.uint64))
            for start, end, min_hash in _find_candidate_ranges(
                text, shared_hashes, length
            ):
                rows.append((*doc_key, start, min_hash, text[start:end]))
        if rows:
            yield build_record_batch(
                _SEGMENT_SCHEMA, **dict(zip(_SEGMENT_SCHEMA.names, zip(*rows)))
            )


def _find_candidate_ranges(
    text: bytes, shared_hashes: np.ndarray, length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the byte ranges that contain no anchor unique to this text, each with its ``likeness``.

    ``likeness`` is the range's minimum anchor hash, rehashed to avoid skew: the longest ranges have
    the smallest minimums and would otherwise all land in the first blocks.
    """
    positions, hashes = _find_anchors(text, length)
    is_shared = (
        shared_hashes[np.searchsorted(shared_hashes, hashes) % len(shared_hashes)]
        == hashes
    )
    unique_indices = np.flatnonzero(~is_shared)
    starts = np.append(0, positions[unique_indices] + 1)
    ends = np.append(positions[unique_indices] + _anchor_length(length) - 1, len(text))
    bounds = np.concatenate([[-1], unique_indices, [len(positions)]])
    gaps = np.flatnonzero(ends - starts >= length).tolist()
    min_hashes = np.array(
        [hashes[bounds[gap] + 1 : bounds[gap + 1]].min() for gap in gaps], np.uint64
    )
    for gap, min_hash in zip(gaps, scrambled(min_hashes).view(np.int64).tolist()):
        end = int(ends[gap])
        for start in range(int(starts[gap]), end - length + 1, MAX_SEGMENT_STRINGS):
            yield start, min(start + MAX_SEGMENT_STRINGS + length - 1, end), min_hash


def _merged(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Starts and ends can be sorted independently."""
    starts = spans["start"]
    ends = sort_array(spans["end"])
    boundaries = zip_with(
        F.slice(starts, 2, size(starts) - 1),
        F.slice(ends, 1, size(ends) - 1),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    gaps = F.filter(boundaries, lambda pair: pair["start"] > pair["end"])
    return zip_with(
        array_prepend(gaps["start"], array_min(starts)),
        array_append(gaps["end"], array_max(ends)),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def remove_from_batch(
        texts: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        results = []
        for content, span_starts, span_ends in zip(
            texts.to_pylist(), starts.to_pylist(), ends.to_pylist()
        ):
            results.append(
                b"".join(
                    content[a:b]
                    for a, b in zip([0, *span_ends], [*span_starts, len(content)])
                )
            )
        return pa.array(results, pa.binary())

    return arrow_udf(remove_from_batch, "binary")(text, spans["start"], spans["end"])
