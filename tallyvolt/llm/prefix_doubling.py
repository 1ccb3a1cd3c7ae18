"""Distributed prefix doubling to find fixed-length substrings that occur in an earlier document.

The rank of a position identifies the substring of the current width that starts there; the initial
rank is the eight bytes themselves. Each iteration pairs every rank with the rank one width ahead,
sorts the pairs across the cluster and re-ranks them, which doubles the width. A position is
discarded once its substring is unique to one document, and iteration stops at the target length.
Based on Manber and Myers (1993), with the discarding technique of Dementiev et al. (2008).

Positions are stored in checkpointed blocks of a few megabytes. Their pairs are range-partitioned
by sort key, one task sorts each partition, and the new ranks are shuffled back. Pairs are sorted by
hash first to keep partitions balanced, but equality is checked on the pairs themselves, so the
result is exact. Each block deduplicates its pairs, so frequent substrings do not become hot keys.

The pairs of an iteration are several times larger than their blocks, so a large iteration is split
into shuffle passes (*waves*). Each wave handles a subset of the pairs, and its shuffle files are
deleted before the next one starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from tallyvolt.llm import parcels
from tallyvolt.llm.steps import CheckpointStore, choose_num_partitions
from tallyvolt.llm.texts import find_true_runs, scrambled
from tallyvolt.operators.frames import union_by_name

# Block size per wave, so the amount of data a task sorts is independent of the number of waves.
BLOCK_BYTES = 1_000_000
# Every wave reads all blocks, so the number of waves is capped.
WAVE_BYTES, MAX_WAVES = 32_000_000, 4
INITIAL_PREFIX_WIDTH = 8

_PASS_HASH_MULTIPLIER = np.uint32(0x85EBCA6B)
# An initial block stores ``text``. Later blocks store ``ranks`` for the ``answered`` positions (the
# first occurrence of each pair) and run-length encoded ``distances`` back to a first occurrence.
_BLOCK_SCHEMA = pa.schema(
    {"number": pa.int32()}
    | dict.fromkeys(["segments", "text", "answered", "ranks", "distances"], pa.binary())
)
_PAYLOAD_SCHEMA = pa.schema(
    {"route": pa.int32(), "sender": pa.int64(), "body": pa.binary()}
)
_SPAN_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "text_hash", "start", "end"], pa.int64())
)
# Sentinel sender IDs for the state that a block forwards to itself for the next iteration.
_SEGMENTS, _REPEATS = -1, -2
_SEGMENT_DTYPE = np.dtype(
    [(name, "<i8") for name in ("doc_id", "text_hash", "start", "size")]
)
_DISTANCE = np.dtype("<i4")
_RANK = np.dtype("<i8")
_RUN_DTYPE = np.dtype([("length", "<i4"), ("distance", _DISTANCE)])
_REPEAT_DTYPE = np.dtype([("position", "<i4"), ("distance", _DISTANCE)])
_PAIR_DTYPE = np.dtype(
    [
        ("left", "<u8"),
        ("right", "<u8"),
        ("position", "<i4"),
        ("owner", "<i8"),
        ("shared", "?"),
    ]
)
_RANK_UPDATE_DTYPE = np.dtype([("position", "<i4"), ("rank", "<i8")])


class _Block(NamedTuple):
    """Concatenated segments, each followed by one inactive separator position."""

    segments: np.ndarray
    live: np.ndarray
    ranks: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(self.segments["doc_id"], self.segments["size"] + 1)


class _ShufflePass(NamedTuple):
    number: int
    of: int

    def takes(self, ranks: np.ndarray, offset: int) -> np.ndarray:
        """Return a mask of this wave's positions. Equal pairs map to the same wave in any block."""
        hashes = ranks.astype(np.uint32) * _PASS_HASH_MULTIPLIER
        buckets = ((hashes[:-offset] + hashes[offset:]) >> np.uint32(24)).astype(
            np.uint8
        )
        return buckets % np.uint8(self.of) == self.number


def find_repeated_spans(
    segments: DataFrame, length: int, steps: CheckpointStore
) -> DataFrame:
    """Return byte ranges covered by ``length``-byte substrings also found in a smaller ``doc_id``.

    ``segments`` has ``doc_id``, ``text_hash``, ``start`` and ``content`` columns. It is expected
    to be checkpointed in ``steps`` and is released once read. Segments with the same ``likeness``
    are co-located in a block where possible, which saves work without affecting the result.
    """
    total_bytes = segments.agg(F.sum(F.length("content"))).first()[0] or 0
    num_waves = min(max(ceil(total_bytes / WAVE_BYTES), 1), MAX_WAVES)
    waves = [_ShufflePass(number, num_waves) for number in range(num_waves)]
    num_partitions = choose_num_partitions(
        segments.sparkSession, total_bytes, num_waves * BLOCK_BYTES
    )
    pair_router = parcels.ShuffleRouter(
        num_partitions, _PAIR_DTYPE, rising=("position", "owner")
    )
    rank_router = parcels.ShuffleRouter(
        num_partitions, _RANK_UPDATE_DTYPE, rising=("position",)
    )
    partitioned_df = segments.repartitionByRange(
        num_partitions, "likeness", "doc_id", "text_hash", "start"
    )
    block_dfs = [
        steps.keep(
            partitioned_df.mapInArrow(
                _build_initial_block, from_arrow_schema(_BLOCK_SCHEMA)
            )
        )
    ]
    steps.release(segments)
    width = INITIAL_PREFIX_WIDTH
    schema = from_arrow_schema(_PAYLOAD_SCHEMA)
    while width < length:
        offset = min(width, length - width)
        width += offset
        update_dfs, total_updates = [], 0
        for wave in waves:
            emit_pairs = partial(_emit_pairs, wave=wave, offset=offset, out=pair_router)
            rerank = partial(
                _rerank,
                wave=wave,
                by_first_owner=width == length,
                out=pair_router,
                back=rank_router,
            )
            pairs_df = union_by_name(block_dfs).mapInArrow(emit_pairs, schema)
            ranked_df = pair_router.delivered(pairs_df).mapInArrow(rerank, schema)
            update_df, num_updates = steps.keep_counted(ranked_df, col("sender") >= 0)
            update_dfs.append(update_df)
            total_updates += num_updates
        steps.release(*block_dfs)
        block_dfs = _build_next_blocks(update_dfs, rank_router, steps)
        steps.release(*update_dfs)
        if not total_updates:
            break
    return union_by_name(block_dfs).mapInArrow(
        partial(_spans, length=length), from_arrow_schema(_SPAN_SCHEMA)
    )


def _build_next_blocks(
    update_dfs: list[DataFrame], back: parcels.ShuffleRouter, steps: CheckpointStore
) -> list[DataFrame]:
    """Shuffle the rank updates of all waves back to their blocks, a subset of blocks at a time."""
    build_block = partial(_build_reranked_block, back=back)
    schema = from_arrow_schema(_BLOCK_SCHEMA)
    subset_dfs = (
        back.delivered(union_by_name(update_dfs), subset)
        for subset in back.shares(len(update_dfs))
    )
    return [
        steps.keep(subset_df.mapInArrow(build_block, schema))
        for subset_df in subset_dfs
    ]


def _build_initial_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if (table := _concat_batches(batches)) is None:
        return
    table = table.sort_by(
        [(name, "ascending") for name in ("doc_id", "text_hash", "start")]
    )
    contents = table["content"].to_pylist()
    sizes = np.array([len(content) for content in contents])
    key_columns = {
        name: table[name].to_numpy() for name in ("doc_id", "text_hash", "start")
    }
    yield parcels.build_record_batch(
        _BLOCK_SCHEMA,
        number=[TaskContext.get().partitionId()],
        segments=[
            parcels.pack(parcels.records(_SEGMENT_DTYPE, size=sizes, **key_columns))
        ],
        text=[b"\0".join(contents) + bytes(INITIAL_PREFIX_WIDTH)],
    )


def _build_reranked_block(
    batches: Iterator[pa.RecordBatch], back: parcels.ShuffleRouter
) -> Iterator[pa.RecordBatch]:
    if (table := _concat_batches(batches)) is None:
        return
    payloads = list(zip(table["sender"].to_pylist(), table["body"].to_pylist()))
    segments = next(body for sender, body in payloads if sender == _SEGMENTS)
    size = int((parcels.unpack(segments, _SEGMENT_DTYPE)["size"] + 1).sum())
    distances = np.zeros(size, _DISTANCE)
    for body in (body for sender, body in payloads if sender == _REPEATS):
        repeats = parcels.unpack(body, _REPEAT_DTYPE, ("position",))
        distances[repeats["position"]] = repeats["distance"]
    starts = parcels.run_starts(distances)
    runs = parcels.records(
        _RUN_DTYPE, length=np.diff(starts, append=size), distance=distances[starts]
    )
    _, updates = back.opened(payload for payload in payloads if payload[0] >= 0)
    ranks = np.zeros(size, _RANK)
    has_rank = np.zeros(size, bool)
    ranks[updates["position"]] = updates["rank"]
    has_rank[updates["position"]] = True
    yield parcels.build_record_batch(
        _BLOCK_SCHEMA,
        number=[table["route"][0].as_py()],
        segments=[segments],
        answered=[np.packbits(has_rank).tobytes()],
        ranks=[parcels.pack(ranks[has_rank])],
        distances=[parcels.pack(runs)],
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, _Block]]:
    for batch in batches:
        for row_idx in range(batch.num_rows):
            serialized = {
                name: batch[name][row_idx].as_py() for name in _BLOCK_SCHEMA.names
            }
            yield serialized["number"], _deserialize_block(serialized)


def _deserialize_block(stored: dict) -> _Block:
    segments = parcels.unpack(stored["segments"], _SEGMENT_DTYPE)
    ends = np.cumsum(segments["size"] + 1) - 1
    size = int(ends[-1]) + 1
    if stored["text"] is not None:
        is_active = np.ones(size, bool)
        is_active[ends[:, None] - np.arange(INITIAL_PREFIX_WIDTH)] = False
        return _Block(
            segments, is_active, np.ndarray(size, _RANK, stored["text"], strides=(1,))
        )
    is_active = np.unpackbits(
        np.frombuffer(stored["answered"], np.uint8), count=size
    ).view(bool)
    ranks = np.zeros(size, _RANK)
    ranks[is_active] = parcels.unpack(stored["ranks"], _RANK)
    runs = parcels.unpack(stored["distances"], _RUN_DTYPE)
    distances = np.repeat(runs["distance"], runs["length"])
    repeat_idx = np.flatnonzero(distances)
    first_idx = repeat_idx - distances[repeat_idx]
    is_active[repeat_idx], ranks[repeat_idx] = is_active[first_idx], ranks[first_idx]
    return _Block(segments, is_active, ranks)


def _concat_batches(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    non_empty = [batch for batch in batches if batch.num_rows]
    return pa.Table.from_batches(non_empty) if non_empty else None


def _sort_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sort order of the pairs, and the start and hash of each run of equal pairs."""
    hashes = scrambled(scrambled(left) + right)
    order = np.argsort(hashes)
    starts = parcels.run_starts(left[order], right[order])
    run_hashes = hashes[order[starts]]
    if np.any(run_hashes[1:] == run_hashes[:-1]):
        order = np.lexsort((right, left, hashes))
        starts = parcels.run_starts(left[order], right[order])
    return order, starts, hashes[order[starts]]


def _emit_pairs(
    batches: Iterator[pa.RecordBatch],
    wave: _ShufflePass,
    offset: int,
    out: parcels.ShuffleRouter,
) -> Iterator[pa.RecordBatch]:
    for block_id, block in _blocks(batches):
        if not wave.number:
            payload = parcels.pack(block.segments)
            yield parcels.build_record_batch(
                _PAYLOAD_SCHEMA, route=[block_id], sender=[_SEGMENTS], body=[payload]
            )
        yield from _emit_block_pairs(block_id, block, wave, offset, out)


def _emit_block_pairs(
    number: int,
    block: _Block,
    wave: _ShufflePass,
    offset: int,
    out: parcels.ShuffleRouter,
) -> Iterator[pa.RecordBatch]:
    ranks = block.ranks.view(np.uint64)
    selected = np.flatnonzero(
        block.live[:-offset] & block.live[offset:] & wave.takes(ranks, offset)
    )
    order, starts, hashes = _sort_pairs(ranks[selected], ranks[selected + offset])
    positions = selected[order]
    # Segments are sorted by doc_id, so a run's first and last positions give its min and max doc_id.
    first_pos = np.minimum.reduceat(positions, starts)
    last_pos = np.maximum.reduceat(positions, starts)
    distances = np.empty(len(selected), _DISTANCE)
    distances[order] = positions - np.repeat(
        first_pos, np.diff(starts, append=len(positions))
    )
    repeat_idx = np.flatnonzero(distances)
    repeats = parcels.records(
        _REPEAT_DTYPE, position=selected[repeat_idx], distance=distances[repeat_idx]
    )
    payload = parcels.pack(repeats, ("position",))
    yield parcels.build_record_batch(
        _PAYLOAD_SCHEMA, route=[number], sender=[_REPEATS], body=[payload]
    )

    partition_ids = parcels.assign_key_ranges(hashes, out.routes).astype(np.int64)
    doc_ids = block.owners()
    emit_order = np.argsort((partition_ids << 32) + first_pos)
    first_pos = first_pos[emit_order]
    last_pos = last_pos[emit_order]
    pairs = parcels.records(
        _PAIR_DTYPE,
        left=ranks[first_pos],
        right=ranks[first_pos + offset],
        position=first_pos,
        owner=doc_ids[first_pos],
        shared=doc_ids[first_pos] != doc_ids[last_pos],
    )
    yield parcels.build_record_batch(
        _PAYLOAD_SCHEMA, **out.addressed(partition_ids, number, pairs)
    )


def _rerank(
    batches: Iterator[pa.RecordBatch],
    wave: _ShufflePass,
    by_first_owner: bool,
    out: parcels.ShuffleRouter,
    back: parcels.ShuffleRouter,
) -> Iterator[pa.RecordBatch]:
    """Re-rank pairs found in multiple documents. The final iteration emits their min ``doc_id``."""
    received = []
    for batch in batches:
        pair_payloads, passthrough_batch = parcels.split_payloads(batch)
        received += pair_payloads
        yield passthrough_batch
    if not received:
        return
    sender_id = wave.number * out.routes + TaskContext.get().partitionId()
    block_ids, pairs = out.opened(received)
    order, starts, _ = _sort_pairs(pairs["left"].copy(), pairs["right"].copy())
    doc_ids = pairs["owner"][order]
    min_doc_ids = np.minimum.reduceat(doc_ids, starts)
    is_shared = np.logical_or.reduceat(pairs["shared"][order], starts)
    is_shared |= np.maximum.reduceat(doc_ids, starts) != min_doc_ids
    ranks = (
        min_doc_ids if by_first_owner else (sender_id << 32) + np.arange(len(starts))
    )

    run_ids = np.empty(len(pairs), np.int64)
    run_ids[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(pairs))
    )
    shared_idx = np.flatnonzero(is_shared[run_ids])
    updates = parcels.records(
        _RANK_UPDATE_DTYPE,
        position=pairs["position"][shared_idx],
        rank=ranks[run_ids[shared_idx]],
    )
    yield parcels.build_record_batch(
        _PAYLOAD_SCHEMA, **back.addressed(block_ids[shared_idx], sender_id, updates)
    )


def _spans(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for _, block in _blocks(batches):
        starts, ends = find_true_runs(block.live & (block.ranks < block.owners()))
        sizes = block.segments["size"] + 1
        segment_offsets = np.cumsum(sizes) - sizes
        segment_idx = np.searchsorted(segment_offsets, starts, side="right") - 1
        segments = block.segments[segment_idx]
        shift = segments["start"] - segment_offsets[segment_idx]
        yield parcels.build_record_batch(
            _SPAN_SCHEMA,
            doc_id=segments["doc_id"].copy(),
            text_hash=segments["text_hash"].copy(),
            start=starts + shift,
            end=ends - 1 + length + shift,
        )
