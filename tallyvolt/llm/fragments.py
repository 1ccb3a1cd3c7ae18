"""Find hashed n-grams shared between texts using vertical partitioning.

The hash space is range-partitioned into fragments. Each task processes one fragment of every text
instead of a subset of whole texts, so it sees every occurrence of the n-grams in its range.

A single n-gram may occur in a third of all texts, so postings are combined before the shuffle. The
texts in a batch that contain the same n-gram are represented by one group id, called a *holder*,
and each fragment receives one record per n-gram and batch. A join with the holder membership table
maps the results back to individual texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.pandas.types import from_arrow_schema

from tallyvolt.llm import parcels
from tallyvolt.llm.steps import CheckpointStore, choose_num_partitions
from tallyvolt.llm.texts import scrambled, text_hash, text_or_empty

KEYS_PER_FRAGMENT = 1_200_000
KEYS_PER_BATCH = 800_000

_POSTING_DTYPE = np.dtype([("key", "<u8"), ("holder", "<u4"), ("texts", "<u4")])
_ROW_SCHEMA = pa.schema(
    {"route": pa.int32(), "sender": pa.int64(), "body": pa.binary()}
    | dict.fromkeys(["node", "doc_id", "text_hash", "size"], pa.int64())
    | dict.fromkeys(["holder", "key", "frequency", "weight"], pa.int64())
)

KeyExtractor = Callable[[bytes], np.ndarray]


class SharedKeyTables(NamedTuple):
    """The output tables of ``find_shared_keys``.

    ``texts`` has one row per input row: its ``node`` id, ``doc_id``, ``text_hash`` and key set
    ``size``. ``shares`` lists each ``key`` that a ``node`` shares with another node, along with the
    number of nodes containing it (``frequency``) and of n-grams it represents (``weight``).
    """

    texts: DataFrame
    shares: DataFrame


def find_shared_keys(
    docs: DataFrame,
    keys_of: KeyExtractor,
    expected_keys: int,
    steps: CheckpointStore,
    merge_alike: bool,
) -> SharedKeyTables:
    """Find the keys that occur in more than one text.

    ``keys_of`` must map a text to distinct, uniformly distributed 64-bit keys.

    With ``merge_alike``, n-grams that occur in exactly the same texts are merged into one key. Each
    fragment then computes a partial overlap count for those texts, and the counts are summed.
    """
    n_fragments = choose_num_partitions(
        docs.sparkSession, expected_keys, KEYS_PER_FRAGMENT
    )
    delivery = parcels.ShuffleRouter(n_fragments, _POSTING_DTYPE)
    schema = from_arrow_schema(_ROW_SCHEMA)
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_hash().alias("text_hash"),
        text_or_empty().cast("binary").alias("text"),
    )
    # Sort so that a retried task assigns the same node and holder ids.
    map_output = texts.sortWithinPartitions("doc_id", "text_hash").mapInArrow(
        partial(_emit_postings, keys_of=keys_of, delivery=delivery), schema
    )
    count_keys = partial(_count_fragment, merge_alike=merge_alike, delivery=delivery)
    results = steps.keep(delivery.delivered(map_output).mapInArrow(count_keys, schema))

    holder_keys = results.where(isnotnull("key")).select(
        "holder", "key", "frequency", "weight"
    )
    if merge_alike:
        holder_keys = holder_keys.groupBy("holder", "key", "frequency").agg(
            F.sum("weight").alias("weight")
        )
    members = results.where(isnotnull("holder") & isnotnull("node")).select(
        "holder", "node"
    )
    return SharedKeyTables(
        results.where(isnotnull("size")).select("node", "doc_id", "text_hash", "size"),
        holder_keys.join(members, "holder").drop("holder"),
    )


def _emit_postings(
    batches: Iterator[pa.RecordBatch],
    keys_of: KeyExtractor,
    delivery: parcels.ShuffleRouter,
) -> Iterator[pa.RecordBatch]:
    base_id = TaskContext.get().partitionId() << 36
    n_fragments = delivery.routes
    for rows, key_sets in _batch_key_sets(batches, keys_of):
        sizes = np.array([len(keys) for keys in key_sets], np.int64)
        nodes = base_id + np.arange(len(key_sets))
        doc_ids, hashes = zip(*rows)
        yield parcels.build_record_batch(
            _ROW_SCHEMA,
            route=nodes % n_fragments,
            node=nodes,
            doc_id=doc_ids,
            text_hash=hashes,
            size=sizes,
        )
        postings, holders, members = _merge_holders(np.concatenate(key_sets), sizes)
        yield parcels.build_record_batch(
            _ROW_SCHEMA,
            route=(base_id + members) % n_fragments,
            holder=base_id + holders,
            node=base_id + members,
        )
        routes = parcels.assign_key_ranges(postings["key"], n_fragments)
        yield parcels.build_record_batch(
            _ROW_SCHEMA, **delivery.addressed(routes, base_id, postings)
        )
        base_id += int(holders.max()) + 1


def _batch_key_sets(
    batches: Iterator[pa.RecordBatch], keys_of: KeyExtractor
) -> Iterator[tuple[list, list]]:
    rows, key_sets, buffered_size = [], [], 0
    for batch in batches:
        row_ids = zip(batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist())
        for row_id, text in zip(row_ids, batch["text"]):
            rows.append(row_id)
            key_sets.append(keys_of(text.as_py()))
            buffered_size += len(key_sets[-1]) + 16
            if buffered_size >= KEYS_PER_BATCH:
                yield rows, key_sets
                rows, key_sets, buffered_size = [], [], 0
    if rows:
        yield rows, key_sets


def _merge_holders(keys: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return one posting per distinct key, sorted by key, and the (holder, member text) pairs.

    Each text is its own holder. Holders that group several texts get ids after the text ids.
    """
    order = np.argsort(keys)
    keys = keys[order]
    text_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    starts = parcels.run_starts(keys)
    counts = np.diff(starts, append=len(keys))
    holders = text_ids[starts]
    shared_runs = np.flatnonzero(counts > 1)
    signatures = _hash_member_sets(text_ids, starts)[shared_runs]
    _, representatives, group_ids = np.unique(
        signatures, return_index=True, return_inverse=True
    )
    holders[shared_runs] = len(sizes) + group_ids

    is_representative = np.zeros(len(starts), bool)
    is_representative[shared_runs[representatives]] = True
    member_mask = np.repeat(is_representative, counts)
    singleton_ids = np.arange(len(sizes))
    return (
        parcels.records(_POSTING_DTYPE, key=keys[starts], holder=holders, texts=counts),
        np.concatenate([singleton_ids, np.repeat(holders, counts)[member_mask]]),
        np.concatenate([singleton_ids, text_ids[member_mask]]),
    )


def _hash_member_sets(members: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return an order-independent hash of each run of members."""
    return np.add.reduceat(
        scrambled(scrambled(members.view(np.uint64) + np.uint64(1))), starts
    )


def _count_fragment(
    batches: Iterator[pa.RecordBatch],
    merge_alike: bool,
    delivery: parcels.ShuffleRouter,
) -> Iterator[pa.RecordBatch]:
    payloads = []
    for batch in batches:
        batch_payloads, passthrough_rows = parcels.split_payloads(batch)
        payloads += batch_payloads
        yield passthrough_rows
    if not payloads:
        return
    base_ids, postings = delivery.opened(payloads)
    order = np.argsort(postings["key"])
    keys = postings["key"][order]
    holders = (base_ids + postings["holder"])[order]
    starts = parcels.run_starts(keys)
    lengths = np.diff(starts, append=len(keys))
    frequencies = np.repeat(
        np.add.reduceat(postings["texts"][order], starts, dtype=int), lengths
    )
    if merge_alike:
        keys = np.repeat(_hash_member_sets(holders, starts), lengths)

    shared_idx = np.flatnonzero(frequencies > 1)
    shared_idx = shared_idx[np.lexsort((keys[shared_idx], holders[shared_idx]))]
    group_starts = parcels.run_starts(holders[shared_idx], keys[shared_idx])
    yield parcels.build_record_batch(
        _ROW_SCHEMA,
        holder=holders[shared_idx[group_starts]],
        key=keys[shared_idx[group_starts]].view(np.int64),
        frequency=frequencies[shared_idx[group_starts]],
        weight=np.diff(group_starts, append=len(shared_idx)),
    )
