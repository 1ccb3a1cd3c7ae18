"""Mine hard negatives for contrastive training using an inverted multi-index.

A good negative has a different label from its anchor and a high score, but scores below a positive:
rows that score as high are more likely mislabelled than hard. Each anchor-positive pair therefore
defines a score window and selects the top-scoring rows within it.

Rows are assigned to cells without a shuffle and searched in shards of bounded size, so even a cell
or vector that accounts for a third of all rows causes no skew. Anchors are broadcast to all shards
in blocks, once to find positives and once to find negatives. Score bounds only prune cells that
provably contain no results, so the search is exact; how much is pruned depends on how clustered the
vectors are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    lit,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyvolt.llm.multi_index import Probes, Shard, assign_cells, fit_codebooks
from tallyvolt.llm.searching import (
    TopKBuffer,
    iter_query_blocks,
    top_k_per_group,
    sent_to_executors,
)
from tallyvolt.llm.steps import IncrementalResult, CheckpointStore, job_steps
from tallyvolt.llm.word_batches import expand_ranges

# Approximate maximum number of vector components per row shard and per anchor block.
SHARD_VALUES = 2 << 20
BLOCK_VALUES = 2 << 20

_MAX_SQUARED_LENGTH = 2.0**62
_LONG = np.iinfo(np.int64)
_CANDIDATES_DDL = "list long, anchor_id long, positive_id long, positive_score long, row_id long, score long"
_NEGATIVES_DDL = (
    "anchor_id long, positive_id long, rank int, negative_id long, positive_score long,"
    " negative_score long"
)


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    For each of an anchor's top ``positives``, the top ``negatives`` scoring between ``low_percent``
    and ``high_percent`` of that positive's score are selected. Each vector component ``x`` is
    quantised to ``floor(scale * x)``.

    Each codebook has ``centroids`` centroids and is fitted on a hash-based sample of at most
    ``sample_rows`` rows. These two settings affect performance only, never the result.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: float = 256
    centroids: int = 16
    sample_rows: int = 4_096

    def __post_init__(self):
        if min(self.positives, self.negatives, self.centroids, self.sample_rows) < 1:
            raise ValueError(
                "positives, negatives, centroids and sample_rows must be positive"
            )
        if not -100 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError("the window must lie within -100 and 100 percent")


class _Index(NamedTuple):
    rows: DataFrame
    codebooks: Sequence[np.ndarray]


class _SearchRequest(NamedTuple):
    """The probes, the top-k size per score window, and each window's positive id and score."""

    probes: Probes
    size: int
    positive_ids: np.ndarray
    positive_scores: np.ndarray


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with ``rank`` and scores.

    ``embeddings`` must have ``vec_id``, ``embedding`` and an integer ``label``. A row's score is
    its integer inner product with the anchor. Rows are ranked by descending score, with ties broken
    by ascending id. Positives have the anchor's label and a different id; negatives have a
    different label. ``rank`` numbers each pair's negatives from 1, and a pair with no negatives in
    its score window produces no rows.

    Rows are excluded if they have a null id, label or vector, a null or non-finite component, or a
    scaled squared norm above 2^62. Shorter vectors, including empty ones, are zero-padded. Rows are
    not deduplicated, even when they are anchors. Empty input produces no rows, and other columns
    are ignored.
    """
    spark = embeddings.sparkSession
    results = IncrementalResult(
        spark, StructType.fromDDL(_NEGATIVES_DDL), "hard-negatives"
    )
    with job_steps(spark) as steps:
        index = _build_index(
            _quantise_embeddings(embeddings, is_anchor, config.scale), config, steps
        )
        if index is None:
            return results.read()
        values_per_anchor = lit(_embedding_dim(index.codebooks) + 4 * config.positives)
        anchors = index.rows.filter("is_anchor").withColumn("load", values_per_anchor)
        for block in iter_query_blocks(anchors, ["vec_id"], BLOCK_VALUES, steps):
            positive_request = _build_positive_search(
                block, _embedding_dim(index.codebooks), config
            )
            with sent_to_executors(spark, positive_request) as broadcast_request:
                positives = _search_top_k(index, broadcast_request).toArrow()
            negative_request = _build_negative_search(
                positive_request.probes, positives, config
            )
            with sent_to_executors(spark, negative_request) as broadcast_request:
                column_renames = {"row_id": "negative_id", "score": "negative_score"}
                results.add(
                    _search_top_k(index, broadcast_request).withColumnsRenamed(
                        column_renames
                    )
                )
    return results.read()


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    scaled = transform("embedding", lambda x: x.cast("double") * float(scale))
    # A null component makes this null and Spark orders NaN above all numbers, so both are filtered.
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    is_valid = (
        isnotnull("vec_id") & isnotnull("label") & (squared_norm <= _MAX_SQUARED_LENGTH)
    )
    return embeddings.filter(is_valid).select(
        col("vec_id").cast("long").alias("vec_id"),
        col("label").cast("long").alias("label"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    )


def _build_index(
    rows: DataFrame, config: MiningConfig, steps: CheckpointStore
) -> _Index | None:
    n_rows, max_dim = rows.agg(count("*"), F.max(F.size("vector"))).first()
    if not n_rows:
        return None
    # Downsample before the limit so that each task does not send a full sample of its own.
    sample_hash = xxhash64("vec_id", "vector")
    downsampled = rows.filter(
        sample_hash % max(n_rows // (2 * config.sample_rows), 1) == 0
    )
    sample = downsampled.orderBy(sample_hash).limit(config.sample_rows).toArrow()
    vectors = (sample if sample.num_rows else rows.limit(1).toArrow())["vector"]
    codebooks = fit_codebooks(
        _to_padded_matrix(vectors, max(max_dim, 2)), config.centroids
    )

    def compute_cell_ids(vectors: pa.Array) -> pa.Array:
        return pa.array(
            assign_cells(
                _to_padded_matrix(vectors, _embedding_dim(codebooks)), codebooks
            ),
            pa.int32(),
        )

    indexed = rows.withColumn("cell", arrow_udf(compute_cell_ids, "int")("vector"))
    return _Index(steps.keep(indexed), codebooks)


def _build_positive_search(
    anchors: pa.Table, width: int, config: MiningConfig
) -> _SearchRequest:
    """Build a request with one unbounded score window per anchor, limited to rows of its label."""
    shape = (anchors.num_rows, 1)
    full_range = np.full(shape, _LONG.min), np.full(shape, _LONG.max)
    probes = Probes(*_to_numpy_arrays(anchors, width), *full_range, own_label=True)
    return _SearchRequest(probes, config.positives, *np.zeros((2, *shape), np.int64))


def _build_negative_search(
    anchors: Probes, positives: pa.Table, config: MiningConfig
) -> _SearchRequest:
    """Build a request with one score window per positive, padded with empty windows if needed."""
    ids, scores, lows, highs = np.zeros(
        (4, len(anchors.ids), config.positives), np.int64
    )
    lows += 1
    indices = positives["list"].to_numpy(), positives["rank"].to_numpy() - 1
    ids[indices], scores[indices] = positives["row_id"], positives["score"]
    # Use Python integers, because multiplying a score by 100 can overflow int64.
    bigint_scores = scores[indices].astype(object)
    lows[indices] = -(-config.low_percent * bigint_scores // 100)
    highs[indices] = config.high_percent * bigint_scores // 100
    probes = anchors._replace(lows=lows, highs=highs, own_label=False)
    return _SearchRequest(probes, config.negatives, ids, scores)


def _search_top_k(index: _Index, request: Broadcast[_SearchRequest]) -> DataFrame:
    candidates = index.rows.mapInArrow(
        partial(_search_shards, index.codebooks, request), _CANDIDATES_DDL
    )
    return top_k_per_group(candidates, ["list"], "row_id", request.value.size)


def _search_shards(
    codebooks: Sequence[np.ndarray],
    shared: Broadcast[_SearchRequest],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    request = shared.value
    width = _embedding_dim(codebooks)
    top_k = TopKBuffer(request.probes.lows.ravel(), request.size)
    for rows in _group_into_shards(batches, max(SHARD_VALUES // width, 1)):
        shard = Shard(
            codebooks, *_to_numpy_arrays(rows, width), rows["cell"].to_numpy()
        )
        shard.search(request.probes, top_k)
    yield pa.record_batch(
        {
            "list": top_k.lists,
            "anchor_id": request.probes.ids[
                top_k.lists // request.probes.lows.shape[1]
            ],
            "positive_id": request.positive_ids.ravel()[top_k.lists],
            "positive_score": request.positive_scores.ravel()[top_k.lists],
            "row_id": top_k.ids,
            "score": top_k.scores,
        }
    )


def _group_into_shards(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else ()), batch]
        )
        while buffer.num_rows >= size:
            yield buffer.slice(0, size)
            buffer = buffer.slice(size)
    if buffer:
        yield buffer


def _embedding_dim(codebooks: Sequence[np.ndarray]) -> int:
    return sum(centroids.shape[1] for centroids in codebooks)


def _to_numpy_arrays(
    rows: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        rows["vec_id"].to_numpy(),
        rows["label"].to_numpy(),
        _to_padded_matrix(rows["vector"], width),
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width`` columns."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros(len(list_array) * width, np.int64)
    starts = np.arange(len(list_array)) * width
    matrix[expand_ranges(starts, list_array.value_lengths().to_numpy())] = (
        list_array.flatten()
    )
    return matrix.reshape(len(list_array), width)
