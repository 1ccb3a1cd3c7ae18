"""Document quality scoring with a byte-level convolutional network.

Spark draws a bounded sample of labelled documents and collects only the chunks needed for
training, from any position in their texts. The network is trained on the driver, then scores each
full text on the executors without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, min_by, xxhash64

from tallyvolt.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    TrainingSamples,
    select_chunks,
    draw_training_samples,
    train,
)
from tallyvolt.llm.steps import BROADCAST_ROWS
from tallyvolt.llm.texts import apply_text_udf, text_hash, text_or_empty
from tallyvolt.llm.word_batches import sizes_to_offsets


def fit_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 4_000,
    steps: int = 600,
    seed: int = 0,
) -> ByteNetwork:
    """Train a classifier that predicts each ``doc_id``'s ``label`` (0 or 1) from its text alone.

    At most ``max_examples`` documents are sampled by a hash of their ids. Chunks are sampled
    uniformly from each text, regardless of its length, and only those are collected (18 KB per
    step). Training is deterministic and independent of partitioning.

    Labels that are null, lack an id or match no document are ignored, and duplicate rows count
    once. If several texts share an id, the one with the lowest hash is used. With fewer than two
    classes, the model predicts the smoothed proportion of label 1 for every text.
    """
    if not 0 < max_examples <= BROADCAST_ROWS:
        raise ValueError(f"max_examples must be from 1 to {BROADCAST_ROWS}")
    sort_keys = [xxhash64(lit(seed), "doc_id"), "doc_id", "label"]
    valid_labels_df = labels_df.select("doc_id", col("label").cast("int")).filter(
        col("label").isin(0, 1)
    )
    matched_labels_df = valid_labels_df.join(
        docs_df.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    training_set = matched_labels_df.orderBy(*sort_keys).limit(max_examples).toArrow()
    labels = training_set["label"].to_pylist()
    samples = draw_training_samples(labels, steps, seed)
    return train(
        samples,
        _fetch_sampled_chunks(docs_df, training_set["doc_id"], samples),
        labels,
        seed,
    )


def score_documents(docs_df: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add or overwrite a ``score`` column with the probability of label 1.

    The score depends only on the full text, so identical texts get identical scores. Null text is
    scored as an empty string, which is a single chunk of padding. Empty input returns no rows.
    """
    return docs_df.withColumn("score", apply_text_udf(network.probability, "double"))


def _fetch_sampled_chunks(
    docs_df: DataFrame, doc_ids: pa.ChunkedArray, samples: TrainingSamples
) -> np.ndarray:
    """Collect the chunk at each sampled position to the driver."""
    chunks = np.empty((samples.places.size, CHUNK_BYTES), np.uint8)
    if len(chunks):
        examples = samples.examples.repeat(samples.places.shape[-1])
        order = np.argsort(examples, kind="stable")
        offsets = sizes_to_offsets(np.bincount(examples, minlength=len(doc_ids)))
        positions = pa.ListArray.from_arrays(offsets, samples.places.ravel()[order])
        lookup = pa.table(
            {"doc_id": doc_ids, "example": range(len(doc_ids)), "places": positions}
        )
        lookup = broadcast(docs_df.sparkSession.createDataFrame(lookup))
        sampled_df = docs_df.select("doc_id", "text").join(
            lookup.select("doc_id"), "doc_id", "left_semi"
        )
        texts_df = sampled_df.groupBy("doc_id").agg(
            min_by(text_or_empty(), text_hash()).alias("text")
        )
        chunks_col = arrow_udf(_extract_chunks, "binary")(
            col("text").cast("binary"), "places"
        )
        rows = sorted(
            texts_df.join(lookup, "doc_id").select("example", chunks_col).collect()
        )
        chunks[order] = np.frombuffer(
            b"".join(data for _, data in rows), np.uint8
        ).reshape(-1, CHUNK_BYTES)
    return chunks.reshape(*samples.places.shape, CHUNK_BYTES)


def _extract_chunks(texts: pa.Array, places: pa.Array) -> pa.Array:
    chunks = (
        select_chunks(text.as_py(), positions.values.to_numpy())
        for text, positions in zip(texts, places)
    )
    return pa.array([text_chunks.tobytes() for text_chunks in chunks], pa.binary())
