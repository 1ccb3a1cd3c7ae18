"""Exact BM25 search using hashed max-sketches (``max_sketches.py``).

The index is a table of segments, each built from a few megabytes of text without a shuffle. Each
segment has its own vocabulary, so terms are compared by value rather than by hash. A term that
occurs in every document is not a hot key, because only one count per segment is aggregated by term.
Query blocks are broadcast to all segments, and only each task's top documents are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    inline,
    log,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallyvolt.llm.max_sketches import MAX_IMPACT, QueryBatch, SketchedDocuments
from tallyvolt.llm.parcels import run_starts
from tallyvolt.llm.searching import (
    TopKBuffer,
    iter_query_blocks,
    top_k_per_group,
    sent_to_executors,
)
from tallyvolt.llm.steps import IncrementalResult, job_steps
from tallyvolt.llm.texts import normalize_terms, terms, text_or_empty
from tallyvolt.llm.word_batches import (
    sizes_to_offsets,
    dictionary_encode_words,
    rebatch,
)
from tallyvolt.storage.files import escape_glob

SEGMENT_BYTES = 4 << 20
MAX_SEGMENT_DOCUMENTS = 2_048
# Approximate size of the terms and weights in one query block.
BLOCK_BYTES = 8 << 20
# Maximum size of the distinct query terms to broadcast when computing document frequencies.
BROADCAST_BYTES = 8 << 20

_BYTES_PER_TERM = 16
# Spark reads a Parquet row group at a time, and a segment is a large row.
_SEGMENTS_PER_FILE = 4
_ARRAY_DTYPES = {
    "ids": "<i8",
    "sizes": "<i4",
    "terms": "<i4",
    "impacts": "<i4",
    "cells": "u1",
}
_SEGMENT_SCHEMA = pa.schema(
    {
        "n_documents": pa.int64(),
        "vocabulary": pa.list_(pa.string()),
        "frequencies": pa.list_(pa.int32()),
    }
    | dict.fromkeys(_ARRAY_DTYPES, pa.binary())
)


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters. Scoring uses integer arithmetic so results match on every machine.

    For a document of ``n`` terms in a corpus of ``N`` documents and ``L`` terms, the length norm is
    ``m = 100 - b + b * n * N // L``. A term with frequency ``tf`` in that document has the impact
    ``10**9 * tf // (1000 * tf + k1 * m)``.
    """

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be from 0 to 100 percent"
            )


def build_index(docs: DataFrame, path: str, ranking: Bm25 = Bm25()) -> DataFrame:
    """Write the index segments to a new directory and return them as read back from it.

    A term is a run of ASCII letters, digits and non-ASCII characters, after ASCII lowercasing.
    Null and empty texts have no terms and do not affect the statistics; long texts are not
    truncated. Each row is a document, including duplicates. A row with a null id counts in the
    statistics but is never retrieved. Empty input gives an empty index; other columns are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    counts = texts.select("text").mapInArrow(_count_terms, "documents long, terms long")
    n_documents, n_terms = counts.agg(F.sum("documents"), F.sum("terms")).first()
    build_fn = partial(
        _build_segments, ranking=ranking, n_documents=n_documents, n_terms=n_terms
    )
    segments = texts.mapInArrow(build_fn, from_arrow_schema(_SEGMENT_SCHEMA))
    options = {
        "maxRecordsPerFile": _SEGMENTS_PER_FILE,
        "parquet.enable.dictionary": False,
    }
    segments.write.options(**options).parquet(path, compression="zstd")
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
        escape_glob(path)
    )


def search(index: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """Return each item's ``top`` documents as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    A score sums, over the distinct terms of the item's ``text``, the document's impact times the
    IDF weight ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``, where ``df`` is the document
    frequency. Only positive scores are returned. Ties are broken by ascending ``doc_id``, and
    ranks start at 1.

    Rows with the same ``item_id``, including null, form one query with no limit on its terms.
    A null or empty text, an empty index or an empty ``items`` table produces no results. Other
    columns are ignored.
    """
    spark = index.sparkSession
    schema = StructType().add("item_id", items.schema["item_id"].dataType)
    schema = schema.add("rank", "integer").add("doc_id", "long").add("score", "long")
    results = IncrementalResult(spark, schema, "search-results")
    hit_schema = StructType([field for field in schema if field.name != "rank"])
    segments = index.select("vocabulary", *_ARRAY_DTYPES)
    with job_steps(spark) as steps:
        query_terms = steps.keep(
            items.select("item_id", explode(terms()).alias("term")).distinct()
        )
        for block in iter_query_blocks(
            _weight_query_terms(query_terms, index), ["item_id"], BLOCK_BYTES, steps
        ):
            with sent_to_executors(spark, block) as broadcast_block:
                hits = segments.mapInArrow(
                    partial(_search, broadcast_block, top), hit_schema
                )
                results.add(top_k_per_group(hits, ["item_id"], "doc_id", top))
    return results.read()


def _weight_query_terms(query_terms: DataFrame, index: DataFrame) -> DataFrame:
    """Return each item's ``terms`` that occur in the corpus, with their IDF weights."""
    size_bytes = F.sum(octet_length("term") + _BYTES_PER_TERM)
    distinct_terms = query_terms.select("term").distinct()
    doc_freqs = index.select(inline(arrays_zip("vocabulary", "frequencies"))).toDF(
        "term", "df"
    )
    if (distinct_terms.agg(size_bytes).first()[0] or 0) <= BROADCAST_BYTES:
        doc_freqs = doc_freqs.join(broadcast(distinct_terms), "term", "left_semi")
    n_documents = index.agg(F.sum("n_documents")).first()[0] or 0
    idf = floor(1000 * log((2.0 * n_documents + 2) / (2.0 * F.sum("df") + 1)))
    weights = doc_freqs.groupBy("term").agg(idf.alias("weight")).where("weight > 0")
    term_list = collect_list(struct("term", "weight")).alias("terms")
    return (
        query_terms.join(weights, "term")
        .groupBy("item_id")
        .agg(term_list, size_bytes.alias("load"))
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, SEGMENT_BYTES, MAX_SEGMENT_DOCUMENTS):
        trimmed = pc.ascii_trim_whitespace(normalize_terms(batch["text"]))
        non_empty = trimmed.filter(pc.not_equal(trimmed, ""))
        n_terms = len(pc.ascii_split_whitespace(non_empty).flatten())
        yield pa.record_batch({"documents": [len(non_empty)], "terms": [n_terms]})


def _build_segments(
    batches: Iterator[pa.RecordBatch], ranking: Bm25, n_documents: int, n_terms: int
) -> Iterator[pa.RecordBatch]:
    k1, b = ranking.k1_tenths, ranking.b_percent
    for batch in rebatch(batches, SEGMENT_BYTES, MAX_SEGMENT_DOCUMENTS):
        words = dictionary_encode_words(normalize_terms(batch["text"]))
        if not len(words.numbers):
            continue
        lengths = np.diff(words.bounds)
        occurrences = np.sort(
            np.repeat(np.arange(len(batch)) << 32, lengths) + words.numbers
        )
        starts = run_starts(occurrences)
        rows = occurrences[starts] >> 32
        term_ids = occurrences[starts].astype(np.int32)
        term_freqs = np.diff(starts, append=len(occurrences))
        # Use Python integers because the product overflows 64 bits in a large corpus.
        norms = np.array(
            [100 - b + b * n * n_documents // n_terms for n in lengths.tolist()]
        )
        impacts = (
            1000 * MAX_IMPACT * term_freqs // (1000 * term_freqs + k1 * norms[rows])
        )

        is_searchable = (lengths > 0) & batch["doc_id"].is_valid().to_numpy(
            zero_copy_only=False
        )
        segment = {
            "n_documents": [np.count_nonzero(lengths)],
            "vocabulary": _as_list(words.vocabulary.cast(pa.string())),
            "frequencies": _as_list(pa.array(np.bincount(term_ids), pa.int32())),
        } | {name: [b""] for name in _ARRAY_DTYPES}
        if is_searchable.any():
            documents = SketchedDocuments.folded(
                batch["doc_id"].filter(is_searchable).to_numpy(),
                np.bincount(rows, minlength=len(batch))[is_searchable],
                term_ids[is_searchable[rows]],
                impacts[is_searchable[rows]],
            )
            for name, dtype in _ARRAY_DTYPES.items():
                segment[name] = [getattr(documents, name).astype(dtype).tobytes()]
        yield pa.record_batch(segment, schema=_SEGMENT_SCHEMA)


def _as_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _search(
    block: Broadcast[pa.Table], top: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    term_lists = block.value["terms"].combine_chunks()
    query_terms, weights = term_lists.flatten().flatten()
    query_terms = query_terms.dictionary_encode()
    offsets = sizes_to_offsets(term_lists.value_lengths().to_numpy())
    queries = QueryBatch(offsets, query_terms.indices.to_numpy(), weights.to_numpy())
    top_hits = TopKBuffer(np.ones(len(term_lists)), top)
    for batch in batches:
        for row in range(len(batch)):
            arrays = (
                np.frombuffer(batch[name][row].as_py(), _ARRAY_DTYPES[name])
                for name in _ARRAY_DTYPES
            )
            documents = SketchedDocuments(*arrays)
            query_term_ids = pc.index_in(
                batch["vocabulary"][row].values, query_terms.dictionary
            )
            segment_term_ids = np.full(len(query_terms.dictionary), -1)
            segment_term_ids[query_term_ids.drop_null()] = np.flatnonzero(
                query_term_ids.is_valid()
            )
            if len(documents.ids):
                documents.search(queries.renumbered(segment_term_ids), top_hits, top)
    item_ids = block.value["item_id"].take(top_hits.lists).combine_chunks()
    yield pa.record_batch(
        {"item_id": item_ids, "doc_id": top_hits.ids, "score": top_hits.scores}
    )
