"""Queries that run each corpus operator with production settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text), ``labels`` (doc_id, quality) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    greatest,
    length,
    octet_length,
    sha2,
    size,
    sort_array,
    when,
)

from tallyvolt.llm import lexical_search, warc
from tallyvolt.llm.byte_network import ByteNetwork
from tallyvolt.llm.classifier import fit_classifier, score_documents
from tallyvolt.llm.decontamination import mark_contamination
from tallyvolt.llm.hard_negatives import mine_hard_negatives
from tallyvolt.llm.jaccard import find_near_duplicates
from tallyvolt.llm.licenses import scan_licenses
from tallyvolt.llm.line_rules import evaluate_documents
from tallyvolt.llm.main_text import extract_main_text
from tallyvolt.llm.mixing import MixConfig, allocate_word_budget, round_robin_weights
from tallyvolt.llm.sharding import write_shards
from tallyvolt.llm.suffix_dedup import remove_duplicate_substrings
from tallyvolt.llm.texts import text_or_empty
from tallyvolt.llm.token_files import read_token_files, write_token_files
from tallyvolt.llm.tokenizing import TextEncoder
from tallyvolt.operators.frames import spread
from tallyvolt.storage.files import escape_glob
from tallyvolt.storage.workspace import new_folder_path

DEFAULT_MIX = MixConfig(round_robin_weights([5, 2, 1]), total=1.5, max_epochs=2)
SHARDS = range(64)
MIN_QUALITY = 0.3
TOKENIZER, END_ID = "word_bpe_49k.json", 2
ANCHOR_SPACING = 100


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{folder}/{name}.parquet"))


def held_out() -> Column:
    """Return a predicate for the 20% of IDs in the test split. Null IDs are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def train_quality_model(docs_df: DataFrame, folder: str) -> ByteNetwork:
    """Train the quality classifier on the labels that are not held out."""
    labels_df = table(docs_df.sparkSession, folder, "labels").filter(~held_out())
    return fit_classifier(
        docs_df, labels_df.select("doc_id", col("quality").alias("label"))
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the license mentions and license notices found in each document.

    ``score`` is the highest notice coverage, and at least 0.5 if a license is mentioned by name.
    """
    scanned_df = scan_licenses(
        spread(table(spark, folder, "documents").select("doc_id", "text"))
    )
    mention_labels = col("mentions.label")
    notice_labels = col("notices.label")

    def join_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    mention_score = when(size("mentions") > 0, 0.5).otherwise(0.0)
    return scanned_df.select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        join_labels(mention_labels).alias("base_labels"),
        join_labels(concat(mention_labels, notice_labels)).alias("labels"),
        greatest(array_max("notices.coverage"), mention_score).alias("score"),
        size("notices").cast("long").alias("n_notices"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the data mix takes from each document, including repeats."""
    allocated_df = allocate_word_budget(table(spark, folder, "documents"), DEFAULT_MIX)
    return allocated_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to shards and read back each one's placement, size and checksum."""
    sharded_df = write_shards(
        table(spark, folder, "documents"), new_folder_path(spark, "shards"), SHARDS
    )
    return sharded_df.select(
        "doc_id",
        "shard",
        "slot",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        sha2(text_or_empty(), 256).alias("text_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in an earlier document."""
    deduped_df = remove_duplicate_substrings(
        table(spark, folder, "documents").select("doc_id", "text")
    )
    num_bytes = octet_length(text_or_empty()).cast("long")
    return deduped_df.select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.75 on five-word shingles."""
    return find_near_duplicates(table(spark, folder, "documents")).drop("text_hash")


def line_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and filter result after per-source boilerplate removal."""
    docs_df = spread(
        table(spark, folder, "documents").select("doc_id", "text", "source")
    )
    evaluated_df = evaluate_documents(docs_df, host="source")
    num_removed_lines = size("removed_lines").cast("long")
    return evaluated_df.withColumn("n_removed_lines", num_removed_lines).drop(
        "host", "text_hash", "removed_lines"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out."""
    docs_df = table(spark, folder, "documents").select("doc_id", "text")
    scored_df = score_documents(spread(docs_df), train_quality_model(docs_df, folder))
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching items.

    ``n_near`` also counts n-grams whose words are shifted by one position.
    """
    docs_df = table(spark, folder, "documents").select("doc_id", "text")
    return mark_contamination(
        docs_df, table(spark, folder, "benchmark"), slop=1
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to a WARC archive and read back each record's metadata."""
    path = new_folder_path(spark, "archive")
    index = warc.write_archive(table(spark, folder, "pages"), path)
    return warc.read_records(index, path).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages_df = spread(table(spark, folder, "pages").select("page_id", "url", "html"))
    num_chars = length("text").cast("long")
    return extract_main_text(pages_df).select(
        "page_id", "url", "text", num_chars.alias("n_chars")
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum.

    The tokenizer is loaded from the directory in the ``TOKENIZER_DIR`` environment variable.
    """
    path = new_folder_path(spark, "tokens")
    encoder = TextEncoder(
        f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER}", END_ID, by_word=True
    )
    write_token_files(table(spark, folder, "documents"), path, encoder)
    tokens_df = read_token_files(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    docs_df = spread(table(spark, folder, "documents").select("doc_id", "text"))
    index = lexical_search.build_index(docs_df, new_folder_path(spark, "lexical-index"))
    return lexical_search.search(index, table(spark, folder, "benchmark"))


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine hard negatives for the top five positives of each anchor (every 100th ID)."""
    return mine_hard_negatives(spread(embeddings), col("vec_id") % ANCHOR_SPACING == 0)
