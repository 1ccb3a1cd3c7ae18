"""Build a sharded training mix from raw documents in five stages, each materialized to Parquet.

Run it with ``spark-submit corpus_pipeline.py TABLES OUTPUT``. ``TABLES`` contains ``documents``,
``labels`` and ``benchmark``; ``OUTPUT`` is partitioned by shard.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tallyvolt.llm.classifier import score_documents
from tallyvolt.llm.decontamination import drop_contaminated
from tallyvolt.llm.jaccard import drop_near_duplicates
from tallyvolt.llm.mixing import mix_documents
from tallyvolt.llm.queries import (
    MIN_QUALITY,
    DEFAULT_MIX,
    SHARDS,
    train_quality_model,
    table,
)
from tallyvolt.llm.sharding import assign_shards
from tallyvolt.llm.steps import job_steps, materialize_result, temp_column_name
from tallyvolt.operators.frames import spread
from tallyvolt.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labeled subset of docs.

    Null and empty texts are scored normally, and long texts are not truncated. Without labels, all
    rows are kept. Identical texts get the same score, so duplicates are kept or dropped together.
    Empty input returns no rows. All columns are preserved, regardless of their names.
    """
    row_col = temp_column_name()
    packed_df = spread(docs).select("text", struct("*").alias(row_col))
    scored_df = score_documents(packed_df, train_quality_model(docs, sf_dir))
    return scored_df.filter(col("score") >= MIN_QUALITY).select(f"{row_col}.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact or near duplicates.

    Null and empty texts never match and are always kept; long texts are compared in full. Null ids
    sort last, and ties on id are broken by a hash of the text. Empty input returns no rows. All
    columns are preserved, regardless of their names.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that shares an n-gram with a benchmark item.

    Null and empty texts never match, and long texts are searched in full. Each row is checked
    independently, even if its id is null or duplicated. Empty input returns no rows. All columns
    are preserved, regardless of their names.
    """
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source meets its target share of words.

    Null and empty texts are dropped, long texts are counted in full, and a null source is treated
    as a separate source. Duplicate rows are sampled equally. Empty input returns no rows.
    ``n_chars`` is recomputed for truncated texts; all other columns are preserved, regardless of
    their names.
    """
    row_col = temp_column_name()
    mixed_df = mix_documents(
        docs.select("doc_id", "source", "text", struct("*").alias(row_col)), DEFAULT_MIX
    )
    updated_row = col(row_col).withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        is_truncated = col("text") != col(row_col)["text"]
        n_chars = when(is_truncated, length).otherwise(col(row_col)["n_chars"])
        updated_row = updated_row.withField("n_chars", n_chars)
    return mixed_df.select(updated_row.alias(row_col)).select(f"{row_col}.*")


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``slot`` and ``shard`` columns and randomize the row order within each shard.

    Rows with the same id share a shard but are scattered within it, so a document's epochs are
    spread out. Rows with a null id are assigned by their text, with null text treated as empty.
    Text length does not affect the assignment. Empty input returns no rows, and existing ``slot``
    or ``shard`` columns are overwritten.
    """
    sort_key_col = temp_column_name()
    # Include the row's input position so that copies of a document get different sort keys.
    keyed_df = docs.withColumn(
        sort_key_col, xxhash64("doc_id", monotonically_increasing_id())
    )
    sharded_df = assign_shards(keyed_df, SHARDS).hint("rebalance", "shard")
    return sharded_df.sortWithinPartitions("shard", sort_key_col).drop(sort_key_col)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage reads the table written by the previous one."""
    docs = table(spark, sf_dir, "documents")
    *intermediate_stages, (final_name, final_stage) = STAGES
    with job_steps(spark) as steps:
        for _, stage in intermediate_stages:
            previous_docs, docs = docs, steps.keep(stage(spark, docs, sf_dir))
            steps.release(previous_docs)
        return materialize_result(final_stage(spark, docs, sf_dir), final_name)


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(build_session("corpus pipeline"), tables).write.partitionBy("shard").parquet(
        output
    )
