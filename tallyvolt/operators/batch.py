"""Build a load batch by joining typed totals to their receipt timestamps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from tallyvolt.functions.times import timestamp_literal
from tallyvolt.functions.values import parse_key
from tallyvolt.layout import (
    AMOUNTS,
    KEY,
    LOADED_AT,
    MODE,
    RECEIPT_KEY,
    RECEIPT_STATUS,
    RECEIVED_AT,
    TOTALS_COLUMNS,
)
from tallyvolt.operators.conform import conform_documents, sound
from tallyvolt.operators.flatten import key_text
from tallyvolt.operators.joins import skew_inner_join


def filter_by_mode(df: DataFrame, mode: str) -> DataFrame:
    """Return the rows for the given run mode."""
    return df.filter(col(MODE) == mode)


def add_load_time(df: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Add the load time (default: now) as a literal, so it is stable across retries and actions."""
    return df.withColumn(LOADED_AT, timestamp_literal(load_time or datetime.now()))


def join_receipts(
    totals_df: DataFrame, receipts_df: DataFrame, documents_df: DataFrame | None = None
) -> DataFrame:
    """Inner join totals to receipts on the key, and on the mode if both sides have that column.

    Unmatched rows are dropped and duplicate keys fan out. Both sides grow with the data, so neither
    has a broadcast hint. If the staged ``documents_df`` behind the totals is given, it is used for
    skew detection, which reads one column instead of parsing every amount twice.
    """
    mode_cols = (
        [MODE] if MODE in totals_df.columns and MODE in receipts_df.columns else []
    )
    keyed_df = receipts_df.withColumn(KEY, col(RECEIPT_KEY)).filter(
        col(KEY).isNotNull()
    )
    staged_keys_df = None
    if documents_df is not None:
        staged_keys_df = documents_df.select(
            *mode_cols, parse_key(key_text(documents_df)).alias(KEY)
        )
    return skew_inner_join(totals_df, keyed_df, [*mode_cols, KEY], staged_keys_df)


def drop_join_columns(joined_df: DataFrame) -> DataFrame:
    """Drop the receipt key and status columns. The status never affects which rows are loaded."""
    return joined_df.drop(RECEIPT_KEY, RECEIPT_STATUS)


def select_totals_columns(
    df: DataFrame, load_time: datetime | None, *extra_cols: str
) -> DataFrame:
    """Add the load time and select ``extra_cols`` followed by the totals table columns."""
    return add_load_time(df, load_time).select(*extra_cols, *TOTALS_COLUMNS)


def build_batch(
    documents_df: DataFrame,
    receipts_df: DataFrame,
    load_time: datetime | None,
    *extra_cols: str,
) -> DataFrame:
    """Build the rows to append: one per valid staged document and matching receipt."""
    joined_df = join_receipts(
        sound(conform_documents(documents_df)), receipts_df, documents_df
    )
    return select_totals_columns(drop_join_columns(joined_df), load_time, *extra_cols)


def build_keyed_batch(
    documents_df: DataFrame, receipts_df: DataFrame, load_time: datetime | None
) -> DataFrame:
    """Build one row per key, with its latest receipt time and lexicographically greatest amounts.

    Every document of a key matches every receipt, so both sides can be aggregated before the join.
    """
    max_amounts = F.max(struct(*AMOUNTS)).alias("amounts")
    totals_df = sound(conform_documents(documents_df)).groupBy(KEY).agg(max_amounts)
    latest_df = receipts_df.groupBy(col(RECEIPT_KEY).alias(KEY)).agg(
        F.max(RECEIVED_AT).alias(RECEIVED_AT)
    )
    return select_totals_columns(
        totals_df.select(KEY, "amounts.*").join(latest_df, KEY), load_time
    )


def summarize_staging_by_key(
    conformed_df: DataFrame, receipts_df: DataFrame
) -> DataFrame:
    """Aggregate staged document counts, receipt counts and receipt time bounds by mode and key.

    This gives batch statistics without running the join: a key with a million documents and a
    million receipts yields one row. Documents without a valid key are grouped under the null key.
    """
    documents_df = conformed_df.select(MODE, KEY, "is_sound")
    receipt_times_df = receipts_df.filter(col(RECEIPT_KEY).isNotNull()).select(
        MODE, col(RECEIPT_KEY).alias(KEY), RECEIVED_AT
    )
    is_receipt = col("is_sound").isNull()
    return (
        documents_df.unionByName(receipt_times_df, allowMissingColumns=True)
        .groupBy(MODE, KEY)
        .agg(
            count("is_sound").alias("documents"),
            count_if("is_sound").alias("sound_documents"),
            count_if(is_receipt).alias("receipt_rows"),
            count_if(is_receipt & col(RECEIVED_AT).isNull()).alias("null_times"),
            F.min(RECEIVED_AT).alias("min_received"),
            F.max(RECEIVED_AT).alias("max_received"),
        )
    )


def compute_receipt_bounds(key_stats_df: DataFrame) -> DataFrame:
    """Compute each mode's batch size and receipt time range from ``summarize_staging_by_key``."""
    valid_count = col("sound_documents")
    return (
        key_stats_df.filter(col("documents") > 0)
        .groupBy(MODE)
        .agg(
            F.sum(valid_count * col("receipt_rows")).alias("batch_rows"),
            F.sum(valid_count * col("null_times")).alias("null_times"),
            F.min(when(valid_count > 0, col("min_received"))).alias("min_received"),
            F.max(when(valid_count > 0, col("max_received"))).alias("max_received"),
        )
    )
