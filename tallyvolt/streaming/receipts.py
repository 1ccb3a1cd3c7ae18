"""Streaming receipt aggregations. No watermarks are used, so late receipts are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tallyvolt.functions.times import truncate_to_hour
from tallyvolt.layout import CANCELLED, MODE, RECEIPT_KEY, RECEIPT_STATUS, RECEIVED_AT
from tallyvolt.storage.bucketed import BucketedTable
from tallyvolt.storage.target import IdempotencyMarker
from tallyvolt.storage.versioned import VersionedTable
from tallyvolt.streaming.sink import StreamRun


def _merged(summaries: DataFrame) -> DataFrame:
    return (
        summaries.groupBy(RECEIPT_KEY)
        .agg(
            F.max(struct(RECEIVED_AT, RECEIPT_STATUS)).alias("latest"),
            F.min("first_received").alias("first_received"),
            F.sum("receipt_rows").alias("receipt_rows"),
        )
        .select(RECEIPT_KEY, "latest.*", "first_received", "receipt_rows")
    )


def track_latest_receipt(
    receipts_df: DataFrame, state_table: BucketedTable, run: StreamRun
) -> StreamingQuery:
    """Track the latest receipt, first receipt time and row count for each key.

    Ties are broken by the highest status. The aggregates can be merged in any order, so the table,
    keyed by ``cod_nsu``, is the only state needed. Each micro-batch appends one row per key without
    rewriting existing rows. A key's rows are merged when its bucket needs compaction, and on read
    by ``read_latest_receipts``, which should be used to query the table.
    """
    summaries_df = receipts_df.filter(col(RECEIPT_KEY).isNotNull()).select(
        RECEIPT_KEY,
        RECEIVED_AT,
        RECEIPT_STATUS,
        col(RECEIVED_AT).alias("first_received"),
        lit(1).cast("long").alias("receipt_rows"),
    )
    state_table.create_if_missing(summaries_df)

    def write_batch(batch_df: DataFrame, marker: IdempotencyMarker) -> None:
        state_table.extend(lambda _: _merged(batch_df), marker, compact=_merged)

    return run.start(summaries_df, write_batch)


def read_latest_receipts(state_table: BucketedTable) -> DataFrame:
    """Read the state written by ``track_latest_receipt``, merged to one row per key."""
    return _merged(state_table.read())


def hourly_counts(receipts_df: DataFrame) -> DataFrame:
    """Count receipts by mode and hour received. Accepts a streaming or batch DataFrame."""
    return (
        receipts_df.filter(col(RECEIVED_AT).isNotNull())
        .groupBy(MODE, truncate_to_hour(col(RECEIVED_AT)).alias("hour_start"))
        .agg(
            count("*").alias("receipt_rows"),
            count_if(col(RECEIPT_STATUS) == CANCELLED).alias("cancelled"),
            F.min(RECEIPT_KEY).alias("min_key"),
            F.max(RECEIPT_KEY).alias("max_key"),
        )
    )


def monitor_hourly_receipts(
    receipts_df: DataFrame, counts_table: VersionedTable, run: StreamRun
) -> StreamingQuery:
    """Overwrite a table partitioned by mode with the full ``hourly_counts`` every micro-batch."""
    return run.start(
        hourly_counts(receipts_df),
        lambda batch_df, _: counts_table.publish(batch_df),
        "complete",
    )
