"""Audit the totals table with duplicate checks, source reconciliation and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    row_number,
    sha2,
    shiftright,
    struct,
    when,
)

from tallyvolt.functions.times import month_name, period_or_unknown
from tallyvolt.functions.values import parse_key, sum_or_zero
from tallyvolt.layout import (
    AMOUNTS,
    ICMS,
    INVOICE_VALUE,
    KEY,
    LOADED_AT,
    RECEIPT_KEY,
    RECEIVED_AT,
)
from tallyvolt.operators.archives import member_key, members, unpack_archives
from tallyvolt.operators.conform import sound
from tallyvolt.operators.flatten import key_text
from tallyvolt.operators.frames import spread, union_by_name
from tallyvolt.operators.joins import skew_lookup_join
from tallyvolt.operators.merge import repeated_keys
from tallyvolt.operators.ordered import running_sum, with_running_aggregates
from tallyvolt.storage.workspace import (
    checkpoint_eagerly,
    new_folder_path,
    materialize_to_parquet,
)

SAMPLE_SIZE = 20


def find_duplicate_keys(totals_df: DataFrame) -> DataFrame:
    """Find duplicate keys and report whether their rows are identical or conflicting.

    Only the key column is shuffled for the whole table; full rows are shuffled only for duplicates.
    """
    duplicates_df = skew_lookup_join(
        totals_df, repeated_keys(totals_df), KEY, "left_semi"
    ).select(KEY, struct(*AMOUNTS).alias("amounts"), LOADED_AT, RECEIVED_AT)
    versions_df = duplicates_df.groupBy(*duplicates_df.columns).count()
    by_amounts_df = versions_df.groupBy(KEY, "amounts").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("distinct_rows"),
        F.min(LOADED_AT).alias("first_load"),
        F.max(LOADED_AT).alias("last_load"),
    )
    return by_amounts_df.groupBy(KEY).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("distinct_rows").alias("distinct_rows"),
        count("*").alias("distinct_amounts"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )


def reconcile_daily_totals(
    conformed_source_df: DataFrame, totals_df: DataFrame
) -> DataFrame:
    """Compare row counts and sums per receipt day between the valid source rows and the target."""
    dfs_by_side = {"source": sound(conformed_source_df), "target": totals_df}
    combined_df = union_by_name(
        df.select(
            col(RECEIVED_AT).cast("date").alias("receipt_day"),
            lit(side).alias("side"),
            INVOICE_VALUE,
            ICMS,
        )
        for side, df in dfs_by_side.items()
    )
    side_filters = {side: col("side") == side for side in dfs_by_side}
    daily_df = combined_df.groupBy("receipt_day").agg(
        *(count_if(side_filters[side]).alias(f"{side}_rows") for side in dfs_by_side),
        *(
            sum_or_zero(when(side_filters[side], col(amount_col))).alias(
                f"{side}_{suffix}"
            )
            for suffix, amount_col in (("nfe", INVOICE_VALUE), ("icms", ICMS))
            for side in dfs_by_side
        ),
    )
    balanced_expr = "source_rows = target_rows AND source_nfe = target_nfe AND source_icms = target_icms"
    return daily_df.withColumn("balanced", expr(balanced_expr))


def find_key_gaps(source_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Find consecutive source documents missing from the target, as key ranges to reload."""
    loaded_keys_df = totals_df.select(
        col(KEY).alias("nsu"), lit(1).alias("loaded")
    ).distinct()
    flagged_df = checkpoint_eagerly(
        source_df.select("nsu", "received_at").join(loaded_keys_df, "nsu", "left")
    )
    # Gaps and islands: documents in the same gap share the same running count of loaded documents.
    running_count_df = with_running_aggregates(
        flagged_df, col("nsu"), {"loaded_before": running_sum(col("loaded"))}
    )
    return (
        running_count_df.filter(col("loaded").isNull())
        .groupBy("loaded_before")
        .agg(
            F.min("nsu").alias("first_key"),
            F.max("nsu").alias("last_key"),
            count("*").alias("documents"),
            F.min("received_at").alias("earliest"),
            F.max("received_at").alias("latest"),
        )
        .drop("loaded_before")
    )


def find_missing_keys(source_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Find source rows whose key is missing from the target, shuffling bitmaps instead of rows.

    Each side is aggregated to one 64-bit word per 64 consecutive keys. Words with a missing key
    are materialized so that Spark knows their size and can broadcast them if they are small.
    Unlike a Bloom filter, the result is exact and nothing has to fit on a single executor.
    """
    word_index = shiftright("nsu", 6).alias("word")
    bit_mask = expr("shiftleft(1L, int(nsu & 63))")
    key_bits_df = union_by_name(
        [
            source_df.select(word_index, bit_mask.alias("wanted")),
            totals_df.select(col(KEY).alias("nsu")).select(
                word_index, bit_mask.alias("loaded")
            ),
        ]
    )
    missing_bits = bit_or("wanted").bitwiseAND(
        bitwise_not(coalesce(bit_or("loaded"), lit(0)))
    )
    missing_bitmap_df = (
        key_bits_df.groupBy("word")
        .agg(missing_bits.alias("absent"))
        .filter(col("absent") != 0)
    )
    materialized_df = materialize_to_parquet(
        missing_bitmap_df, new_folder_path(source_df.sparkSession, "missing-keys")
    )
    return (
        source_df.select("nsu", "received_at", word_index)
        .join(materialized_df, "word")
        .filter(col("absent").bitwiseAND(bit_mask) != 0)
        .select("nsu", "received_at")
    )


def trace_document_lineage(
    source_df: DataFrame,
    landing_df: DataFrame,
    documents_df: DataFrame,
    receipts_df: DataFrame,
    totals_df: DataFrame,
) -> DataFrame:
    """Count each source document's occurrences per pipeline stage with one key-only shuffle."""
    landed_df = members(unpack_archives(spread(landing_df), with_content=False))
    keys_by_stage = {
        "source_rows": source_df.select("nsu"),
        "archive_members": landed_df.select(member_key()),
        "staged_rows": documents_df.select(parse_key(key_text(documents_df))),
        "receipt_rows": receipts_df.select(RECEIPT_KEY),
        "target_rows": totals_df.select(KEY),
    }
    occurrences_df = union_by_name(
        keys_df.toDF("nsu").withColumn("station", lit(stage_index))
        for stage_index, keys_df in enumerate(keys_by_stage.values())
    )
    furthest_stage = (
        when(col("target_rows") > 0, "target")
        .when(col("staged_rows") > 0, "staged")
        .when(col("archive_members") > 0, "landed")
        .otherwise("source")
    )
    return (
        occurrences_df.groupBy("nsu")
        .agg(
            *(
                count_if(col("station") == i).alias(name)
                for i, name in enumerate(keys_by_stage)
            )
        )
        .filter(col("source_rows") > 0)
        .drop("source_rows")
        .withColumn("furthest_stage", furthest_stage)
    )


def draw_audit_sample(
    totals_df: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return a reproducible sample of the keys with the lowest SHA-256 in each receipt month.

    Spark applies the rank limit within each task first, so no single task sorts an entire month.
    """
    receipt_month = period_or_unknown(month_name(col(RECEIVED_AT))).alias(
        "receipt_month"
    )
    keys_df = totals_df.select(receipt_month, KEY).distinct()
    hash_window = Window.partitionBy("receipt_month").orderBy(
        sha2(col(KEY).cast("string"), 256)
    )
    sample_df = keys_df.withColumn("draw_no", row_number().over(hash_window)).filter(
        col("draw_no") <= sample_size
    )
    monthly_counts_df = keys_df.groupBy("receipt_month").agg(
        count("*").alias("month_keys")
    )
    return sample_df.join(monthly_counts_df, "receipt_month")
