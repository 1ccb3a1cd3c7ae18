"""Audit the run history in the control log for failure streaks and key range coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from tallyvolt import runs
from tallyvolt.operators.control import RUN_KEY_COLUMNS, resolve_scope
from tallyvolt.operators.ordered import (
    reverse_order,
    running_max,
    running_min,
    with_running_aggregates,
)
from tallyvolt.storage.workspace import checkpoint_eagerly


def find_failure_streaks(control_df: DataFrame) -> DataFrame:
    """Find streaks of consecutive failures per routine and mode, and the event that ended each."""
    is_failed = col("sts_rotina").eqNullSafe(runs.FAILED)
    error = when(is_failed, col("dsc_erro")).alias("error")
    events_df = control_df.select(*RUN_KEY_COLUMNS, "run_seq", "sts_rotina", error)
    non_failure_event = when(~is_failed, struct("run_seq", "sts_rotina"))
    # Failures belong to the same streak if they share the same next non-failure event.
    with_next_event_df = with_running_aggregates(
        events_df,
        reverse_order(col("run_seq")),
        {"next": running_min(non_failure_event)},
        by=RUN_KEY_COLUMNS,
    )
    return (
        with_next_event_df.filter(is_failed)
        .groupBy(
            *RUN_KEY_COLUMNS,
            col("next.run_seq").alias("next_seq"),
            col("next.sts_rotina").alias("next_status"),
        )
        .agg(
            F.min("run_seq").alias("first_seq"),
            F.max("run_seq").alias("last_seq"),
            count("*").alias("failures"),
            max_by("error", "run_seq").alias("last_error"),
        )
        .select(
            "first_seq",
            *RUN_KEY_COLUMNS,
            "last_seq",
            "failures",
            "last_error",
            "next_seq",
            "next_status",
        )
    )


def loaded_range_coverage(control_df: DataFrame) -> DataFrame:
    """Merge the key ranges of each routine's successful runs and report the gap before each."""
    partition_cols, lo = ["cod_rotina"], col("lo")
    ranges_df = (
        resolve_scope(control_df.filter(col("sts_rotina") == runs.SUCCEEDED))
        .filter(lo < col("hi"))
        .groupBy(*partition_cols, "lo")
        .agg(F.max("hi").alias("hi"), count("*").alias("runs"))
    )
    with_max_hi_df = checkpoint_eagerly(
        with_running_aggregates(
            ranges_df, lo, {"reach": running_max(col("hi"))}, partition_cols
        )
    )
    # A range starts a new merged range if it begins above the upper bound of all earlier ranges.
    is_new_range = coalesce(lo > col("reach"), lit(True))
    with_start_df = with_running_aggregates(
        with_max_hi_df,
        lo,
        {"opened_at": running_max(when(is_new_range, lo))},
        partition_cols,
    )
    merged_lo = when(is_new_range, lo).otherwise(col("opened_at"))
    return with_start_df.groupBy(*partition_cols, merged_lo.alias("lo")).agg(
        F.max("hi").alias("hi"),
        F.sum("runs").alias("runs"),
        F.max(when(is_new_range, lo - col("reach"))).alias("hole_before"),
    )
