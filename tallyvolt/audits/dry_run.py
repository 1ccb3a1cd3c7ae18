"""Preview each mode's reload of the totals table independently, ignoring run eligibility."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from tallyvolt import runs
from tallyvolt.functions.values import amount_names
from tallyvolt.layout import AMOUNTS, KEY, LOADED_AT, MODE
from tallyvolt.operators.batch import filter_by_mode, compute_receipt_bounds
from tallyvolt.operators.conform import sound
from tallyvolt.operators.control import get_latest_runs, requests, resolve_scope
from tallyvolt.operators.frames import create_small_df, union_by_name
from tallyvolt.operators.scopes import Scope
from tallyvolt.storage.workspace import checkpoint_eagerly


def get_planned_scopes(
    control_df: DataFrame, bounds_df: DataFrame, removal_ids_df: DataFrame, routine: int
) -> dict[str, Scope]:
    """Return the scope of each known mode that has a non-empty batch and valid control keys."""
    requests_by_mode = requests(control_df, routine, list(runs.MODES))
    batches = bounds_df.filter(
        col(MODE).isin(list(requests_by_mode)) & (col("batch_rows") > 0)
    ).collect()
    return {
        batch[MODE]: request.scope(
            batch.min_received,
            batch.max_received,
            filter_by_mode(removal_ids_df, batch[MODE]),
        )
        for batch in batches
        if (request := requests_by_mode[batch[MODE]]).kind != runs.REJECTED
    }


def _keys_in_scope(totals_df: DataFrame, scopes: dict[str, Scope]) -> DataFrame:
    """Return the mode and key of every in-scope row, pushing each scope down to its own scan."""
    empty_df = create_small_df(
        totals_df.sparkSession, [], f"{MODE} string, {KEY} bigint"
    )
    matched_dfs = (
        scope.matches(totals_df).select(lit(mode).alias(MODE), KEY)
        for mode, scope in scopes.items()
    )
    return union_by_name([empty_df, *matched_dfs])


def count_planned_changes(
    control_df: DataFrame,
    key_summary_df: DataFrame,
    removal_ids_df: DataFrame,
    totals_df: DataFrame,
    routine: int = runs.TOTALS_ROUTINE,
) -> DataFrame:
    """Count the rows that each mode's load would delete and insert.

    ``key_summary_df`` is the output of ``summarize_staging_by_key``.
    """
    bounds_df = checkpoint_eagerly(compute_receipt_bounds(key_summary_df))
    scopes = get_planned_scopes(control_df, bounds_df, removal_ids_df, routine)
    scope_counts_df = (
        _keys_in_scope(totals_df, scopes)
        .groupBy(MODE)
        .agg(count("*").alias("in_scope"))
    )
    modes_df = resolve_scope(
        get_latest_runs(control_df.filter(col("cod_rotina") == routine))
    ).select(col("cod_tipo_execucao").alias(MODE), "kind")
    batch_rows = coalesce("batch_rows", lit(0))
    is_skipped = (batch_rows == 0) | (col("kind") == runs.REJECTED)
    return (
        modes_df.join(bounds_df, MODE, "left")
        .join(scope_counts_df, MODE, "left")
        .select(
            MODE,
            is_skipped.alias("skipped"),
            totals_df.agg(count("*")).scalar().alias("rows_before"),
            coalesce("in_scope", lit(0)).alias("deleted"),
            when(is_skipped, 0).otherwise(batch_rows).alias("inserted"),
        )
        .withColumn("rows_after", col("rows_before") - col("deleted") + col("inserted"))
    )


def find_reload_side_effects(
    control_df: DataFrame,
    key_summary_df: DataFrame,
    removal_ids_df: DataFrame,
    totals_df: DataFrame,
    routine: int = runs.TOTALS_ROUTINE,
) -> DataFrame:
    """Find keys that a reload would delete without reinserting, or duplicate outside its scope."""
    staged_df = checkpoint_eagerly(key_summary_df)
    scopes = get_planned_scopes(
        control_df, compute_receipt_bounds(staged_df), removal_ids_df, routine
    )
    inserts_df = staged_df.filter(col(MODE).isin(list(scopes))).select(
        MODE, KEY, (col("sound_documents") * col("receipt_rows")).alias("arriving")
    )
    changes_df = (
        union_by_name(
            [
                _keys_in_scope(totals_df, scopes).withColumn("leaving", lit(1)),
                inserts_df,
            ]
        )
        .groupBy(MODE, KEY)
        .agg(F.sum("leaving").alias("leaving"), F.sum("arriving").alias("arriving"))
        .fillna(0)
    )
    existing_counts_df = totals_df.groupBy(KEY).agg(count("*").alias("rows_before"))
    retained_rows = col("rows_before") - col("leaving")
    effect = when((retained_rows == 0) & (col("arriving") == 0), "lost").when(
        (retained_rows > 0) & (col("arriving") > 0), "piled_up"
    )
    return (
        changes_df.join(existing_counts_df, KEY)
        .select(
            MODE,
            KEY,
            effect.alias("effect"),
            "rows_before",
            (retained_rows + col("arriving")).alias("rows_after"),
        )
        .filter(col("effect").isNotNull())
    )


def build_change_feed(conformed_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Return each amount that differs between a key's staged document and its latest target row.

    If a key has several candidate rows, the one with the highest amounts in column order is used.
    """
    amounts = array(*AMOUNTS)
    latest_record = F.max(struct(LOADED_AT, amounts.alias("amounts")))
    old_df = totals_df.groupBy(KEY).agg(latest_record["amounts"].alias("old"))
    new_df = sound(conformed_df).groupBy(KEY).agg(F.max(amounts).alias("new"))
    zipped_amounts = arrays_zip(
        amount_names().alias("column_name"),
        col("old").alias("old_value"),
        col("new").alias("new_value"),
    )
    difference = coalesce("new_value", lit(0)) - coalesce("old_value", lit(0))
    return (
        old_df.join(new_df, KEY)
        .filter(col("old") != col("new"))
        .select(KEY, inline(zipped_amounts))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .withColumn("difference", difference.cast("decimal(18,2)"))
    )
