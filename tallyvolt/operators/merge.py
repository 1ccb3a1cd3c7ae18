"""Deduplicate, backfill and reconcile rows of the totals table by key."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    get,
    least,
    lit,
    struct,
    when,
    zip_with,
)

from tallyvolt.functions.times import timestamp_literal
from tallyvolt.functions.values import amount_names
from tallyvolt.layout import (
    AMOUNTS,
    KEY,
    LOADED_AT,
    RECEIVED_AT,
    TAX_REFORM_AMOUNTS,
    TOTALS_COLUMNS,
)
from tallyvolt.operators.conform import sound
from tallyvolt.operators.joins import skew_lookup_join


def repeated_keys(totals: DataFrame) -> DataFrame:
    """Return the keys that have more than one row."""
    return totals.groupBy(KEY).count().filter(col("count") > 1).select(KEY)


def keep_newest(totals: DataFrame) -> DataFrame:
    """Keep one row per key: greatest load time, then receipt time, then amounts; nulls lowest."""
    latest_row = F.max(struct(LOADED_AT, RECEIVED_AT, *AMOUNTS)).alias("newest")
    return (
        totals.groupBy(KEY)
        .agg(latest_row)
        .select(KEY, "newest.*")
        .select(*TOTALS_COLUMNS)
    )


def lacks_reform_amounts() -> Column:
    """Return whether all IBS and CBS amounts are null."""
    return coalesce(*TAX_REFORM_AMOUNTS).isNull()


def extract_reform_amounts(conformed_df: DataFrame) -> DataFrame:
    """Return the key and the IBS and CBS amounts of valid documents that have at least one."""
    reform_df = sound(conformed_df).filter(~lacks_reform_amounts())
    return reform_df.select(KEY, struct(*TAX_REFORM_AMOUNTS).alias("reform"))


def fill_reform_amounts(
    totals: DataFrame, reform_df: DataFrame, load_time: datetime
) -> DataFrame:
    """Backfill rows with no IBS or CBS amounts from ``reform_df`` and update their load time."""
    joined_df = skew_lookup_join(totals, reform_df, KEY, "left").withColumn(
        "fills", lacks_reform_amounts() & col("reform").isNotNull()
    )
    updates = {name: col(f"reform.{name}") for name in TAX_REFORM_AMOUNTS}
    updates[LOADED_AT] = timestamp_literal(load_time)
    return joined_df.withColumns(
        {
            name: when(col("fills"), value).otherwise(col(name))
            for name, value in updates.items()
        }
    ).select(*TOTALS_COLUMNS)


def compare_with_source(conformed_source_df: DataFrame, totals: DataFrame) -> DataFrame:
    """Reconcile source and target by key, adding ``target_rows``, ``verdict`` and ``first_difference``.

    The verdict is the first match among orphan, unsound, missing, different, duplicated and equal.
    Before the full outer join, each key's target rows are aggregated to their min and max amount
    arrays. All other rows sort between these two, so none can differ from the source any earlier.
    """
    amounts = array(*AMOUNTS)
    target_df = totals.groupBy(KEY).agg(
        count("*").alias("target_rows"),
        F.min(amounts).alias("least"),
        F.max(amounts).alias("greatest"),
    )

    def find_first_mismatch(target_col: str) -> Column:
        matches = zip_with(
            amounts, target_col, lambda source, target: source.eqNullSafe(target)
        )
        return when(
            ~amounts.eqNullSafe(col(target_col)), array_position(matches, False)
        )

    verdict = (
        when(col("is_sound").isNull(), "orphan")
        .when(~col("is_sound"), "unsound")
        .when(col("target_rows") == 0, "missing")
        .when(col("mismatch").isNotNull(), "different")
        .when(col("target_rows") > 1, "duplicated")
        .otherwise("equal")
    )
    mismatch_col_name = get(amount_names(), (col("mismatch") - 1).cast("int"))
    return (
        conformed_source_df.join(target_df, KEY, "full")
        .withColumns(
            {
                "target_rows": coalesce("target_rows", lit(0)),
                "mismatch": least(
                    find_first_mismatch("least"), find_first_mismatch("greatest")
                ),
            }
        )
        .withColumn("verdict", verdict)
        .withColumn(
            "first_difference", when(col("verdict") == "different", mismatch_col_name)
        )
        .drop("least", "greatest", "mismatch")
    )
