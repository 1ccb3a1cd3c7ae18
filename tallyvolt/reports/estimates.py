"""Approximate aggregates from mergeable per-task sketches, in one pass with minimal shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    posexplode,
    shiftright,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from tallyvolt.functions.values import amount_names
from tallyvolt.layout import AMOUNTS, MONEY, RECEIPT_KEY, RECEIVED_AT
from tallyvolt.reports.taxes import explode_periods

PERCENTS = (50, 90, 99)
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 10_000
# A sketch of 2**14 entries is exact up to that many keys and accurate to within 0.8% above it.
SKETCH_LG_NOM_ENTRIES = 14

_MAX_EXACT_DOUBLE_INT = 2**53


def approx_daily_distinct(receipts: DataFrame) -> DataFrame:
    """Count receipt rows and estimate distinct keys per day, per month and overall.

    A theta sketch keeps the smallest hashes, so duplicates and row order don't affect the estimate.
    """
    daily_sketches = (
        receipts.dropna(subset=[RECEIPT_KEY, RECEIVED_AT])
        .groupBy(col(RECEIVED_AT).cast("date").alias("day"))
        .agg(
            count("*").alias("receipt_rows"),
            theta_sketch_agg(RECEIPT_KEY, SKETCH_LG_NOM_ENTRIES).alias("keys"),
        )
    )
    merged_sketch = theta_union_agg("keys", SKETCH_LG_NOM_ENTRIES)
    return (
        daily_sketches.select(
            explode_periods(col("day"), ["day", "month", "all"]), "receipt_rows", "keys"
        )
        .groupBy("grain", "period")
        .agg(
            F.sum("receipt_rows").alias("receipt_rows"),
            theta_sketch_estimate(merged_sketch).alias("approx_keys"),
        )
    )


def approx_amount_quantiles(totals: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of each amount column with non-null values.

    Each quantile is an actual input value. The sketch stores doubles, which can only represent even
    integers beyond 2**53. To keep cent precision, the excess over that limit is doubled before
    aggregation and halved afterwards.
    """
    amounts = totals.select(
        posexplode(array(*AMOUNTS)).alias("place", "amount")
    ).dropna()
    cents = (col("amount") * 100).cast("long")
    probabilities = [percent / 100 for percent in PERCENTS]
    column_quantiles = amounts.groupBy("place").agg(
        count("*").alias("value_count"),
        percentile_approx(
            cents + _excess(cents), probabilities, QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile = col("quantile")
    decoded_cents = quantile - shiftright(_excess(quantile), 1)
    return column_quantiles.select(
        "*", posexplode("quantiles").alias("nth", "quantile")
    ).select(
        amount_names()[col("place")].alias("column_name"),
        lit(list(PERCENTS))[col("nth")].alias("percent"),
        "value_count",
        (decoded_cents.cast("decimal(20,0)") / 100).cast(MONEY).alias("approx_amount"),
    )


def _excess(value: Column) -> Column:
    limit = lit(_MAX_EXACT_DOUBLE_INT)
    return value - greatest(-limit, least(limit, value))
