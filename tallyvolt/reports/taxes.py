"""Exact tax aggregates by period and issuer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
    row_number,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from tallyvolt.functions.times import day_name, month_name, period_or_unknown, year_name
from tallyvolt.functions.values import exact_sum, sum_or_zero
from tallyvolt.layout import AMOUNTS, ICMS, KEY, RECEIVED_AT
from tallyvolt.operators.frames import create_small_df, union_by_name
from tallyvolt.operators.joins import skew_lookup_join
from tallyvolt.storage.workspace import checkpoint_eagerly

TOP_ISSUERS = 10
TRAILING_DAYS = 7

_PERIOD_FORMATTERS = {"day": day_name, "month": month_name, "year": year_name}


def _receipt_day() -> Column:
    return col(RECEIVED_AT).cast("date").alias("receipt_day")


def explode_periods(day: Column, grains: list[str]) -> Column:
    """Explode a date into one (``grain``, ``period``) row for each requested grain."""
    labels = {
        grain: period_or_unknown(formatter(day))
        for grain, formatter in _PERIOD_FORMATTERS.items()
    }
    labels["all"] = lit("all")
    return inline(
        array(
            *(
                struct(lit(grain).alias("grain"), labels[grain].alias("period"))
                for grain in grains
            )
        )
    )


def with_issuer(totals: DataFrame, source: DataFrame, how: str = "inner") -> DataFrame:
    """Look up the source issuer by key. The default inner join drops rows without an issuer."""
    issuers = source.select(col("nsu").alias(KEY), "issuer").filter(
        col("issuer").isNotNull()
    )
    return skew_lookup_join(totals, issuers, KEY, how)


def tax_rollup(totals: DataFrame) -> DataFrame:
    """Roll up row counts, distinct invoices and amount sums by day, month, year and overall.

    The wide rows are pre-aggregated by day. Only the keys are exploded, for the distinct counts.
    """
    periods = explode_periods(col("receipt_day"), ["day", "month", "year", "all"])
    daily_totals = totals.groupBy(_receipt_day()).agg(
        count("*").alias("row_count"),
        *(exact_sum(name).alias(name) for name in AMOUNTS),
    )
    invoice_counts = (
        totals.select(KEY, _receipt_day())
        .select(KEY, periods)
        .groupBy("grain", "period")
        .agg(count_distinct(KEY).alias("invoices"))
    )
    grand_total = create_small_df(
        totals.sparkSession, [("all", "all")], "grain string, period string"
    )
    return (
        union_by_name(
            [
                daily_totals.select(periods, "row_count", *AMOUNTS),
                invoice_counts,
                grand_total,
            ]
        )
        .groupBy("grain", "period")
        .agg(
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("row_count", "invoices")
            ),
            *(F.sum(name).alias(name) for name in AMOUNTS),
        )
    )


def top_issuers_by_month(
    totals: DataFrame, source: DataFrame, top_n: int = TOP_ISSUERS
) -> DataFrame:
    """Return the top issuers by ICMS in each receipt month, with their share of the total."""
    timestamped = totals.select(KEY, RECEIVED_AT, ICMS).filter(
        col(RECEIVED_AT).isNotNull()
    )
    issuer_totals = checkpoint_eagerly(
        with_issuer(timestamped, source)
        .groupBy(month_name(col(RECEIVED_AT)).alias("receipt_month"), "issuer")
        .agg(count("*").alias("row_count"), sum_or_zero(ICMS).alias("icms"))
    )
    rank_window = Window.partitionBy("receipt_month").orderBy(desc("icms"), "issuer")
    ranked = issuer_totals.withColumn("issuer_rank", row_number().over(rank_window))
    monthly_totals = issuer_totals.groupBy("receipt_month").agg(
        F.sum("icms").alias("month_icms")
    )
    share = try_divide(col("icms").cast("double"), col("month_icms").cast("double"))
    return (
        ranked.filter(col("issuer_rank") <= top_n)
        .join(monthly_totals, "receipt_month")
        .select(
            "receipt_month",
            "issuer_rank",
            "issuer",
            "row_count",
            "icms",
            share.alias("share"),
        )
    )


def daily_running_totals(totals: DataFrame) -> DataFrame:
    """Compute ICMS per receipt day, with month-to-date and trailing seven-day totals."""
    daily_totals = (
        totals.filter(col(RECEIVED_AT).isNotNull())
        .groupBy(_receipt_day())
        .agg(count("*").alias("row_count"), sum_or_zero(ICMS).alias("icms"))
    )
    # Also copy each day into the next month's partition so the trailing window can span months.
    receipt_month = trunc("receipt_day", "month")
    exploded = daily_totals.withColumn(
        "month", explode(array(receipt_month, add_months(receipt_month, 1)))
    )
    is_same_month = col("month") == receipt_month
    window = Window.partitionBy("month").orderBy(unix_date("receipt_day"))
    return (
        exploded.withColumns(
            {
                "icms_month_to_date": F.sum(when(is_same_month, col("icms"))).over(
                    window
                ),
                "icms_last_7_days": F.sum("icms").over(
                    window.rangeBetween(1 - TRAILING_DAYS, 0)
                ),
            }
        )
        .filter(is_same_month)
        .drop("month")
    )
