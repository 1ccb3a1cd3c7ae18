"""Daily document volume forecasts, used to size upcoming loads and detect incomplete ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    dayofmonth,
    dayofweek,
    expr,
    floor,
    greatest,
    least,
    lit,
    median,
)

from tallyvolt.operators.frames import create_small_df
from tallyvolt.storage.workspace import checkpoint_eagerly

HORIZON_DAYS = 28
LEVEL_DAYS = 56
DAYS_PER_YEAR = 364
# Baseline document count at which a day-of-month effect is shrunk to half its observed size.
SHRINKAGE_PRIOR_DOCUMENTS = 300

_FORECAST_SCHEMA = "receipt_day date, actual bigint, predicted double"


def forecast_daily_volume(source: DataFrame, until: date | None = None) -> DataFrame:
    """Return actual and predicted daily document counts for the four weeks ending on ``until``.

    The model is fitted on earlier days only. ``until`` defaults to the latest day with documents,
    giving a backtest that reveals low-volume days. Set it four weeks later to forecast ahead.

    Each prediction is the weekday's level over the eight weeks before the horizon, times a
    day-of-month effect, because billing peaks around month boundaries. The effect is a median over
    all earlier months, so a one-day outage or spike does not recur in every month's forecast.
    """
    day = col("receipt_day")
    daily_counts = checkpoint_eagerly(
        source.filter(col("received_at").isNotNull())
        .groupBy(col("received_at").cast("date").alias("receipt_day"))
        .agg(count("*").alias("actual"))
    )
    first_day, last_day = daily_counts.agg(F.min(day), F.max(day)).first()
    if last_day is None:
        return create_small_df(source.sparkSession, [], _FORECAST_SCHEMA)

    age, end_date = col("age"), until or last_day
    history_days = max((end_date - first_day).days - HORIZON_DAYS + 1, LEVEL_DAYS)
    calendar = checkpoint_eagerly(
        source.sparkSession.range(-HORIZON_DAYS, history_days, numPartitions=1)
        .select(col("id").cast("int").alias("age"))
        .withColumn("receipt_day", date_sub(lit(end_date), age + HORIZON_DAYS))
        .join(daily_counts, "receipt_day", "left")
        .fillna({"actual": 0})
        .withColumns({"weekday": dayofweek(day), "day_of_month": dayofmonth(day)})
    )
    history = calendar.filter((age >= 0) & (day >= lit(first_day)))
    effects = _estimate_day_of_month_effects(history)
    days_with_effects = calendar.join(effects, "day_of_month", "left").fillna(
        {"effect": 1.0}
    )
    weekday_levels = (
        days_with_effects.filter(age.between(0, LEVEL_DAYS - 1))
        .groupBy("weekday")
        .agg(
            (F.sum("actual") / F.sum(col("effect").cast("decimal(24,8)"))).alias(
                "level"
            )
        )
    )
    predicted = col("level").cast("double") * col("effect")
    horizon = days_with_effects.filter(age < 0).join(weekday_levels, "weekday")
    return horizon.select(day, "actual", predicted.alias("predicted"))


def _estimate_day_of_month_effects(history: DataFrame) -> DataFrame:
    """Estimate a multiplicative seasonal effect for each day of the month.

    Each day is compared with its weekday's median in the same year, as volumes drift over time.
    """
    history_with_year = history.withColumn("year", floor(col("age") / DAYS_PER_YEAR))
    baselines = history_with_year.groupBy("year", "weekday").agg(
        median("actual").alias("usual")
    )
    ratio = col("actual") / col("usual")
    # Use the value closest to 1 (no effect) between the lower and upper medians. Averaging them
    # would give a single spike in two months of history half the weight.
    median_sql = "percentile_disc(0.5) WITHIN GROUP (ORDER BY ratio {})"
    lower = expr(median_sql.format("ASC"))
    upper = expr(median_sql.format("DESC"))
    observed_effect = greatest(lower, least(upper, lit(1.0))) - 1
    volume_weight = F.sum("usual") / (F.sum("usual") + SHRINKAGE_PRIOR_DOCUMENTS)
    # A single month is not enough to distinguish monthly seasonality from noise.
    sample_size_weight = (count("*") - 1) / count("*")
    return (
        history_with_year.join(baselines.filter(col("usual") > 0), ["year", "weekday"])
        .withColumn("ratio", ratio)
        .groupBy("day_of_month")
        .agg((1 + observed_effect * volume_weight * sample_size_weight).alias("effect"))
    )
