"""Validate approximations against exact results, and models against baselines on holdout data."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import pairwise
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tallyvolt import layout
from tallyvolt.queries import figures
from tallyvolt.reports import estimates, issuers, profiles, volume
from tests import brute_force, samples
from tests.compare import assert_rows

TABLE_FIXTURES = ["odd_tables", "empty_tables", "medium_tables"]


@pytest.fixture(params=TABLE_FIXTURES)
def data_dir(request):
    return request.getfixturevalue(request.param)


def make_totals_df(spark, rows):
    return samples.frame(spark, layout.TOTALS_SCHEMA, rows)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    rows = brute_force.table(data_dir, "tax_totals")
    values = {
        name: sorted(r[name] for r in rows if r[name] is not None)
        for name in layout.AMOUNTS
    }
    quantiles = figures.approx_amount_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 3 * sum(map(bool, values.values()))
    for name, percent, count, amount in quantiles:
        min_rank = bisect_left(values[name], amount) + 1
        max_rank = bisect_right(values[name], amount)
        tolerance = 0.001 * count + 1
        assert count == len(values[name]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percent / 100 <= max_rank + tolerance


def test_approx_quantiles_preserve_decimals_beyond_double_precision(spark):
    large_amounts = {
        "vlr_tot_nfe": "99999999999999.99",
        "vlr_tot_icms": "-99999999999999.97",
    }
    quantiles_df = estimates.approx_amount_quantiles(
        make_totals_df(spark, [samples.total(1, **large_amounts)])
    )
    expected = [(name, Decimal(text)) for name, text in large_amounts.items()]
    assert_rows(quantiles_df.select("column_name", "approx_amount"), expected * 3)


def test_approx_distinct_is_exact_at_low_cardinality(spark, data_dir):
    keys_by_period = defaultdict(list)
    for row in brute_force.table(data_dir, "receipts"):
        if row["cod_nsu"] is not None and (ts := row["dat_recebimento_es"]):
            for period in (
                ("day", f"{ts:%Y-%m-%d}"),
                ("month", f"{ts:%Y-%m}"),
                ("all", "all"),
            ):
                keys_by_period[period].append(row["cod_nsu"])
    expected = [
        (*period, len(keys), len(set(keys))) for period, keys in keys_by_period.items()
    ]
    assert_rows(figures.approx_daily_distinct(spark, data_dir), expected)


def test_approx_distinct_is_close_at_high_cardinality_and_ignores_duplicates(spark):
    day = expr("timestampadd(DAY, int(id % 2), TIMESTAMP_NTZ '2025-01-31 12:00:00')")
    receipts_df = (
        spark.range(200_000)
        .select("id", day)
        .toDF(layout.RECEIPT_KEY, layout.RECEIVED_AT)
    )
    without_duplicates, with_duplicates = (
        {
            row.period: row.approx_keys
            for row in estimates.approx_daily_distinct(df).collect()
        }
        for df in (
            receipts_df.coalesce(1),
            receipts_df.union(receipts_df.limit(70_000)).repartition(5),
        )
    )
    assert without_duplicates == with_duplicates
    for period, estimate in without_duplicates.items():
        assert estimate == pytest.approx(
            200_000 if period == "all" else 100_000, rel=0.05
        )


def assert_good_profiles(profiles_df):
    rows = sorted(profiles_df.collect(), key=lambda row: (row.icms_share, row.id_nf3e))
    if not rows:
        return
    points = np.array([row[1:4] for row in rows])
    labels = np.array([row.cluster_no for row in rows])
    centroids = {row.cluster_no: np.array(row[5:]) for row in rows}
    assert set(centroids) <= set(range(6))
    squared_distances = ((points - [centroids[label] for label in labels]) ** 2).sum(1)
    for label, centroid in centroids.items():
        assert (squared_distances <= ((points - centroid) ** 2).sum(1) + 1e-15).all()
        assert np.linalg.norm(points[labels == label].mean(0) - centroid) <= 0.005
    baseline_groups = [group for group in np.array_split(points, 6) if len(group)]
    assert (
        squared_distances.sum()
        <= sum(((group - group.mean(0)) ** 2).sum() for group in baseline_groups)
        + 1e-20
    )


def test_clustering_beats_equal_size_baseline_and_is_independent_of_partitioning(
    spark, data_dir
):
    profiles_df = figures.cluster_tax_profiles(spark, data_dir)
    assert_good_profiles(profiles_df)
    totals_df = samples.frame(
        spark, layout.TOTALS_SCHEMA, brute_force.table(data_dir, "tax_totals")
    )
    assert sorted(
        profiles.cluster_tax_profiles(totals_df.repartition(5)).collect()
    ) == sorted(profiles_df.collect())


@pytest.mark.parametrize("cents", [[7], [1, 1, 2, 3, 3], range(3_000)])
def test_clustering_handles_few_or_nearly_identical_invoices(spark, cents):
    rows = [
        samples.total(
            key, vlr_tot_nfe="1000000", vlr_tot_icms=Decimal(icms_cents) / 100
        )
        for key, icms_cents in enumerate(cents)
    ]
    profiles_df = profiles.cluster_tax_profiles(make_totals_df(spark, rows))
    assert profiles_df.count() == len(cents)
    assert_good_profiles(profiles_df)


def compute_forecast_and_baseline_mae(forecast, timestamps):
    counts = Counter(ts.date() for ts in timestamps if ts)
    holdout_days = [max(counts) - timedelta(offset) for offset in range(28)]
    predicted = {row.receipt_day: row.predicted for row in forecast}
    assert {(row.receipt_day, row.actual) for row in forecast} == {
        (d, counts[d]) for d in holdout_days
    }
    assert len(forecast) == 28 and min(predicted.values()) >= 0
    lookback_days = [holdout_days[-1] - timedelta(offset) for offset in range(1, 57)]
    baseline = {
        d: mean(counts[past] for past in lookback_days if past.weekday() == d.weekday())
        for d in holdout_days
    }
    return [
        mean(abs(predictions[day] - counts[day]) for day in holdout_days)
        for predictions in (predicted, baseline)
    ]


def test_forecast_mae_is_within_tolerance_of_weekday_mean_baseline(spark, data_dir):
    timestamps = [
        row["received_at"] for row in brute_force.table(data_dir, "source_docs")
    ]
    forecast = figures.forecast_daily_volume(spark, data_dir).collect()
    assert bool(forecast) == any(timestamps)
    if forecast:
        forecast_mae, baseline_mae = compute_forecast_and_baseline_mae(
            forecast, timestamps
        )
        assert forecast_mae <= 1.25 * baseline_mae + 0.5


def test_forecast_learns_month_end_seasonality_despite_outlier_without_leakage(spark):
    days = [datetime(2025, 1, 1) + timedelta(offset) for offset in range(365)]
    base_volume = {day: 120 if day.weekday() < 5 else 40 for day in days}
    timestamps = [
        day
        for day in days
        for _ in range(base_volume[day] * (5 if day.day > 26 else 4) // 4)
    ]
    timestamps += [datetime(2025, 3, 12)] * 15_000

    def run_forecast(receipt_times):
        source_df = samples.frame(
            spark, layout.SOURCE_SCHEMA, ({"received_at": ts} for ts in receipt_times)
        )
        return sorted(volume.forecast_daily_volume(source_df).collect())

    original = run_forecast(timestamps)
    with_holdout_spike = run_forecast(timestamps + [days[-3]] * 500)
    forecast_mae, baseline_mae = compute_forecast_and_baseline_mae(original, timestamps)
    assert forecast_mae < baseline_mae / 2
    assert [row.predicted for row in original] == [
        row.predicted for row in with_holdout_spike
    ]


def test_forecast_extends_past_last_receipt_date(spark):
    days = [datetime(2025, 1, 1) + timedelta(offset) for offset in range(70)]
    source_df = samples.frame(
        spark, layout.SOURCE_SCHEMA, ({"received_at": day} for day in days * 3)
    )
    future_days = [days[-1].date() + timedelta(offset) for offset in range(1, 29)]
    assert_rows(
        volume.forecast_daily_volume(source_df, future_days[-1]),
        [(d, 0, 3.0) for d in future_days],
    )


def test_injected_anomalies_rank_first_with_expected_reason(spark):
    rng = random.Random(3)
    rates = {"low": Decimal("0.12"), "high": Decimal("0.25")}
    issuer_by_key = {key: rng.choice(list(rates)) for key in range(600)} | {
        0: "low",
        1: "low",
    }

    def make_invoice(key, value=None, rate=None, pis_share=Decimal("0.013")):
        value = value or Decimal(rng.randrange(8_000, 60_000)) / 100
        rate = rate or rates[issuer_by_key[key]]
        amounts = {layout.ICMS: value * rate, layout.PIS: value * pis_share}
        amounts |= {layout.INVOICE_VALUE: value, layout.ICMS_BASE: value}
        return samples.total(
            key, **{name: round(amount, 2) for name, amount in amounts.items()}
        )

    anomalies = [
        make_invoice(0, rate=rates["high"]),
        make_invoice(1, value=Decimal(9_000_000)),
        make_invoice(2, pis_share=Decimal("0.2")),
    ]
    rows = [*anomalies, *map(make_invoice, range(600)), samples.total(999)]
    source_df = samples.frame(
        spark,
        layout.SOURCE_SCHEMA,
        ({"nsu": key, "issuer": issuer} for key, issuer in issuer_by_key.items()),
    )
    scored_df = issuers.score_invoice_anomalies(make_totals_df(spark, rows), source_df)
    assert_rows(
        scored_df.filter("audit_rank <= 3").select("id_nf3e", "main_reason"),
        [(0, "icms_rate"), (1, "invoice_value"), (2, "pis_share")],
    )


def test_each_key_has_one_anomaly_score_and_matching_rank(spark, data_dir):
    scored_rows = figures.score_unusual_invoices(spark, data_dir).collect()
    keys = {row["id_nf3e"] for row in brute_force.table(data_dir, "tax_totals")}
    assert sorted(row.id_nf3e for row in scored_rows) == sorted(keys)
    negated_scores = sorted(-row.score for row in scored_rows)
    assert all(
        row.audit_rank == bisect_left(negated_scores, -row.score) + 1
        for row in scored_rows
    )


def test_anomaly_scores_do_not_saturate_and_vary_smoothly_with_issuer_size(spark):
    def make_invoice(key, pis):
        return samples.total(key, **{layout.INVOICE_VALUE: "100", layout.PIS: pis})

    rows = [make_invoice(key, "1.30") for key in range(500)]
    rows += [make_invoice(500, "2000"), make_invoice(501, "2000000000")]
    issuer_by_key = dict.fromkeys(range(502), "large")
    for size in range(9, 15):
        rows += [make_invoice(1_000 * size + n, "9") for n in range(size)]
        issuer_by_key |= {1_000 * size + n: f"with {size}" for n in range(size)}
    source_df = samples.frame(
        spark,
        layout.SOURCE_SCHEMA,
        ({"nsu": key, "issuer": issuer} for key, issuer in issuer_by_key.items()),
    )
    scored_rows = issuers.score_invoice_anomalies(
        make_totals_df(spark, rows), source_df
    ).collect()
    ranks, scores = (
        {row[0]: row[name] for row in scored_rows} for name in ("audit_rank", "score")
    )
    assert (ranks[501], ranks[500]) == (1, 2)
    scores_by_size = [scores[1_000 * size] for size in range(9, 15)]
    assert all(
        0.8 * previous < current < previous
        for previous, current in pairwise(scores_by_size)
    )


def test_forecast_learns_monthly_peak_from_old_history(spark):
    days = [datetime(2022, 12, 1) + timedelta(offset) for offset in range(1_100)]
    peak_days = {day for day in days[:700] if day.day == 15}
    timestamps = [day for day in days for _ in range(90 if day in peak_days else 30)]
    source_df = samples.frame(
        spark, layout.SOURCE_SCHEMA, ({"received_at": ts} for ts in timestamps)
    )
    forecast = {
        row[0].day: row.predicted
        for row in volume.forecast_daily_volume(source_df).collect()
    }
    assert forecast[15] > 2 * forecast[16]
