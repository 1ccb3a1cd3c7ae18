"""Per-issuer baselines and invoice anomaly detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    first,
    greatest,
    lit,
    log10,
    log1p,
    percentile,
    signum,
    sqrt,
    struct,
    when,
)

from tallyvolt.layout import COFINS, ICMS, ICMS_BASE, INVOICE_VALUE, KEY, PIS
from tallyvolt.operators.joins import skew_lookup_join
from tallyvolt.operators.ordered import (
    reverse_order,
    running_sum,
    with_running_aggregates,
)
from tallyvolt.reports.taxes import with_issuer
from tallyvolt.storage.workspace import checkpoint_eagerly

MAX_TRAINING_BASE = 1_000_000
OUTLIER_THRESHOLD_RATIO = 0.05

# Sample size at which an issuer's quartiles for a feature get the same weight as the global ones.
SHRINKAGE_PRIOR_COUNT = 4
# Interquartile range of a normal distribution, in standard deviations.
_IQR_TO_STDDEV_DIVISOR = 1.349
# Standard deviation floor per feature. Most of an issuer's invoices have identical rates, so
# without it a one-cent rounding difference would have an infinite z-score.
_MIN_STDDEV = {
    "invoice_value": 0.3,
    "icms_rate": 0.01,
    "taxed_share": 0.1,
    "pis_share": 0.005,
    "cofins_share": 0.015,
}
# Features are log-scaled and rounded to three decimals for fitting. This bounds their cardinality,
# and therefore the memory an exact median needs, however many invoices an issuer has.
_DECIMALS = 3
_QUARTILES = [0.25, 0.5, 0.75]
_SCORE_STEPS = 1_000


def fit_icms_by_issuer(totals: DataFrame, source: DataFrame) -> DataFrame:
    """Fit a least-squares ICMS rate for each issuer and count its outlier invoices.

    The sums are exact decimals, so the rate does not depend on how the rows are partitioned.
    """
    base, tax = col(ICMS_BASE), col(ICMS)
    eligible = totals.filter(
        (base > 0) & (base <= MAX_TRAINING_BASE) & tax.between(0, base)
    )
    training = checkpoint_eagerly(
        with_issuer(eligible.select(KEY, base, tax), source).drop(KEY)
    )
    rate = F.sum(base * tax).cast("double") / F.sum(base * base).cast("double")
    rates = training.groupBy("issuer").agg(rate.alias("rate"))
    is_outlier = F.abs(tax - col("rate") * base) > OUTLIER_THRESHOLD_RATIO * base
    return (
        skew_lookup_join(training, rates, "issuer")
        .groupBy("issuer")
        .agg(
            count("*").alias("train_rows"),
            first("rate").alias("rate"),
            count_if(is_outlier).alias("stray_rows"),
        )
    )


def score_invoice_anomalies(totals: DataFrame, source: DataFrame) -> DataFrame:
    """Rank loaded invoices by how far their value and tax rates deviate from the issuer baseline.

    ``score`` is the distance from the issuer's medians, in robust standard deviations, and
    ``main_reason`` is the feature that contributes most. A key with several rows gets its highest
    score. ``audit_rank`` is 1 for the highest score; ties share a rank.
    """
    features = checkpoint_eagerly(
        with_issuer(_extract_features(totals), source, "left")
    )
    sum_of_squares = aggregate(
        "deviations", lit(0.0), lambda acc, x: acc + x["size"] ** 2
    )
    row_score = struct(
        F.round(sqrt(sum_of_squares) * _SCORE_STEPS).cast("long").alias("steps"),
        array_max("deviations")["feature"].alias("main_reason"),
    )
    scored = checkpoint_eagerly(
        _with_robust_z_scores(features)
        .groupBy(KEY, "issuer")
        .agg(F.max(row_score).alias("worst"))
        .select(KEY, "issuer", "worst.*")
    )
    scaled_score = col("steps")
    ranks = with_running_aggregates(
        scored.groupBy(scaled_score).count(),
        reverse_order(scaled_score),
        {"ahead": running_sum(col("count"))},
    )
    return skew_lookup_join(scored, ranks, "steps").select(
        KEY,
        "issuer",
        (scaled_score / _SCORE_STEPS).alias("score"),
        when(scaled_score > 0, col("main_reason")).alias("main_reason"),
        (col("ahead") + 1).alias("audit_rank"),
    )


def _extract_features(totals: DataFrame) -> DataFrame:
    """Compute each invoice's anomaly features. Taxes that do not apply are null and not scored."""
    value, base, icms, pis, cofins = (
        col(name).cast("double")
        for name in (INVOICE_VALUE, ICMS_BASE, ICMS, PIS, COFINS)
    )

    def log_ratio(numerator: Column, denominator: Column) -> Column:
        """Return the signed log1p of the ratio, which leaves typical ratios almost unchanged."""
        ratio = numerator / when(denominator != 0, denominator).otherwise(0.01)
        return when(numerator != 0, signum(ratio) * log1p(F.abs(ratio)))

    return totals.select(
        KEY,
        (signum(value) * log10(1 + F.abs(value))).alias("invoice_value"),
        when((base != 0) & (icms == 0), 0.0)
        .otherwise(log_ratio(icms, base))
        .alias("icms_rate"),
        log_ratio(base, value).alias("taxed_share"),
        log_ratio(pis, value).alias("pis_share"),
        log_ratio(cofins, value).alias("cofins_share"),
    )


def _with_robust_z_scores(features: DataFrame) -> DataFrame:
    """Add each feature's absolute robust z-score relative to the issuer baseline."""
    global_quartiles = _compute_global_quartiles(features)
    issuer_stats = features.groupBy("issuer").agg(
        *(
            struct(
                percentile(F.round(name, _DECIMALS), _QUARTILES).alias("quartiles"),
                (count(name) / (count(name) + SHRINKAGE_PRIOR_COUNT)).alias("trust"),
            ).alias(f"own_{name}")
            for name in _MIN_STDDEV
        )
    )

    def compute_z_score(name: str) -> Column:
        stats = col(f"own_{name}")
        q1, median, q3 = (
            prior + coalesce(stats["trust"] * (stats["quartiles"][i] - prior), lit(0.0))
            for i, prior in enumerate(
                global_quartiles.get(name, [0.0] * len(_QUARTILES))
            )
        )
        stddev = greatest((q3 - q1) / _IQR_TO_STDDEV_DIVISOR, lit(_MIN_STDDEV[name]))
        z_score = coalesce(F.abs(col(name) - median) / stddev, lit(0.0))
        return struct(z_score.alias("size"), lit(name).alias("feature"))

    joined = skew_lookup_join(features, issuer_stats, "issuer", "left")
    return joined.withColumn("deviations", array(*map(compute_z_score, _MIN_STDDEV)))


def _compute_global_quartiles(features: DataFrame) -> dict[str, list[float]]:
    """Compute each feature's quartiles from its distinct values, weighted by frequency."""
    values = features.unpivot([], list(_MIN_STDDEV), "feature", "value").dropna()
    counts = values.groupBy(
        "feature", F.round("value", _DECIMALS).alias("value")
    ).count()
    quartiles = percentile("value", _QUARTILES, col("count"))
    return dict(counts.groupBy("feature").agg(quartiles).collect())
