"""Tax reports, estimates and models over the loaded totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyvolt.reports import estimates, issuers, profiles, standing, taxes, volume
from tallyvolt.sources.snapshot import Snapshot


def tax_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up all 24 tax totals by receipt day, month and year, with a grand total."""
    return taxes.tax_rollup(Snapshot(spark, data_dir).tax_totals())


def top_issuers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 issuers by ICMS for each receipt month."""
    snapshot = Snapshot(spark, data_dir)
    return taxes.top_issuers_by_month(snapshot.tax_totals(), snapshot.source_docs())


def taxes_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum invoice value and ICMS by month and issuer.

    Cancelled, replaced and resent invoices are reported separately.
    """
    snapshot = Snapshot(spark, data_dir)
    return standing.summarize_taxes_by_standing(
        snapshot.tax_totals(), snapshot.source_for_parsing()
    )


def daily_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ICMS per receipt day, with month-to-date and rolling 7-day totals."""
    return taxes.daily_running_totals(Snapshot(spark, data_dir).tax_totals())


def approx_daily_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count receipts and estimate distinct documents per day, per month and overall."""
    return estimates.approx_daily_distinct(Snapshot(spark, data_dir).receipts())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each loaded amount column."""
    return estimates.approx_amount_quantiles(Snapshot(spark, data_dir).tax_totals())


def fit_icms_by_issuer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each issuer's effective ICMS rate and count its outlier invoices."""
    snapshot = Snapshot(spark, data_dir)
    return issuers.fit_icms_by_issuer(snapshot.tax_totals(), snapshot.source_docs())


def score_unusual_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every loaded invoice by how anomalous its totals are for its issuer."""
    snapshot = Snapshot(spark, data_dir)
    return issuers.score_invoice_anomalies(
        snapshot.tax_totals(), snapshot.source_docs()
    )


def cluster_tax_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the loaded invoices into six tax profiles."""
    return profiles.cluster_tax_profiles(Snapshot(spark, data_dir).tax_totals())


def forecast_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily document counts for the last four weeks with a forecast from earlier days."""
    return volume.forecast_daily_volume(Snapshot(spark, data_dir).source_docs())
