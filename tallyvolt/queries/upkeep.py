"""Maintenance and export jobs for the totals table, each run in a sandbox on a stored copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyvolt import runs
from tallyvolt.operators.batch import build_keyed_batch, filter_by_mode
from tallyvolt.plans import export, maintenance
from tallyvolt.queries.rehearsal import LOAD_TIME, JobSandbox


def upsert_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newly staged invoices by key and return the resulting totals."""
    sandbox = JobSandbox(spark, data_dir)
    documents = filter_by_mode(sandbox.snapshot.parsed_docs(), runs.INCREMENTAL)
    receipts = filter_by_mode(sandbox.snapshot.receipts(), runs.INCREMENTAL)
    totals = sandbox.copy_of_totals()
    maintenance.upsert(totals, build_keyed_batch(documents, receipts, LOAD_TIME))
    return totals.read()


def deduplicate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the totals, keeping the latest row for each key."""
    totals = JobSandbox(spark, data_dir).copy_of_totals()
    maintenance.deduplicate(totals)
    return totals.read()


def repair_by_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload missing, duplicate and stale keys from the source and return the totals."""
    sandbox = JobSandbox(spark, data_dir)
    totals = sandbox.copy_of_totals()
    maintenance.repair(
        totals, sandbox.snapshot.source_docs(), sandbox.reports, LOAD_TIME
    )
    return totals.read()


def backfill_reform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the IBS and CBS columns of older rows from the source and return the totals."""
    sandbox = JobSandbox(spark, data_dir)
    totals = sandbox.copy_of_totals()
    maintenance.backfill_reform_columns(
        totals, sandbox.snapshot.source_docs(), LOAD_TIME
    )
    return totals.read()


def export_monthly_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger (one row per amount), partitioned by month, and read it back."""
    sandbox = JobSandbox(spark, data_dir)
    path = f"{sandbox.folder}/ledger"
    return export.export_monthly_ledger(sandbox.snapshot.tax_totals(), path)
