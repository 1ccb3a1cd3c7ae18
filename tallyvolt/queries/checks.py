"""Data quality checks for the source, the staging area and the totals table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyvolt import runs
from tallyvolt.audits import dry_run, layout_drift, malformed, source, staging, target
from tallyvolt.layout import KEY
from tallyvolt.operators.batch import filter_by_mode, summarize_staging_by_key
from tallyvolt.operators.conform import conform_documents, conform_source
from tallyvolt.operators.merge import compare_with_source
from tallyvolt.sources.snapshot import Snapshot


def _summarize_staging_by_key(snapshot: Snapshot) -> DataFrame:
    return summarize_staging_by_key(
        conform_documents(snapshot.parsed_docs()), snapshot.receipts()
    )


def rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged values that the target would reject, with the rejection reason."""
    return staging.find_rejected_values(
        conform_documents(Snapshot(spark, data_dir).parsed_docs())
    )


def profile_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staged amount column per mode: blank and invalid counts, range and sum."""
    return staging.profile_amounts(Snapshot(spark, data_dir).parsed_docs())


def unmatched_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents without receipts, receipts without documents, and keys with join fan-out."""
    return staging.find_unmatched_staging_keys(
        _summarize_staging_by_key(Snapshot(spark, data_dir))
    )


def resent_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged invoices that were received under more than one key."""
    return staging.find_resent_invoices(Snapshot(spark, data_dir).parsed_docs())


def items_against_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged invoices whose line items do not sum to the invoice total."""
    return staging.find_item_total_mismatches(Snapshot(spark, data_dir).parsed_docs())


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each mode's load would delete and insert."""
    snapshot = Snapshot(spark, data_dir)
    return dry_run.count_planned_changes(
        snapshot.run_control(),
        _summarize_staging_by_key(snapshot),
        snapshot.removal_ids(),
        snapshot.tax_totals(),
    )


def reload_side_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that each mode's load would permanently delete or duplicate."""
    snapshot = Snapshot(spark, data_dir)
    return dry_run.find_reload_side_effects(
        snapshot.run_control(),
        _summarize_staging_by_key(snapshot),
        snapshot.removal_ids(),
        snapshot.tax_totals(),
    )


def reload_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of every amount that a historical reload would change."""
    snapshot = Snapshot(spark, data_dir)
    conformed = conform_documents(
        filter_by_mode(snapshot.parsed_docs(), runs.HISTORICAL)
    )
    return dry_run.build_change_feed(conformed, snapshot.tax_totals())


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the totals table."""
    return target.find_duplicate_keys(Snapshot(spark, data_dir).tax_totals())


def reconcile_source_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source with the target for every key present in either."""
    snapshot = Snapshot(spark, data_dir)
    conformed = conform_source(snapshot.source_for_parsing())
    comparison = compare_with_source(conformed, snapshot.tax_totals())
    return comparison.select(KEY, "verdict", "target_rows", "first_difference")


def reconcile_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target row counts and sums per receipt day."""
    snapshot = Snapshot(spark, data_dir)
    conformed = conform_source(snapshot.source_for_parsing())
    return target.reconcile_daily_totals(conformed, snapshot.tax_totals())


def find_key_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive source documents that are missing from the target."""
    snapshot = Snapshot(spark, data_dir)
    return target.find_key_gaps(snapshot.source_docs(), snapshot.tax_totals())


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source documents that are missing from the target."""
    snapshot = Snapshot(spark, data_dir)
    return target.find_missing_keys(snapshot.source_docs(), snapshot.tax_totals())


def document_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pipeline stage that each source document has reached."""
    snapshot = Snapshot(spark, data_dir)
    return target.trace_document_lineage(
        snapshot.source_docs(),
        snapshot.landing_files(),
        snapshot.parsed_docs(),
        snapshot.receipts(),
        snapshot.tax_totals(),
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible audit sample of 20 loaded invoices per receipt month."""
    return target.draw_audit_sample(Snapshot(spark, data_dir).tax_totals())


def late_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source documents whose receipt time is over a day behind that of a lower key."""
    return source.find_late_documents(Snapshot(spark, data_dir).source_docs())


def slice_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the source into 32 key ranges of equal row count for extraction or backfill."""
    return source.compute_slice_bounds(Snapshot(spark, data_dir).source_docs())


def replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each invoice to its original by following replacement links."""
    links = source.get_replacement_links(Snapshot(spark, data_dir).source_for_parsing())
    return source.resolve_replacement_chains(links)


def malformed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unparseable source documents with their issuer, error and error location."""
    documents = Snapshot(spark, data_dir).source_for_parsing()
    return malformed.find_malformed_documents(
        documents.select("nsu", "issuer", "xml_text")
    )


def xml_path_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every element and attribute path in the source XML and whether it is mapped."""
    snapshot = Snapshot(spark, data_dir)
    return layout_drift.profile_xml_paths(
        snapshot.source_for_parsing(), snapshot.field_map()
    )
