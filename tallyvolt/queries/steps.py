"""Queries that run each load step on its own, over its full input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyvolt import runs
from tallyvolt.layout import AMOUNTS, KEY, MODE, RECEIVED_AT
from tallyvolt.operators import batch, conform, flatten, scopes
from tallyvolt.queries.rehearsal import FIRST_KEY, LAST_KEY, LOAD_TIME
from tallyvolt.sources.snapshot import Snapshot
from tallyvolt.storage.workspace import checkpoint_eagerly


def flatten_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each staged document's key and tax totals as raw strings and add a load time."""
    flattened = flatten.flatten_totals(Snapshot(spark, data_dir).parsed_docs())
    return batch.add_load_time(flattened.select(MODE, KEY, *AMOUNTS), LOAD_TIME)


def flatten_by_field_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the header fields declared in the field map from each staged document."""
    snapshot = Snapshot(spark, data_dir)
    mapping = flatten.read_mapping(snapshot.field_map(), "header")
    return flatten.flatten_to_fields(snapshot.parsed_docs(), mapping)


def flatten_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the line items of the staged invoices into a typed child table."""
    return flatten.flatten_line_items(Snapshot(spark, data_dir).parsed_docs())


def conform_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each staged document to the target types and flag whether it is valid to load."""
    conformed = conform.conform_documents(Snapshot(spark, data_dir).parsed_docs())
    return conformed.select(MODE, KEY, *AMOUNTS, "invalid_amounts", "is_sound")


def join_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each staged document with a valid key to its receipts, even if otherwise invalid."""
    snapshot = Snapshot(spark, data_dir)
    documents = snapshot.parsed_docs()
    conformed = conform.conform_documents(documents)
    joined = batch.join_receipts(conformed, snapshot.receipts(), documents)
    return batch.drop_join_columns(joined).select(
        MODE, KEY, "key_text", "is_sound", RECEIVED_AT, "folder_no"
    )


def build_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rows that each mode's load would append."""
    snapshot = Snapshot(spark, data_dir)
    return batch.build_batch(
        snapshot.parsed_docs(), snapshot.receipts(), LOAD_TIME, MODE
    )


def receipt_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and the earliest and latest receipt time of each mode's batch."""
    snapshot = Snapshot(spark, data_dir)
    conformed = conform.conform_documents(snapshot.parsed_docs())
    return batch.compute_receipt_bounds(
        batch.summarize_staging_by_key(conformed, snapshot.receipts())
    )


def delete_key_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals outside a key range (lower bound exclusive, upper bound inclusive)."""
    return scopes.delete_key_range(
        Snapshot(spark, data_dir).tax_totals(), FIRST_KEY, LAST_KEY
    )


def delete_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals outside the receipt time range of the interval-mode batch."""
    snapshot = Snapshot(spark, data_dir)
    conformed = conform.conform_documents(
        batch.filter_by_mode(snapshot.parsed_docs(), runs.INTERVAL)
    )
    key_summary = batch.summarize_staging_by_key(
        conformed, batch.filter_by_mode(snapshot.receipts(), runs.INTERVAL)
    )
    bounds = (
        batch.compute_receipt_bounds(key_summary)
        .select("min_received", "max_received")
        .first()
    )
    return scopes.delete_time_range(snapshot.tax_totals(), *(bounds or (None, None)))


def delete_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals excluding the keys on the removal list."""
    snapshot = Snapshot(spark, data_dir)
    removal_ids = batch.filter_by_mode(snapshot.removal_ids(), runs.LIST)
    return scopes.delete_id_list(snapshot.tax_totals(), removal_ids)


def reload_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a key range of the totals with the historical batch, without using a stored table."""
    snapshot = Snapshot(spark, data_dir)
    documents = batch.filter_by_mode(snapshot.parsed_docs(), runs.HISTORICAL)
    receipts = batch.filter_by_mode(snapshot.receipts(), runs.HISTORICAL)
    historical_batch = checkpoint_eagerly(
        batch.build_batch(documents, receipts, LOAD_TIME)
    )
    return scopes.reload_slice(
        snapshot.tax_totals(), historical_batch, scopes.KeyRange(FIRST_KEY, LAST_KEY)
    )
