"""Ingestion from the source database to staging: archiving, unpacking and parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    sha2,
    substring_index,
    when,
)

from tallyvolt import runs
from tallyvolt.layout import (
    AMOUNT_PATHS,
    INVOICE_ID_PATH,
    ISSUER_NAME_PATH,
    ITEMS,
    KEY_TEXT,
    MODE,
    NOTES_PATH,
    RECEIPT_KEY,
    RECEIPT_STATUS,
    RECEIVED_AT,
)
from tallyvolt.operators import archives
from tallyvolt.operators.flatten import invoice_field
from tallyvolt.operators.frames import spread
from tallyvolt.operators.xml import parse_documents
from tallyvolt.plans import extract, retire, stage
from tallyvolt.queries.rehearsal import JobSandbox
from tallyvolt.sources.landing import list_archives
from tallyvolt.sources.snapshot import Snapshot
from tallyvolt.sources.staging import StagingArea

_HEADER_PATHS = {
    "invoice_id": INVOICE_ID_PATH,
    "issuer_name": ISSUER_NAME_PATH,
    "notes": NOTES_PATH,
}


def _null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def _field_columns(paths: dict[str, str]) -> list[Column]:
    return [
        _null_if_empty(invoice_field(path)).alias(name) for name, path in paths.items()
    ]


def list_waiting_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pending archives in the landing area per mode: count, size and timestamps."""
    return list_archives(Snapshot(spark, data_dir).landing_files())


def unpack_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the landed tar files into one row per XML file, skipping corrupt portions."""
    sandbox = JobSandbox(spark, data_dir)
    return stage.unpack_to_table(sandbox.snapshot.landing_files(), sandbox.reports)


def damaged_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed tar files that cannot be fully read and must be resent."""
    landing = spread(Snapshot(spark, data_dir).landing_files())
    return archives.find_corrupt_archives(
        archives.unpack_archives(landing, with_content=False)
    )


def parse_source_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source document's main fields as trimmed strings, or its raw XML if malformed."""
    return extract_main_fields(Snapshot(spark, data_dir).source_for_parsing())


def extract_main_fields(source: DataFrame) -> DataFrame:
    """Extract the ``parse_source_xml`` fields from any DataFrame with ``nsu`` and ``xml_text``."""
    paths = [*_HEADER_PATHS.values(), f"{ITEMS}[]._nItem", *AMOUNT_PATHS.values()]
    is_malformed = col("malformed")
    item_count = coalesce(array_size(invoice_field(ITEMS)), lit(0))
    return parse_documents(source, paths=paths).select(
        "nsu",
        is_malformed,
        _null_if_empty(col(KEY_TEXT)).alias("key_text"),
        *_field_columns(_HEADER_PATHS),
        when(~is_malformed, item_count).alias("item_count"),
        *_field_columns(AMOUNT_PATHS),
        when(is_malformed, col("xml_text")).alias("corrupt_text"),
    )


def stage_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the landed archives and read back the key and amounts of every member."""
    sandbox = JobSandbox(spark, data_dir)
    staging = StagingArea(spark, f"{sandbox.folder}/staging")
    staged = stage.stage_archives(
        sandbox.snapshot.landing_files(), staging, sandbox.reports
    )
    return staged.select(
        "file_path",
        "member_no",
        MODE,
        "malformed",
        _null_if_empty(col(KEY_TEXT)).alias("key_text"),
        *_field_columns(AMOUNT_PATHS),
    )


def retire_loaded_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tar files are retired as fully loaded and why the others are retained."""
    sandbox = JobSandbox(spark, data_dir)
    landing = sandbox.snapshot.landing_files()
    totals = sandbox.snapshot.tax_totals()
    archive_lists = StagingArea(spark, f"{sandbox.folder}/staging").archive_lists
    return retire.retire_loaded_archives(
        landing, totals, archive_lists, sandbox.reports
    )


def extract_to_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the full source to tar files and return every member joined to its receipt."""
    sandbox = JobSandbox(spark, data_dir)
    staging = StagingArea(spark, f"{sandbox.folder}/staging")
    extract.extract_to_archives(
        sandbox.snapshot.source_docs(), staging, runs.HISTORICAL
    )
    members = extract.read_landed_members(staging, runs.HISTORICAL).select(
        "nsu",
        "member_name",
        "size_bytes",
        sha2("content", 256).alias("sha256"),
        substring_index("file_path", "/", -1).alias("archive_name"),
    )
    receipts = staging.scan_receipts(runs.HISTORICAL).withColumnRenamed(
        RECEIPT_KEY, "nsu"
    )
    return members.join(receipts, "nsu", "left").select(
        "nsu",
        "member_name",
        "size_bytes",
        "sha256",
        RECEIVED_AT,
        RECEIPT_STATUS,
        "archive_name",
    )
