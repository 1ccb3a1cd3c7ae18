"""Load jobs, each run against a sandbox copy of the totals table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StringType, StructField, StructType

from tallyvolt import runs
from tallyvolt.functions.values import sum_or_zero
from tallyvolt.layout import INVOICE_VALUE, ITEMS_SCHEMA, KEY, MODE, TOTALS_SCHEMA
from tallyvolt.operators.batch import (
    build_batch,
    filter_by_mode,
    summarize_staging_by_key,
)
from tallyvolt.operators.conform import conform_documents
from tallyvolt.operators.control import get_eligible_runs, get_latest_runs
from tallyvolt.operators.flatten import flatten_line_items
from tallyvolt.operators.frames import create_small_df
from tallyvolt.operators.scopes import KeyRange
from tallyvolt.plans import load, migrate
from tallyvolt.plans.parallel import run_in_parallel
from tallyvolt.queries.rehearsal import FIRST_KEY, LAST_KEY, LOAD_TIME, JobSandbox
from tallyvolt.sources.database import WAREHOUSE_SETTINGS, Database
from tallyvolt.storage.bucketed import BUCKET, DENSE_BUCKET_WIDTH
from tallyvolt.storage.control_log import ControlLog
from tallyvolt.storage.warehouse import WarehouseTable
from tallyvolt.storage.workspace import scratch, generate_unique_name

CYCLE_LOAD_TIMES = {
    mode: LOAD_TIME.replace(hour=hour) for hour, mode in enumerate(runs.MODES, start=1)
}
BACKLOG_MARK, BACKLOG_SLICES = 5_280_000_001, 6


def _totals_after_load(
    spark: SparkSession, data_dir: str, mode: str, **settings: bool
) -> DataFrame:
    sandbox = JobSandbox(spark, data_dir)
    totals = sandbox.copy_of_totals()
    sandbox.load_job(totals, **settings).run(mode, LOAD_TIME)
    return totals.read()


def load_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load newly staged invoices incrementally and return the totals table."""
    return _totals_after_load(spark, data_dir, runs.INCREMENTAL)


def load_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a time interval and return the totals table."""
    return _totals_after_load(spark, data_dir, runs.INTERVAL)


def load_historical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a range of historical data and return the totals table."""
    return _totals_after_load(spark, data_dir, runs.HISTORICAL)


def load_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the keys on the removal list and return the totals table."""
    return _totals_after_load(spark, data_dir, runs.LIST)


def load_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load directly from the landed tar files and return the totals table."""
    return _totals_after_load(spark, data_dir, runs.INCREMENTAL, from_archives=True)


def load_all_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all eligible modes in order, timestamped an hour apart, and return the totals table."""
    sandbox = JobSandbox(spark, data_dir)
    totals = sandbox.copy_of_totals()
    sandbox.load_job(totals).run_cycle(CYCLE_LOAD_TIMES)
    return totals.read()


def load_modes_concurrently(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all modes concurrently and return the same totals as ``load_all_modes``."""
    sandbox = JobSandbox(spark, data_dir)
    totals = sandbox.copy_of_totals()
    sandbox.load_job(totals).run_together(CYCLE_LOAD_TIMES)
    return totals.read()


def _create_warehouse_table(
    spark: SparkSession, name: str = "tax_totals", schema: StructType = TOTALS_SCHEMA
) -> WarehouseTable:
    database = Database.configured_or_embedded(spark, WAREHOUSE_SETTINGS)
    return WarehouseTable(
        spark, database, f"{name}_{generate_unique_name()[:12]}", schema
    )


def load_into_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load against a warehouse copy of the totals and return the result."""
    sandbox = JobSandbox(spark, data_dir)
    totals = _create_warehouse_table(spark).replace_all(sandbox.snapshot.tax_totals())
    sandbox.load_job(totals).run(runs.INCREMENTAL, LOAD_TIME)
    return totals.read()


def database_create_and_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the totals to a new warehouse table in two batches split by key and read it back."""
    totals_df = JobSandbox(spark, data_dir).snapshot.tax_totals()
    table = _create_warehouse_table(spark)
    table.append(totals_df.filter(col(KEY) <= LAST_KEY))
    table.append(totals_df.filter(col(KEY) > LAST_KEY))
    return table.read()


def line_items_in_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip staged line items through a new warehouse table with text and boolean columns."""
    schema = StructType(
        [StructField(MODE, StringType(), nullable=False), *ITEMS_SCHEMA]
    )
    table = _create_warehouse_table(spark, "line_items", schema)
    table.append(flatten_line_items(JobSandbox(spark, data_dir).snapshot.parsed_docs()))
    return table.read()


def load_strict_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and invalid row count of a strict (all-or-nothing) load per mode.

    Each mode runs against its own copy of the totals table.
    """
    sandbox = JobSandbox(spark, data_dir)
    snapshot = sandbox.snapshot

    def attempt_strict_load(index: int, mode: str) -> tuple[str, str]:
        job = sandbox.load_job(sandbox.copy_of_totals(f"totals-{index}"), strict=True)
        try:
            return mode, job.attempt(mode, LOAD_TIME).outcome
        except load.LoadRefused:
            return mode, "failed"

    latest_runs = get_latest_runs(
        snapshot.run_control().filter(col("cod_rotina") == runs.TOTALS_ROUTINE)
    )
    eligible_modes = (
        get_eligible_runs(latest_runs, snapshot.landing_files())
        .select("cod_tipo_execucao")
        .collect()
    )
    attempts = run_in_parallel(
        spark,
        (
            partial(attempt_strict_load, i, mode)
            for i, (mode,) in enumerate(eligible_modes)
        ),
    )
    outcomes = create_small_df(spark, attempts, f"{MODE} string, outcome string")

    receipt_count = col("receipt_rows")
    document_count = col("documents")
    batch_counts = (
        summarize_staging_by_key(
            conform_documents(snapshot.parsed_docs()), snapshot.receipts()
        )
        .groupBy(MODE)
        .agg(
            F.sum(document_count * receipt_count).alias("batch_rows"),
            F.sum((document_count - col("sound_documents")) * receipt_count).alias(
                "bad_rows"
            ),
        )
    )
    return (
        latest_runs.select(col("cod_tipo_execucao").alias(MODE))
        .join(outcomes, MODE, "left")
        .join(batch_counts, MODE, "left")
        .fillna({"outcome": load.CLOSED, "batch_rows": 0, "bad_rows": 0})
    )


def reload_bucketed_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a historical key range and report the changes per bucket of 10 million keys."""
    sandbox = JobSandbox(spark, data_dir)
    snapshot = sandbox.snapshot
    totals = sandbox.copy_of_totals(width=DENSE_BUCKET_WIDTH, max_folders=1)
    counts_before = totals.count_by_bucket().withColumnRenamed("count", "rows_before")
    documents = filter_by_mode(snapshot.parsed_docs(), runs.HISTORICAL)
    receipts = filter_by_mode(snapshot.receipts(), runs.HISTORICAL)
    with scratch(spark) as scratch_space:
        batch = scratch_space.keep(build_batch(documents, receipts, LOAD_TIME))
        reload_counts = totals.reload(batch, KeyRange(FIRST_KEY, LAST_KEY))
    changes = create_small_df(
        spark,
        ((bucket, *counts) for bucket, counts in reload_counts.by_bucket.items()),
        f"{BUCKET} bigint, deleted bigint, inserted bigint",
    )
    return (
        counts_before.join(changes, BUCKET, "full")
        .join(
            totals.count_by_bucket().withColumnRenamed("count", "rows_after"),
            BUCKET,
            "full",
        )
        .fillna(0)
        .withColumn("rewritten", col("deleted") + col("inserted") > 0)
    )


def migrate_full_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new totals table with one row per valid source document."""
    sandbox = JobSandbox(spark, data_dir)
    totals = sandbox.table("totals")
    migrate.migrate(sandbox.snapshot.source_docs(), totals, sandbox.reports, LOAD_TIME)
    return totals.read()


def catch_up_in_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backlog in slices, reporting the table's row count and total value after each."""
    sandbox = JobSandbox(spark, data_dir)
    totals = sandbox.copy_of_totals()
    slice_results = migrate.catch_up(
        lambda key_range: key_range.matches(sandbox.snapshot.source_docs()),
        totals,
        ControlLog(spark, f"{sandbox.folder}/control"),
        sandbox.reports,
        BACKLOG_MARK,
        BACKLOG_SLICES,
        LOAD_TIME,
    )
    rows = []
    for result in slice_results:
        table_stats = totals.read().agg(count("*"), sum_or_zero(INVOICE_VALUE)).first()
        rows.append(
            (
                result.number,
                result.lo,
                result.hi,
                result.documents,
                result.deleted,
                result.inserted,
                *table_stats,
            )
        )
    return create_small_df(
        spark,
        rows,
        "round_no int, lo bigint, hi bigint, documents bigint, deleted bigint, inserted bigint,"
        " table_rows bigint, table_nfe decimal(38,2)",
    )
