"""Control log queries: run eligibility, delete scopes and failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyvolt.audits import gates, history
from tallyvolt.functions.control import log_name, sanitize_error
from tallyvolt.operators import control
from tallyvolt.queries.rehearsal import JobSandbox
from tallyvolt.sources.snapshot import Snapshot
from tallyvolt.storage.control_log import ControlLog


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event for each routine and mode."""
    return control.get_latest_runs(Snapshot(spark, data_dir).run_control())


def eligible_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routines and modes that are currently eligible to run."""
    snapshot = Snapshot(spark, data_dir)
    latest_events = control.get_latest_runs(
        snapshot.run_control().drop("cod_acao", "dsc_erro")
    )
    return control.get_eligible_runs(latest_events, snapshot.landing_files())


def gate_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run eligibility, blocking reason and pending input for each routine and mode."""
    snapshot = Snapshot(spark, data_dir)
    return gates.get_run_eligibility(snapshot.run_control(), snapshot.landing_files())


def resolve_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each event's delete scope from its mode and keys."""
    resolved = control.resolve_scope(Snapshot(spark, data_dir).run_control())
    return resolved.select("run_seq", *control.RUN_KEY_COLUMNS, "kind", "lo", "hi")


def sanitize_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each raw job error's log name and sanitized description for the control log."""
    job_file = col("job_file")
    return (
        Snapshot(spark, data_dir)
        .job_errors()
        .select(
            "error_id",
            log_name(job_file).alias("log_name"),
            sanitize_error(job_file, col("error_message")).alias("dsc_erro"),
        )
    )


def record_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every raw job error to a sandbox copy of the control log and return the result."""
    sandbox = JobSandbox(spark, data_dir)
    control_log = ControlLog(spark, f"{sandbox.folder}/control")
    control_log.table.replace_all(sandbox.snapshot.run_control())
    control_log.record_errors(sandbox.snapshot.job_errors())
    return control_log.read()


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive failures per routine and mode, with the event that ended each streak."""
    return history.find_failure_streaks(Snapshot(spark, data_dir).run_control())


def loaded_range_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key ranges covered by each routine's successful runs and the gaps between them."""
    return history.loaded_range_coverage(Snapshot(spark, data_dir).run_control())
