"""Sandbox for running jobs on stored copies of a snapshot's tables without modifying it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from tallyvolt.plans.inputs import SnapshotInputs
from tallyvolt.plans.load import LoadJob
from tallyvolt.sources.snapshot import Snapshot
from tallyvolt.storage.bucketed import BucketedTable
from tallyvolt.storage.control_log import ControlLog
from tallyvolt.storage.target import Target
from tallyvolt.storage.workspace import new_folder_path

# A fixed load time and key range make sandbox runs reproducible.
LOAD_TIME = datetime(2026, 1, 15)
FIRST_KEY, LAST_KEY = 5_020_000_001, 5_170_000_001


class JobSandbox:
    """An isolated job environment that reads from a snapshot and writes to a new directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.snapshot = Snapshot(spark, data_dir)
        self.folder = new_folder_path(spark, "rehearsal")
        self.reports = f"{self.folder}/reports"

    def table(self, name: str, **settings: int | str) -> BucketedTable:
        """Return a handle to a sandbox table that has not been created yet."""
        return BucketedTable(self.spark, f"{self.folder}/{name}", **settings)

    def copy_of_totals(self, name: str = "totals", **settings: int) -> BucketedTable:
        """Copy the snapshot's totals into a new sandbox table."""
        return self.table(name, **settings).replace_all(self.snapshot.tax_totals())

    def control_log(self) -> ControlLog:
        """Return a control log that appends new events after those in the snapshot."""
        return ControlLog(
            self.spark, f"{self.folder}/control", self.snapshot.run_control()
        )

    def load_job(self, target: Target, **settings: bool) -> LoadJob:
        """Create a job that loads from the snapshot into the target table."""
        inputs = SnapshotInputs(self.snapshot)
        return LoadJob(
            self.spark, inputs, target, self.control_log(), self.reports, **settings
        )
