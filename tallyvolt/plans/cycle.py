"""One migration cycle: extract a key range, stage it, request its load, and load it.

Cycles run sequentially on the same folders. Each reads only its own archives and receipts, which
its load consumes. A cycle interrupted at any point can be completed by rerunning it.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tallyvolt import runs
from tallyvolt.operators.scopes import KeyRange
from tallyvolt.plans.extract import extract_to_archives
from tallyvolt.plans.inputs import FolderInputs
from tallyvolt.plans.load import CLOSED, LoadJob
from tallyvolt.plans.reporting import RunFolder
from tallyvolt.plans.stage import stage_pending_archives
from tallyvolt.sources.staging import StagingArea
from tallyvolt.storage.control_log import RunControl
from tallyvolt.storage.files import FileSystemClient
from tallyvolt.storage.target import Target


@dataclass(frozen=True)
class CycleReport:
    """The load outcome and the extract and load counts for the keys in ``(lo, hi]``."""

    mode: str
    lo: int
    hi: int
    outcome: str
    receipts: int = 0
    deleted: int = 0
    inserted: int = 0
    set_aside: int = 0


@dataclass(frozen=True)
class Cycle:
    """Loads documents through ``staging`` into ``target`` and writes a report under ``reports``."""

    staging: StagingArea
    target: Target
    control: RunControl
    reports: str
    mode: str = runs.INCREMENTAL
    routine: int = runs.TOTALS_ROUTINE

    def run(
        self,
        source_df: DataFrame | None,
        lo: int,
        hi: int,
        load_time: datetime | None = None,
    ) -> CycleReport:
        """Replace the target rows with keys in ``(lo, hi]`` with those from the source.

        Without a source, only data that has already landed is loaded. After a failure, further runs
        are blocked and nothing is extracted until a restart is recorded in run control.
        """
        if self.mode not in runs.RANGE_MODES or not 0 <= lo <= hi < 10**18:
            raise ValueError(
                "a cycle needs a range mode, and rising keys of at most 18 digits"
            )
        spark = self.staging.spark
        run_folder = RunFolder(spark, self.reports, "cycle", self.mode)
        last_request = self.control.requests(self.routine, [self.mode]).get(self.mode)
        if last_request and not last_request.allows_start:
            return _write_report(CycleReport(self.mode, lo, hi, CLOSED), run_folder)

        inputs = FolderInputs(self.staging)
        receipt_count = 0
        with run_folder.failures_recorded(self.control, self.routine, self.mode):
            inputs.settle(self.mode, self.target)
            if source_df is not None:
                documents_df = KeyRange(lo, hi, "nsu").matches(source_df)
                receipt_count = extract_to_archives(
                    documents_df, self.staging, self.mode
                ).receipts
            stage_pending_archives(self.staging, self.reports, self.mode)
            self.control.record_success(self.routine, self.mode, (lo, hi))
        job = LoadJob(
            spark, inputs, self.target, self.control, self.reports, routine=self.routine
        )
        load_report = job.run(self.mode, load_time)
        counts = (
            receipt_count,
            load_report.deleted,
            load_report.inserted,
            load_report.set_aside,
        )
        return _write_report(
            CycleReport(self.mode, lo, hi, load_report.outcome, *counts), run_folder
        )


def _write_report(report: CycleReport, run_folder: RunFolder) -> CycleReport:
    path = f"{run_folder.path}/report.json"
    FileSystemClient(run_folder.spark, path).write_text(
        path, json.dumps(asdict(report))
    )
    return report
