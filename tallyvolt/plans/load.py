"""Load job: replace a slice of the totals table with the invoices staged for a mode.

1. Check preconditions: the mode's last run allows a new one, and an unconsumed archive exists.
2. Build the batch: join valid documents to their receipts and materialize the result once.
3. Resolve the delete scope: a key range, the batch's receipt time range, or a removal list.
4. Reload: atomically delete the scope, append the batch and mark the input as consumed.

A load records its failures in run control. The scheduler records success and chooses the next
keys, since that requires knowledge of the upstream and downstream stages.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from threading import Event

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyvolt import runs
from tallyvolt.layout import AMOUNT_PATHS, KEY, RECEIPT_KEY, RECEIVED_AT
from tallyvolt.operators.archives import find_corrupt_archives, members
from tallyvolt.operators.batch import select_totals_columns, join_receipts
from tallyvolt.operators.conform import conform_documents, sound, get_invalid_documents
from tallyvolt.operators.control import LoadRequest
from tallyvolt.operators.scopes import Scope
from tallyvolt.plans.inputs import InputBatch, LoadInputs
from tallyvolt.plans.parallel import run_in_parallel, together
from tallyvolt.plans.reporting import CORRUPT_ARCHIVES, QUARANTINE, RunFolder
from tallyvolt.storage.control_log import RunControl
from tallyvolt.storage.target import PendingReload, Target, IdempotencyMarker
from tallyvolt.storage.workspace import ScratchDir, scratch

log = logging.getLogger(__name__)

JOB_NAME = "load_totals"

LOADED = "loaded"
CLOSED = "closed"
EMPTY = "empty"
KEYS_REJECTED = "keys_rejected"
ALREADY_LOADED = "already_loaded"


class LoadRefused(ValueError):
    """The batch or its control record failed validation. The table was not modified."""


@dataclass(frozen=True)
class LoadReport:
    """Result of a load. Only the ``loaded`` outcome modifies the table.

    A ``closed`` outcome includes a ``reason`` that distinguishes an idle mode from a blocked one.
    """

    mode: str
    outcome: str
    deleted: int = 0
    inserted: int = 0
    set_aside: int = 0
    folder: str | None = None
    reason: str | None = None


@dataclass(frozen=True)
class _PreparedLoad:
    report: LoadReport
    batch: DataFrame | None = None
    scope: Scope | None = None
    delivery: InputBatch | None = None


@dataclass(frozen=True)
class LoadJob:
    """Loads ``inputs`` into ``target``, writing reports and logs under ``reports``.

    By default, invalid documents are quarantined and rejected control keys end the load with a
    warning. A ``strict`` load is all-or-nothing: it fails if the keys are rejected or any row in
    the batch has an invalid amount. With ``from_archives``, the job parses the landed tar files
    directly instead of reading staged documents.
    """

    spark: SparkSession
    inputs: LoadInputs
    target: Target
    control: RunControl
    reports: str
    strict: bool = False
    from_archives: bool = False
    routine: int = runs.TOTALS_ROUTINE

    def run(
        self,
        mode: str = runs.INCREMENTAL,
        load_time: datetime | None = None,
        run_id: str | None = None,
    ) -> LoadReport:
        """Load one mode.

        Folder input is loaded exactly once, even across retries and crashes. For any input type,
        a ``run_id`` already committed to the table is not applied again.
        """
        return self.attempt(runs.require_known(mode), load_time, run_id)

    def attempt(
        self, mode: str, load_time: datetime | None = None, run_id: str | None = None
    ) -> LoadReport:
        """Like ``run``, for a control log mode. An unknown mode fails if it has rows to load."""
        with self._begun(mode, load_time, run_id) as commit:
            return commit()

    def run_cycle(
        self, load_times: Mapping[str, datetime | None], run_id: str | None = None
    ) -> list[LoadReport]:
        """Load the modes sequentially in the given order, stopping at the first failure."""
        modes = [runs.require_known(mode) for mode in load_times]
        return [self.attempt(mode, load_times[mode], run_id) for mode in modes]

    def run_together(
        self, load_times: Mapping[str, datetime | None], run_id: str | None = None
    ) -> list[LoadReport]:
        """Load the modes concurrently, with the same result as ``run_cycle``.

        Loads are prepared in parallel and committed in the given order. A failing mode does not
        block the others; the first error is raised after all of them finish.
        """
        modes = [runs.require_known(mode) for mode in load_times]
        done_events = [Event() for _ in modes]

        def load_mode(index: int, mode: str) -> LoadReport:
            try:
                with self._begun(mode, load_times[mode], run_id) as commit:
                    for event in done_events[:index]:
                        event.wait()
                    return commit()
            finally:
                done_events[index].set()

        return run_in_parallel(
            self.spark,
            (partial(load_mode, *indexed_mode) for indexed_mode in enumerate(modes)),
        )

    @contextmanager
    def _begun(
        self, mode: str, load_time: datetime | None, run_id: str | None
    ) -> Iterator[Callable[[], LoadReport]]:
        """Prepare a load without making it visible to readers, and yield its commit function."""
        marker = (
            IdempotencyMarker(f"{JOB_NAME}/{self.routine}/{mode}", run_id)
            if run_id
            else None
        )
        folder = RunFolder(self.spark, self.reports, JOB_NAME, mode)
        with (
            folder.failures_recorded(self.control, self.routine, mode),
            scratch(self.spark) as scratch_dir,
        ):
            self.inputs.settle(mode, self.target)
            if marker and self.target.has(marker):
                prepared = _PreparedLoad(LoadReport(mode, ALREADY_LOADED))
            else:
                prepared = self._prepare(mode, load_time, folder, scratch_dir)
            if prepared.batch is None:
                yield partial(_log_report, prepared.report)
            else:
                with self.target.begin_reload(
                    prepared.batch, prepared.scope
                ) as pending_reload:
                    yield partial(self._finished, prepared, pending_reload, marker)

    def _finished(
        self,
        prepared: _PreparedLoad,
        pending_reload: PendingReload,
        marker: IdempotencyMarker | None,
    ) -> LoadReport:
        report = prepared.report
        try:
            counts = pending_reload.commit(marker, prepared.delivery.claim())
        except Exception:
            # If the target is unavailable, the next load resolves the claim.
            with suppress(Exception):
                self.inputs.settle(report.mode, self.target)
            raise
        self.inputs.settle(report.mode, self.target)
        if not counts.inserted:
            return _log_report(replace(report, outcome=ALREADY_LOADED))
        changes = {"deleted": counts.deleted, "inserted": counts.inserted}
        return _log_report(replace(report, outcome=LOADED, **changes))

    def _prepare(
        self,
        mode: str,
        load_time: datetime | None,
        folder: RunFolder,
        scratch_dir: ScratchDir,
    ) -> _PreparedLoad:
        request = self.control.requests(self.routine, [mode]).get(mode)
        can_start = request and request.allows_start
        if not (
            input_batch := can_start
            and self.inputs.waiting(mode, self.from_archives, scratch_dir)
        ):
            return _PreparedLoad(
                LoadReport(mode, CLOSED, reason=self._why_closed(mode, request))
            )
        if request.kind == runs.REJECTED and not self.strict:
            return _PreparedLoad(LoadReport(mode, KEYS_REJECTED))

        documents_df, receipts_df = (
            self._documents(input_batch, folder, scratch_dir),
            input_batch.receipts(),
        )
        key_observation = Observation()
        key_bounds = (F.min(KEY).alias("low"), F.max(KEY).alias("high"))
        conformed_df = scratch_dir.keep(
            conform_documents(documents_df).observe(key_observation, *key_bounds)
        )
        # Delivered folders may hold years of receipts, so prune the scan to the batch's key range.
        min_key, max_key = (key or 0 for key in key_observation.get.values())
        receipts_df = receipts_df.filter(col(RECEIPT_KEY).between(min_key, max_key))
        eligible_df = (
            conformed_df.filter(col(KEY).isNotNull())
            if self.strict
            else sound(conformed_df)
        )

        batch_observation = Observation()

        def write_batch() -> DataFrame:
            totals_df = select_totals_columns(
                join_receipts(eligible_df, receipts_df), load_time, "is_sound"
            )
            return scratch_dir.keep(
                totals_df.observe(batch_observation, *_batch_metrics())
            )

        def quarantine_invalid() -> int:
            return (
                0
                if self.strict
                else folder.warn_of(QUARANTINE, get_invalid_documents(conformed_df))
            )

        batch_df, quarantined_count = together(
            self.spark, write_batch, quarantine_invalid
        )
        row_count, invalid_count, min_received_at, max_received_at = (
            _parse_batch_metrics(batch_observation)
        )

        report = LoadReport(
            mode, EMPTY, set_aside=quarantined_count, folder=folder.path
        )
        if not row_count:
            input_batch.gave_no_rows()
            return _PreparedLoad(report)
        if invalid_count:
            raise LoadRefused(
                f"{invalid_count} of the {row_count} rows of the batch have an invalid amount"
            )
        if request.kind == runs.REJECTED:
            raise LoadRefused(
                f"the keys of control event {request.run_seq} are not a key range"
            )
        if request.kind == runs.NO_SCOPE:
            raise LoadRefused(
                f"mode {mode} is unknown, so there is no telling what to delete"
            )
        removal_ids = (
            self.inputs.removal_ids(mode) if request.kind == runs.ID_LIST else None
        )
        scope = request.scope(min_received_at, max_received_at, removal_ids)
        return _PreparedLoad(report, batch_df.drop("is_sound"), scope, input_batch)

    def _why_closed(self, mode: str, request: LoadRequest | None) -> str:
        if request is None:
            return runs.NEVER_REQUESTED
        skip_reason = request.obstacle or self.inputs.obstacle(
            mode, self.from_archives, self.target
        )
        # Input may have landed since the precondition check.
        return skip_reason or runs.NO_INPUT

    def _documents(
        self, delivery: InputBatch, folder: RunFolder, scratch_dir: ScratchDir
    ) -> DataFrame:
        if not self.from_archives:
            return delivery.documents()
        parsed_df = scratch_dir.keep(
            delivery.parsed_archives(AMOUNT_PATHS.values(), scratch_dir)
        )
        folder.warn_of(CORRUPT_ARCHIVES, find_corrupt_archives(parsed_df))
        return members(parsed_df)


def _batch_metrics() -> list[Column]:
    """Return the batch write metrics. Timestamps are cast to strings to avoid time zone shifts."""
    return [
        count("*").alias("rows"),
        count_if(~col("is_sound")).alias("bad_rows"),
        F.min(RECEIVED_AT).cast("string").alias("first"),
        F.max(RECEIVED_AT).cast("string").alias("last"),
    ]


def _parse_batch_metrics(
    observation: Observation,
) -> tuple[int, int, datetime | None, datetime | None]:
    metrics = observation.get
    timestamps = (
        metrics[name] and datetime.fromisoformat(metrics[name])
        for name in ("first", "last")
    )
    return metrics["rows"], metrics["bad_rows"], *timestamps


def _log_report(report: LoadReport) -> LoadReport:
    log.log(
        logging.WARNING if report.outcome == KEYS_REJECTED else logging.INFO,
        "%s",
        report,
    )
    return report
