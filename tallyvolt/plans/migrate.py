"""Direct loads from the source database: a full migration, or a backlog catch-up in slices."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from tallyvolt import runs
from tallyvolt.operators.batch import select_totals_columns
from tallyvolt.operators.conform import conform_source, sound, get_invalid_documents
from tallyvolt.operators.frames import spread
from tallyvolt.operators.ordered import get_keys_at_ranks
from tallyvolt.operators.scopes import KeyRange
from tallyvolt.plans.parallel import together
from tallyvolt.plans.reporting import QUARANTINE, RunFolder
from tallyvolt.storage.control_log import RunControl
from tallyvolt.storage.target import Target
from tallyvolt.storage.workspace import scratch

log = logging.getLogger(__name__)

# The catch-up watermark is stored under its own mode so that loads do not mistake it for a request.
CATCH_UP_MODE = "catch_up"
_MAX_KEY = 2**63 - 1

Stored = TypeVar("Stored")


class CountMismatchError(RuntimeError):
    """The loaded and quarantined row counts do not add up to the source row count."""


@dataclass(frozen=True)
class MigrationReport:
    """Row counts for reconciliation, and the folder containing the quarantined rows."""

    source_rows: int
    loaded: int
    set_aside: int
    folder: str


def migrate(
    source_df: DataFrame,
    target: Target,
    reports: str,
    load_time: datetime | None = None,
) -> MigrationReport:
    """Overwrite the target with one typed row per valid source document and quarantine the rest.

    Row counts are reconciled before the overwrite, so a mismatch leaves the target unchanged.
    """
    spark = source_df.sparkSession
    folder = RunFolder(spark, reports, "migrate_source")
    with scratch(spark) as scratch_dir:
        conformed_df = scratch_dir.keep(conform_source(spread(source_df)))
        totals_df = select_totals_columns(sound(conformed_df), load_time)
        quarantine_invalid = partial(
            folder.warn_of, QUARANTINE, get_invalid_documents(conformed_df)
        )
        counts = together(spark, source_df.count, totals_df.count, quarantine_invalid)
        report = MigrationReport(*counts, folder.path)
        if report.loaded + report.set_aside != report.source_rows:
            raise CountMismatchError(f"rows were lost or added: {report}")
        target.replace_all(totals_df)
    log.info("%s", report)
    return report


@dataclass(frozen=True)
class SliceReport:
    """Result of a completed slice, covering keys from ``lo`` (exclusive) to ``hi`` (inclusive)."""

    number: int
    lo: int
    hi: int
    documents: int
    deleted: int
    inserted: int


def catch_up(
    read_source: Callable[[KeyRange], DataFrame],
    target: Target,
    control: RunControl,
    reports: str,
    initial_watermark: int,
    num_slices: int,
    load_time: datetime | None = None,
    routine: int = runs.TOTALS_ROUTINE,
) -> Iterator[SliceReport]:
    """Reload source keys above ``initial_watermark`` in equal slices, yielding a report for each.

    Each range is queried separately so that a database read is partitioned across all connections.
    Completed slices are checkpointed in run control, and later calls resume from there. A slice
    written but not checkpointed is reloaded, which is safe as its rows lie within its delete scope.
    """
    saved_watermark = control.last_finished_key(routine, CATCH_UP_MODE)
    watermark = (
        initial_watermark
        if saved_watermark is None
        else max(initial_watermark, saved_watermark)
    )
    backlog_df = read_source(KeyRange(initial_watermark, _MAX_KEY, "nsu"))
    is_pending = col("nsu") > watermark
    total_count, pending_count = backlog_df.agg(
        count("*"), count_if(is_pending)
    ).first()
    if not pending_count:
        return
    slice_size = _ceil_div(total_count, num_slices)
    ranks = [*range(slice_size, pending_count, slice_size), pending_count]
    upper_bounds = get_keys_at_ranks(backlog_df.filter(is_pending), "nsu", ranks)

    for slice_number, hi in enumerate(
        upper_bounds, start=_ceil_div(total_count - pending_count, slice_size) + 1
    ):
        folder = RunFolder(control.spark, reports, "catch_up")
        with folder.failures_recorded(control, routine, CATCH_UP_MODE):
            slice_df = read_source(KeyRange(watermark, hi, "nsu"))
            store = partial(target.reload, scope=KeyRange(watermark, hi))
            quarantined_count, counts = _parse_and_store(
                slice_df, store, folder, load_time
            )
            control.record_success(routine, CATCH_UP_MODE, (watermark, hi))
        document_count = counts.inserted + quarantined_count
        yield SliceReport(
            slice_number, watermark, hi, document_count, counts.deleted, counts.inserted
        )
        watermark = hi


def _parse_and_store(
    source_df: DataFrame,
    store: Callable[[DataFrame], Stored],
    folder: RunFolder,
    load_time: datetime | None,
) -> tuple[int, Stored]:
    """Parse the source once, store the valid rows, and quarantine and count the invalid ones."""
    with scratch(source_df.sparkSession) as scratch_dir:
        conformed_df = scratch_dir.keep(conform_source(spread(source_df)))
        quarantined_count, store_result = together(
            source_df.sparkSession,
            partial(folder.warn_of, QUARANTINE, get_invalid_documents(conformed_df)),
            partial(store, select_totals_columns(sound(conformed_df), load_time)),
        )
    return quarantined_count, store_result


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)
