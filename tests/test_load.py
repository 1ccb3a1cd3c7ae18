"""Filesystem integration tests for the load job: gating, reports, failures and restarts."""

from __future__ import annotations

import shutil
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from tallyvolt import layout, runs
from tallyvolt.operators.control import requests
from tallyvolt.plans import load
from tallyvolt.plans.inputs import FolderInputs
from tallyvolt.sources.staging import StagingArea
from tallyvolt.storage.bucketed import BucketedTable
from tallyvolt.storage.control_log import ControlLog
from tests import samples
from tests.compare import assert_rows

NOW = datetime(2026, 1, 15)
RECEIPT_TIME = datetime(2025, 3, 1)
INITIAL_TOTALS = [(key, None) for key in (1, 2, 3)]
# Key 2 is replaced, 3 is deleted and not reinserted, and 9 is appended outside the range.
LOADED_TOTALS = [(1, None), (2, 5), (9, 6)]


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    """Create archives, documents and receipts for incremental mode, only archives for interval."""
    # The invoices, malformed XML and corrupt archive are synthetic test data.
    staging_area = StagingArea(spark, str(tmp_path_factory.mktemp("staging")))
    amounts = {2: "5", 3: "1,50", 8: "7", 9: "6"}
    members = [
        (f"{key}.xml", samples.xml_with_value(key, amount))
        for key, amount in amounts.items()
    ]
    for mode in (runs.INCREMENTAL, runs.INTERVAL):
        folder = Path(staging_area.landing.folder(mode))
        folder.mkdir(parents=True)
        (folder / "whole.tar").write_bytes(
            samples.build_tar([*members, ("4.xml", "<doc")])
        )
        (folder / "junk.tar").write_bytes(b"made-up junk")
    documents = [
        samples.staged_row(k, samples.invoice({"vlr_tot_nfe": v}))
        for k, v in amounts.items()
    ]
    samples.frame(spark, layout.STAGED_SCHEMA, documents).drop(
        layout.MODE
    ).write.parquet(staging_area.documents_folder(runs.INCREMENTAL))
    for folder_no, keys in enumerate(([2, 3, 4], [9])):
        receipts = [samples.receipt_row(key, RECEIPT_TIME) for key in keys]
        samples.frame(spark, layout.RECEIPTS_SCHEMA, receipts).write.parquet(
            staging_area.receipts_folder(runs.INCREMENTAL, folder_no)
        )
    return staging_area


@pytest.fixture
def staging(spark, delivered, tmp_path):
    """Copy the staging area for each test, because a load consumes its input."""
    return StagingArea(
        spark, str(shutil.copytree(delivered.root, tmp_path / "staging"))
    )


@pytest.fixture
def new_job(spark, staging, tmp_path):
    initial_df = samples.frame(
        spark, layout.TOTALS_SCHEMA, map(samples.total, (1, 2, 3))
    )
    BucketedTable(spark, str(tmp_path / "totals")).replace_all(initial_df)

    def build_job(*events, **options):
        history = events or [samples.control_event_row(1, keys=("1", "3"))]
        history_df = samples.frame(spark, layout.CONTROL_SCHEMA, history)
        return load.LoadJob(
            spark,
            FolderInputs(staging),
            BucketedTable(spark, str(tmp_path / "totals")),
            ControlLog(spark, str(tmp_path / "control"), history_df),
            str(tmp_path / "reports"),
            **options,
        )

    return build_job


def assert_totals(job, expected):
    assert_rows(job.target.read().select(layout.KEY, layout.INVOICE_VALUE), expected)


def get_run_statuses(job):
    return [row.sts_rotina for row in job.control.read().orderBy("run_seq").collect()]


def test_load_reports_counts_and_quarantines_invalid_documents(spark, new_job):
    job = new_job()
    report = job.run()
    assert report.outcome == load.LOADED
    assert (report.deleted, report.inserted, report.set_aside) == (2, 2, 1)
    assert_totals(job, LOADED_TOTALS)
    quarantined_df = spark.read.parquet(f"{report.folder}/set_aside")
    assert_rows(
        quarantined_df.select(layout.KEY, "reason"), [(3, "vlr_tot_nfe: not_a_number")]
    )
    assert get_run_statuses(job) == [runs.SUCCEEDED]


def test_load_from_archives_reports_corruption_and_quarantines_malformed_members(
    spark, new_job
):
    job = new_job(from_archives=True)
    report = job.run(load_time=NOW)
    assert_totals(job, LOADED_TOTALS)
    corrupt_df = spark.read.parquet(f"{report.folder}/damaged_archives")
    assert_rows(corrupt_df.select("file_path"), [("incremental/junk.tar",)])
    assert_rows(
        spark.read.parquet(f"{report.folder}/set_aside").select(
            "reason", "malformed_content"
        ),
        [("vlr_tot_nfe: not_a_number", None), ("malformed_xml", b"<doc")],
    )


def test_gate_requires_eligible_latest_run_and_pending_archive(new_job):
    keys = ("1", "3")
    ineligible_histories = [
        [samples.control_event_row(1, status=2, keys=keys)],
        [samples.control_event_row(1, status=None, keys=keys)],
        [samples.control_event_row(1, stage=2, keys=keys)],
        [
            samples.control_event_row(2, status=0, keys=keys),
            samples.control_event_row(1, keys=keys),
        ],
        [samples.control_event_row(1, keys=keys, routine=8)],
    ]
    assert {new_job(*events).run().outcome for events in ineligible_histories} == {
        load.CLOSED
    }
    job = new_job(samples.control_event_row(1, runs.HISTORICAL, keys=keys))
    assert job.run(runs.HISTORICAL).outcome == load.CLOSED
    zip_inputs = replace(job.inputs, waiting_pattern="*.zip")
    assert replace(new_job(), inputs=zip_inputs).run().outcome == load.CLOSED
    assert_totals(job, INITIAL_TOTALS)


def test_control_keys_determine_load_scope(spark):
    # The key that resembles SQL injection is synthetic test data.
    cases = [
        ("incremental", ("007", "20"), (runs.KEY_RANGE, 7, 20)),
        ("historical", ("20240101", "20240131"), (runs.KEY_RANGE, 20240101, 20240131)),
        ("interval", ("2024-01-01", None), (runs.TIME_RANGE, None, None)),
        ("incremental", ("-1", "5"), (runs.TIME_RANGE, None, None)),
        ("incremental", ("1", "2 OR 1=1"), (runs.REJECTED, None, None)),
        ("incremental", (None, "2"), (runs.REJECTED, None, None)),
        ("list", ("1", "2"), (runs.ID_LIST, None, None)),
        ("adhoc", ("1", "2"), (runs.NO_SCOPE, None, None)),
    ]
    for mode, keys, expected in cases:
        control_df = samples.frame(
            spark,
            layout.CONTROL_SCHEMA,
            [samples.control_event_row(1, mode, keys=keys)],
        )
        request = requests(control_df, runs.TOTALS_ROUTINE, [mode])[mode]
        assert (request.kind, request.lo, request.hi) == expected


def test_rejected_keys_and_unknown_modes_leave_target_unchanged(new_job):
    job = new_job(samples.control_event_row(1, keys=("1", "3 OR 1=1")))
    assert job.run().outcome == load.KEYS_REJECTED
    with pytest.raises(runs.UnknownModeError):
        job.run_cycle({runs.INCREMENTAL: NOW, "Incremental": NOW})
    assert_totals(job, INITIAL_TOTALS)


def test_strict_load_fails_on_one_invalid_amount_and_logs_error(new_job, tmp_path):
    job = new_job(strict=True)
    with pytest.raises(load.LoadRefused, match="1 of the 3 rows"):
        job.run()
    assert_totals(job, INITIAL_TOTALS)
    failure = job.control.read().filter("run_seq = 2").first()
    assert (failure.sts_rotina, failure.cod_acao) == (runs.FAILED, "FIMERRO")
    assert failure.dsc_erro.startswith("load_totals.log - 1 of the 3 rows")
    (log_path,) = (tmp_path / "reports").rglob("load_totals.log")
    assert "LoadRefused" in log_path.read_text()


def test_failed_load_requires_restart_marker_then_loads_once(new_job, monkeypatch):
    failing_job = new_job()
    monkeypatch.setattr(failing_job.target, "commit", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        failing_job.run()
    job = new_job()
    assert_totals(job, INITIAL_TOTALS)
    assert job.target.versions.unused_folders() == []
    assert job.run().outcome == load.CLOSED
    job.control.mark_restart(runs.TOTALS_ROUTINE, runs.INCREMENTAL)
    assert new_job().run().outcome == load.LOADED
    assert_totals(job, LOADED_TOTALS)
    assert get_run_statuses(job) == [runs.SUCCEEDED, runs.FAILED, runs.RESTART]


def test_retry_with_same_run_id_is_idempotent(new_job):
    job = new_job()
    assert [job.run(run_id="monday").outcome for _ in "ab"] == [
        load.LOADED,
        load.ALREADY_LOADED,
    ]
    assert_totals(job, LOADED_TOTALS)


def test_failure_is_recorded_even_if_no_log_can_be_written(new_job, tmp_path):
    (tmp_path / "a file").write_text("")
    job = replace(new_job(strict=True), reports=str(tmp_path / "a file"))
    with pytest.raises(load.LoadRefused):
        job.run()
    assert get_run_statuses(job) == [runs.SUCCEEDED, runs.FAILED]


def test_failing_mode_does_not_block_other_modes(new_job):
    unstaged_event = samples.control_event_row(2, runs.INTERVAL, keys=("a", "b"))
    job = new_job(samples.control_event_row(1, keys=("1", "3")), unstaged_event)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        job.run_together({runs.INTERVAL: NOW, runs.INCREMENTAL: NOW})
    assert_totals(job, LOADED_TOTALS)
    assert get_run_statuses(job) == [runs.SUCCEEDED, runs.SUCCEEDED, runs.FAILED]
