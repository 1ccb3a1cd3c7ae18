"""Readiness checks report why a gate is closed, match the load job and have no side effects."""

from __future__ import annotations

import json
from itertools import product

import pytest

from tallyvolt import cli, layout, runs
from tallyvolt.audits.gates import get_run_eligibility
from tallyvolt.operators.control import (
    RUN_KEY_COLUMNS,
    get_eligible_runs,
    get_latest_runs,
)
from tallyvolt.plans import load
from tallyvolt.plans.gates import check_load_readiness
from tallyvolt.plans.inputs import FolderInputs
from tallyvolt.queries import run_control_sql
from tallyvolt.sources.archive_lists import ArchiveManifestStore
from tallyvolt.sources.snapshot import Snapshot
from tests import samples
from tests.compare import assert_matches_sql, assert_rows
from tests.test_cycles import MARCH, MODE, PipelineHarness, SimulatedCrash, kill


def evaluate_gate(flow, **options):
    gates_df = check_load_readiness(
        FolderInputs(flow.staging), flow.target, flow.control, **options
    )
    (gate,) = gates_df.filter(gates_df[layout.MODE] == MODE).collect()
    assert gate.is_open == (gate.reason is None)
    return gate.reason, gate.archives


def run_load(flow, mode=MODE):
    job_args = FolderInputs(flow.staging), flow.target, flow.control, flow.reports
    report = load.LoadJob(flow.spark, *job_args).run(mode)
    return report.outcome, report.reason


def test_gate_reasons_cover_every_status_stage_and_backlog(spark, tmp_path):
    cases = product([None, 0, 1, 2, 3, 9], [None, 2, 3], [MODE, runs.LIST, "adhoc"])
    columns = "sts_rotina", "cod_estagio", "cod_tipo_execucao"
    events = [
        {
            "run_seq": index,
            "cod_rotina": index,
            "dsc_erro": "text",
            **dict(zip(columns, case)),
        }
        for index, case in enumerate(cases)
    ]
    files = [
        {
            "file_path": f"{mode}/{name}",
            "run_mode": mode,
            "modified_at": MARCH,
            "file_bytes": b"1",
        }
        for mode, name in ((MODE, "a.tar"), (MODE, "b.tar"), (runs.LIST, "c.tar.tmp"))
    ]
    data_dir = samples.write_snapshot(tmp_path, run_control=events, landing_files=files)
    snapshot = Snapshot(spark, data_dir)
    gates_df = get_run_eligibility(snapshot.run_control(), snapshot.landing_files())
    assert_matches_sql(gates_df, run_control_sql.GATE_STATES, data_dir)
    assert gates_df.select("reason").distinct().count() == 6
    eligible_df = get_eligible_runs(
        get_latest_runs(snapshot.run_control()), snapshot.landing_files()
    )
    assert_rows(
        gates_df.filter("is_open").select(*RUN_KEY_COLUMNS),
        eligible_df.select(*RUN_KEY_COLUMNS).collect(),
    )


def test_gate_reason_tracks_input_state_through_crash_and_failure(
    spark, tmp_path, monkeypatch
):
    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}

    flow = PipelineHarness(spark, tmp_path)
    assert run_load(flow, runs.LIST) == (load.CLOSED, runs.NEVER_REQUESTED)
    assert run_load(flow) == (load.CLOSED, runs.NO_INPUT)
    flow.deliver(1)
    flow.deliver_receipts(1, 2)
    assert evaluate_gate(flow) == (runs.NOT_STAGED, 1)
    assert evaluate_gate(flow, from_archives=True) == (None, 1)
    flow.stage()
    assert evaluate_gate(flow) == (None, 1)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(ArchiveManifestStore, "use_up", kill)
        flow.load()
    mtimes_before = get_file_mtimes()
    assert (
        evaluate_gate(flow) == (runs.NO_INPUT, 0) and get_file_mtimes() == mtimes_before
    )
    assert run_load(flow) == (load.CLOSED, runs.NO_INPUT)

    flow.deliver(2)
    assert run_load(flow) == (load.CLOSED, runs.NOT_STAGED)
    flow.control.record_failure(runs.TOTALS_ROUTINE, MODE, "stage.py", "no room")
    assert evaluate_gate(flow) == (runs.AWAITS_RESTART, 1)
    assert run_load(flow) == (load.CLOSED, runs.AWAITS_RESTART)


def test_cli_reports_backlog_for_unrequested_mode(spark, tmp_path, capsys):
    flow = PipelineHarness(spark, tmp_path)
    flow.deliver(1)
    path_options = [
        "--control",
        f"{tmp_path}/control",
        "--target",
        f"{tmp_path}/totals",
    ]
    assert cli.main(["gates", "--staging", flow.staging.root, *path_options]) == 0
    rows = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    actual = {row[layout.MODE]: (row["reason"], row["archives"]) for row in rows}
    assert actual == {
        mode: (runs.NEVER_REQUESTED, int(mode == MODE)) for mode in runs.MODES
    }
