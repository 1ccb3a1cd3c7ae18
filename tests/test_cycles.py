"""Consecutive cycles on shared folders: input is consumed once and receipts track the source."""

from __future__ import annotations

import json
import os
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from tallyvolt import cli, layout, runs
from tallyvolt.plans import load
from tallyvolt.plans.cycle import Cycle
from tallyvolt.plans.extract import extract_to_archives, read_landed_members
from tallyvolt.plans.inputs import FolderInputs
from tallyvolt.plans.stage import stage_pending_archives
from tallyvolt.sources.staging import StagingArea
from tallyvolt.storage.bucketed import BucketedTable
from tallyvolt.storage.control_log import ControlLog
from tallyvolt.storage.workspace import generate_unique_name
from tests import samples
from tests.compare import assert_rows

MODE = runs.INCREMENTAL
MARCH = datetime(2025, 3, 1)
APRIL = datetime(2025, 4, 10)


class SimulatedCrash(BaseException):
    """A simulated process crash that bypasses `except Exception` handlers."""


def kill(*args):
    raise SimulatedCrash


class PipelineHarness:
    """Runs pipeline stages individually in isolated folders, always requesting keys 1 to 3."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.reports = f"{folder}/reports"
        self.staging = StagingArea(spark, f"{folder}/staging area [1]")
        request_df = samples.frame(
            spark,
            layout.CONTROL_SCHEMA,
            [samples.control_event_row(1, keys=("0", "3"))],
        )
        self.control = ControlLog(spark, f"{folder}/control", request_df)
        self.target = BucketedTable(spark, f"{folder}/totals")

    def source(self, keys, received_at=MARCH, value="1"):
        xml_by_key = {key: samples.xml_with_value(key, value) for key in keys}
        rows = [
            {"nsu": key, "received_at": received_at, "xml_text": xml_by_key[key]}
            for key in keys
        ]
        return samples.frame(self.spark, layout.SOURCE_SCHEMA, rows)

    def extract(self, *source_args):
        return extract_to_archives(self.source(*source_args), self.staging, MODE)

    def deliver(self, *keys):
        folder = Path(self.staging.landing.folder(MODE))
        folder.mkdir(parents=True, exist_ok=True)
        tar_bytes = samples.build_tar(
            (f"{key}.xml", samples.xml_with_value(key)) for key in keys
        )
        (folder / f"{generate_unique_name()}.tar").write_bytes(tar_bytes)

    def deliver_receipts(self, *keys):
        rows = [samples.receipt_row(key, MARCH) for key in keys]
        receipts_df = samples.frame(self.spark, layout.RECEIPTS_SCHEMA, rows)
        receipts_df.write.parquet(self.staging.receipts_folder(MODE, keys[0]))

    def stage(self):
        return stage_pending_archives(self.staging, self.reports, MODE)

    def load(self, **options):
        job_args = FolderInputs(self.staging), self.target, self.control, self.reports
        return load.LoadJob(self.spark, *job_args, **options).run(MODE).outcome

    def assert_stored(self, *expected_rows):
        columns = layout.KEY, layout.RECEIVED_AT, layout.INVOICE_VALUE
        assert_rows(self.target.read().select(*columns), expected_rows)


@pytest.fixture
def flow(spark, tmp_path):
    return PipelineHarness(spark, tmp_path)


def test_gate_closes_after_load_and_stays_closed_while_input_is_unstaged(flow):
    flow.extract([1, 9])
    flow.stage()
    assert flow.load() == load.LOADED
    assert flow.load() == flow.load(from_archives=True) == load.CLOSED
    assert flow.stage().isEmpty() and flow.staging.scan_documents(MODE).count() == 2
    flow.deliver(2)
    assert flow.load() == load.CLOSED
    flow.assert_stored((1, MARCH, 1), (9, MARCH, 1))


def test_externally_staged_documents_cover_only_earlier_archives(flow):
    def stage_externally(key):
        rows = [samples.staged_row(key, samples.invoice({"vlr_tot_nfe": "1"}))]
        documents_df = samples.frame(flow.spark, layout.STAGED_SCHEMA, rows)
        documents_df.write.parquet(
            flow.staging.documents_folder(MODE), mode="overwrite"
        )

    flow.deliver(8)
    stage_externally(8)
    flow.deliver_receipts(8, 9)
    flow.deliver(9)
    assert [flow.load(), flow.load()] == [load.LOADED, load.CLOSED]
    stage_externally(9)
    assert flow.load() == load.LOADED
    flow.assert_stored((8, MARCH, 1), (9, MARCH, 1))


def test_crash_before_commit_leaves_input_pending(flow, monkeypatch):
    flow.extract([1, 9])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(flow.target, "commit", kill)
        flow.load(from_archives=True)
    assert flow.load(from_archives=True) == load.LOADED
    flow.assert_stored((1, MARCH, 1), (9, MARCH, 1))


def test_corrections_replace_pending_documents(flow):
    flow.extract([1, 2, 3])
    flow.stage()
    time_fix = flow.extract([1], APRIL)
    value_fix = flow.extract([2], MARCH, "7")
    assert (
        time_fix.archives,
        time_fix.receipts,
        value_fix.archives,
        value_fix.receipts,
    ) == (0, 1, 1, 0)
    assert_rows(
        read_landed_members(flow.staging, MODE).select("nsu"), [(1,), (2,), (3,)]
    )
    assert flow.load() == load.CLOSED
    flow.stage()
    assert flow.load() == load.LOADED
    flow.assert_stored((1, APRIL, 1), (2, MARCH, 7), (3, MARCH, 1))


def test_empty_batch_consumes_extraction_but_not_archives_awaiting_receipts(flow):
    flow.extract([1], MARCH, "1,50")
    assert [flow.load(from_archives=True) for _ in "ab"] == [load.EMPTY, load.CLOSED]
    flow.deliver(1)
    flow.deliver_receipts(2)
    assert flow.load(from_archives=True) == load.EMPTY
    flow.deliver_receipts(1)
    assert flow.load(from_archives=True) == load.LOADED


def test_later_cycles_apply_corrections_and_read_only_their_own_input(
    flow, monkeypatch
):
    scanned_folders = []
    original_receipts_of = StagingArea.receipts_of

    def get_input_folders(df):
        return {
            path.split("/")[-2] for path in df.inputFiles() if path.endswith(".parquet")
        }

    def spy_receipts_of(staging, archives_df):
        scanned_folders.append(
            get_input_folders(original_receipts_of(staging, archives_df))
        )
        return original_receipts_of(staging, archives_df)

    monkeypatch.setattr(StagingArea, "receipts_of", spy_receipts_of)
    cycle = Cycle(flow.staging, flow.target, flow.control, flow.reports)
    first = cycle.run(flow.source([1, 2, 3]), 0, 2)
    second = cycle.run(flow.source([1, 2, 3], APRIL), 1, 3)
    assert [(report.deleted, report.inserted) for report in (first, second)] == [
        (0, 2),
        (1, 2),
    ]
    flow.assert_stored((1, MARCH, 1), (2, APRIL, 1), (3, APRIL, 1))
    assert len(get_input_folders(flow.staging.archive_lists.pending(MODE))) == 1

    # Downstream jobs see only this cycle's documents and receipts at the published paths.
    published_dir = Path(flow.staging.root, MODE)
    assert {path.name for path in published_dir.glob("DF_*")} == {
        "DF_ID_NF3E_X00000002",
        "DF_XML_NF3E",
    }
    documents_df = flow.spark.read.parquet(
        f"{published_dir.parent.parent}/*/{MODE}/DF_XML_NF3E"
    )
    assert_rows(
        documents_df.select("_NSU", "NF3eProc.NF3e.infNF3e.total.vNF"), ["21", "31"]
    )

    (resent_archive,) = Path(flow.staging.landing.folder(MODE)).glob(
        "x00000001-1-*.tar"
    )
    os.utime(resent_archive, (0, 0))
    assert cycle.run(None, 0, 1).outcome == load.LOADED
    assert scanned_folders == [{f"DF_ID_NF3E_X0000000{number}"} for number in (1, 2, 1)]


def test_failed_cycle_blocks_next_cycle_until_restart(flow):
    cycle = Cycle(flow.staging, flow.target, flow.control, flow.reports)
    with pytest.raises(Exception, match="xml_text"):
        cycle.run(flow.source([1]).drop("xml_text"), 0, 1)
    assert cycle.run(flow.source([1]), 0, 1).outcome == load.CLOSED
    assert not flow.staging.landing.has_archives(MODE)
    with pytest.raises(ValueError):
        replace(cycle, mode=runs.LIST).run(None, 0, 1)


def test_cli_runs_cycle_and_fetches_original_documents(spark, tmp_path, capsys):
    rows = [{"nsu": key, "xml_text": samples.xml_with_value(key)} for key in (1, 2, 3)]
    ids = [{"id_nf3e": 2}, {"id_nf3e": 8}]
    data_dir = samples.write_snapshot(
        tmp_path / "tables", source_docs=rows, removal_ids=ids
    )
    folders = ("staging", "control", "reports", "target", "index", "out")
    path_options = {name: f"--{name} {tmp_path}/{name}" for name in folders}
    path_options["source"] = f"--source {data_dir}/source_docs.parquet"

    def run_cli(command):
        assert cli.main(command.format(**path_options).split()) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    run_cli("request {control} --keys 0 2")
    resent = run_cli("resend {source} {staging} {control} {reports}")
    assert resent == [{"run_mode": MODE, "verdict": "lost", "documents": 2}]
    assert [row["run_mode"] for row in run_cli("due {staging} {control}")] == [MODE]
    (report,) = run_cli(
        "cycle {source} {staging} {control} {target} {reports} --keys 0 3"
    )
    assert (report["outcome"], report["receipts"], report["inserted"]) == (
        "loaded",
        1,
        3,
    )
    assert run_cli("due {staging} {control}") == []
    assert run_cli("index {staging} {index} {reports}")[0]["damaged"] == 0
    fetched = run_cli(
        f"fetch {{staging}} {{index}} {{out}} --ids {data_dir}/removal_ids.parquet"
    )
    assert fetched == [{"found": 1, "missing": 1}]
