"""Filesystem integration tests for ingestion from source to staging, and its CLI commands.

The documents and archives are synthetic, and some are intentionally corrupt.
"""

from __future__ import annotations

import json
import tarfile
from datetime import datetime
from itertools import islice
from pathlib import Path

import pytest

from tallyvolt import cli, layout, runs
from tallyvolt.operators.archives import find_corrupt_archives, members, unpack_archives
from tallyvolt.operators.flatten import MissingKeyColumnError, flatten_totals
from tallyvolt.plans.extract import extract_to_archives, read_landed_members
from tallyvolt.plans.inputs import FolderInputs
from tallyvolt.plans.load import LoadJob
from tallyvolt.plans.retire import retire_loaded_archives
from tallyvolt.plans.stage import stage_archives, stage_pending_archives
from tallyvolt.sources.landing import list_archives
from tallyvolt.sources.mode_folders import ModeFolders
from tallyvolt.sources.staging import StagingArea
from tallyvolt.storage import tar_files
from tallyvolt.storage.bucketed import BucketedTable
from tallyvolt.storage.control_log import ControlLog
from tests import samples
from tests.compare import assert_rows

RECEIPT_TIME = datetime(2025, 3, 1)


@pytest.fixture
def staging(spark, tmp_path):
    return StagingArea(spark, str(tmp_path / "staging area"))


def source_rows(keys):
    return [
        {"nsu": k, "received_at": RECEIPT_TIME, "xml_text": samples.xml_with_value(k)}
        for k in keys
    ]


def source(spark, keys):
    return samples.frame(spark, layout.SOURCE_SCHEMA, source_rows(keys))


def landing(spark, files):
    rows = [samples.landing_row(path, content) for path, content in files.items()]
    return samples.frame(spark, layout.LANDING_SCHEMA, rows)


def test_corrupt_archives_yield_members_before_the_corruption(spark):
    # Synthetic corruption. Each entry takes 1,024 bytes: a header plus padded content.
    valid_tar = samples.build_tar((f"{key}.xml", "x" * 100) for key in (1, 2, 3))
    cases = {
        "whole": (valid_tar, 3),
        "without entries": (samples.build_tar([]), 0),
        "empty": (b"", 0),
        "junk": (b"junk" * 999, 0),
        "cut in a header": (valid_tar[:2100], 2),
        "cut in a member": (valid_tar[:1600], 1),
        "cut in the padding": (valid_tar[:1700], 2),
        "cut between members": (valid_tar[:2048], 2),
        "overwritten header": (valid_tar[:1024] + b"?" * 512 + valid_tar[1536:], 1),
    }
    contents = {f"m/{name}.tar": content for name, (content, _) in cases.items()}
    entries_df = unpack_archives(landing(spark, contents))
    assert_rows(
        members(entries_df).select("file_path", "member_no"),
        [
            (f"m/{name}.tar", n + 1)
            for name, (_, count) in cases.items()
            for n in range(count)
        ],
    )
    assert_rows(
        find_corrupt_archives(entries_df).select("file_path"),
        [(f"m/{name}.tar",) for name in islice(cases, 2, None)],
    )


def test_unpack_preserves_long_names_and_decodes_only_valid_utf8(spark):
    long_name = "é" * 120 + "/1.XmL"
    contents = {
        long_name: "ação",
        "2.xml": "",
        "3.xml": b"\xe9",
        "4.xml": b"\xed\xa0\x80",
    }
    entries_df = unpack_archives(
        landing(spark, {"m/a.tar": samples.build_tar(contents.items())})
    )
    assert_rows(
        entries_df.select("member_name", "size_bytes", "xml_text"),
        [
            (long_name, 6, "ação"),
            ("2.xml", 0, ""),
            ("3.xml", 1, None),
            ("4.xml", 3, None),
        ],
    )


def test_extraction_adds_only_new_documents(spark, staging):
    first = extract_to_archives(
        source(spark, range(40)), staging, runs.LIST, max_members=3
    )
    rerun = extract_to_archives(source(spark, range(40)), staging, runs.LIST)
    overlapping = extract_to_archives(source(spark, range(30, 45)), staging, runs.LIST)
    assert (first.receipts, rerun.receipts, rerun.archives, overlapping.receipts) == (
        40,
        0,
        0,
        5,
    )
    expected_keys = [(key,) for key in range(45)]
    assert_rows(read_landed_members(staging, runs.LIST).select("nsu"), expected_keys)
    assert_rows(staging.scan_receipts(runs.LIST).select("cod_nsu"), expected_keys)

    files = [path for path in Path(staging.landing.root).rglob("*") if path.is_file()]
    assert len(files) == first.archives + overlapping.archives
    for path in files:
        with tarfile.open(path, "r:") as archive:
            assert path.suffix == ".tar" and len(archive.getnames()) <= 5
    assert_rows(
        list_archives(staging.landing.files()).select(
            "run_mode", "archives", "archive_bytes"
        ),
        [(runs.LIST, len(files), sum(path.stat().st_size for path in files))],
    )


def test_drafts_of_lost_tasks_are_never_published(spark, staging, monkeypatch):
    def write_twice(*args):
        tar_files.write_drafts(*args).collect()
        assert not staging.landing.has_archives(runs.LIST)
        return tar_files.write_drafts(*args)

    monkeypatch.setattr("tallyvolt.plans.extract.write_drafts", write_twice)
    extract_to_archives(source(spark, range(9)), staging, runs.LIST)
    assert_rows(
        read_landed_members(staging, runs.LIST).select("nsu"),
        [(key,) for key in range(9)],
    )


def test_interrupted_extraction_completes_on_retry(spark, staging, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("tallyvolt.plans.extract.publish_drafts", lambda *args: 1 / 0)
        extract_to_archives(source(spark, range(5)), staging, runs.LIST)
    assert not staging.landing.has_archives(runs.LIST)
    assert (
        extract_to_archives(source(spark, range(5)), staging, runs.LIST).receipts == 0
    )
    expected_keys = [(key,) for key in range(5)]
    assert_rows(read_landed_members(staging, runs.LIST).select("nsu"), expected_keys)
    assert_rows(staging.scan_receipts(runs.LIST).select("cod_nsu"), expected_keys)


def test_staging_overwrites_only_the_selected_mode(spark, staging, tmp_path):
    def build_archive(key):
        return samples.build_tar(
            [(f"{key}.xml", samples.xml_with_value(key)), ("bad.xml", b"<doc\xff")]
        )

    reports_dir = str(tmp_path / "reports")
    files = {
        "list/a.tar": build_archive(1),
        "interval/a.tar": build_archive(2),
        "interval/b.tar": b"",
    }
    stage_archives(landing(spark, files), staging, reports_dir)
    stage_archives(
        landing(spark, {"list/b.tar": build_archive(3)}),
        staging,
        reports_dir,
        runs.LIST,
    )
    for mode, key in ((runs.LIST, "3"), (runs.INTERVAL, "2")):
        staged_df = staging.scan_documents(mode).select("_nsu", "malformed_content")
        assert_rows(staged_df, [(key, None), (None, b"<doc\xff")])
    corrupt_df = spark.read.parquet(f"{reports_dir}/stage_archives/*/damaged_archives")
    assert_rows(corrupt_df.select("file_path"), [("interval/b.tar",)])


def test_scan_documents_handles_schema_evolution(spark, staging):
    def write_document(mode, key, fields):
        total_expr = f"named_struct('total', named_struct({fields}))"
        document_expr = f"named_struct('NF3e', named_struct('infNF3e', {total_expr}))"
        df = spark.sql(f"SELECT '{key}' AS _NSU, {document_expr} AS NF3eProc")
        df.write.mode("append").parquet(staging.documents_folder(mode))

    write_document(runs.LIST, 1, "'vNF', '1'")
    write_document(runs.INTERVAL, 2, "'vNF', '2'")
    write_document(
        runs.INTERVAL, 3, "'vNF', '3', 'IBSCBSTot', named_struct('vBCIBSCBS', '4')"
    )
    columns = (layout.KEY, "vlr_tot_nfe", "vlr_ibs_cbs_total_base_calculo")
    expected = {
        runs.LIST: [("1", "1", None)],
        runs.INTERVAL: [("2", "2", None), ("3", "3", "4")],
    }
    for mode, rows in expected.items():
        assert_rows(flatten_totals(staging.scan_documents(mode)).select(*columns), rows)

    spark.range(1).write.parquet(staging.documents_folder(runs.HISTORICAL))
    with pytest.raises(MissingKeyColumnError):
        staging.scan_documents(runs.HISTORICAL)


def test_receipt_folders_are_matched_by_name(spark, staging):
    receipts_df = samples.frame(
        spark, layout.RECEIPTS_SCHEMA, [samples.receipt_row(1, RECEIPT_TIME)] * 2
    )
    matching_folders = ("a+b c/DF_ID_NF3E", "a+b c/DF_ID_NF3E_12", "d/DF_ID_NF3E_3")
    for folder in (*matching_folders, "a+b c/BKP_DF_ID_NF3E"):
        receipts_df.select(*layout.RECEIPTS_SCHEMA.names[:3]).write.parquet(
            f"{staging.root}/{folder}"
        )
    expected = [("a+b c", None), ("a+b c", 12), ("d", 3)]
    assert_rows(staging.scan_receipts().select("run_mode", "folder_no"), expected * 2)
    remapped_staging = StagingArea(spark, staging.root, ModeFolders({runs.LIST: "d"}))
    assert remapped_staging.scan_receipts(runs.LIST).count() == 2
    assert remapped_staging.scan_receipts().filter("run_mode = 'list'").count() == 2
    with pytest.raises(FileNotFoundError):
        staging.scan_receipts("e")


def test_cli_processes_invoices_from_source_to_ledger(spark, tmp_path, capsys):
    data_dir = samples.write_snapshot(
        tmp_path / "snapshot", source_docs=source_rows(range(1, 11))
    )
    folders = ("staging", "control", "reports", "target")
    path_options = {name: f"--{name} {tmp_path}/{name}" for name in folders}
    path_options["staging"] += " --mode-folder incremental=0"
    path_options["source"] = f"--source {data_dir}/source_docs.parquet"

    def run_cli(command, status=0):
        assert cli.main(command.format(**path_options).split()) == status
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    load_command = "load {staging} {control} {reports} {target}"
    assert run_cli("extract {source} {staging} --keys 2 8")[0]["receipts"] == 6
    assert run_cli("stage {staging} {reports}") == [{"documents": 6, "malformed": 0}]
    assert (tmp_path / "staging/TAR_Files/0").is_dir()
    assert run_cli(load_command)[0]["outcome"] == "closed"
    run_cli("request {control} --keys 2 x")
    assert run_cli(load_command, status=1)[0]["outcome"] == "keys_rejected"
    run_cli("request {control} --keys 2 8")
    assert [(row["kind"], row["hi"]) for row in run_cli("status {control}")] == [
        ("key_range", 8)
    ]
    assert run_cli(load_command)[0]["inserted"] == 6
    retire_command = "retire {staging} {target} {reports}"
    assert [(row["retired"] > 0, row["held"]) for row in run_cli(retire_command)] == [
        (True, 0)
    ]
    assert run_cli(retire_command) == [{"retired": 0, "held": 0}]
    assert run_cli("repair {source} {target} {reports}") == [
        {"deleted": 0, "inserted": 4}
    ]
    assert run_cli(f"deduplicate --table {tmp_path}/target") == [
        {"buckets_rewritten": 0}
    ]
    assert run_cli(f"unused --table {tmp_path}/target") == []
    stored_df = spark.read.parquet(
        *(row["folder"] for row in run_cli(f"folders --table {tmp_path}/target"))
    )
    assert_rows(stored_df.select(layout.KEY), [(key,) for key in range(1, 11)])
    assert run_cli(f"export {{target}} --out {tmp_path}/ledger")[0]["folder"].endswith(
        "=2025-03"
    )
    assert len(run_cli(f"query missing_keys {data_dir} --show 3")) == 3


def run_cycle(spark, staging, folder, keys):
    """Extract, stage, request and load the keys; return the parsed count and the stored keys."""
    totals = BucketedTable(spark, f"{folder}/totals")
    control = ControlLog(spark, f"{folder}/log")
    extract_to_archives(source(spark, keys), staging, runs.INCREMENTAL)
    parsed_count = stage_pending_archives(
        staging, f"{folder}/reports", runs.INCREMENTAL
    ).count()
    control.record_success(
        runs.TOTALS_ROUTINE, runs.INCREMENTAL, (keys[0] - 1, keys[-1])
    )
    LoadJob(spark, FolderInputs(staging), totals, control, f"{folder}/reports").run()
    return parsed_count, totals.read().select(layout.KEY)


def test_each_cycle_parses_only_its_archives_without_duplicating_keys(
    spark, staging, tmp_path
):
    stale_rows = [samples.staged_row(99, samples.invoice({"vlr_tot_nfe": "1"}))]
    stale_df = samples.frame(spark, layout.STAGED_SCHEMA, stale_rows)
    stale_df.write.parquet(staging.documents_folder(runs.INCREMENTAL))
    for keys in (range(1, 6), range(6, 9), range(7, 13)):
        parsed_count, stored_df = run_cycle(spark, staging, tmp_path, keys)
        assert parsed_count == len(keys)
        assert_rows(stored_df, [(key,) for key in range(1, keys.stop)])
    assert staging.archive_lists.pending(runs.INCREMENTAL).isEmpty()

    stale_df.write.mode("overwrite").parquet(staging.documents_folder(runs.INCREMENTAL))
    assert_rows(staging.scan_documents(runs.INCREMENTAL).select("_nsu"), [("99",)])
    assert staging.staged_list(runs.INCREMENTAL) is None


def test_zero_byte_archive_is_counted_and_reported(spark, staging, tmp_path):
    folder = Path(staging.landing.folder(runs.LIST))
    folder.mkdir(parents=True)
    (folder / "100% empty.tar").touch()
    (folder / "whole [1].tar").write_bytes(
        samples.build_tar([("1.xml", samples.xml_with_value(1))])
    )
    assert_rows(list_archives(staging.landing.files()).select("archives"), [(2,)])
    assert (
        stage_pending_archives(staging, str(tmp_path / "reports"), runs.LIST).count()
        == 1
    )
    corrupt_df = spark.read.parquet(
        f"{tmp_path}/reports/stage_archives/*/damaged_archives"
    )
    assert_rows(corrupt_df.select("file_path"), [("list/100% empty.tar",)])


def test_retired_archives_stay_on_disk_and_are_not_staged_again(
    spark, staging, tmp_path
):
    def build_archive(*invoices):
        return samples.build_tar(
            (f"{key}.xml", samples.xml_with_value(key, value))
            for key, value in invoices
        )

    archives = {
        "loaded": (
            build_archive((1, "0.995"), (1, "1"), (2, "2")),
            (0, 3, 0, False, True),
        ),
        "bare": (bytes(1024), (0, 0, 0, False, True)),
        "outdated": (
            build_archive((1, "1"), (2, "3"), (2, ""), (3, "1")),
            (0, 1, 3, False, False),
        ),
        "unsound": (
            build_archive((1, "1"), (1, "1,0"), ("x", "1")),
            (2, 1, 0, False, False),
        ),
        "half closed": (build_archive((1, "1"))[:1536], (0, 1, 0, True, False)),
        "nothing": (b"", (0, 0, 0, True, False)),
    }
    folder = Path(staging.landing.folder(runs.LIST))
    reports_dir = str(tmp_path / "reports")
    folder.mkdir(parents=True)
    for name, (content, _) in archives.items():
        (folder / f"{name}.tar").write_bytes(content)
    stored_rows = [
        samples.total(key, vlr_tot_nfe=value) for key, value in [(1, 1), (1, 1), (2, 2)]
    ]
    totals_df = samples.frame(spark, layout.TOTALS_SCHEMA, stored_rows)
    manifests = staging.archive_lists
    expected = [
        (f"list/{name}.tar", "list", *status) for name, (_, status) in archives.items()
    ]
    for _ in range(2):
        status_df = retire_loaded_archives(
            staging.landing.files(), totals_df, manifests, reports_dir
        )
        assert_rows(status_df, expected)
    assert len(list(Path(manifests.root, "retired").iterdir())) == 1
    assert len(list(folder.iterdir())) == len(archives)

    assert stage_archives(staging.landing.files(), staging, reports_dir).count() == 8
    assert stage_pending_archives(staging, reports_dir, runs.LIST).count() == 8
    (folder / "loaded.tar").write_bytes(build_archive((4, "4")))
    assert stage_pending_archives(staging, reports_dir, runs.LIST).count() == 9
