"""Tests for streaming jobs: late and duplicate input, restarts, and crashes between a batch's commits.

The documents and archives are synthetic, and some are intentionally corrupt.
"""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyvolt import layout
from tallyvolt.operators.frames import create_small_df
from tallyvolt.sources.arrivals import read_file_stream
from tallyvolt.sources.landing import LandingArea
from tallyvolt.storage.bucketed import BucketedTable
from tallyvolt.storage.versioned import VersionedTable
from tallyvolt.streaming import documents, receipts
from tallyvolt.streaming.sink import StreamRun, batch_log
from tests import samples
from tests.compare import assert_rows

EARLY = datetime(2024, 1, 1, 10, 59, 59, 999_999)
LATE = samples.DST_GAP_TIMESTAMP


class StreamInput:
    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema

    def after(self, rows):
        """Append the rows to the input folder and return a stream over all its files."""
        input_df = samples.frame(self.spark, self.schema, rows).coalesce(1)
        input_df.write.mode("append").parquet(self.folder)
        return read_file_stream(self.spark, self.folder, self.schema)


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "progress"))


def crash_after_first_commit(monkeypatch, start_query):
    """Run a streaming query and make it fail right after its first table commit."""
    original_commit = BucketedTable.commit
    expect_failure = pytest.raises(StreamingQueryException, match="ZeroDivisionError")
    with monkeypatch.context() as patch, expect_failure:
        patch.setattr(
            BucketedTable, "commit", lambda *args: (original_commit(*args), 1 / 0)
        )
        start_query().awaitTermination()


def test_source_rows_are_loaded_exactly_once_after_crash(
    spark, tmp_path, run, monkeypatch
):
    source_input = StreamInput(spark, tmp_path / "in", layout.SOURCE_SCHEMA)
    totals = BucketedTable(spark, str(tmp_path / "totals"))

    def start_query(xml_by_key):
        rows = [{"nsu": key, "xml_text": text} for key, text in xml_by_key.items()]
        return documents.load_source(
            source_input.after(rows), totals, str(tmp_path), run
        )

    crash_after_first_commit(
        monkeypatch, lambda: start_query({5: samples.xml_with_value(0), 6: "<doc"})
    )
    start_query(
        {1: samples.xml_with_value(0, "2.005"), 2: samples.xml_with_value(0, "x")}
    ).awaitTermination()
    loaded_df = (
        totals.read()
        .filter("dat_ult_alteracao IS NOT NULL")
        .select("id_nf3e", "vlr_tot_nfe")
    )
    assert_rows(loaded_df, [(5, 1), (1, Decimal("2.01"))])
    assert_rows(
        batch_log(spark, f"{tmp_path}/set_aside").read().select("id_nf3e", "reason"),
        [(6, "malformed_xml"), (2, "vlr_tot_nfe: not_a_number")],
    )


def test_archives_are_ingested_once_regardless_of_file_age(spark, tmp_path, run):
    landing = LandingArea(spark, str(tmp_path / "landing"))
    table = BucketedTable(spark, str(tmp_path / "documents"))
    folder = Path(landing.folder("list"))
    folder.mkdir(parents=True)
    archive = samples.build_tar(
        [("a.xml", "made-up junk"), ("b.xml", samples.xml_with_value(7))]
    )

    def ingest():
        documents.ingest_archives(
            landing.stream(), table, str(tmp_path), run
        ).awaitTermination()

    (folder / "new.tar").write_bytes(archive)
    (folder / "unfinished.tar.tmp").write_bytes(archive)
    ingest()
    (folder / "old.tar").write_bytes(archive[:2500])
    os.utime(folder / "old.tar", (10**9, 10**9))
    ingest()
    assert_rows(
        table.read().select("file_path", "member_no", "run_mode", "id_nf3e"),
        [("list/new.tar", 2, "list", 7), ("list/old.tar", 2, "list", 7)],
    )
    corrupt_df = batch_log(spark, f"{tmp_path}/damaged_archives").read()
    assert_rows(corrupt_df.select("file_path"), [("list/old.tar",)])
    assert batch_log(spark, f"{tmp_path}/set_aside").read().count() == 2


def test_oversized_archives_are_streamed_by_byte_range(
    spark, tmp_path, run, monkeypatch
):
    landing = LandingArea(spark, str(tmp_path / "landing area"), split_bytes=8 << 10)
    table = BucketedTable(spark, str(tmp_path / "documents"))
    folder = Path(landing.folder("list"))
    folder.mkdir(parents=True)
    archive = samples.build_tar(
        [(f"{key}.xml", samples.xml_with_value(key)) for key in range(1, 61)]
    )

    def start_query():
        return documents.ingest_landing_area(landing, table, str(tmp_path), run)

    with samples.settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        (folder / "large.tar").write_bytes(archive)
        (folder / "junk.tar").write_bytes(b"made-up junk" * 100)
        crash_after_first_commit(monkeypatch, start_query)
        (folder / "later.tar").write_bytes(
            samples.build_tar([("a.xml", samples.xml_with_value(99))])
        )
        start_query().awaitTermination()
    assert_rows(
        table.read().select("file_path", "member_no", "id_nf3e"),
        [
            ("list/later.tar", 1, 99),
            *(("list/large.tar", key, key) for key in range(1, 61)),
        ],
    )
    corrupt_df = batch_log(spark, f"{tmp_path}/damaged_archives").read()
    assert_rows(corrupt_df.select("file_path"), [("list/junk.tar",)])


def test_history_scan_is_pruned_to_batch_key_ranges(
    spark, tmp_path, monkeypatch, capsys
):
    def create_keys_df(keys):
        return create_small_df(spark, zip(keys), "id_nf3e long")

    history = BucketedTable(spark, str(tmp_path / "seen"), width=1_000)
    history.append(create_keys_df([*range(-1_000, 4_000), -(2**63), 2**63 - 1]))
    batch_df = create_keys_df(
        [-(2**63), -5, 998, 999, 1_003, 3_500, 3_502, 9_000, 2**63 - 1, None]
    )
    expected_keys = [-(2**63), -5, 998, 999, 1_003, 3_500, 3_501, 3_502, 2**63 - 1]
    assert_rows(history.around(batch_df), zip(expected_keys))
    with samples.settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        history.around(batch_df).explain()
    assert "GreaterThanOrEqual(id_nf3e,3500)" in capsys.readouterr().out
    assert history.around(create_keys_df([9_000])).isEmpty()

    monkeypatch.setattr("tallyvolt.storage.bucketed.MAX_KEY_SPANS", 5)
    assert_rows(history.around(batch_df), zip([*expected_keys, 1_000, 1_001, 1_002]))


def test_join_emits_each_pair_once_regardless_of_arrival_order(
    spark, tmp_path, run, monkeypatch
):
    document_input = StreamInput(spark, tmp_path / "documents", layout.STAGED_SCHEMA)
    receipt_input = StreamInput(spark, tmp_path / "receipts", layout.RECEIPTS_SCHEMA)
    pairs = BucketedTable(spark, str(tmp_path / "pairs"), width=2)

    def start_query(document_keys, receipt_args):
        new_documents = document_input.after(
            samples.staged_row(key, {}) for key in document_keys
        )
        new_receipts = receipt_input.after(
            samples.receipt_row(*args) for args in receipt_args
        )
        return documents.join_receipts(
            new_documents, new_receipts, pairs, f"{tmp_path}/seen", run
        )

    first_receipts = [(2, EARLY), (3, None), (4, EARLY, "list"), (None, LATE)]
    start_query([1, 3, 4, None], first_receipts).awaitTermination()
    crash_after_first_commit(
        monkeypatch, lambda: start_query([2, 3], [(1, LATE), (3, LATE)])
    )
    start_query([1], []).awaitTermination()
    assert_rows(
        pairs.read().select("id_nf3e", "dat_recebimento_es"),
        [(2, EARLY), *[(1, LATE), (3, None), (3, LATE)] * 2],
    )


def receipt_rows(*rows):
    return [
        samples.receipt_row(key, received_at, sts_nf3e_situacao=status)
        for key, received_at, status in rows
    ]


def test_older_receipt_never_replaces_a_newer_one(spark, tmp_path, run, monkeypatch):
    receipt_input = StreamInput(spark, tmp_path / "in", layout.RECEIPTS_SCHEMA)
    state = BucketedTable(spark, str(tmp_path / "state"), key="cod_nsu", max_folders=2)

    def start_query(*rows):
        return receipts.track_latest_receipt(
            receipt_input.after(receipt_rows(*rows)), state, run
        )

    crash_after_first_commit(
        monkeypatch, lambda: start_query((1, LATE, 1), (2, None, 3), (None, LATE, 1))
    )
    initial_folders = state.versions.folders(state.version())
    start_query(
        (1, EARLY, 3), (1, LATE, None), (1, None, 3), (2, None, 2)
    ).awaitTermination()
    assert_rows(
        receipts.read_latest_receipts(state),
        [(1, LATE, 1, EARLY, 4), (2, None, 3, None, 2)],
    )
    assert state.versions.folders(state.version())[:-1] == initial_folders

    start_query((2, EARLY, 1)).awaitTermination()
    assert state.read().count() == 3
    assert_rows(
        receipts.read_latest_receipts(state),
        [(1, LATE, 1, EARLY, 4), (2, EARLY, 1, EARLY, 3)],
    )


def test_late_receipts_are_counted_in_their_event_time_hour(spark, tmp_path, run):
    receipt_input = StreamInput(spark, tmp_path / "in", layout.RECEIPTS_SCHEMA)
    counts = VersionedTable(spark, str(tmp_path / "counts"), layout.MODE)
    for rows in ([(5, LATE, 2), (9, None, 2)], [(None, EARLY, None), (3, LATE, 1)]):
        stream = receipt_input.after(receipt_rows(*rows))
        receipts.monitor_hourly_receipts(stream, counts, run).awaitTermination()
    assert_rows(
        counts.read().drop(layout.MODE),
        [
            (datetime(2025, 9, 7, 0), 2, 1, 3, 5),
            (datetime(2024, 1, 1, 10), 1, 0, None, None),
        ],
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
