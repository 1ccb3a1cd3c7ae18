"""Test file storage, commits, control log and database under failures, concurrency and retries."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import lit, spark_partition_id

from tallyvolt import runs
from tallyvolt.layout import CONTROL_SCHEMA, KEY, SOURCE_SCHEMA, TOTALS_SCHEMA
from tallyvolt.operators.scopes import KeyRange, TimeRange
from tallyvolt.plans.export import export_monthly_ledger
from tallyvolt.plans.migrate import CountMismatchError, migrate
from tallyvolt.plans.parallel import run_in_parallel
from tallyvolt.sources.database import Database, Transaction, extract_source
from tallyvolt.storage.bucketed import BucketedTable, estimate_bucket_width
from tallyvolt.storage.control_log import ControlLog, ControlTable
from tallyvolt.storage.files import FileSystemClient
from tallyvolt.storage.versioned import CommitConflictError, VersionedTable
from tallyvolt.storage.workspace import scratch, get_shared_folder, generate_unique_name
from tests import samples
from tests.compare import assert_rows


def make_totals_df(spark, *keys):
    return samples.frame(spark, TOTALS_SCHEMA, map(samples.total, keys))


def read_sorted_keys(table):
    return sorted(row[KEY] for row in table.read().collect())


@pytest.fixture
def table(spark, tmp_path):
    bucketed_table = BucketedTable(
        spark, str(tmp_path / "totals"), width=10, max_folders=3
    )
    return bucketed_table.replace_all(make_totals_df(spark, -1, 1, 11, 12, 21, 31))


def test_reload_modifies_only_affected_buckets(spark, table):
    before = table.version()
    table.reload(make_totals_df(spark, 22, 35), KeyRange(10, 29))
    after = table.version()
    assert read_sorted_keys(table) == [-1, 1, 22, 31, 35]
    for unchanged_bucket in ("bucket=-1", "bucket=0"):
        assert after.partitions[unchanged_bucket] == before.partitions[unchanged_bucket]
    assert "bucket=1" not in after.partitions
    assert after.partitions["bucket=3"][:-1] == before.partitions["bucket=3"]
    assert table.read(before).count() == 6
    unused_folders = table.versions.unused_folders()
    assert [folder.rpartition("/")[2] for folder in unused_folders] == [
        "bucket=1",
        "bucket=2",
    ]
    assert table.versions.unused_folders(keep_versions=2) == []


def test_outlier_key_does_not_inflate_bucket_width(spark):
    keys_df = (
        spark.range(0, 4 * 10**8, 10**5)
        .union(spark.range(10**18, 10**18 + 1))
        .toDF(KEY)
    )
    assert 10**7 < estimate_bucket_width(keys_df) < 10**8


def test_crash_before_commit_leaves_table_unchanged(spark, table):
    uncommitted_reload = table.begin_reload(make_totals_df(spark, 22), KeyRange(10, 29))
    uncommitted_reload.__enter__()
    assert read_sorted_keys(table) == [-1, 1, 11, 12, 21, 31]
    table.reload(make_totals_df(spark, 22), KeyRange(10, 29))
    assert read_sorted_keys(table) == [-1, 1, 22, 31]


def test_failed_write_removes_its_own_files(spark, table, tmp_path):
    folders = sorted((tmp_path / "totals" / "data").iterdir())
    with pytest.raises(Exception, match="must not be null"):
        table.append(make_totals_df(spark, 1, 2).replace(2, None, KEY))
    assert sorted((tmp_path / "totals" / "data").iterdir()) == folders


def test_only_one_concurrent_commit_succeeds(spark, table):
    base_version = table.version()

    def try_commit(writer_id):
        try:
            return table.versions.commit(
                base_version.noting({"writer": writer_id})
            ).properties["writer"]
        except CommitConflictError:
            return None

    successful_writers = [
        result
        for result in run_in_parallel(
            spark, (partial(try_commit, n) for n in range(1, 9))
        )
        if result
    ]
    assert successful_writers == [table.version().properties["writer"]]
    assert table.version().number == base_version.number + 1


def test_concurrent_appends_all_commit_and_fragmented_buckets_are_compacted(
    spark, table
):
    run_in_parallel(
        spark,
        (partial(table.append, make_totals_df(spark, key)) for key in range(2, 7)),
    )
    assert read_sorted_keys(table) == [-1, 1, 2, 3, 4, 5, 6, 11, 12, 21, 31]
    assert len(table.version().partitions["bucket=0"]) <= table.max_folders


def test_export_overwrites_previous_output_with_plain_parquet_partitions(
    spark, tmp_path
):
    def export(*timestamps):
        rows = [
            samples.total(1, ts, vlr_tot_nfe="2", vlr_tot_icms="0") for ts in timestamps
        ]
        return export_monthly_ledger(
            samples.frame(spark, TOTALS_SCHEMA, rows), str(tmp_path)
        )

    export(datetime(2025, 1, 31), datetime(2025, 2, 1))
    ledger_df = export(datetime(2025, 2, 1), None)
    expected = [(month, 1, "vlr_tot_nfe", 2) for month in ("2025-02", "unknown")]
    assert_rows(ledger_df, expected)
    assert_rows(spark.read.parquet(str(tmp_path)).select(*ledger_df.columns), expected)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/receipt_month=2025-02"), [(1, "vlr_tot_nfe", 2)]
    )
    assert export().isEmpty()


def test_partition_values_with_special_characters_round_trip(spark, tmp_path):
    values = [("007",), ("a/b",), ("x*{y}",), ("é %41",)]
    versioned_table = VersionedTable(spark, str(tmp_path), "name")
    versioned_table.publish(
        spark.createDataFrame(values, "name string").withColumn("one", lit(1))
    )
    assert_rows(versioned_table.read().select("name"), values)


def test_scratch_folder_is_removed_and_shared_folder_is_preserved(spark):
    with scratch(spark) as workspace:
        assert workspace.keep(spark.range(3)).count() == 3
    assert not Path(workspace.path).exists() and Path(get_shared_folder(spark)).exists()


def test_missing_shared_folder_raises_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_concurrent_control_events_get_unique_sequence_numbers(spark, tmp_path):
    existing_events_df = samples.frame(
        spark, CONTROL_SCHEMA, [samples.control_event_row(40, stage=4, keys=("1", "2"))]
    )
    log = ControlLog(spark, str(tmp_path), existing_events_df)
    record_failure = partial(
        log.record_failure, 7, job_file="/a/job.py", message="it's broken"
    )
    run_in_parallel(spark, (partial(record_failure, mode) for mode in runs.RANGE_MODES))
    assert_rows(log.read().select("run_seq"), [(40,), (41,), (42,), (43,)])
    assert_rows(
        log.read()
        .filter("run_seq > 40 AND cod_tipo_execucao = 'incremental'")
        .drop("run_seq"),
        [(7, "incremental", 2, 4, "1", "2", "FIMERRO", "job.log - it´s broken")],
    )


def query_staging_tables(spark, database):
    query = "SELECT COUNT(*) FROM sys.systables WHERE tablename LIKE '%STAGE%'"
    with database.transaction(spark) as transaction:
        return transaction.value(query)


def test_source_range_is_partitioned_evenly_across_jdbc_connections(spark, database):
    table_name = f"source_{generate_unique_name()}"
    keys = [*range(1, 401), 10**15]
    rows = [
        {"nsu": key, "xml_text": None if key % 7 else "é\n" * 20_000} for key in keys
    ]
    samples.frame(spark, SOURCE_SCHEMA, rows).toDF(
        *map(str.upper, SOURCE_SCHEMA.names)
    ).write.jdbc(database.url, table_name)
    extracted_df = extract_source(spark, database, table_name, KeyRange(1, 10**15))
    assert_rows(
        extracted_df.select("nsu", "xml_text"),
        [tuple(row.values()) for row in rows[1:]],
    )
    partition_counts = extracted_df.groupBy(spark_partition_id()).count().collect()
    assert [row["count"] for row in partition_counts] == [
        400 // database.connections
    ] * database.connections


def test_database_is_built_from_settings_and_hides_password_in_repr(spark):
    # The URL and credentials are dummy values for this test.
    settings = {
        "url": "jdbc:none://host",
        "password": "made-up",
        "batch_size": 5,
        "login_timeout": 7,
    }
    for name, value in settings.items():
        spark.conf.set(f"spark.test.database.{name}", value)
    database = Database.from_settings(spark, "spark.test.database")
    assert {
        "batchsize": "5",
        "loginTimeout": "7",
    }.items() <= database.spark_options().items()
    assert "made-up" not in repr(database)
    assert Database.from_settings(spark, "spark.test.nothing") is None


def test_time_range_reload_prunes_buckets_outside_range(spark, tmp_path):
    def make_dated_totals_df(*key_day_pairs):
        rows = (
            samples.total(key, day and datetime(2025, 1, day))
            for key, day in key_day_pairs
        )
        return samples.frame(spark, TOTALS_SCHEMA, rows)

    def get_scanned_buckets(day):
        matching_df = table.matching(
            TimeRange(datetime(2025, 1, day), datetime(2025, 1, day, 23))
        )
        return sorted({path.split("/")[-2] for path in matching_df.inputFiles()})

    table = BucketedTable(spark, str(tmp_path), width=10)
    table.replace_all(
        make_dated_totals_df((1, 1), (2, 3), (11, 5), (21, 9), (31, None))
    )
    assert (get_scanned_buckets(2), get_scanned_buckets(5), get_scanned_buckets(7)) == (
        ["bucket=0"],
        ["bucket=1"],
        [],
    )
    table.append(make_dated_totals_df((32, 7)))
    table.reload(
        make_dated_totals_df((22, 5), (41, 5)),
        TimeRange(datetime(2025, 1, 5), datetime(2025, 1, 5)),
    )
    assert (get_scanned_buckets(5), get_scanned_buckets(7)) == (
        ["bucket=2", "bucket=4"],
        ["bucket=2", "bucket=3"],
    )
    assert read_sorted_keys(table) == [1, 2, 21, 22, 31, 32, 41]


def test_new_versions_are_found_without_directory_listing(
    spark, table, tmp_path, monkeypatch
):
    other_writer = BucketedTable(spark, str(tmp_path / "totals"))
    other_writer.append(make_totals_df(spark, 5))
    other_writer.append(make_totals_df(spark, 6))
    monkeypatch.setattr(FileSystemClient, "last_name", None)
    assert table.version().number == 3


def test_migration_count_mismatch_leaves_table_unchanged(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tallyvolt.plans.migrate.spread", lambda df: df.filter("nsu > 1")
    )
    rows = [{"nsu": key, "xml_text": samples.xml_with_value(key)} for key in (1, 2)]
    with pytest.raises(CountMismatchError):
        migrate(
            samples.frame(spark, SOURCE_SCHEMA, rows), table, str(tmp_path / "reports")
        )
    assert read_sorted_keys(table) == [-1, 1, 11, 12, 21, 31]


def test_has_table_is_false_for_missing_table_and_propagates_other_errors(
    spark, database, monkeypatch
):
    assert not database.has_table(spark, "nowhere") and not database.has_table(
        spark, "no_a.b"
    )
    # Simulate a permission error: SQLSTATE 42501 means insufficient privilege.
    permission_error = spark._jvm.java.sql.SQLException("permission denied", "42501")
    monkeypatch.setattr(
        Transaction, "value", MagicMock(side_effect=Py4JJavaError("", permission_error))
    )
    with pytest.raises(Py4JJavaError):
        database.has_table(spark, "secret")


def test_shared_control_table_tracks_run_eligibility_and_failures(spark, database):
    control = ControlTable(spark, database, f"control_{generate_unique_name()}")
    events_df = samples.frame(
        spark, CONTROL_SCHEMA, [samples.control_event_row(40, keys=("1", "2"))]
    )
    writer = events_df.toDF(*map(str.upper, events_df.columns)).write
    writer.option("createTableColumnTypes", "COD_TIPO_EXECUCAO VARCHAR(20)")
    writer.jdbc(database.url, control.table)
    assert control.requests(7, [runs.INCREMENTAL])[runs.INCREMENTAL].allows_start
    control.record_failure(7, runs.INCREMENTAL, "job.py", "broken")
    request = control.requests(7, [runs.INCREMENTAL])[runs.INCREMENTAL]
    assert (request.run_seq, request.allows_start, request.hi) == (41, False, 2)
