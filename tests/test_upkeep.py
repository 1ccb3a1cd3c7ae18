"""Tests that maintenance and migration jobs are resumable and idempotent."""

from __future__ import annotations

from itertools import islice

import pytest

from tallyvolt import runs
from tallyvolt.operators.batch import build_keyed_batch, filter_by_mode
from tallyvolt.plans import maintenance, migrate
from tallyvolt.queries import upkeep_sql
from tallyvolt.queries.rehearsal import LOAD_TIME, JobSandbox
from tallyvolt.storage.control_log import ControlLog
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows


@pytest.fixture
def rehearsal(spark, odd_tables):
    return JobSandbox(spark, odd_tables)


def test_maintenance_jobs_are_noops_on_rerun(rehearsal):
    totals = rehearsal.copy_of_totals()
    source_df = rehearsal.snapshot.source_docs()
    jobs = [
        lambda: maintenance.backfill_reform_columns(totals, source_df),
        lambda: maintenance.repair(totals, source_df, rehearsal.reports).inserted,
        lambda: maintenance.deduplicate(totals),
    ]
    for job in jobs:
        assert job() > 0
        version = totals.version().number
        assert job() == 0 and totals.version().number == version


def test_upsert_is_idempotent(rehearsal, odd_tables):
    documents_df = filter_by_mode(rehearsal.snapshot.parsed_docs(), runs.INCREMENTAL)
    receipts_df = filter_by_mode(rehearsal.snapshot.receipts(), runs.INCREMENTAL)
    batch_df = build_keyed_batch(documents_df, receipts_df, LOAD_TIME)
    totals = rehearsal.copy_of_totals()
    first = maintenance.upsert(totals, batch_df)
    second = maintenance.upsert(totals, batch_df)
    assert first.inserted_keys > 0 and second.inserted_keys == 0
    assert (
        second.replaced_keys
        == first.inserted_keys + first.replaced_keys
        == batch_df.count()
    )
    assert_matches_sql(totals.read(), upkeep_sql.TOTALS_AFTER_UPSERT, odd_tables)


def test_migration_accounts_for_every_row_and_is_idempotent(
    spark, rehearsal, odd_tables
):
    totals = rehearsal.table("totals")
    source_df = rehearsal.snapshot.source_docs()
    for _ in range(2):
        report = migrate.migrate(source_df, totals, rehearsal.reports, LOAD_TIME)
    expected = brute_force.migrated(odd_tables)
    assert_rows(totals.read(), expected)
    xml_by_key = {
        row["nsu"]: row["xml_text"]
        for row in brute_force.table(odd_tables, "source_docs")
    }
    rejected_keys = xml_by_key.keys() - {row[0] for row in expected}
    rejected_df = spark.read.parquet(f"{report.folder}/set_aside").filter(
        "reason <> ''"
    )
    assert_rows(
        rejected_df.select("id_nf3e", "refused_xml"),
        [(key, xml_by_key[key]) for key in rejected_keys],
    )


def test_catch_up_resumes_from_recorded_watermark(spark, rehearsal, odd_tables):
    totals = rehearsal.copy_of_totals()
    watermark = 5_280_000_001

    def read_source(keys):
        return keys.matches(rehearsal.snapshot.source_docs())

    def run_catch_up():
        control_log = ControlLog(spark, f"{rehearsal.folder}/control")
        return migrate.catch_up(
            read_source, totals, control_log, rehearsal.reports, watermark, 6, LOAD_TIME
        )

    slice_results = [*islice(run_catch_up(), 4), *run_catch_up(), *run_catch_up()]
    expected = brute_force.catch_up_slices(odd_tables, watermark)
    assert [tuple(vars(result).values()) for result in slice_results] == [
        row[:6] for row in expected
    ]
    assert totals.read().count() == expected[-1][6]
