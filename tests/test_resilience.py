"""Test that task retries and salted joins do not change job results."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from tallyvolt import runs
from tallyvolt.plans.extract import extract_to_archives, read_landed_members
from tallyvolt.plans.migrate import migrate
from tallyvolt.queries import checks, figures, loads, run_control, steps, upkeep
from tallyvolt.queries.rehearsal import LOAD_TIME, JobSandbox
from tallyvolt.sources.staging import StagingArea
from tests import brute_force
from tests.compare import assert_rows
from tests.test_queries import assert_query_matches_expected


@pytest.fixture
def flaky_source(spark, odd_tables):
    """Return a source DataFrame whose tasks fail on their first attempt after emitting all rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    source_df = JobSandbox(spark, odd_tables).snapshot.source_docs()
    parallelism = spark.sparkContext.defaultParallelism
    return source_df.repartition(parallelism).mapInArrow(fail_once, source_df.schema)


def test_extraction_writes_each_document_exactly_once_on_retry(
    spark, odd_tables, flaky_source, tmp_path
):
    staging = StagingArea(spark, str(tmp_path))
    extract_to_archives(flaky_source, staging, runs.HISTORICAL, max_members=4)
    assert_rows(
        read_landed_members(staging, runs.HISTORICAL).select("nsu"),
        [row[:1] for row in brute_force.packed_members(odd_tables)],
    )
    assert [path.name for path in (tmp_path / "TAR_Files").iterdir()] == [
        runs.HISTORICAL
    ]


def test_migration_loads_each_document_exactly_once_on_retry(
    spark, odd_tables, flaky_source
):
    sandbox = JobSandbox(spark, odd_tables)
    totals_table = sandbox.table("totals")
    migrate(flaky_source, totals_table, sandbox.reports, LOAD_TIME)
    assert_rows(totals_table.read(), brute_force.migrated(odd_tables))


@pytest.mark.parametrize(
    "query",
    [
        loads.load_id_list,
        steps.build_batches,
        upkeep.backfill_reform_columns,
        run_control.record_failures,
        checks.resent_invoices,
        checks.duplicate_keys,
        checks.replacement_chains,
        figures.fit_icms_by_issuer,
    ],
)
def test_salting_preserves_query_results(spark, odd_tables, monkeypatch, query):
    monkeypatch.setattr("tallyvolt.operators.joins.MIN_HOT_ROWS", 1)
    monkeypatch.setattr("tallyvolt.operators.scopes.SHORT_LIST_KEYS", 0)
    assert_query_matches_expected(spark, query, odd_tables)
