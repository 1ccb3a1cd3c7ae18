"""Compare every query with an exact result against a DuckDB or pure-Python reference."""

from __future__ import annotations

import pytest

from tallyvolt.queries import (
    checks,
    checks_sql,
    figures,
    figures_sql,
    intake,
    intake_sql,
    loads,
    loads_sql,
    run_control,
    run_control_sql,
    steps,
    steps_sql,
    upkeep,
    upkeep_sql,
)
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows

JOBS = {
    loads.load_incremental: loads_sql.TOTALS_AFTER_INCREMENTAL,
    loads.load_interval: loads_sql.TOTALS_AFTER_INTERVAL,
    loads.load_historical: loads_sql.TOTALS_AFTER_HISTORICAL,
    loads.load_id_list: loads_sql.TOTALS_AFTER_ID_LIST,
    loads.load_all_modes: loads_sql.TOTALS_AFTER_CYCLE,
    loads.load_modes_concurrently: loads_sql.TOTALS_AFTER_CYCLE,
    loads.load_into_database: loads_sql.TOTALS_AFTER_INCREMENTAL,
    loads.load_strict_outcomes: loads_sql.STRICT_OUTCOMES,
    loads.database_create_and_append: loads_sql.UNCHANGED_TOTALS,
    loads.line_items_in_warehouse: steps_sql.LINE_ITEMS,
    loads.reload_bucketed_folders: loads_sql.BUCKET_CHANGES,
    loads.load_from_archives: brute_force.totals_after_archive_load,
    loads.migrate_full_source: brute_force.migrated,
    loads.catch_up_in_slices: brute_force.catch_up_slices,
    upkeep.upsert_totals: upkeep_sql.TOTALS_AFTER_UPSERT,
    upkeep.deduplicate_totals: upkeep_sql.NEWEST_TOTALS,
    upkeep.export_monthly_ledger: upkeep_sql.MONTHLY_LEDGER,
    upkeep.repair_by_id_list: brute_force.totals_after_repair,
    upkeep.backfill_reform_columns: brute_force.totals_after_backfill,
    run_control.record_failures: run_control_sql.CONTROL_WITH_FAILURES,
    intake.unpack_archives: brute_force.members,
    intake.stage_archives: brute_force.staged_members,
    intake.retire_loaded_archives: brute_force.archive_verdicts,
}
REPORTS = {
    intake.list_waiting_archives: intake_sql.WAITING_ARCHIVES,
    intake.parse_source_xml: brute_force.parsed_source,
    steps.flatten_totals: steps_sql.FLAT_TOTALS,
    steps.flatten_by_field_map: steps_sql.HEADER_FIELDS,
    steps.flatten_line_items: steps_sql.LINE_ITEMS,
    steps.conform_totals: steps_sql.CONFORMED_TOTALS,
    steps.join_receipts: steps_sql.DOCUMENTS_WITH_RECEIPTS,
    steps.build_batches: steps_sql.BATCHES,
    steps.receipt_bounds: steps_sql.RECEIPT_BOUNDS,
    steps.delete_key_range: steps_sql.TOTALS_OUTSIDE_KEY_RANGE,
    steps.delete_time_range: steps_sql.TOTALS_OUTSIDE_TIME_RANGE,
    steps.delete_id_list: steps_sql.TOTALS_OFF_THE_LIST,
    steps.reload_slice: steps_sql.TOTALS_WITH_SLICE_REPLACED,
    run_control.latest_runs: run_control_sql.LATEST_RUNS,
    run_control.eligible_runs: run_control_sql.ELIGIBLE_RUNS,
    run_control.gate_states: run_control_sql.GATE_STATES,
    run_control.resolve_scopes: run_control_sql.SCOPES,
    run_control.sanitize_errors: run_control_sql.ERROR_DESCRIPTIONS,
    run_control.failure_streaks: run_control_sql.FAILURE_STREAKS,
    run_control.loaded_range_coverage: run_control_sql.RANGE_COVERAGE,
    checks.rejected_values: checks_sql.REJECTED_VALUES,
    checks.profile_amounts: checks_sql.AMOUNT_PROFILE,
    checks.unmatched_staging: checks_sql.UNMATCHED_STAGING,
    checks.resent_invoices: checks_sql.RESENT_INVOICES,
    checks.items_against_totals: checks_sql.ITEM_MISMATCHES,
    checks.load_counts: checks_sql.LOAD_COUNTS,
    checks.reload_side_effects: checks_sql.RELOAD_SIDE_EFFECTS,
    checks.reload_change_feed: checks_sql.CHANGE_FEED,
    checks.duplicate_keys: checks_sql.DUPLICATE_KEYS,
    checks.find_key_gaps: checks_sql.KEY_GAPS,
    checks.missing_keys: checks_sql.MISSING_KEYS,
    checks.audit_sample: checks_sql.AUDIT_SAMPLE,
    checks.late_documents: checks_sql.LATE_DOCUMENTS,
    checks.slice_bounds: checks_sql.SLICE_BOUNDS,
    checks.reconcile_source_target: brute_force.verdicts,
    checks.reconcile_daily_totals: brute_force.daily_reconciliation,
    checks.document_lineage: brute_force.lineage,
    checks.replacement_chains: brute_force.replacement_chains,
    checks.xml_path_census: brute_force.path_census,
    figures.tax_rollup: figures_sql.TAX_ROLLUP,
    figures.top_issuers_by_month: figures_sql.TOP_ISSUERS,
    figures.taxes_in_force: brute_force.taxes_in_force,
    figures.daily_running_totals: figures_sql.RUNNING_TOTALS,
    figures.fit_icms_by_issuer: figures_sql.ICMS_RATES,
}
EXPECTED = JOBS | REPORTS


def assert_query_matches_expected(spark, query, data_dir):
    expected = EXPECTED[query]
    if isinstance(expected, str):
        assert_matches_sql(query(spark, data_dir), expected, data_dir)
    else:
        assert_rows(query(spark, data_dir), expected(data_dir))


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_reference_on_edge_cases(spark, odd_tables, query):
    assert_query_matches_expected(spark, query, odd_tables)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_reference_on_empty_tables(spark, empty_tables, query):
    assert_query_matches_expected(spark, query, empty_tables)


@pytest.mark.parametrize(
    "query", [loads.load_all_modes, loads.load_from_archives, *REPORTS]
)
def test_query_matches_reference_on_a_year_of_invoices(spark, medium_tables, query):
    assert_query_matches_expected(spark, query, medium_tables)


@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables", "medium_tables"])
def test_archived_source_round_trips_byte_for_byte(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    members_df = intake.extract_to_archives(spark, data_dir)
    assert_rows(members_df.drop("archive_name"), brute_force.packed_members(data_dir))


@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables", "medium_tables"])
def test_archives_without_valid_end_marker_are_reported_as_corrupt(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    corrupt_df = intake.damaged_archives(spark, data_dir)
    assert_rows(corrupt_df.drop("damage"), brute_force.damaged_archives(data_dir))
