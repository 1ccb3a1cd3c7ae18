"""Test the standing classification of loaded invoices, using synthetic documents."""

from __future__ import annotations

from datetime import datetime

from tallyvolt import layout
from tallyvolt.reports.standing import (
    classify_invoice_standings,
    summarize_taxes_by_standing,
)
from tests import samples
from tests.compare import assert_rows


def document_row(key, invoice_id, status=1, replaces=None, issuer=None):
    xml_text = samples.xml(key, {"_Id": invoice_id, "gSub": {"chNF3e": replaces}})
    return {"nsu": key, "issuer": issuer, "sts_situacao": status, "xml_text": xml_text}


def test_first_matching_standing_takes_precedence(spark):
    loaded_cases = [
        (document_row(2, "a", status=2), "cancelled"),
        (document_row(3, " a ", status=None), "in_force"),
        (document_row(4, "a"), "resent"),
        (document_row(5, "A"), "in_force"),
        (document_row(6, "b", status=3), "replaced"),
        (document_row(7, "b"), "resent"),
        (document_row(8, "named by one not loaded"), "replaced"),
        (document_row(9, "named by a cancelled one"), "in_force"),
        (document_row(10, "itself", replaces="itself"), "in_force"),
        (document_row(11, " "), "in_force"),
        (document_row(12, " "), "in_force"),
        ({**document_row(13, "a"), "xml_text": "<doc>"}, "in_force"),
    ]
    source_only_rows = [
        document_row(1, "a"),
        document_row(20, None, status=None, replaces="named by one not loaded"),
        document_row(21, "c", status=2, replaces="named by a cancelled one"),
    ]
    source_df = samples.frame(
        spark, layout.SOURCE_SCHEMA, [row for row, _ in loaded_cases] + source_only_rows
    )
    expected = [(row["nsu"], standing) for row, standing in loaded_cases] + [
        (99, "no_source")
    ]
    totals_df = samples.frame(
        spark, layout.TOTALS_SCHEMA, [samples.total(key) for key, _ in expected]
    )
    assert_rows(
        classify_invoice_standings(totals_df, source_df).select(layout.KEY, "standing"),
        expected,
    )


def test_tax_summary_deduplicates_to_latest_row_per_key(spark):
    march = datetime(2025, 3, 1)
    april = datetime(2025, 4, 1)
    rows = [
        samples.total(1, april, loaded=None, vlr_tot_nfe=9),
        samples.total(1, march, vlr_tot_nfe=2, vlr_tot_icms=8),
        samples.total(1, march, vlr_tot_nfe=3, vlr_tot_icms=1),
        samples.total(2),
    ]
    totals_df = samples.frame(spark, layout.TOTALS_SCHEMA, rows)
    source_df = samples.frame(
        spark, layout.SOURCE_SCHEMA, [document_row(1, "a", issuer="Luz")]
    )
    expected = [
        ("2025-03", "Luz", "in_force", 1, 3, 1),
        ("unknown", None, "no_source", 1, 0, 0),
    ]
    assert_rows(summarize_taxes_by_standing(totals_df, source_df), expected)
