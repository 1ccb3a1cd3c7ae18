"""DuckDB SQL equivalents of the individual load steps."""

from __future__ import annotations

from tallyvolt.layout import DOCUMENT_PATHS
from tallyvolt.queries.common_sql import (
    AMOUNT_LIST,
    INVOICE,
    LOAD_TIME,
    STAGED_CTES,
    TOTALS_LIST,
    parse_amount,
    render_per_amount,
    is_invalid_amount,
    key,
)

FLAT_TOTALS = f"""
SELECT run_mode, _nsu AS id_nf3e, {render_per_amount("{text} AS {name}")},
       {LOAD_TIME} AS dat_ult_alteracao
FROM parsed_docs"""

_LEAF_AT_PATH = " ".join(
    f"WHEN '{path}' THEN {INVOICE}.{path}"
    for path in DOCUMENT_PATHS
    if "[]" not in path
)
HEADER_FIELDS = f"""
SELECT run_mode, _nsu AS key_text, target_column, CASE field_path {_LEAF_AT_PATH} END AS field_text
FROM parsed_docs JOIN field_map ON map_name = 'header'"""

LINE_ITEMS = f"""
WITH items AS (
    SELECT run_mode, {key("_nsu")} AS id_nf3e, unnest({INVOICE}.det) AS item,
           generate_subscripts({INVOICE}.det, 1) AS line_no
    FROM parsed_docs)
SELECT run_mode, id_nf3e, line_no::INTEGER AS line_no, item.cClass AS item_class,
       {parse_amount("item.qFaturada")} AS quantity, {parse_amount("item.vProd")} AS item_amount,
       {is_invalid_amount("item.qFaturada")} OR {is_invalid_amount("item.vProd")} AS has_invalid
FROM items WHERE id_nf3e IS NOT NULL"""

CONFORMED_TOTALS = f"""
WITH {STAGED_CTES} SELECT run_mode, id_nf3e, {AMOUNT_LIST}, invalid_amounts, is_sound FROM conformed"""

DOCUMENTS_WITH_RECEIPTS = f"""
WITH {STAGED_CTES}
SELECT d.run_mode, id_nf3e, key_text, is_sound, dat_recebimento_es, folder_no
FROM conformed d JOIN receipts r ON r.run_mode = d.run_mode AND r.cod_nsu = d.id_nf3e"""

BATCHES = f"WITH {STAGED_CTES} SELECT * FROM batch"

RECEIPT_BOUNDS = f"""
WITH {STAGED_CTES}
SELECT run_mode, count(id_nf3e) AS batch_rows,
       count(id_nf3e) - count(dat_recebimento_es) AS null_times,
       min(dat_recebimento_es) AS min_received, max(dat_recebimento_es) AS max_received
FROM (SELECT DISTINCT run_mode FROM parsed_docs) LEFT JOIN batch USING (run_mode)
GROUP BY run_mode"""

TOTALS_OUTSIDE_KEY_RANGE = """
SELECT * FROM tax_totals WHERE NOT (id_nf3e > 5020000001 AND id_nf3e <= 5170000001)"""

TOTALS_OUTSIDE_TIME_RANGE = f"""
WITH {STAGED_CTES},
times AS (SELECT dat_recebimento_es AS received FROM batch WHERE run_mode = 'interval')
SELECT * FROM tax_totals
WHERE (dat_recebimento_es BETWEEN (SELECT min(received) FROM times)
                              AND (SELECT max(received) FROM times)) IS NOT TRUE"""

TOTALS_OFF_THE_LIST = """
SELECT * FROM tax_totals t
WHERE NOT EXISTS (FROM removal_ids r WHERE r.run_mode = 'list' AND r.id_nf3e = t.id_nf3e)"""

TOTALS_WITH_SLICE_REPLACED = f"""
WITH {STAGED_CTES},
arriving AS (SELECT {TOTALS_LIST} FROM batch WHERE run_mode = 'historical')
SELECT * FROM tax_totals
WHERE NOT (id_nf3e > 5020000001 AND id_nf3e <= 5170000001 AND EXISTS (FROM arriving))
UNION ALL SELECT * FROM arriving"""
