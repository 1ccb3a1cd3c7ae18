"""DuckDB SQL for the data quality checks that do not require XML parsing."""

from __future__ import annotations

from tallyvolt.queries.common_sql import (
    AMOUNT_LIST,
    AMOUNTS_DESC_ORDER,
    IN_SCOPE_PREDICATE,
    INVOICE,
    NUMBER_PATTERN,
    PLAN_CTES,
    STAGED_CTES,
    TOTALS_LIST,
    parse_amount,
    render_per_amount,
    is_invalid_amount,
    key,
    trim_to_null,
)

_AMOUNT_TEXTS = render_per_amount(
    "SELECT run_mode, _nsu AS key_text, '{name}' AS column_name, {text} AS raw_text"
    " FROM parsed_docs",
    " UNION ALL ",
)

REJECTED_VALUES = f"""
SELECT run_mode, _nsu AS key_text, 'id_nf3e' AS column_name, _nsu AS raw_text,
       CASE WHEN {trim_to_null("_nsu")} IS NULL THEN 'missing_key' ELSE 'bad_key' END AS reason
FROM parsed_docs WHERE {key("_nsu")} IS NULL
UNION ALL
SELECT *, CASE WHEN regexp_full_match({trim_to_null("raw_text")}, {NUMBER_PATTERN})
               THEN 'overflow' ELSE 'not_a_number' END
FROM ({_AMOUNT_TEXTS}) WHERE {is_invalid_amount("raw_text")}"""

AMOUNT_PROFILE = f"""
SELECT run_mode, column_name,
       count(*) FILTER ({trim_to_null("raw_text")} IS NULL) AS blank_count,
       count(*) FILTER ({is_invalid_amount("raw_text")}) AS invalid_count,
       count(amount) AS valid_count, count(*) FILTER (amount < 0) AS negative_count,
       min(amount) AS min_amount, max(amount) AS max_amount, sum(amount) AS sum_amount
FROM (SELECT *, {parse_amount("raw_text")} AS amount FROM ({_AMOUNT_TEXTS}))
GROUP BY run_mode, column_name"""

UNMATCHED_STAGING = f"""
WITH docs AS (
    SELECT run_mode, {key("_nsu")} AS id_nf3e, count(*) AS d FROM parsed_docs GROUP BY ALL),
recs AS (SELECT run_mode, cod_nsu AS id_nf3e, count(*) AS r FROM receipts GROUP BY ALL),
counts AS (
    SELECT run_mode, id_nf3e, coalesce(d, 0) AS documents, coalesce(r, 0) AS receipt_rows
    FROM docs FULL JOIN recs USING (run_mode, id_nf3e))
SELECT *, documents * receipt_rows AS joined_rows,
       CASE WHEN receipt_rows = 0 THEN 'no_receipt' WHEN documents = 0 THEN 'no_document'
            ELSE 'multiplied' END AS finding
FROM counts WHERE id_nf3e IS NOT NULL AND documents * receipt_rows <> 1"""

RESENT_INVOICES = f"""
WITH pairs AS (
    SELECT DISTINCT {trim_to_null(INVOICE + "._Id")} AS invoice_id, {key("_nsu")} AS id_nf3e
    FROM parsed_docs)
SELECT *, min(id_nf3e) OVER invoice AS first_key, count(*) OVER invoice AS key_count,
       row_number() OVER (PARTITION BY invoice_id ORDER BY id_nf3e) AS copy_no
FROM pairs WHERE invoice_id IS NOT NULL AND id_nf3e IS NOT NULL
WINDOW invoice AS (PARTITION BY invoice_id)
QUALIFY key_count > 1"""

ITEM_MISMATCHES = f"""
WITH {STAGED_CTES},
valued AS (
    SELECT run_mode, id_nf3e, vlr_tot_nfe, [{parse_amount("item.vProd")} FOR item IN items] AS amounts
    FROM sound WHERE vlr_tot_nfe IS NOT NULL),
summed AS (
    SELECT run_mode, id_nf3e, vlr_tot_nfe, coalesce(len(amounts), 0)::INTEGER AS item_count,
           coalesce(len(amounts) - list_count(amounts), 0)::INTEGER AS unread_items,
           coalesce(list_sum(amounts), 0)::DECIMAL(38,2) AS item_sum
    FROM valued)
SELECT *, vlr_tot_nfe - item_sum AS difference FROM summed
WHERE item_sum <> vlr_tot_nfe OR unread_items > 0"""

LOAD_COUNTS = f"""
WITH {PLAN_CTES},
counted AS (
    SELECT p.run_mode, NOT has_work AS skipped, count(t.id_nf3e) AS rows_before,
           count(t.id_nf3e) FILTER (has_work AND {IN_SCOPE_PREDICATE}) AS deleted,
           CASE WHEN has_work THEN batch_rows ELSE 0 END AS inserted
    FROM plans p LEFT JOIN tax_totals t ON true
    GROUP BY p.run_mode, has_work, batch_rows)
SELECT *, rows_before - deleted + inserted AS rows_after FROM counted"""

RELOAD_SIDE_EFFECTS = f"""
WITH {PLAN_CTES},
stored AS (
    SELECT p.run_mode, t.id_nf3e, count(*) AS rows_before, count(*) FILTER (NOT {IN_SCOPE_PREDICATE}) AS kept
    FROM plans p JOIN tax_totals t ON has_work AND kind <> 'none' GROUP BY ALL),
arriving AS (SELECT run_mode, id_nf3e, count(*) AS added FROM batch GROUP BY ALL)
SELECT run_mode, id_nf3e, CASE WHEN added IS NULL THEN 'lost' ELSE 'piled_up' END AS effect,
       rows_before, kept + coalesce(added, 0) AS rows_after
FROM stored LEFT JOIN arriving USING (run_mode, id_nf3e)
WHERE (kept = 0) = (added IS NULL)"""

_OLD_AND_NEW = render_per_amount(
    "SELECT id_nf3e, '{name}' AS column_name, o.{name} AS old_value, n.{name} AS new_value"
    " FROM old_rows o JOIN new_rows n USING (id_nf3e)",
    " UNION ALL ",
)
CHANGE_FEED = f"""
WITH {STAGED_CTES},
old_rows AS MATERIALIZED (
    SELECT * FROM tax_totals QUALIFY row_number() OVER (
        PARTITION BY id_nf3e ORDER BY dat_ult_alteracao DESC NULLS LAST, {AMOUNTS_DESC_ORDER}) = 1),
new_rows AS MATERIALIZED (
    SELECT * FROM sound WHERE run_mode = 'historical'
    QUALIFY row_number() OVER (PARTITION BY id_nf3e ORDER BY {AMOUNTS_DESC_ORDER}) = 1)
SELECT *, (coalesce(new_value, 0) - coalesce(old_value, 0))::DECIMAL(18,2) AS difference
FROM ({_OLD_AND_NEW}) WHERE old_value IS DISTINCT FROM new_value"""

DUPLICATE_KEYS = f"""
SELECT id_nf3e, count(*) AS row_count, count(DISTINCT row({TOTALS_LIST})) AS distinct_rows,
       count(DISTINCT [{AMOUNT_LIST}]) AS distinct_amounts,
       min(dat_ult_alteracao) AS first_load, max(dat_ult_alteracao) AS last_load
FROM tax_totals GROUP BY id_nf3e HAVING count(*) > 1"""

MISSING_KEYS = """
SELECT nsu, received_at FROM source_docs WHERE nsu NOT IN (SELECT id_nf3e FROM tax_totals)"""

KEY_GAPS = f"""
WITH placed AS (SELECT nsu, row_number() OVER (ORDER BY nsu) AS place FROM source_docs),
missing AS (
    SELECT *, place - row_number() OVER (ORDER BY nsu) AS gap
    FROM ({MISSING_KEYS}) JOIN placed USING (nsu))
SELECT min(nsu) AS first_key, max(nsu) AS last_key, count(*) AS documents,
       min(received_at) AS earliest, max(received_at) AS latest
FROM missing GROUP BY gap"""

AUDIT_SAMPLE = """
WITH pairs AS (
    SELECT DISTINCT coalesce(strftime(dat_recebimento_es, '%Y-%m'), 'unknown') AS receipt_month,
           id_nf3e
    FROM tax_totals)
SELECT *,
       (row_number() OVER (PARTITION BY receipt_month
                           ORDER BY sha256(id_nf3e::VARCHAR)))::INTEGER AS draw_no,
       count(*) OVER (PARTITION BY receipt_month) AS month_keys
FROM pairs QUALIFY draw_no <= 20"""

LATE_DOCUMENTS = """
WITH marked AS (
    SELECT nsu, received_at,
           max(received_at) OVER (
               ORDER BY nsu ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
    FROM source_docs)
SELECT *, (epoch_us(high_water) - epoch_us(received_at)) // 1000000 AS lag_seconds
FROM marked WHERE received_at < high_water - INTERVAL 24 HOUR"""

SLICE_BOUNDS = """
WITH placed AS (SELECT nsu, row_number() OVER (ORDER BY nsu) AS place FROM source_docs),
cuts AS (
    SELECT range::INTEGER AS slice_no,
           ((SELECT count(*) FROM source_docs) * range + 31) // 32 AS place
    FROM range(1, 33))
SELECT slice_no, nsu AS upper_key, place - lag(place, 1, 0) OVER (ORDER BY slice_no) AS documents
FROM cuts JOIN placed USING (place)"""
