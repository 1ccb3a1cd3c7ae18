"""DuckDB SQL equivalents of the maintenance and export jobs for the totals table."""

from __future__ import annotations

from tallyvolt.queries.common_sql import (
    AMOUNT_LIST,
    AMOUNTS_DESC_ORDER,
    STAGED_CTES,
    TOTALS_LIST,
)

TOTALS_AFTER_UPSERT = f"""
WITH {STAGED_CTES},
picked AS (
    SELECT {TOTALS_LIST} FROM batch WHERE run_mode = 'incremental'
    QUALIFY row_number() OVER (
        PARTITION BY id_nf3e ORDER BY dat_recebimento_es DESC NULLS LAST, {AMOUNTS_DESC_ORDER}) = 1)
SELECT * FROM tax_totals WHERE id_nf3e NOT IN (SELECT id_nf3e FROM picked)
UNION ALL SELECT * FROM picked"""

NEWEST_TOTALS = f"""
SELECT * FROM tax_totals
QUALIFY row_number() OVER (
    PARTITION BY id_nf3e
    ORDER BY dat_ult_alteracao DESC NULLS LAST, dat_recebimento_es DESC NULLS LAST,
             {AMOUNTS_DESC_ORDER}) = 1"""

MONTHLY_LEDGER = f"""
SELECT coalesce(strftime(dat_recebimento_es, '%Y-%m'), 'unknown') AS receipt_month,
       id_nf3e, column_name, amount
FROM tax_totals UNPIVOT (amount FOR column_name IN ({AMOUNT_LIST}))
WHERE amount <> 0"""
