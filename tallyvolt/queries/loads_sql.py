"""DuckDB SQL for the results of the load jobs."""

from __future__ import annotations

from tallyvolt.queries.common_sql import (
    PLAN_CTES,
    STAGED_CTES,
    TOTALS_LIST,
    build_totals_after_loads_sql,
)

TOTALS_AFTER_INCREMENTAL = build_totals_after_loads_sql({"incremental": 0})
TOTALS_AFTER_INTERVAL = build_totals_after_loads_sql({"interval": 0})
TOTALS_AFTER_HISTORICAL = build_totals_after_loads_sql({"historical": 0})
TOTALS_AFTER_ID_LIST = build_totals_after_loads_sql({"list": 0})
TOTALS_AFTER_CYCLE = build_totals_after_loads_sql(
    {"historical": 1, "interval": 2, "incremental": 3, "list": 4}
)
UNCHANGED_TOTALS = f"SELECT {TOTALS_LIST} FROM tax_totals"

STRICT_OUTCOMES = f"""
WITH {PLAN_CTES},
sizes AS (
    SELECT d.run_mode, count(*) AS pairs, count(*) FILTER (invalid_amounts > 0) AS bad
    FROM conformed d JOIN receipts r ON r.run_mode = d.run_mode AND r.cod_nsu = d.id_nf3e
    GROUP BY d.run_mode)
SELECT run_mode,
       CASE WHEN NOT is_open THEN 'closed'
            WHEN pairs IS NULL THEN 'empty'
            WHEN bad > 0 OR kind IN ('rejected', 'none') THEN 'failed'
            ELSE 'loaded' END AS outcome,
       coalesce(pairs, 0) AS batch_rows, coalesce(bad, 0) AS bad_rows
FROM plans LEFT JOIN sizes USING (run_mode)"""

BUCKET_CHANGES = f"""
WITH {STAGED_CTES},
arriving AS (SELECT id_nf3e FROM batch WHERE run_mode = 'historical'),
moves AS (
    SELECT id_nf3e, true AS is_old,
           id_nf3e > 5020000001 AND id_nf3e <= 5170000001 AND EXISTS (FROM arriving) AS goes
    FROM tax_totals
    UNION ALL SELECT id_nf3e, false, false FROM arriving)
SELECT id_nf3e // 10000000 - (id_nf3e % 10000000 < 0)::INTEGER AS bucket,
       count(*) FILTER (is_old) AS rows_before,
       count(*) FILTER (goes) AS deleted,
       count(*) FILTER (NOT is_old) AS inserted,
       count(*) FILTER (NOT goes) AS rows_after,
       bool_or(goes OR NOT is_old) AS rewritten
FROM moves GROUP BY 1"""
