"""DuckDB SQL for the tax reports that have exact results."""

from __future__ import annotations

from tallyvolt.queries.common_sql import render_per_amount

_AGGREGATES = f"""count(*) AS row_count, count(DISTINCT id_nf3e) AS invoices,
       {render_per_amount("sum({name}) AS {name}")}"""
_BY_PERIOD = " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain,
       coalesce(strftime(dat_recebimento_es, '{date_format}'), 'unknown') AS period,
       {_AGGREGATES} FROM tax_totals GROUP BY 2"""
    for grain, date_format in {
        "day": "%Y-%m-%d",
        "month": "%Y-%m",
        "year": "%Y",
    }.items()
)
TAX_ROLLUP = (
    f"{_BY_PERIOD} UNION ALL SELECT 'all', 'all', {_AGGREGATES} FROM tax_totals"
)

TOP_ISSUERS = """
WITH issuers AS (
    SELECT strftime(dat_recebimento_es, '%Y-%m') AS receipt_month, issuer, count(*) AS row_count,
           sum(coalesce(vlr_tot_icms, 0))::DECIMAL(38,2) AS icms
    FROM tax_totals JOIN source_docs ON nsu = id_nf3e
    WHERE issuer IS NOT NULL AND dat_recebimento_es IS NOT NULL GROUP BY ALL)
SELECT receipt_month,
       (row_number() OVER (PARTITION BY receipt_month
                           ORDER BY icms DESC, issuer))::INTEGER AS issuer_rank,
       issuer, row_count, icms,
       icms::DOUBLE / nullif(sum(icms) OVER (PARTITION BY receipt_month), 0)::DOUBLE AS share
FROM issuers QUALIFY issuer_rank <= 10"""

RUNNING_TOTALS = """
WITH days AS (
    SELECT dat_recebimento_es::DATE AS receipt_day, count(*) AS row_count,
           sum(coalesce(vlr_tot_icms, 0))::DECIMAL(38,2) AS icms
    FROM tax_totals WHERE dat_recebimento_es IS NOT NULL GROUP BY 1)
SELECT *,
       sum(icms) OVER (PARTITION BY date_trunc('month', receipt_day)
                       ORDER BY receipt_day) AS icms_month_to_date,
       sum(icms) OVER (ORDER BY receipt_day RANGE INTERVAL 6 DAY PRECEDING) AS icms_last_7_days
FROM days"""

ICMS_RATES = """
WITH training AS (
    SELECT issuer, vlr_tot_icms_base_calculo::DECIMAL(19,2) AS base, vlr_tot_icms AS tax
    FROM tax_totals JOIN source_docs ON nsu = id_nf3e
    WHERE issuer IS NOT NULL AND base > 0 AND base <= 1000000 AND tax BETWEEN 0 AND base),
rates AS (
    SELECT issuer, sum(base * tax)::DOUBLE / sum(base * base)::DOUBLE AS rate
    FROM training GROUP BY issuer)
SELECT issuer, count(*) AS train_rows, rate,
       count(*) FILTER (abs(tax - rate * base) > 0.05 * base) AS stray_rows
FROM training JOIN rates USING (issuer) GROUP BY issuer, rate"""
