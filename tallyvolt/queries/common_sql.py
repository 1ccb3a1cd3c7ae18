"""Shared DuckDB SQL fragments. Each table is exposed as a view of the same name."""

from __future__ import annotations

from tallyvolt.layout import AMOUNT_PATHS, AMOUNTS

INVOICE = "nf3eproc.NF3e.infNF3e"
AMOUNT_LIST = ", ".join(AMOUNTS)
TOTALS_LIST = f"id_nf3e, {AMOUNT_LIST}, dat_ult_alteracao, dat_recebimento_es"
AMOUNTS_DESC_ORDER = ", ".join(f"{name} DESC NULLS LAST" for name in AMOUNTS)
LOAD_TIME = "TIMESTAMP '2026-01-15 00:00:00'"
NUMBER_PATTERN = r"'[+-]?[0-9]+(\.[0-9]+)?'"


def render_per_amount(template: str, separator: str = ", ") -> str:
    """Render the template once per amount column and join the results.

    ``{name}`` is replaced with the column name and ``{text}`` with its source field path.
    """
    return separator.join(
        template.replace("{name}", name).replace("{text}", f"{INVOICE}.{path}")
        for name, path in AMOUNT_PATHS.items()
    )


def trim_to_null(expr: str) -> str:
    """Return SQL that trims surrounding whitespace and converts blank strings to null."""
    return f"nullif(trim({expr}, ' ' || chr(9) || chr(10) || chr(13)), '')"


def key(expr: str) -> str:
    """Return SQL that parses a string as a BIGINT key, or null if it is invalid."""
    trimmed = trim_to_null(expr)
    return f"CASE WHEN regexp_full_match({trimmed}, '[0-9]{{1,18}}') THEN {trimmed}::BIGINT END"


def parse_amount(expr: str) -> str:
    """Return SQL that parses a string as a decimal amount, or null if it is blank or invalid."""
    return (
        f"CASE WHEN regexp_full_match({trim_to_null(expr)}, {NUMBER_PATTERN})"
        f" THEN TRY_CAST({trim_to_null(expr)} AS DECIMAL(16,2)) END"
    )


def is_invalid_amount(expr: str) -> str:
    """Return a SQL predicate matching strings that are neither blank nor a valid amount."""
    return f"({trim_to_null(expr)} IS NOT NULL AND {parse_amount(expr)} IS NULL)"


# Defines `conformed` (all staged documents, typed), `sound` (valid documents) and
# `batch` (valid documents joined to their receipts).
STAGED_CTES = f"""
typed AS (
    SELECT run_mode, _nsu AS key_text, {key("_nsu")} AS id_nf3e, {INVOICE}.det AS items,
           {render_per_amount(parse_amount("{text}") + " AS {name}")},
           {render_per_amount(is_invalid_amount("{text}") + "::INTEGER", " + ")} AS invalid_amounts
    FROM parsed_docs),
conformed AS MATERIALIZED (
    SELECT *, id_nf3e IS NOT NULL AND invalid_amounts = 0 AS is_sound FROM typed),
sound AS (SELECT * FROM conformed WHERE is_sound),
batch AS MATERIALIZED (
    SELECT d.run_mode, id_nf3e, {AMOUNT_LIST}, {LOAD_TIME} AS dat_ult_alteracao, dat_recebimento_es
    FROM sound d JOIN receipts r ON r.run_mode = d.run_mode AND r.cod_nsu = d.id_nf3e)"""

# Defines `scoped` (all events with their scope type), `latest` (the latest event per routine
# and mode) and `waiting` (modes with pending archives).
CONTROL_CTES = """
kinds AS (
    SELECT *, CASE
        WHEN cod_tipo_execucao = 'list' THEN 'id_list'
        WHEN cod_tipo_execucao NOT IN ('incremental', 'interval', 'historical') THEN 'none'
        WHEN regexp_full_match(cod_chave_inicial, '[0-9]{1,18}')
         AND regexp_full_match(cod_chave_final, '[0-9]{1,18}') THEN 'key_range'
        WHEN cod_chave_inicial IS NULL
          OR regexp_full_match(cod_chave_inicial, '[0-9]+') THEN 'rejected'
        ELSE 'time_range' END AS kind
    FROM run_control),
scoped AS (
    SELECT *, CASE WHEN kind = 'key_range' THEN cod_chave_inicial::BIGINT END AS lo,
              CASE WHEN kind = 'key_range' THEN cod_chave_final::BIGINT END AS hi
    FROM kinds),
latest AS (
    SELECT * FROM scoped
    QUALIFY run_seq = max(run_seq) OVER (PARTITION BY cod_rotina, cod_tipo_execucao)),
waiting AS (SELECT DISTINCT run_mode FROM landing_files WHERE ends_with(file_path, '.tar'))"""

# Defines `plans`: the run eligibility, scope and batch size for each mode of the totals routine.
PLAN_CTES = f"""{STAGED_CTES}, {CONTROL_CTES},
plans AS MATERIALIZED (
    SELECT cod_tipo_execucao AS run_mode, kind, lo, hi, first_time, last_time,
           coalesce(batch_rows, 0) AS batch_rows,
           coalesce(batch_rows, 0) > 0 AND kind <> 'rejected' AS has_work,
           coalesce(sts_rotina IN (1, 3) AND cod_estagio >= 3, false)
               AND cod_tipo_execucao IN (SELECT run_mode FROM waiting) AS is_open
    FROM latest LEFT JOIN (
        SELECT run_mode, count(*) AS batch_rows, min(dat_recebimento_es) AS first_time,
               max(dat_recebimento_es) AS last_time
        FROM batch GROUP BY run_mode) b ON b.run_mode = cod_tipo_execucao
    WHERE cod_rotina = 7)"""

# True when totals row `t` is within the delete scope of plan `p`.
IN_SCOPE_PREDICATE = """coalesce(CASE p.kind
    WHEN 'key_range' THEN t.id_nf3e > p.lo AND t.id_nf3e <= p.hi
    WHEN 'time_range' THEN t.dat_recebimento_es BETWEEN p.first_time AND p.last_time
    WHEN 'id_list' THEN t.id_nf3e IN (SELECT id_nf3e FROM removal_ids WHERE run_mode = 'list')
    END, false)"""


def build_totals_after_loads_sql(
    load_hours: dict[str, int], condition: str = "p.is_open AND p.has_work"
) -> str:
    """Build a query for the totals table after loading the given modes in order.

    ``load_hours`` maps each mode to its offset in hours from ``LOAD_TIME``.
    """
    ctes, table = [], "tax_totals"
    for mode, hour in load_hours.items():
        run_predicate = f"p.run_mode = '{mode}' AND {condition}"
        ctes.append(f"""
after_{mode} AS (
    SELECT t.* FROM {table} t LEFT JOIN (SELECT * FROM plans p WHERE {run_predicate}) p ON true
    WHERE NOT {IN_SCOPE_PREDICATE}
    UNION ALL
    SELECT id_nf3e, {AMOUNT_LIST}, dat_ult_alteracao + INTERVAL {hour} HOUR, dat_recebimento_es
    FROM batch JOIN plans p USING (run_mode) WHERE {run_predicate})""")
        table = f"after_{mode}"
    return f"WITH {PLAN_CTES}, {','.join(ctes)} SELECT {TOTALS_LIST} FROM {table}"
