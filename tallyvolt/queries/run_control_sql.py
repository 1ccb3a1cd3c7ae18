"""DuckDB SQL for the control log queries."""

from __future__ import annotations

from tallyvolt.queries.common_sql import CONTROL_CTES

LATEST_RUNS = f"WITH {CONTROL_CTES} SELECT * EXCLUDE (kind, lo, hi) FROM latest"

ELIGIBLE_RUNS = f"""
WITH {CONTROL_CTES}
SELECT * EXCLUDE (cod_acao, dsc_erro, kind, lo, hi) FROM latest
WHERE sts_rotina IN (1, 3) AND cod_estagio >= 3 AND cod_tipo_execucao IN (FROM waiting)"""

GATE_STATES = f"""
WITH {CONTROL_CTES},
backlog AS (
    SELECT run_mode AS cod_tipo_execucao, count(*) AS archives,
           sum(octet_length(file_bytes))::BIGINT AS archive_bytes, min(modified_at) AS oldest
    FROM landing_files WHERE ends_with(file_path, '.tar') GROUP BY run_mode),
opened AS (
    SELECT cod_rotina, cod_tipo_execucao, max(run_seq) AS last_open_seq
    FROM run_control WHERE sts_rotina IN (1, 3) AND cod_estagio >= 3 GROUP BY ALL),
judged AS (
    SELECT *, CASE WHEN sts_rotina = 0 THEN 'still_running'
                   WHEN sts_rotina = 2 THEN 'awaits_restart'
                   WHEN sts_rotina IS NULL OR sts_rotina NOT IN (1, 3) THEN 'unknown_status'
                   WHEN cod_estagio IS NULL OR cod_estagio < 3 THEN 'parsing_unfinished'
                   WHEN archives IS NULL THEN 'no_input' END AS reason
    FROM latest
    LEFT JOIN opened USING (cod_rotina, cod_tipo_execucao)
    LEFT JOIN backlog USING (cod_tipo_execucao))
SELECT cod_rotina, cod_tipo_execucao, run_seq, reason IS NULL AS is_open, reason, kind,
       last_open_seq, if(sts_rotina = 2, dsc_erro, NULL) AS error,
       coalesce(archives, 0) AS archives, coalesce(archive_bytes, 0) AS archive_bytes, oldest
FROM judged"""

SCOPES = f"WITH {CONTROL_CTES} SELECT run_seq, cod_rotina, cod_tipo_execucao, kind, lo, hi FROM scoped"

_ERROR_DESCRIPTION_CTES = """
named AS (
    SELECT *, replace(replace(string_split(coalesce(job_file, ''), '/')[-1], 'PYSPRK_', ''),
                      '.py', '.log') AS log_name
    FROM job_errors),
described AS (
    SELECT *, log_name || ' - '
              || replace(replace(coalesce(error_message, ''), '''', '´'), '"', '¨') AS description
    FROM named)"""

ERROR_DESCRIPTIONS = f"""
WITH {_ERROR_DESCRIPTION_CTES} SELECT error_id, log_name, description AS dsc_erro FROM described"""

CONTROL_WITH_FAILURES = f"""
WITH {CONTROL_CTES}, {_ERROR_DESCRIPTION_CTES}
SELECT * FROM run_control
UNION ALL
SELECT (SELECT coalesce(max(run_seq), 0) FROM run_control) + row_number() OVER (ORDER BY error_id),
       cod_rotina, cod_tipo_execucao, 2, cod_estagio, cod_chave_inicial, cod_chave_final,
       'FIMERRO', description
FROM described LEFT JOIN latest USING (cod_rotina, cod_tipo_execucao)"""

FAILURE_STREAKS = """
WITH events AS (
    SELECT *, count(*) FILTER (sts_rotina IS DISTINCT FROM 2) OVER run AS streak,
           lead(run_seq) OVER run AS next_seq, lead(sts_rotina) OVER run AS next_status
    FROM run_control
    WINDOW run AS (PARTITION BY cod_rotina, cod_tipo_execucao ORDER BY run_seq))
SELECT min(run_seq) AS first_seq, cod_rotina, cod_tipo_execucao, max(run_seq) AS last_seq,
       count(*) AS failures, last(dsc_erro ORDER BY run_seq) AS last_error,
       last(next_seq ORDER BY run_seq) AS next_seq,
       last(next_status ORDER BY run_seq) AS next_status
FROM events WHERE sts_rotina = 2
GROUP BY cod_rotina, cod_tipo_execucao, streak"""

RANGE_COVERAGE = f"""
WITH {CONTROL_CTES},
ranges AS (
    SELECT cod_rotina, lo, hi, run_seq,
           max(hi) OVER (PARTITION BY cod_rotina ORDER BY lo, run_seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM scoped WHERE sts_rotina = 1 AND lo < hi),
numbered AS (
    SELECT *,
           count(*) FILTER (lo > reach) OVER (PARTITION BY cod_rotina ORDER BY lo, run_seq) AS part
    FROM ranges),
merged AS (
    SELECT cod_rotina, min(lo) AS lo, max(hi) AS hi, count(*) AS runs
    FROM numbered GROUP BY cod_rotina, part)
SELECT *, lo - lag(hi) OVER (PARTITION BY cod_rotina ORDER BY lo) AS hole_before FROM merged"""
