"""DuckDB SQL for ingestion. Only lists the landing area, as DuckDB cannot read tar files or XML."""

WAITING_ARCHIVES = """
WITH files AS (SELECT *, ends_with(file_path, '.tar') AS is_archive FROM landing_files)
SELECT run_mode,
       count(*) FILTER (is_archive) AS archives,
       count(*) FILTER (NOT is_archive) AS other_files,
       coalesce(sum(octet_length(file_bytes)) FILTER (is_archive), 0)::BIGINT AS archive_bytes,
       min(modified_at) FILTER (is_archive) AS oldest,
       max(modified_at) FILTER (is_archive) AS newest,
       bool_or(is_archive) AS input_waiting
FROM files GROUP BY run_mode"""
