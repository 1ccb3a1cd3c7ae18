"""Column expressions for run control events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    replace,
    substring_index,
    translate,
    when,
)

from tallyvolt import runs

# A log file name is the job file name with the prefix removed and the suffix replaced.
_JOB_PREFIX = "PYSPRK_"
_JOB_SUFFIX = ".py"
_LOG_SUFFIX = ".log"
# ASCII quotes in error messages and their replacement characters in the control log.
_QUOTES, _QUOTE_STAND_INS = "'\"", "´¨"


def allows_start() -> Column:
    """Check that the run succeeded or is marked for restart, and that its parsing has finished."""
    has_eligible_status = col("sts_rotina").isin(runs.SUCCEEDED, runs.RESTART)
    return coalesce(
        has_eligible_status & (col("cod_estagio") >= runs.PARSED_STAGE), lit(False)
    )


def start_blocked_reason() -> Column:
    """Return the reason a new run cannot start, or null if it can."""
    status = col("sts_rotina")
    reason = (
        when(status == runs.RUNNING, runs.STILL_RUNNING)
        .when(status == runs.FAILED, runs.AWAITS_RESTART)
        .when(status.isin(runs.SUCCEEDED, runs.RESTART), runs.PARSING_UNFINISHED)
        .otherwise(runs.UNKNOWN_STATUS)
    )
    return when(~allows_start(), reason)


def scope_kind() -> Column:
    """Derive the type of delete scope from the run's mode and control keys.

    A numeric start key implies a key range, which is rejected unless both keys have 1 to 18
    digits. Nothing else in a control key is interpreted, and keys are never evaluated as SQL.
    """
    mode = col("cod_tipo_execucao")
    start_key = col("cod_chave_inicial")
    key_pattern = r"\A[0-9]{1,18}\z"
    return (
        when(mode == runs.LIST, runs.ID_LIST)
        .when(~mode.isin(*runs.RANGE_MODES), runs.NO_SCOPE)
        .when(
            start_key.rlike(key_pattern) & col("cod_chave_final").rlike(key_pattern),
            runs.KEY_RANGE,
        )
        .when(start_key.isNull() | start_key.rlike(r"\A[0-9]+\z"), runs.REJECTED)
        .otherwise(runs.TIME_RANGE)
    )


def log_name(job_file: Column) -> Column:
    """The name of a job's log: ``/jobs/PYSPRK_LOAD.py`` gives ``LOAD.log``."""
    basename = substring_index(coalesce(job_file, lit("")), "/", -1)
    return replace(
        replace(basename, lit(_JOB_PREFIX)), lit(_JOB_SUFFIX), lit(_LOG_SUFFIX)
    )


def sanitize_error(job_file: Column, message: Column) -> Column:
    """Format ``<log name> - <message>``, replacing the ASCII quotes that break log consumers."""
    sanitized_message = translate(coalesce(message, lit("")), _QUOTES, _QUOTE_STAND_INS)
    return concat(log_name(job_file), lit(" - "), sanitized_message)
