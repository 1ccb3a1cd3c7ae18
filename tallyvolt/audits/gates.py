"""Report which loads are eligible to start, why the others are blocked, and their input backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, struct, when

from tallyvolt import runs
from tallyvolt.functions.control import allows_start, scope_kind, start_blocked_reason
from tallyvolt.layout import MODE
from tallyvolt.operators.control import RUN_KEY_COLUMNS
from tallyvolt.sources.landing import list_archives

BACKLOG_COLUMNS = ["archives", "archive_bytes", "oldest"]


def get_run_eligibility(control_df: DataFrame, landing_df: DataFrame) -> DataFrame:
    """Return the eligibility of each routine and mode in the control log, given the pending files.

    Rows with ``is_open`` correspond to ``get_eligible_runs``. All other rows have a ``reason``,
    where run control takes precedence over missing input. ``kind`` is the scope requested by the
    latest event, ``last_open_seq`` is the latest event that allowed a start, and ``error`` is the
    message of a failed run awaiting restart. Both sides are aggregated before the join.
    """
    event = struct(
        "run_seq",
        start_blocked_reason().alias("obstacle"),
        scope_kind().alias("kind"),
        when(col("sts_rotina") == runs.FAILED, col("dsc_erro")).alias("error"),
    )
    run_status_df = control_df.groupBy(*RUN_KEY_COLUMNS).agg(
        max_by(event, "run_seq").alias("last"),
        F.max(when(allows_start(), col("run_seq"))).alias("last_open_seq"),
    )
    backlog_df = list_archives(landing_df).withColumnRenamed(MODE, "cod_tipo_execucao")
    run_status_df = run_status_df.join(backlog_df, "cod_tipo_execucao", "left")
    reason = coalesce("last.obstacle", when(col("archives") == 0, runs.NO_INPUT))
    return run_status_df.fillna(0, ["archives", "archive_bytes"]).select(
        *RUN_KEY_COLUMNS,
        "last.run_seq",
        reason.isNull().alias("is_open"),
        reason.alias("reason"),
        "last.kind",
        "last_open_seq",
        "last.error",
        *BACKLOG_COLUMNS,
    )
