"""Load readiness checks for one routine against its actual folders, for monitors and schedulers.

The checks are read-only and open no archives, so they can run at any time, even during a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, nullif, when

from tallyvolt import runs
from tallyvolt.audits.gates import BACKLOG_COLUMNS, get_run_eligibility
from tallyvolt.layout import MODE
from tallyvolt.operators.frames import create_small_df, union_by_name
from tallyvolt.plans.inputs import FolderInputs
from tallyvolt.sources.landing import list_archives
from tallyvolt.storage.control_log import RunControl
from tallyvolt.storage.target import Target


def check_load_readiness(
    inputs: FolderInputs,
    target: Target,
    control: RunControl,
    routine: int = runs.TOTALS_ROUTINE,
    from_archives: bool = False,
) -> DataFrame:
    """Return, for each known mode, whether a load can start, the ``reason`` if not, and its backlog.

    Archives that an interrupted load has committed to the target are excluded from the backlog,
    even before the next load has resolved its claim.
    """
    archive_lists = inputs.staging.archive_lists
    pending_df = union_by_name(
        archive_lists.pending(mode, target) for mode in runs.MODES
    )
    input_blockers = (
        (mode, inputs.obstacle(mode, from_archives, target)) for mode in runs.MODES
    )
    modes_df = create_small_df(
        inputs.staging.spark, input_blockers, f"{MODE} string, by_input string"
    )
    eligibility_df = get_run_eligibility(
        control.read().filter(col("cod_rotina") == routine), pending_df
    )
    eligibility_df = eligibility_df.withColumnRenamed("cod_tipo_execucao", MODE).drop(
        *BACKLOG_COLUMNS
    )
    # Checking the folders is more reliable than an archive count for detecting input to load.
    control_reason = nullif("reason", lit(runs.NO_INPUT))
    reason = coalesce(
        when(isnull("run_seq"), runs.NEVER_REQUESTED), control_reason, "by_input"
    )
    readiness_df = modes_df.join(eligibility_df, MODE, "left").join(
        list_archives(pending_df), MODE, "left"
    )
    return readiness_df.fillna(0, ["archives", "archive_bytes"]).select(
        MODE,
        reason.isNull().alias("is_open"),
        reason.alias("reason"),
        "kind",
        "error",
        *BACKLOG_COLUMNS,
    )
