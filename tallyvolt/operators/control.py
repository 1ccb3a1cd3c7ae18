"""Derive latest runs, start eligibility, delete scopes and failure events from the control log."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from tallyvolt import runs
from tallyvolt.functions.control import (
    allows_start,
    sanitize_error,
    scope_kind,
    start_blocked_reason,
)
from tallyvolt.layout import CONTROL_SCHEMA, MODE
from tallyvolt.operators.archives import only_archives
from tallyvolt.operators.joins import skew_lookup_join
from tallyvolt.operators.ordered import with_row_number
from tallyvolt.operators.scopes import (
    IdList,
    KeyRange,
    NoScope,
    Scope,
    build_time_scope,
)

RUN_KEY_COLUMNS = ["cod_rotina", "cod_tipo_execucao"]


def get_latest_runs(control_df: DataFrame) -> DataFrame:
    """Return the latest event per routine and mode. Nulls are never filled from older events."""
    latest_event = max_by(struct(*control_df.columns), "run_seq")
    return (
        control_df.groupBy(*RUN_KEY_COLUMNS)
        .agg(latest_event.alias("last"))
        .select("last.*")
    )


def get_eligible_runs(latest_runs_df: DataFrame, landing_df: DataFrame) -> DataFrame:
    """Return the latest runs that allow a new start and whose mode has a pending archive."""
    pending_modes_df = (
        only_archives(landing_df)
        .select(col(MODE).alias("cod_tipo_execucao"))
        .distinct()
    )
    allowed_df = latest_runs_df.filter(allows_start())
    return allowed_df.join(pending_modes_df, "cod_tipo_execucao", "left_semi").select(
        *latest_runs_df.columns
    )


def resolve_scope(events_df: DataFrame) -> DataFrame:
    """Add each event's delete scope ``kind`` and, for key ranges, the ``lo`` and ``hi`` bounds."""
    is_key_range = col("kind") == runs.KEY_RANGE
    return events_df.withColumn("kind", scope_kind()).withColumns(
        {
            "lo": when(is_key_range, col("cod_chave_inicial").try_cast("long")),
            "hi": when(is_key_range, col("cod_chave_final").try_cast("long")),
        }
    )


@dataclass(frozen=True)
class LoadRequest:
    """Parameters for the next load, taken from the latest control event of a routine and mode."""

    mode: str
    run_seq: int
    allows_start: bool
    kind: str
    lo: int | None
    hi: int | None
    obstacle: str | None = None

    def scope(
        self,
        min_received: datetime | None,
        max_received: datetime | None,
        removal_ids: DataFrame | Scope | None,
    ) -> Scope:
        """Return the delete scope, given the batch's receipt time range and the removal list."""
        if self.kind == runs.KEY_RANGE:
            return KeyRange(self.lo, self.hi)
        if self.kind == runs.TIME_RANGE:
            return build_time_scope(min_received, max_received)
        if self.kind == runs.ID_LIST:
            return (
                removal_ids if isinstance(removal_ids, Scope) else IdList(removal_ids)
            )
        return NoScope()


def requests(
    control_df: DataFrame, routine: int, modes: list[str]
) -> dict[str, LoadRequest]:
    """Return the routine's load request for each of the given modes found in the control log."""
    events_df = control_df.filter(
        (col("cod_rotina") == routine) & col("cod_tipo_execucao").isin(modes)
    )
    resolved_df = resolve_scope(get_latest_runs(events_df)).select(
        "cod_tipo_execucao",
        "run_seq",
        allows_start(),
        "kind",
        "lo",
        "hi",
        start_blocked_reason(),
    )
    return {row.cod_tipo_execucao: LoadRequest(*row) for row in resolved_df.collect()}


def build_failure_events(control_df: DataFrame, errors_df: DataFrame) -> DataFrame:
    """Build one failure event per raw job error, continuing ``run_seq`` in ``error_id`` order.

    Each event inherits the latest run's stage and key bounds, so a restart covers the same range.
    """
    max_run_seq = control_df.agg(coalesce(F.max("run_seq"), lit(0))).scalar()
    latest_runs_df = get_latest_runs(control_df).select(
        *RUN_KEY_COLUMNS, "cod_estagio", "cod_chave_inicial", "cod_chave_final"
    )
    ranked_df = with_row_number(errors_df, col("error_id"), "error_rank")
    return (
        skew_lookup_join(
            ranked_df, latest_runs_df, RUN_KEY_COLUMNS, "left", keys_like=errors_df
        )
        .withColumns(
            {
                "run_seq": max_run_seq + col("error_rank"),
                "sts_rotina": lit(runs.FAILED),
                "cod_acao": lit(runs.ACTIONS[runs.FAILED]),
                "dsc_erro": sanitize_error(col("job_file"), col("error_message")),
            }
        )
        .select(*CONTROL_SCHEMA.names)
    )
