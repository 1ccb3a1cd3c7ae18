"""Storage for the append-only control log of run events."""

from __future__ import annotations

import random
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from tallyvolt import runs
from tallyvolt.functions.control import sanitize_error
from tallyvolt.layout import CONTROL_SCHEMA
from tallyvolt.operators.control import LoadRequest, build_failure_events, requests
from tallyvolt.operators.frames import cast_to_schema, create_small_df
from tallyvolt.sources.database import Database, Transaction
from tallyvolt.storage.bucketed import MAX_COMMIT_ATTEMPTS, BucketedTable
from tallyvolt.storage.sql_tables import staged_rows
from tallyvolt.storage.versioned import CommitConflictError, Version

# Up to this many events are inserted into a database row by row, without a staging table.
SMALL_EVENT_COUNT = 20

_PAUSE_SECONDS = 0.1
_INHERITED_COLUMNS = ("cod_estagio", "cod_chave_inicial", "cod_chave_final")


def _matches_run(routine: int, mode: str) -> Column:
    return (col("cod_rotina") == routine) & (col("cod_tipo_execucao") == mode)


class RunControl(ABC):
    """Base class for reading and recording run events, independent of the storage backend."""

    spark: SparkSession

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all events."""

    @abstractmethod
    def _append(self, build_events: Callable[[DataFrame], DataFrame]) -> None:
        """Append the events that ``build_events`` derives from the existing events."""

    def requests(self, routine: int, modes: list[str]) -> dict[str, LoadRequest]:
        """Return the load request for each mode, based on its latest event."""
        return requests(self.read(), routine, modes)

    def last_finished_key(self, routine: int, mode: str) -> int | None:
        """Return the last key of the latest successful run."""
        succeeded = col("sts_rotina") == runs.SUCCEEDED
        successes_df = self.read().filter(_matches_run(routine, mode) & succeeded)
        return successes_df.agg(
            max_by("cod_chave_final", "run_seq").try_cast("long")
        ).first()[0]

    def record_errors(self, errors_df: DataFrame) -> None:
        """Append a failure event for each raw job error in ``errors_df``."""
        self._append(lambda events_df: build_failure_events(events_df, errors_df))

    def record_failure(
        self, routine: int, mode: str, job_file: str, message: str
    ) -> None:
        """Append a failure event, which blocks further runs until a restart is recorded."""
        description = sanitize_error(lit(job_file), lit(message))
        self._record(routine, mode, runs.FAILED, dsc_erro=description)

    def mark_restart(self, routine: int, mode: str, stage: int | None = None) -> None:
        """Record a restart to allow a retry with the same keys, by default at the same stage."""
        overrides = {} if stage is None else {"cod_estagio": lit(stage)}
        self._record(routine, mode, runs.RESTART, **overrides)

    def record_success(
        self, routine: int, mode: str, key_range: tuple[object, object] | None = None
    ) -> None:
        """Append a success event at the parsed stage, which allows the next run.

        ``key_range`` is the first and last key, as numbers or dates; by default it is unchanged.
        """
        overrides = {"cod_estagio": lit(runs.PARSED_STAGE)}
        if key_range is not None:
            overrides["cod_chave_inicial"], overrides["cod_chave_final"] = (
                lit(str(k)) for k in key_range
            )
        self._record(routine, mode, runs.SUCCEEDED, **overrides)

    def _record(
        self, routine: int, mode: str, status: int, **overrides: Column
    ) -> None:
        matching_seq = when(_matches_run(routine, mode), col("run_seq"))
        inherited_values = max_by(struct(*_INHERITED_COLUMNS), matching_seq)
        fields = {
            "cod_rotina": lit(routine),
            "cod_tipo_execucao": lit(mode),
            "sts_rotina": lit(status),
            "cod_acao": lit(runs.ACTIONS[status]),
            "dsc_erro": lit(None).cast("string"),
            **overrides,
        }
        next_seq = coalesce(F.max("run_seq"), lit(0)) + 1
        self._append(
            lambda events_df: events_df.agg(
                next_seq.alias("run_seq"), inherited_values.alias("last")
            )
            .select("run_seq", "last.*")
            .withColumns(fields)
        )


class ControlLog(RunControl):
    """A control log stored at ``path`` that continues from another system's ``history_df``."""

    def __init__(
        self, spark: SparkSession, path: str, history_df: DataFrame | None = None
    ):
        self.spark = spark
        self.table = BucketedTable(spark, path, key="run_seq")
        self._earlier = (
            create_small_df(spark, [], CONTROL_SCHEMA)
            if history_df is None
            else history_df
        )

    def read(self) -> DataFrame:
        return (
            self._events(self.table.version()) if self.table.exists() else self._earlier
        )

    def _append(self, build_events: Callable[[DataFrame], DataFrame]) -> None:
        """Append events, rebuilding them on conflict as sequence numbers depend on the log."""
        self.table.create_if_missing(create_small_df(self.spark, [], CONTROL_SCHEMA))
        self.table.extend(lambda version: build_events(self._events(version)))

    def _events(self, version: Version) -> DataFrame:
        return self._earlier.unionByName(self.table.read(version))


class ControlTable(RunControl):
    """A control log in an existing database table that other stages also read and write.

    New events derive their sequence numbers, stage and keys from earlier ones, so appends use
    optimistic concurrency: if another writer has appended in the meantime, the events are rebuilt
    and retried. Each writer's events are inserted exactly once.
    """

    def __init__(self, spark: SparkSession, database: Database, table: str):
        self.spark = spark
        self.database = database
        self.table = table

    def read(self) -> DataFrame:
        return self.database.read(self.spark, self.table, CONTROL_SCHEMA, "run_seq")

    def _append(self, build_events: Callable[[DataFrame], DataFrame]) -> None:
        database, spark = self.database, self.spark
        for attempt in range(MAX_COMMIT_ATTEMPTS):
            time.sleep(random.uniform(0, attempt * _PAUSE_SECONDS))
            last_seq = database.greatest(spark, self.table, "run_seq")
            with self._insert_of(
                cast_to_schema(build_events(self.read()), CONTROL_SCHEMA)
            ) as insert:
                if database.compare_and_write(
                    spark, self.table, "run_seq", last_seq, insert
                ):
                    return
        raise CommitConflictError(f"other writers keep adding to {self.table}")

    @contextmanager
    def _insert_of(
        self, events_df: DataFrame
    ) -> Iterator[Callable[[Transaction], None]]:
        first_events = events_df.take(SMALL_EVENT_COUNT + 1)

        def insert_rows(transaction: Transaction) -> None:
            for event in first_events:
                transaction.insert(self.table, event.asDict())

        if len(first_events) <= SMALL_EVENT_COUNT:
            yield insert_rows
        else:
            with staged_rows(self.database, events_df, self.table, "run_seq") as staged:
                yield staged.copy
