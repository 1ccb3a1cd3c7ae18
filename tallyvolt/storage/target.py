"""Interface for a job's target table, whether backed by Parquet files or a warehouse."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame

from tallyvolt.operators.scopes import Scope


class MissingKeyError(ValueError):
    """Raised when a row to be written has no key."""


@dataclass(frozen=True)
class IdempotencyMarker:
    """Identifies one change by a writer. Committed with the data so that replays can be skipped."""

    writer: str
    step: int | str


@dataclass(frozen=True)
class ReloadCounts:
    """Deleted and inserted row counts for a reload, in total and per bucket where applicable."""

    deleted: int = 0
    inserted: int = 0
    by_bucket: Mapping[int, tuple[int, int]] = field(default_factory=dict)


class PendingReload(Protocol):
    """A reload whose rows are staged but not yet visible to readers."""

    def commit(self, *markers: IdempotencyMarker | None) -> ReloadCounts:
        """Delete the rows in scope, append the batch and record the markers.

        This is a no-op if any of the markers has already been committed.
        """


class Target(ABC):
    """A table with a non-null key. The table is created on first write."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all rows in the table."""

    def matching(self, scope: Scope) -> DataFrame:
        """Return the rows that a reload of ``scope`` would delete."""
        return scope.matches(self.read())

    @abstractmethod
    def replace_all(self, df: DataFrame) -> Target:
        """Overwrite the entire table with ``df``."""

    @abstractmethod
    def has(self, marker: IdempotencyMarker) -> bool:
        """Return whether the change identified by ``marker`` has been committed."""

    @abstractmethod
    def begin_reload(
        self, batch_df: DataFrame, scope: Scope
    ) -> AbstractContextManager[PendingReload]:
        """Stage a reload, doing the expensive work up front. Uncommitted data is removed on exit."""

    def reload(
        self, batch_df: DataFrame, scope: Scope, marker: IdempotencyMarker | None = None
    ) -> ReloadCounts:
        """Atomically delete the rows in ``scope`` and append the batch. An empty batch is a no-op.

        The batch may be evaluated more than once, so materialize it first if it is expensive.
        """
        with self.begin_reload(batch_df, scope) as pending_reload:
            return pending_reload.commit(marker)
