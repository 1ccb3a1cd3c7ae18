"""Delete scopes, and the delete-and-insert reload that replaces a scope with a batch.

A reload is not an upsert. It deletes all rows in scope, whether or not the batch contains them,
and appends the whole batch, whether or not it is in scope. It is idempotent if and only if every
batch row is in scope.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit

from tallyvolt.functions.times import timestamp_literal
from tallyvolt.layout import KEY, RECEIVED_AT
from tallyvolt.operators.joins import skew_lookup_join

SHORT_LIST_KEYS = 1_000_000


class Scope(ABC):
    """The part of a table that a reload deletes."""

    @abstractmethod
    def matches(self, table_df: DataFrame) -> DataFrame:
        """Return the rows to delete."""

    @abstractmethod
    def survivors(self, table_df: DataFrame) -> DataFrame:
        """Return the rows to retain, unchanged and including duplicates."""

    def may_reach(self, min_key: int, max_key: int) -> bool:
        """Return whether any key from ``min_key`` to ``max_key`` could be in scope."""
        return True

    def may_reach_times(self, time_range: tuple[datetime, datetime] | None) -> bool:
        """Return whether rows with receipt times in this range (null if None) could be in scope."""
        return True


class _PredicateScope(Scope):
    @abstractmethod
    def condition(self) -> Column:
        """Return a predicate built from literals, which Spark can push down to the scan."""

    def matches(self, table_df: DataFrame) -> DataFrame:
        return table_df.filter(self.condition())

    def survivors(self, table_df: DataFrame) -> DataFrame:
        return table_df.filter(~self.condition())


@dataclass(frozen=True)
class NoScope(_PredicateScope):
    """Matches no rows, making the reload append-only."""

    def condition(self) -> Column:
        return lit(False)

    def may_reach(self, min_key: int, max_key: int) -> bool:
        return False


@dataclass(frozen=True)
class WholeTable(_PredicateScope):
    """Matches every row."""

    def condition(self) -> Column:
        return lit(True)


@dataclass(frozen=True)
class KeyRange(_PredicateScope):
    """Matches keys in ``(lo, hi]``, so consecutive ranges never overlap."""

    lo: int
    hi: int
    column: str = KEY

    def condition(self) -> Column:
        key = col(self.column)
        return key.isNotNull() & (key > self.lo) & (key <= self.hi)

    def may_reach(self, min_key: int, max_key: int) -> bool:
        return max(self.lo + 1, min_key) <= min(self.hi, max_key)


@dataclass(frozen=True)
class TimeRange(_PredicateScope):
    """Matches receipt times in ``[first, last]``. Rows with a null time are retained."""

    first: datetime
    last: datetime
    column: str = RECEIVED_AT

    def condition(self) -> Column:
        time = col(self.column)
        return time.isNotNull() & time.between(
            timestamp_literal(self.first), timestamp_literal(self.last)
        )

    def may_reach_times(self, time_range: tuple[datetime, datetime] | None) -> bool:
        if self.column != RECEIVED_AT:
            return True
        first, last = (time.replace(tzinfo=None) for time in (self.first, self.last))
        return (
            time_range is not None and time_range[0] <= last and first <= time_range[1]
        )


@dataclass(frozen=True, eq=False)
class IdList(Scope):
    """Matches the keys in a column of ``ids``. Duplicate, unknown and null keys are ignored."""

    ids: DataFrame
    column: str = KEY

    def keys(self) -> DataFrame:
        """Return the distinct non-null keys."""
        return self.ids.select(self.column).dropna().distinct()

    def matches(self, table_df: DataFrame) -> DataFrame:
        return self._joined(table_df, "left_semi")

    def survivors(self, table_df: DataFrame) -> DataFrame:
        return self._joined(table_df, "left_anti")

    @cached_property
    def _is_short(self) -> bool:
        return (
            self.ids.select(self.column).limit(SHORT_LIST_KEYS + 1).count()
            <= SHORT_LIST_KEYS
        )

    def _joined(self, table_df: DataFrame, how: str) -> DataFrame:
        """Join to the key list, broadcasting a small one to avoid a shuffle and a key skew check."""
        if self._is_short:
            return table_df.join(broadcast(self.keys()), self.column, how).select(
                *table_df.columns
            )
        return skew_lookup_join(table_df, self.keys(), self.column, how).select(
            *table_df.columns
        )


def build_time_scope(first: datetime | None, last: datetime | None) -> Scope:
    """Return the scope for a batch's time bounds. A batch with no receipt times deletes nothing."""
    return NoScope() if first is None or last is None else TimeRange(first, last)


def delete_key_range(table_df: DataFrame, lo: int, hi: int) -> DataFrame:
    """Return the table without the keys in ``(lo, hi]``."""
    return KeyRange(lo, hi).survivors(table_df)


def delete_time_range(
    table_df: DataFrame, first: datetime | None, last: datetime | None
) -> DataFrame:
    """Return the table without the rows received within a batch's time bounds."""
    return build_time_scope(first, last).survivors(table_df)


def delete_id_list(table_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the table without the listed keys."""
    return IdList(ids_df).survivors(table_df)


def guard_empty_batch(batch_df: DataFrame, scope: Scope) -> Scope:
    """Return ``scope``, or ``NoScope`` if the batch is empty.

    An empty batch is more likely to mean missing input than an intentional delete.
    """
    return NoScope() if batch_df.isEmpty() else scope


def reload_slice(table_df: DataFrame, batch_df: DataFrame, scope: Scope) -> DataFrame:
    """Return the table's contents after a reload."""
    return guard_empty_batch(batch_df, scope).survivors(table_df).unionByName(batch_df)
