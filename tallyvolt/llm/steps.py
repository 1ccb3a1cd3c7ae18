"""Utilities for multi-step jobs: checkpointing intermediates and joining results to the input."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from math import ceil
from operator import and_
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, col, count_if, lit, struct
from pyspark.sql.types import StructType

from tallyvolt.storage.files import FileSystemClient, escape_glob
from tallyvolt.storage.workspace import new_folder_path, scratch, generate_unique_name

# Narrow tables are broadcast up to this row count; larger ones use a shuffle join.
BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per-session stack of config values saved by in-flight writes; the original is restored last.
_saved_conf_values: dict[SparkSession, list[str]] = {}
_saved_conf_lock = Lock()


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and return a DataFrame that reads from it."""
    with _eager_shuffle_cleanup(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete a query's shuffle files when it finishes instead of waiting for garbage collection.

    The setting affects neither plans nor results, so it is safe for other jobs in the session.
    """
    with _saved_conf_lock:
        _saved_conf_values.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        with _saved_conf_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _saved_conf_values[spark].pop())
            if not _saved_conf_values[spark]:
                del _saved_conf_values[spark]


def materialize_result(df: DataFrame, label: str) -> DataFrame:
    """Materialize a result to shared storage so it can be read after its operator returns."""
    return materialize(df, new_folder_path(df.sparkSession, label))


class IncrementalResult:
    """A result stored like ``materialize_result``, but appended to one job at a time."""

    def __init__(self, spark: SparkSession, schema: StructType, label: str):
        self._reader = spark.read.schema(schema)
        self._names = schema.names
        self._path = new_folder_path(spark, label)
        FileSystemClient(spark, self._path).make_folder(self._path)

    def add(self, df: DataFrame) -> None:
        df.select(*self._names).write.parquet(
            self._path, mode="append", compression="zstd"
        )

    def read(self) -> DataFrame:
        return self._reader.parquet(escape_glob(self._path))


class CheckpointStore:
    """Checkpoints intermediate DataFrames to shared storage so they survive executor loss."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder
        self._paths: list[tuple[DataFrame, str]] = []

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self._folder}/{generate_unique_name()}"
        checkpoint_df = materialize(df, path)
        self._paths.append((checkpoint_df, path))
        return checkpoint_df

    def keep_counted(
        self, df: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Checkpoint ``df`` and count its rows (or those matching ``condition``) in one pass."""
        observation = Observation()
        row_count = count_if(lit(True) if condition is None else condition).alias(
            "rows"
        )
        checkpoint_df = self.keep(df.observe(observation, row_count))
        return checkpoint_df, observation.get["rows"]

    def release(self, *dfs: DataFrame) -> None:
        """Delete the given checkpoints early, ignoring DataFrames not created by this store."""
        for checkpoint_df, path in self._paths:
            if any(checkpoint_df is df for df in dfs):
                FileSystemClient(self.spark, path).remove_own(path)


@contextmanager
def job_steps(spark: SparkSession) -> Iterator[CheckpointStore]:
    """Yield a ``CheckpointStore`` whose checkpoints are deleted on exit."""
    with scratch(spark) as scratch_dir:
        yield CheckpointStore(spark, scratch_dir.path)


def choose_num_partitions(
    spark: SparkSession, total_size: int, partition_size: int
) -> int:
    """Return the session's shuffle partition count, raised if partitions would be too large."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, ceil(total_size / partition_size))


def is_broadcastable(row_count: int) -> bool:
    return row_count <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    return broadcast(df) if is_broadcastable(row_count) else df


def join_as_struct(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    struct_name: str,
    how: str = "left",
) -> DataFrame:
    """Join each row of ``df`` to its single match in ``lookup_df`` as the struct ``struct_name``.

    ``join_keys`` maps key columns of ``lookup_df`` to the expressions over ``df`` that they must
    equal. The comparison is null-safe, and ``df`` may have any column names.
    """
    struct_df = lookup_df.select(struct(*lookup_df.columns).alias(struct_name))
    conditions = (
        expr.eqNullSafe(col(struct_name)[key]) for key, expr in join_keys.items()
    )
    return df.drop(struct_name).join(struct_df, reduce(and_, conditions), how)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{generate_unique_name()}"


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
