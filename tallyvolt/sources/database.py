"""JDBC database access: parallel reads, parallel appends and single-connection transactions."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, fields
from datetime import datetime
from functools import partial
from itertools import pairwise
from math import ceil

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx
from pyspark.sql.types import StructType

from tallyvolt.layout import SOURCE_SCHEMA
from tallyvolt.operators.frames import (
    cast_to_schema,
    lowercase_columns,
    create_small_df,
)
from tallyvolt.operators.scopes import KeyRange
from tallyvolt.sources.range_copy import RangeCopy
from tallyvolt.storage.files import FileSystemClient
from tallyvolt.storage.workspace import (
    new_folder_path,
    is_local_mode,
    generate_unique_name,
)

SOURCE_SETTINGS = "spark.tallyvolt.source"
WAREHOUSE_SETTINGS = "spark.tallyvolt.warehouse"

_IDENTIFIER = re.compile(r"[A-Za-z]\w*(\.[A-Za-z]\w*)*", re.ASCII)
# SQLSTATEs for a missing table or schema in Derby, PostgreSQL, Vertica, Db2, MySQL and
# SQL Server, plus Oracle's vendor code. Matching all of class 42 would also catch unrelated
# errors, such as a missing permission.
_UNKNOWN_TABLE_SQLSTATES = {
    "42X05",
    "42Y07",
    "42P01",
    "3F000",
    "42V01",
    "42704",
    "42S02",
    "S0002",
}
_ORACLE_UNKNOWN_TABLE = ("42000", 942)
# SQLSTATE classes for constraint violations and transaction rollbacks (e.g. deadlocks).
_VIOLATION, _ROLLED_BACK = "23", "40"
# Databases that support LOCK TABLE, identified by their JDBC URL subprotocol.
_LOCKING_DIALECTS = {"db2", "derby", "netezza", "oracle", "postgresql", "vertica"}


def validate_identifier(name: str) -> str:
    """Return a table or column name, raising ValueError if it is unsafe to use unquoted in SQL."""
    if not _IDENTIFIER.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain SQL identifier")
    return name


class Transaction:
    """Executes SQL statements on a single open JDBC connection."""

    def __init__(self, spark: SparkSession, connection, query_timeout: int):
        self._jvm = spark._jvm
        self._connection = connection
        self._query_timeout = query_timeout

    def execute(self, statement: str, *parameters: int | str | datetime) -> int:
        """Execute a statement and return the number of affected rows."""
        with self._prepared(statement, parameters) as prepared:
            return prepared.executeLargeUpdate()

    def insert(
        self, table: str, row: Mapping[str, int | str | datetime | None]
    ) -> None:
        """Insert one row, omitting None values so that column defaults apply."""
        non_null = {
            validate_identifier(name): value
            for name, value in row.items()
            if value is not None
        }
        values_clause = (
            f"({', '.join(non_null)}) VALUES ({', '.join('?' * len(non_null))})"
        )
        self.execute(
            f"INSERT INTO {validate_identifier(table)} {values_clause}",
            *non_null.values(),
        )

    def make_serializable(self) -> None:
        """Set the isolation level to SERIALIZABLE. Must be called before the first statement."""
        self._connection.setTransactionIsolation(
            self._jvm.java.sql.Connection.TRANSACTION_SERIALIZABLE
        )

    def value(self, query: str, *parameters: int | str | datetime) -> int | None:
        """Return the first column of the first row as an integer, or None if null or absent."""
        result = self.text(query, *parameters)
        return None if result is None else int(result)

    def text(self, query: str, *parameters: int | str | datetime) -> str | None:
        """Return the first column of the first row as a string, or None if null or absent."""
        with self._prepared(query, parameters) as prepared:
            result_set = prepared.executeQuery()
            return result_set.getString(1) if result_set.next() else None

    @contextmanager
    def _prepared(self, statement: str, parameters: tuple) -> Iterator:
        prepared = self._connection.prepareStatement(statement)
        try:
            prepared.setQueryTimeout(self._query_timeout)
            for index, parameter in enumerate(parameters, start=1):
                if isinstance(parameter, datetime):
                    timestamp = self._jvm.java.sql.Timestamp.valueOf(
                        parameter.isoformat(sep=" ")
                    )
                    prepared.setTimestamp(index, timestamp)
                elif isinstance(parameter, str):
                    prepared.setString(index, parameter)
                else:
                    prepared.setLong(index, parameter)
            yield prepared
        finally:
            prepared.close()


@dataclass(frozen=True)
class Database:
    """A database's JDBC URL, credentials and limits. Timeouts use the JDBC driver's units.

    ``connections`` caps concurrent connections per read or write, and ``range_rows`` is the
    approximate row limit per read task. ``query_timeout`` is in seconds; 0 disables it.
    ``text_type`` overrides the SQL type that Spark's JDBC dialect uses for unbounded text.
    """

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    range_rows: int = 1_000_000
    batch_size: int = 10_000
    fetch_size: int = 10_000
    connect_timeout: int | None = None
    login_timeout: int | None = None
    socket_timeout: int | None = None
    query_timeout: int = 0
    text_type: str | None = None

    @classmethod
    def from_settings(cls, spark: SparkSession, prefix: str) -> Database | None:
        """Build from the ``<prefix>.*`` Spark config, or return None if no URL is set."""
        settings = {
            setting.name: int(value) if setting.type.startswith("int") else value
            for setting in fields(cls)
            if (value := spark.conf.get(f"{prefix}.{setting.name}", None)) is not None
        }
        return cls(**settings) if "url" in settings else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an embedded Derby database in the driver JVM, for local testing."""
        if not is_local_mode(spark):
            raise RuntimeError(
                "executors cannot reach an embedded database; describe a real one with"
                f" {SOURCE_SETTINGS}.url and {WAREHOUSE_SETTINGS}.url"
            )
        folder = new_folder_path(spark, "database")
        fs = FileSystemClient(spark, folder)
        scheme, _, location = fs.qualified(folder).partition(":")
        if scheme != "file":
            return cls(f"jdbc:derby:memory:{generate_unique_name()};create=true")
        fs.make_folder(folder)
        properties = spark._jvm.System.getProperties()
        properties.putIfAbsent("derby.stream.error.file", f"{location}/derby.log")
        return cls(f"jdbc:derby:{location}/data;create=true")

    @classmethod
    def configured_or_embedded(cls, spark: SparkSession, prefix: str) -> Database:
        """Return the configured database, falling back to an embedded one."""
        return cls.from_settings(spark, prefix) or cls.embedded(spark)

    def connection_properties(self) -> dict[str, str]:
        """Return the connection properties to pass to the JDBC driver."""
        properties = {
            "user": self.user,
            "password": self.password,
            "connectTimeout": self.connect_timeout,
            "loginTimeout": self.login_timeout,
            "socketTimeout": self.socket_timeout,
        }
        return {
            name: str(value) for name, value in properties.items() if value is not None
        }

    def spark_options(self) -> dict[str, str]:
        """Return the options for Spark's JDBC reader and writer."""
        return {
            **self.connection_properties(),
            "batchsize": str(self.batch_size),
            "fetchsize": str(self.fetch_size),
            "queryTimeout": str(self.query_timeout),
            "preferTimestampNTZ": "true",
        }

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Transaction]:
        """Open a transaction that commits on success and rolls back if the block raises."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.connection_properties().items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield Transaction(spark, connection, self.query_timeout)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def execute(self, spark: SparkSession, statement: str) -> None:
        """Execute a single statement in its own transaction."""
        with self.transaction(spark) as transaction:
            transaction.execute(statement)

    def greatest(self, spark: SparkSession, table: str, column: str) -> int | None:
        with self.transaction(spark) as transaction:
            return transaction.value(
                f"SELECT MAX({validate_identifier(column)}) FROM {validate_identifier(table)}"
            )

    def compare_and_write(
        self,
        spark: SparkSession,
        table: str,
        column: str,
        expected_max: int | None,
        write_fn: Callable[[Transaction], None],
    ) -> bool:
        """Run ``write_fn`` if ``MAX(column)`` equals ``expected_max``; return whether it committed.

        Concurrent writers cannot insert between the check and the commit, whether or not the
        column has a unique constraint.
        """
        table = validate_identifier(table)
        column = validate_identifier(column)
        try:
            with self.transaction(spark) as transaction:
                if self.url.split(":")[1] in _LOCKING_DIALECTS:
                    transaction.execute(f"LOCK TABLE {table} IN EXCLUSIVE MODE")
                else:
                    transaction.make_serializable()
                unchanged = (
                    transaction.value(f"SELECT MAX({column}) FROM {table}")
                    == expected_max
                )
                if unchanged:
                    write_fn(transaction)
            return unchanged
        except Py4JJavaError as error:
            state_class = _get_sqlstate_class(spark, error)
            has_conflict = (
                state_class == _VIOLATION
                and self.greatest(spark, table, column) != expected_max
            )
            if has_conflict or state_class == _ROLLED_BACK:
                return False
            raise

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Check whether a table exists by querying it, so the database resolves schema and case."""
        try:
            with self.transaction(spark) as transaction:
                transaction.value(
                    f"SELECT 1 FROM {validate_identifier(table)} WHERE 1 = 0"
                )
        except Py4JJavaError as error:
            state = error.java_exception.getSQLState()
            code = error.java_exception.getErrorCode()
            if (
                state in _UNKNOWN_TABLE_SQLSTATES
                or (state, code) == _ORACLE_UNKNOWN_TABLE
            ):
                return False
            raise
        return True

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows in batches from the executors, one transaction per task.

        Not idempotent: a retried task inserts duplicates. ``staged_rows`` guards against that.
        """
        options = {**self.spark_options(), "numPartitions": str(self.connections)}
        target_df = df.sparkSession.read.jdbc(
            self.url, validate_identifier(table), properties=options
        )
        target_names = {name.lower(): name for name in target_df.columns}
        renamed_df = df.toDF(
            *(target_names.get(name.lower(), name) for name in df.columns)
        )
        renamed_df.write.jdbc(self.url, table, mode="append", properties=options)

    def read(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        key_col: str,
        key_range: KeyRange | None = None,
        copy_folder: str | None = None,
    ) -> DataFrame:
        """Read a table, or one key range of it, partitioned evenly across connections.

        Each task reads one range from ``key_ranges``. If ranges outnumber connections, they are
        copied to shared storage, at most ``connections`` at a time. If ``copy_folder`` is set, they
        are always copied there, which makes the read resumable: an interrupted read continues with
        the unfinished ranges, and a completed one does not connect to the database at all.
        """
        plan_ranges = partial(
            self.key_ranges,
            spark,
            table,
            key_col,
            key_range,
            self.range_rows,
            self.connections,
        )
        read_ranges = partial(self._rows_of, spark, table, schema)
        if copy_folder is None:
            ranges = plan_ranges()
            if len(ranges) <= self.connections:
                return read_ranges(*ranges)
            range_copy = RangeCopy(spark, new_folder_path(spark, "database-rows"))
        else:
            range_copy = RangeCopy(spark, copy_folder)
            bounds = key_range and [key_range.lo, key_range.hi]
            ranges = range_copy.planned(
                {"table": table, "rows": schema.simpleString(), key_col: bounds},
                plan_ranges,
            )
        range_copy.complete(ranges, read_ranges, self.connections)
        return range_copy.read(schema)

    def key_ranges(
        self,
        spark: SparkSession,
        table: str,
        key_col: str,
        key_range: KeyRange | None,
        max_rows: int,
        min_ranges: int = 1,
    ) -> list[KeyRange]:
        """Split the keys into contiguous, similarly sized ranges of up to ``max_rows`` rows each.

        Keys are usually skewed, so boundaries are quantiles from a scan of just the key column.
        """
        table, key_col = validate_identifier(table), validate_identifier(key_col)
        predicate = (
            _key_range_predicate(KeyRange(key_range.lo, key_range.hi, key_col))
            if key_range
            else "1 = 1"
        )
        with self.transaction(spark) as transaction:
            min_key = transaction.value(
                f"SELECT MIN({key_col}) FROM {table} WHERE {predicate}"
            )
            max_key = transaction.value(
                f"SELECT MAX({key_col}) FROM {table} WHERE {predicate}"
            )
            row_count = transaction.value(
                f"SELECT COUNT(*) FROM {table} WHERE {predicate}"
            )
        if min_key is None:
            return []

        def build_ranges(split_points: list[int]) -> list[KeyRange]:
            bounds = sorted(
                {point for point in split_points if min_key <= point < max_key}
                | {min_key - 1, max_key}
            )
            return [KeyRange(lo, hi, key_col) for lo, hi in pairwise(bounds)]

        num_ranges = max(min_ranges, ceil(row_count / max_rows))
        if num_ranges == 1:
            return build_ranges([])
        steps = range(1, self.connections)
        uniform_ranges = build_ranges(
            [min_key + (max_key - min_key) * step // self.connections for step in steps]
        )
        keys_df = self._rows_of(
            spark, table, StructType().add(key_col.lower(), "long"), *uniform_ranges
        )
        probabilities = [step / num_ranges for step in range(1, num_ranges)]
        quantiles = percentile_approx(
            key_col.lower(), probabilities, max(10_000, 10 * num_ranges)
        )
        return build_ranges(keys_df.agg(quantiles).first()[0] or [])

    def _rows_of(
        self, spark: SparkSession, table: str, schema: StructType, *ranges: KeyRange
    ) -> DataFrame:
        if not ranges:
            return create_small_df(spark, [], schema)
        predicates = [_key_range_predicate(key_range) for key_range in ranges]
        options = self.spark_options()
        table = validate_identifier(table)
        df = spark.read.jdbc(self.url, table, predicates=predicates, properties=options)
        return cast_to_schema(lowercase_columns(df), schema)


def _key_range_predicate(key_range: KeyRange) -> str:
    return f"{validate_identifier(key_range.column)} BETWEEN {int(key_range.lo) + 1} AND {int(key_range.hi)}"


def _get_sqlstate_class(spark: SparkSession, error: Py4JJavaError) -> str:
    cause = error.java_exception
    is_sql_error = is_instance_of(
        spark.sparkContext._gateway, cause, "java.sql.SQLException"
    )
    return (cause.getSQLState() or "")[:2] if is_sql_error else ""


def extract_source(
    spark: SparkSession,
    database: Database,
    table: str,
    key_range: KeyRange | None = None,
    copy_folder: str | None = None,
) -> DataFrame:
    """Read XML documents from the source database, optionally limited to a key range.

    For long reads, pass a dedicated ``copy_folder`` and reuse it to resume after an interruption.
    """
    return database.read(spark, table, SOURCE_SCHEMA, "nsu", key_range, copy_folder)
