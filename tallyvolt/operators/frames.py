"""General-purpose helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WRITERS_PER_PARTITION = 8


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase column names to match this library; databases and other tools often uppercase."""
    return df.toDF(*(name.lower() for name in df.columns))


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the schema's order, names and types."""
    cast_exprs = (
        f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return df.selectExpr(*cast_exprs)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input has too few partitions to use all cores.

    Large inputs already have enough partitions and are returned as is, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)


def repartition_for_write(
    df: DataFrame, partition_col: str, *sort_cols: str
) -> DataFrame:
    """Rebalance by the partition column so each output partition gets few, evenly sized files.

    One partition may hold most of the rows, so each is salted across several writers. Spark then
    coalesces small shuffle partitions and splits any that are still too large for one file.
    """
    writer_id = spark_partition_id() % WRITERS_PER_PARTITION
    rebalanced_df = df.withColumn("_writer", writer_id).hint(
        "rebalance", partition_col, "_writer"
    )
    return rebalanced_df.drop("_writer").sortWithinPartitions(partition_col, *sort_cols)
