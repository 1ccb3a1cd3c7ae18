"""Distributed prefix sums over ordered rows, robust to heavily skewed groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from tallyvolt.llm.steps import CheckpointStore, join_as_struct


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    steps: CheckpointStore,
) -> DataFrame:
    """Add a ``before`` column with the sum of ``value_col`` over the group's preceding rows.

    Rows are range-partitioned, so a large group spans many tasks. Each partition is summed
    independently, and only one total per partition and group is accumulated across partitions.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_cols)
    checkpoint_df = steps.keep(partitioned_df.withColumn("range", spark_partition_id()))

    def sum_preceding(window):
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(value_col).over(preceding_rows), lit(0))

    keys = [*group_cols, "range"]
    totals_df = checkpoint_df.groupBy(*keys).agg(F.sum(value_col).alias(value_col))
    partition_offset = sum_preceding(Window.partitionBy(*group_cols).orderBy("range"))
    offsets_df = totals_df.select(*keys, partition_offset.alias("offset"))
    local_sums_df = checkpoint_df.withColumn(
        "before", sum_preceding(Window.partitionBy(*keys).orderBy(*order_cols))
    )
    joined_df = join_as_struct(
        local_sums_df, offsets_df, {key: col(key) for key in keys}, "start"
    )
    return joined_df.select(
        *df.columns, (col("before") + col("start.offset")).alias("before")
    )
