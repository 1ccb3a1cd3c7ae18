"""Shared helpers for exhaustive search: query batching and top-k selection.

Queries are broadcast to the executors in blocks of bounded size. Each task tracks its top-k rows
and minimum qualifying score per group, and the per-task results are then merged in two stages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, row_number, spark_partition_id

from tallyvolt.llm.prefix_sums import with_exclusive_prefix_sum
from tallyvolt.llm.steps import CheckpointStore

# Maximum fan-in of the first merge stage, in upstream tasks.
MERGED_TASKS = 1_024

Value = TypeVar("Value")


def iter_query_blocks(
    queries_df: DataFrame,
    order_cols: Sequence[str],
    max_block_load: int,
    steps: CheckpointStore,
) -> Iterator[pa.Table]:
    """Yield query blocks whose total ``load`` exceeds ``max_block_load`` by at most one query."""
    queries_df = steps.keep(queries_df)
    total_load = queries_df.agg(F.sum("load")).first()[0] or 0
    if total_load <= max_block_load:
        block_dfs = [queries_df]
    else:
        cumulative_df = steps.keep(
            with_exclusive_prefix_sum(queries_df, [], order_cols, "load", steps)
        )
        block_starts = range(0, total_load, max_block_load)
        block_dfs = (
            cumulative_df.filter(
                cumulative_df.before.between(start, start + max_block_load - 1)
            )
            for start in block_starts
        )
    return (table for block_df in block_dfs if (table := block_df.toArrow()).num_rows)


@contextmanager
def sent_to_executors(spark: SparkSession, block: Value) -> Iterator[Broadcast[Value]]:
    broadcast_var = spark.sparkContext.broadcast(block)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def top_k_per_group(
    candidates_df: DataFrame, group_cols: Sequence[str], id_col: str, size: int
) -> DataFrame:
    """Return each group's top ``size`` rows by ``score``, ranked from 1. Lower IDs win ties."""

    def select_top_k(df: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(desc("score"), id_col)
        return df.withColumn("rank", row_number().over(window)).filter(
            col("rank") <= size
        )

    merge_bucket = floor(spark_partition_id() / MERGED_TASKS)
    return select_top_k(
        select_top_k(
            candidates_df.withColumn("lane", merge_bucket), *group_cols, "lane"
        ).drop("lane"),
        *group_cols,
    )


class TopKBuffer:
    """Task-local buffer of the top ``size`` rows seen so far in each group, sorted by group.

    ``floors`` holds each group's minimum qualifying score. It starts at the given threshold and,
    once the group is full, tracks the score of its last row. Ties go to the smaller ID.
    """

    def __init__(self, min_scores: np.ndarray, size: int):
        self.floors = min_scores.astype(np.int64)
        self.lists, self.scores, self.ids = np.empty((3, 0), np.int64)
        self._size = size
        self._last_ids = np.full(len(min_scores), np.iinfo(np.int64).max)

    def would_enter(
        self, groups: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        min_scores = self.floors[groups]
        return (scores > min_scores) | (scores == min_scores) & (
            ids <= self._last_ids[groups]
        )

    def offer(self, groups: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        qualifies = self.would_enter(groups, scores, ids)
        if not qualifies.any():
            return
        groups = np.append(self.lists, groups[qualifies])
        scores = np.append(self.scores, scores[qualifies])
        ids = np.append(self.ids, ids[qualifies])
        order = np.lexsort((ids, ~scores, groups))
        ranks = np.arange(len(order)) - np.searchsorted(groups[order], groups[order])
        top_idx = order[ranks < self._size]
        kth_idx = order[ranks == self._size - 1]
        self.lists, self.scores, self.ids = (
            groups[top_idx],
            scores[top_idx],
            ids[top_idx],
        )
        self.floors[groups[kth_idx]], self._last_ids[groups[kth_idx]] = (
            scores[kth_idx],
            ids[kth_idx],
        )
