"""Running aggregates and ranks over an integer sort key, without a window over a whole group.

The key range is split into blocks of consecutive integers. Sort keys are unique within a group, so
a block's row count is bounded by its width, regardless of the data. Each block is scanned
independently and then combined with the aggregate of the preceding blocks, which is the same prefix
scan applied recursively to one row per block. Three levels cover all 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    create_map,
    explode,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
)

# Blocks of full rows are kept small for parallelism. The remaining bits are split between two
# summary levels, each holding one narrow row per block of the level below.
BLOCK_BITS = 18
SUMMARY_BITS = 23

_POSITION = "_position"
_BLOCK = "_block"


@dataclass(frozen=True)
class RunningAggregate:
    """A value expression, its aggregate function, and a function to merge partial aggregates."""

    value: Column
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def running_max(value: Column) -> RunningAggregate:
    """Define the maximum over preceding rows; null if there are none."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """Define the minimum over preceding rows; null if there are none."""
    return RunningAggregate(value, F.min, least)


def running_sum(value: Column) -> RunningAggregate:
    """Define the sum over preceding rows; 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def reverse_order(sort_key: Column) -> Column:
    """Reverse the ordering of an integer sort key. Unlike negation, this cannot overflow."""
    return bitwise_not(sort_key)


def with_running_aggregates(
    df: DataFrame,
    sort_key: Column,
    aggregates: Mapping[str, RunningAggregate],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows of each group.

    ``sort_key`` must be an integer that is unique within a group. It and ``by`` must be non-null.
    """
    values = {name: agg.value for name, agg in aggregates.items()}
    input_df = df.withColumns({_POSITION: sort_key.cast("long"), **values})
    return _prefix_scan(
        input_df, aggregates, list(by), [BLOCK_BITS, SUMMARY_BITS]
    ).drop(_POSITION)


def with_row_number(
    df: DataFrame, sort_key: Column, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per group. Requirements match ``with_running_aggregates``."""
    counted_df = with_running_aggregates(
        df, sort_key, {output_col: running_sum(lit(1))}, by
    )
    return counted_df.withColumn(output_col, col(output_col) + 1)


def _prefix_scan(
    df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    by: list[str],
    block_bits: list[int],
) -> DataFrame:
    if not block_bits:
        return df.withColumns(_window_aggregates(by, aggregates))

    blocks_df = df.withColumn(_BLOCK, shiftright(_POSITION, block_bits[0]))
    block_totals_df = blocks_df.groupBy(*by, col(_BLOCK).alias(_POSITION)).agg(
        *(agg.aggregate(name).alias(name) for name, agg in aggregates.items())
    )
    prefix_cols = {name: f"_before_{name}" for name in aggregates}
    prefix_df = _prefix_scan(
        block_totals_df, aggregates, by, block_bits[1:]
    ).withColumnsRenamed({_POSITION: _BLOCK, **prefix_cols})
    local_aggs = _window_aggregates([*by, _BLOCK], aggregates)
    combined_aggs = {
        name: agg.combine(col(prefix_cols[name]), local_aggs[name])
        for name, agg in aggregates.items()
    }
    return (
        blocks_df.join(prefix_df, [*by, _BLOCK])
        .withColumns(combined_aggs)
        .drop(_BLOCK, *prefix_cols.values())
    )


def _window_aggregates(
    partition_cols: list[str], aggregates: Mapping[str, RunningAggregate]
) -> dict[str, Column]:
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(_POSITION)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        name: agg.aggregate(name).over(preceding_window)
        for name, agg in aggregates.items()
    }


def get_keys_at_ranks(df: DataFrame, key_col: str, ranks: Sequence[int]) -> list[int]:
    """Return the exact keys at the given 1-based ranks in a column of unique integers.

    Per-block row counts locate the block containing each rank, so only those blocks are sorted.
    """
    if not ranks:
        return []
    block = shiftright(key_col, BLOCK_BITS).alias("block")
    block_sizes_df = df.groupBy(block).agg(count("*").alias("size"))
    preceding_count = col("before")
    ranks_in_block = F.filter(
        array(*(lit(rank).cast("long") for rank in set(ranks))),
        lambda rank: (rank > preceding_count) & (rank <= preceding_count + col("size")),
    )
    rank_blocks = (
        with_running_aggregates(
            block_sizes_df, col("block"), {"before": running_sum(col("size"))}
        )
        .select("block", "before", explode(ranks_in_block).alias("rank"))
        .collect()
    )
    block_offsets = {row.block: row.before for row in rank_blocks}
    offset_map = create_map(
        *(lit(n).cast("long") for pair in block_offsets.items() for n in pair)
    )
    local_rank = row_number().over(Window.partitionBy("block").orderBy(key_col))
    ranked_df = (
        df.select(key_col, block)
        .filter(col("block").isin(*block_offsets))
        .select((offset_map[col("block")] + local_rank).alias("rank"), key_col)
        .filter(col("rank").isin(*ranks))
    )
    key_by_rank = dict(ranked_df.collect())
    return [key_by_rank[rank] for rank in ranks]
