"""Skew-aware joins for data in which a single key may hold a large share of the rows.

Adaptive query execution (AQE) splits skewed join partitions based on compressed size, but the rows
of one key compress so well that a third of a table can look like a normal partition. AQE also skips
skew handling when a side has just been aggregated. These joins therefore detect hot keys directly.

A first pass aggregates the join keys into a fixed number of counters. If there is no skew, a plain
Spark join is used, which is then the only shuffle of the keys. Otherwise hot keys are salted across
several tasks, and the other side's matching rows are replicated to each. No rows are dropped.

If the left side is expensive to compute, pass ``keys_like`` as a proxy for counting keys. It only
needs a similar key distribution: the counts affect partitioning, never which rows match.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tallyvolt.operators.frames import union_by_name
from tallyvolt.operators.key_sketch import NUM_SLOTS, sketch_join_keys, slot_index

# Regardless of a key's share of the data, one task easily handles fewer than MIN_HOT_ROWS rows
# and is overloaded by more than MAX_ROWS_PER_SPLIT.
MIN_HOT_ROWS = 10_000
MAX_ROWS_PER_SPLIT = 20_000_000

_SPLITS_PER_PARTITION = 8
_HOT_KEYS_PER_SLOT = 4
_LEFT_SALT = "_left_salt"
_RIGHT_SALT = "_right_salt"
_TURN = "_turn"


def skew_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which has one row per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    slot = slot_index(_key_hash(df, join_keys))
    keys_df = df if keys_like is None else keys_like
    slot_sizes = dict(keys_df.groupBy(slot).count().collect())
    # A split is at least four average slots, which bounds the hot slot count and the replication.
    split_size = sum(slot_sizes.values()) / min(_pieces(df), NUM_SLOTS // 4)
    hot_threshold = max(split_size, MIN_HOT_ROWS)
    salt_counts = {
        slot_id: ceil(size / split_size)
        for slot_id, size in slot_sizes.items()
        if size > hot_threshold
    }
    if not salt_counts:
        return df.join(lookup_df, join_keys, how)
    num_salts = _salt_count(slot, salt_counts)
    salted_df = (
        _add_row_index(df).withColumn(_LEFT_SALT, col(_TURN) % num_salts).drop(_TURN)
    )
    return salted_df.join(
        _replicate_by_salt(lookup_df, num_salts, _LEFT_SALT),
        [*join_keys, _LEFT_SALT],
        how,
    ).drop(_LEFT_SALT)


def skew_inner_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run an inner join that handles skew on either side, or only in the join output."""
    key_hash = _key_hash(left_df, on)
    salt_grids = _plan_salt_grids(
        left_df if keys_like is None else keys_like, right_df, key_hash
    )
    if not salt_grids:
        return left_df.join(right_df, list(on))
    left_salts, right_salts = (
        _salt_count(key_hash, {key: grid[side] for key, grid in salt_grids.items()})
        for side in (0, 1)
    )
    left_df = (
        _add_row_index(left_df)
        .withColumn(_LEFT_SALT, col(_TURN) % left_salts)
        .drop(_TURN)
    )
    right_df = (
        _add_row_index(right_df)
        .withColumn(_RIGHT_SALT, col(_TURN) % right_salts)
        .drop(_TURN)
    )
    # Set the partition count explicitly, or AQE coalesces splits whose input is small.
    salted_keys = [*on, _LEFT_SALT, _RIGHT_SALT]
    num_partitions = _num_shuffle_partitions(left_df)
    left_df = _replicate_by_salt(left_df, right_salts, _RIGHT_SALT).repartition(
        num_partitions, *salted_keys
    )
    right_df = _replicate_by_salt(right_df, left_salts, _LEFT_SALT).repartition(
        num_partitions, *salted_keys
    )
    return left_df.join(right_df, salted_keys).drop(_LEFT_SALT, _RIGHT_SALT)


def _plan_salt_grids(
    left_df: DataFrame, right_df: DataFrame, key_hash: Column
) -> dict[int, tuple[int, int]]:
    """Return the left and right salt counts for each key hash that is too costly for one task.

    A key's cost is its input rows plus its output rows. Each salt bucket joins every bucket on the
    other side, so equally sized buckets on both sides minimize replication. Exact key counts are
    computed only for the few slots in which the sketch detects a heavy hitter.
    """
    keys_df = union_by_name(
        df.select(key_hash.alias("key"), lit(is_left).alias("is_left"))
        for df, is_left in ((left_df, True), (right_df, False))
    )
    slots = sketch_join_keys(keys_df, col("key"), col("is_left"))
    baseline_cost = sum(slot.work_without_repeats for slot in slots)
    cost_threshold = max(
        min(baseline_cost / _pieces(left_df), MAX_ROWS_PER_SPLIT), MIN_HOT_ROWS
    )
    candidate_slots = [
        slot for slot in slots if slot.has_heavy_key and slot.most_work > cost_threshold
    ]
    if not candidate_slots:
        return {}
    keys_df = keys_df.filter(
        slot_index(col("key")).isin([slot.number for slot in candidate_slots])
    )
    key_counts_df = keys_df.groupBy("key").agg(
        count_if("is_left").alias("left"), count_if(~col("is_left")).alias("right")
    )
    cost = (col("left") + 1.0) * (col("right") + 1.0) - 1
    # Collect each slot's total cost and its top hot key candidates in descending cost order.
    candidate_keys = collect_list(
        when(cost > MIN_HOT_ROWS, struct(cost, "key", "left", "right"))
    )
    top_keys = F.slice(sort_array(candidate_keys, asc=False), 1, _HOT_KEYS_PER_SLOT)
    slot_costs = (
        key_counts_df.groupBy(slot_index(col("key")))
        .agg(F.sum(cost), top_keys)
        .collect()
    )
    remaining_cost = baseline_cost - sum(
        slot.work_without_repeats for slot in candidate_slots
    )
    total_cost = remaining_cost + sum(slot_cost for _, slot_cost, _ in slot_costs)
    split_size = min(total_cost / _pieces(left_df), MAX_ROWS_PER_SPLIT)
    salt_grids = {}
    for key_cost, hash_value, left_rows, right_rows in (
        row for _, _, key_stats in slot_costs for row in key_stats
    ):
        if key_cost > split_size:
            num_splits = ceil(key_cost / split_size)
            left_salts = round(sqrt(num_splits * (left_rows + 1) / (right_rows + 1)))
            left_salts = max(1, min(left_salts, num_splits, left_rows))
            salt_grids[hash_value] = left_salts, max(
                1, min(ceil(num_splits / left_salts), right_rows)
            )
    return salt_grids


def _key_hash(df: DataFrame, join_keys: Sequence[str]) -> Column:
    """Hash the keys using ``df``'s types, as equal numbers of different widths hash differently."""
    return xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in join_keys))


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _pieces(df: DataFrame) -> int:
    """Return the target split count: several per partition, as splits are placed at random."""
    return _SPLITS_PER_PARTITION * _num_shuffle_partitions(df)


def _salt_count(lookup_key: Column, salt_counts: Mapping[int, int]) -> Column:
    salt_map = expr(
        "map("
        + ", ".join(f"{key}L, {count}" for key, count in salt_counts.items())
        + ")"
    )
    return coalesce(try_element_at(salt_map, lookup_key), lit(1))


def _add_row_index(df: DataFrame) -> DataFrame:
    """Add a deterministic, consecutive row index within each partition, even for duplicate rows.

    Row order can change on a task retry, so rows are first sorted by a hash of their content.
    """
    row_index = monotonically_increasing_id() % 2**33 + spark_partition_id()
    sorted_df = df.withColumn(_TURN, xxhash64("*")).sortWithinPartitions(_TURN)
    return sorted_df.withColumn(_TURN, row_index)


def _replicate_by_salt(df: DataFrame, num_salts: Column, salt_col: str) -> DataFrame:
    return df.withColumn(
        salt_col, explode(sequence(lit(0).cast("long"), num_salts - 1))
    )
