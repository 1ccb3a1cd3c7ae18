"""A count sketch that detects heavy hitters on both sides of a join in constant space.

Each key hashes to a slot and adds +1 or -1 to a few of its counters, depending on the hash. The
``n`` rows of a slot's non-skewed keys cancel out to about ``sqrt(n)``, while the rows of a single
key all have the same sign. A key is therefore detectable from roughly ``4 * sqrt(n)`` rows: 60 in a
million rows, or 20,000 in a hundred billion. This is the scale at which its *join output* starts to
matter, and far below the share that a frequent-items summary could detect. Based on Charikar, Chen
and Farach-Colton, "Finding frequent items in data streams" (ICALP 2002).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

NUM_SLOTS = 4_096

# Two heavy hitters in the same slot cancel out only if their hashes differ in all of these bits.
_SIGN_BITS = (60, 61, 62, 63)
_NUM_STDDEVS = 4


class SlotStats(NamedTuple):
    number: int
    left_rows: int
    right_rows: int
    has_heavy_key: bool

    @property
    def work_without_repeats(self) -> int:
        """Baseline join cost (input plus output rows), assuming keys are unique on each side."""
        return self.left_rows + self.right_rows + min(self.left_rows, self.right_rows)

    @property
    def most_work(self) -> int:
        """Worst-case join cost (input plus output rows), assuming all rows share one key."""
        return self.left_rows + self.right_rows + self.left_rows * self.right_rows


def slot_index(key_hash: Column) -> Column:
    return pmod(key_hash, lit(NUM_SLOTS))


def sketch_join_keys(
    df: DataFrame, key_hash: Column, is_left: Column
) -> list[SlotStats]:
    """Return stats for non-empty slots. Tasks shuffle one row per slot at any key cardinality."""
    count_exprs, heavy_key_exprs = [], []
    for side_filter in ("is_left", "NOT is_left"):
        signed_sums = (
            f"sum(if({side_filter}, 2D * getbit(hash, {bit}) - 1, 0))"
            for bit in _SIGN_BITS
        )
        sum_of_squares = " + ".join(f"pow({expr}, 2)" for expr in signed_sums)
        count_exprs.append(f"count_if({side_filter})")
        heavy_key_exprs.append(
            f"{sum_of_squares} > {len(_SIGN_BITS) * _NUM_STDDEVS**2} * {count_exprs[-1]}"
        )
    hashed_df = df.select(key_hash.alias("hash"), is_left.alias("is_left"))
    slots_df = hashed_df.groupBy(slot_index(col("hash"))).agg(
        *map(F.expr, [*count_exprs, " OR ".join(heavy_key_exprs)])
    )
    return [SlotStats(*row) for row in slots_df.collect()]
