"""Assign documents to shards using Maglev consistent hashing.

Each shard has its own preference order over the slots of a prime-sized lookup table, and shards
claim their next free slot in round-robin order. Slot counts differ by at most one, and adding or
removing a shard remaps few of the other slots. Based on Eisenbud et al., "Maglev" (NSDI 2016).
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnull, lit, pmod, when, xxhash64
from xxhash import xxh64_intdigest

from tallyvolt.llm.steps import (
    BROADCAST_ROWS,
    join_as_struct,
    temp_column_name,
    expand_struct,
)
from tallyvolt.llm.texts import text_or_empty
from tallyvolt.storage.files import escape_glob

TABLE_SIZE = 65_537


def build_lookup_table(
    shards: Sequence[int], table_size: int = TABLE_SIZE
) -> list[int]:
    """Return each slot's shard. A shard's preferences depend only on its ID and the table size."""
    if table_size < 2 or any(
        table_size % divisor == 0 for divisor in range(2, isqrt(table_size) + 1)
    ):
        raise ValueError(f"the table size must be a prime, not {table_size}")
    shard_ids = sorted(set(shards))
    if not 0 < len(shard_ids) <= table_size <= BROADCAST_ROWS:
        raise ValueError(
            f"need a shard, a slot for each, and at most {BROADCAST_ROWS} slots"
        )
    next_slot = {
        shard: xxh64_intdigest(str(shard), seed=1) % table_size for shard in shard_ids
    }
    # The table size is prime, so any stride visits every slot before repeating.
    stride = {
        shard: xxh64_intdigest(str(shard), seed=2) % (table_size - 1) + 1
        for shard in shard_ids
    }
    slot_to_shard: dict[int, int] = {}
    for i in range(table_size):
        shard = shard_ids[i % len(shard_ids)]
        while next_slot[shard] in slot_to_shard:
            next_slot[shard] = (next_slot[shard] + stride[shard]) % table_size
        slot_to_shard[next_slot[shard]] = shard
    return [slot_to_shard[slot] for slot in range(table_size)]


def assign_shards(
    docs_df: DataFrame, shards: Sequence[int], table_size: int = TABLE_SIZE
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns using a broadcast join with the lookup table.

    The slot is a hash of the ID, so rows with the same ID share a shard regardless of their text.
    Rows with a null ID are hashed by text, treating null text as empty. Empty input returns no
    rows, and existing ``slot`` and ``shard`` columns are overwritten.
    """
    slot_to_shard = pa.array(build_lookup_table(shards, table_size), pa.int32())
    lookup_table = pa.table(
        {"slot": pa.array(range(table_size), pa.int64()), "shard": slot_to_shard}
    )
    lookup_df = broadcast(docs_df.sparkSession.createDataFrame(lookup_table))
    id_hash = xxhash64(col("doc_id").cast("long"))
    shard_key = when(isnull("doc_id"), xxhash64(text_or_empty())).otherwise(id_hash)
    temp_col = temp_column_name()
    joined_df = join_as_struct(
        docs_df, lookup_df, {"slot": pmod(shard_key, lit(table_size))}, temp_col
    )
    return expand_struct(joined_df, col(temp_col)).drop(temp_col)


def write_shards(
    docs_df: DataFrame, path: str, shards: Sequence[int], table_size: int = TABLE_SIZE
) -> DataFrame:
    """Write each shard to a new ``<path>/shard=<n>`` partition and return the rows read back.

    Spark splits a shard that is too large for one task into several files.
    """
    sharded_df = assign_shards(docs_df, shards, table_size)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return docs_df.sparkSession.read.schema(sharded_df.schema).parquet(
        escape_glob(path)
    )
