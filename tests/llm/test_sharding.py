"""Tests for the Maglev lookup table, shard assignment and sharded writes."""

from __future__ import annotations

from collections import Counter
from itertools import cycle, islice

import pytest
from xxhash import xxh64_intdigest

from tallyvolt.llm import queries
from tallyvolt.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.compare import assert_rows
from tests.llm import corpus, plain


def reference_lookup_table(shards, size):
    """Build a lookup table by assigning slots round-robin from each shard's full preference list."""

    def slot_preferences(shard):
        offset, stride = (xxh64_intdigest(str(shard), seed) for seed in (1, 2))
        return iter(
            [(offset + n * (stride % (size - 1) + 1)) % size for n in range(size)]
        )

    table = [None] * size
    preferences = {shard: slot_preferences(shard) for shard in shards}
    for shard in islice(cycle(shards), size):
        table[next(slot for slot in preferences[shard] if table[slot] is None)] = shard
    return table


def test_shard_assignment_matches_reference_lookup_table(spark):
    ids = [-5, 0, 2**63 - 1, *range(100, 300)]
    table = reference_lookup_table([2, 3, 11, 40], 251)
    # Spark hashes the ID's eight bytes with seed 42 and interprets the result as a signed long.
    hashes = [xxh64_intdigest(i.to_bytes(8, "little", signed=True), 42) for i in ids]
    slots = [(digest - (digest >> 63 << 64)) % 251 for digest in hashes]
    sharded_df = assign_shards(
        corpus.documents(spark, [(i, "") for i in ids]), [2, 3, 11, 40], 251
    )
    expected = [(doc_id, slot, table[slot]) for doc_id, slot in zip(ids, slots)]
    assert_rows(sharded_df.select("doc_id", "slot", "shard"), expected)


def test_shards_are_balanced_and_removing_one_remaps_few_other_slots():
    before = build_lookup_table(range(64))
    after = build_lookup_table([n for n in range(64) if n != 7])
    assert set(Counter(before).values()) == {1_024, 1_025} and 7 not in after
    remapped_count = sum(old != new for old, new in zip(before, after) if old != 7)
    assert remapped_count < 0.01 * len(before)
    assert build_lookup_table([3, 1, 3, 2], 13) == build_lookup_table([1, 2, 3], 13)


@pytest.mark.parametrize(
    ("shards", "size"), [([1], 12), ([1], 1), ([], 13), (range(14), 13)]
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_rows_round_trip_through_assigned_shards(spark, folder):
    sharded_df = queries.shard_placement(spark, folder)
    table = build_lookup_table(queries.SHARDS)
    texts = [
        (row[0], (row[1] or "").encode())
        for row in corpus.read_rows(folder, "documents")
    ]
    expected = [(doc_id, len(text), plain.sha256(text)) for doc_id, text in texts]
    assert_rows(sharded_df.select("doc_id", "n_bytes", "text_sha256"), expected)
    assert all(table[row.slot] == row.shard for row in sharded_df.collect())


def test_shard_assignment_depends_only_on_id_and_avoids_shuffle(
    spark, tmp_path, capsys
):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, [(n // 2, f"t{n}") for n in range(400)])
    )
    written_df = write_shards(docs, str(tmp_path / "out"), [4, 5, 6], 101)
    assert written_df.select("doc_id", "shard").distinct().count() == 200
    assert sorted(p.name for p in tmp_path.glob("out/shard=*")) == [
        f"shard={n}" for n in "456"
    ]
    assign_shards(docs, range(3)).explain()
    assert "hashpartitioning" not in capsys.readouterr().out
