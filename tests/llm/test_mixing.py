"""Tests for source mixing and the prefix sums it relies on."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, cycle, islice

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from tallyvolt.llm import queries
from tallyvolt.llm.mixing import (
    MixConfig,
    allocate_word_budget,
    mix_documents,
    weights_by_name,
)
from tallyvolt.llm.prefix_sums import with_exclusive_prefix_sum
from tallyvolt.llm.steps import job_steps
from tests import samples
from tests.compare import assert_rows
from tests.llm import corpus, plain
from tests.test_scale import NO_BROADCAST_OR_AQE_SETTINGS

DOCS = [(n, corpus.generate_text(n, 5 + n % 40), "abc"[n % 5 % 3]) for n in range(200)]


def test_sources_meet_word_targets(spark, folder):
    docs = corpus.read_rows(folder, "documents")
    targets = plain.mix_targets(docs)
    rows = queries.source_mix(spark, folder).collect()
    sizes = [(doc_id, len(plain.split_on_whitespace(text))) for doc_id, text, _ in docs]
    assert Counter((row.doc_id, row.size) for row in rows) == Counter(sizes)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert abs(sum(row.taken for row in source_rows) - target) <= 1.5
        assert all(0 <= row.taken <= 2 * row.size for row in source_rows)


def test_mix_matches_word_budget_regardless_of_partitioning(spark, monkeypatch):
    config = MixConfig(weights_by_name({"a": 1, "c": 4}), total=0.9, max_epochs=3.5)
    docs = corpus.with_conflicting_columns(corpus.documents(spark, DOCS))
    allocations = allocate_word_budget(docs, config).collect()
    monkeypatch.setattr("tallyvolt.llm.steps.BROADCAST_ROWS", 0)
    rows = mix_documents(docs.repartition(5), config).collect()

    word_counts = Counter()
    texts = {doc_id: text for doc_id, text, _ in DOCS}
    for row in rows:
        word_counts[row.doc_id] += len(row.text.split())
        assert (
            texts[row.doc_id].startswith(row.text)
            and row.size == row["odd.name"] == "mine"
        )
    assert word_counts == Counter(
        {row.doc_id: row.taken for row in allocations if row.taken}
    )
    assert {row.source for row in rows} == {"a", "c"} and max(
        row.epoch for row in rows
    ) == 3
    assert sum(row.text != texts[row.doc_id] for row in rows) <= 2
    for source in "abc":
        source_rows = [row for row in allocations if row.source == source]
        assert sum(row.taken for row in source_rows) == int(source_rows[0].target + 0.5)


def test_allocation_matches_reading_each_source_in_hash_order(spark):
    docs = corpus.documents(spark, DOCS)
    config = MixConfig(
        weights_by_name({"a": 1, "b": 3, "c": 4}), total=1.3, max_epochs=3, seed=7
    )
    sorted_rows = docs.orderBy(xxhash64(lit(config.seed), "doc_id", "text")).collect()
    allocations = allocate_word_budget(docs, config).collect()
    expected = Counter()
    for source, target in {(row.source, row.target) for row in allocations}:
        source_rows = [row for row in sorted_rows if row.source == source]
        word_doc_ids = (
            row.doc_id for row in cycle(source_rows) for _ in row.text.split()
        )
        expected.update(islice(word_doc_ids, int(target + 0.5)))
    assert Counter({row.doc_id: row.taken for row in allocations}) == expected


def test_skewed_source_is_spread_across_partitions_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("tallyvolt.llm.steps.BROADCAST_ROWS", 0)
    monkeypatch.setattr("tallyvolt.operators.joins.MIN_HOT_ROWS", 100)
    source_expr = "if(id % 2 = 0, NULL, string(id)) AS source"
    docs = spark.range(2_000).selectExpr(
        "id AS doc_id", "'two words' AS text", source_expr
    )
    with samples.settings(spark, NO_BROADCAST_OR_AQE_SETTINGS):
        budget_df = allocate_word_budget(
            corpus.with_conflicting_columns(docs), MixConfig(weights_by_name({None: 1}))
        )
        rows = budget_df.withColumn("task", spark_partition_id()).collect()
    assert Counter((row.source is None, row.taken) for row in rows) == {
        (True, 4): 1_000,
        (False, 0): 1_000,
    }
    assert max(Counter(row.task for row in rows).values()) < 2_000 / 4


def test_prefix_sums_carry_across_range_partitions_of_large_group(spark):
    group = when(col("id") % 10 > 0, "large")
    df = spark.range(1_000).select(
        group.alias("group"), "id", (col("id") % 7).alias("value")
    )
    expected = []
    for name, ids in (
        ("large", [n for n in range(1_000) if n % 10]),
        (None, range(0, 1_000, 10)),
    ):
        sums = accumulate((n % 7 for n in ids), initial=0)
        expected += [(name, n, n % 7, prefix_sum) for n, prefix_sum in zip(ids, sums)]
    no_coalesce_settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with samples.settings(spark, no_coalesce_settings), job_steps(spark) as steps:
        assert_rows(
            with_exclusive_prefix_sum(df, ["group"], ["id"], "value", steps), expected
        )
