"""End-to-end tests for the corpus pipeline and edge-case tests for each stage."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tallyvolt.llm.steps import materialize_result
from tests.llm import corpus, plain


def test_each_stage_processes_previous_stage_output(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize_result(stage(spark, stage_dfs[-1], small_tables), "stage")
        )
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    raw, filtered, deduped, decontaminated, mix, sharded = (
        df.select("doc_id", "text", "source", "n_chars").collect() for df in stage_dfs
    )

    def sorted_ids(rows):
        return sorted(row[0] for row in rows)

    labels = dict(corpus.read_rows(small_tables, "labels"))
    assert (
        set(filtered) < set(raw)
        and sum(labels.get(i) == 0 for i in sorted_ids(filtered)) <= 1
    )
    assert all(labels.get(row.doc_id) != 1 for row in set(raw) - set(filtered))
    assert sorted_ids(deduped) == sorted(
        {row[2] for row in plain.duplicate_clusters(filtered)}
    )
    hits = plain.contamination(deduped, corpus.read_rows(small_tables, "benchmark"))
    assert (
        sorted_ids(decontaminated)
        == sorted_ids(row for row in hits if not row[-1])
        != sorted_ids(deduped)
    )
    for source, target in plain.mix_targets(
        [row[:3] for row in decontaminated]
    ).items():
        word_count = sum(
            len(plain.split_on_whitespace(row.text))
            for row in mix
            if row.source == source
        )
        assert abs(word_count - target) <= 0.5
    assert all(row.n_chars == len(row.text) for row in mix) and Counter(
        sharded
    ) == Counter(mix)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_cases_and_preserves_extra_columns(spark, odd_corpus, stage):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.EDGE_CASE_DOCUMENTS)
    )
    result = stage(spark, docs, odd_corpus)
    assert result.columns == docs.columns
    rows = result.collect()
    assert rows and all(
        row.score == row.size == row["odd.name"] == "mine" for row in rows
    )


def test_empty_corpus_produces_no_shards(spark, empty_corpus):
    result = corpus_pipeline.run(spark, empty_corpus)
    assert (
        result.columns == ["doc_id", "text", "source", "slot", "shard"]
        and result.isEmpty()
    )


def test_repeated_documents_are_rarely_adjacent_within_shard(spark, empty_corpus):
    repeated_df = spark.range(20_000).selectExpr("id div 2 AS doc_id", "'a' AS text")
    sharded_df = materialize_result(
        corpus_pipeline.place_in_shards(spark, repeated_df, empty_corpus), "shards"
    )
    ids = [row.doc_id for row in sharded_df.collect()]
    assert len(ids) == 20_000 and sum(a == b for a, b in zip(ids, ids[1:])) < 200
