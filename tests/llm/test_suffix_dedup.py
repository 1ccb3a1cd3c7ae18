"""Tests for substring deduplication against a brute-force, dictionary-based reference."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, sha2

from tallyvolt.llm import parcels, prefix_doubling, queries
from tallyvolt.llm.suffix_dedup import remove_duplicate_substrings
from tests.compare import assert_rows
from tests.llm import corpus, plain


def assert_matches_reference(spark, rows, length):
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows)).repartition(3)
    size = octet_length("text")
    removed_bytes = size - F.length("kept_bytes")
    digest = sha2("kept_bytes", 256)
    deduped_df = remove_duplicate_substrings(docs, length)
    actual_df = deduped_df.select(
        "doc_id", size, removed_bytes, F.size("removed_spans"), digest
    )
    assert_rows(actual_df, plain.remove_repeated_spans(rows, length))


def test_removes_exactly_the_repeated_bytes(spark, folder):
    expected = plain.remove_repeated_spans(corpus.read_rows(folder, "documents"))
    assert_rows(queries.repeated_passages(spark, folder), expected)


@pytest.mark.parametrize(
    ("length", "letters"), [(16, "ab"), (37, "aaaaaaaé"), (70, "abcd")]
)
def test_matches_reference_for_small_alphabets_and_varied_lengths(
    spark, monkeypatch, length, letters
):
    monkeypatch.setattr("tallyvolt.llm.suffix_dedup.MAX_SEGMENT_STRINGS", 40)
    monkeypatch.setattr("tallyvolt.llm.fragments.KEYS_PER_BATCH", 200)
    rng = random.Random(length)
    base_text = "".join(rng.choices(letters, k=4_000))

    def make_text():
        starts = (rng.randrange(len(base_text)) for _ in range(rng.randint(1, 5)))
        return "".join(
            base_text[start : start + length + rng.randint(-3, 30)] for start in starts
        )

    assert_matches_reference(
        spark, [(rng.randrange(100), make_text()) for _ in range(120)], length
    )


def test_length_threshold_is_exact_and_matches_never_span_documents(spark):
    text = corpus.generate_text(1, 60).encode("ascii", "ignore").decode()
    rows = [
        (1, text[:100]),
        (2, text[100:200]),
        (3, f"<{text[:49]}>"),
        (4, f"<{text[5:55]}>"),
    ]
    assert_matches_reference(spark, [*rows, (5, text[70:130]), (0, text[200:] * 3)], 50)


def test_matches_reference_with_multi_stage_shuffle_and_salted_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 3)
    monkeypatch.setattr("tallyvolt.operators.joins.MIN_HOT_ROWS", 10)
    rows = [
        (n, f"{corpus.generate_text(n % 7, 20)} {corpus.generate_text(n % 11 + 7, 15)}")
        for n in range(60)
    ]
    assert_matches_reference(
        spark, rows + [(n, corpus.generate_text(99, 30)) for n in range(50, 80)], 50
    )


def test_splitting_large_pass_into_waves_reduces_peak_shuffle_size(spark, monkeypatch):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 3)
    rows = [
        (
            n,
            f"{corpus.generate_text(n % 17, 150)} {corpus.generate_text(n % 13 + 17, 90)}",
        )
        for n in range(40)
    ]
    original_delivered = parcels.ShuffleRouter.delivered
    shuffle_sizes = []

    def record_shuffle_size(router, df, *args):
        shuffled_df = original_delivered(router, df, *args)
        if df.columns == ["route", "sender", "body"]:
            shuffle_sizes.append(
                shuffled_df.agg(F.sum(F.length("body"))).first()[0] or 0
            )
        return shuffled_df

    monkeypatch.setattr(parcels.ShuffleRouter, "delivered", record_shuffle_size)
    assert_matches_reference(spark, rows, 20)
    baseline_peak = max(shuffle_sizes)
    shuffle_sizes.clear()
    monkeypatch.setattr(prefix_doubling, "WAVE_BYTES", 1_000)
    assert_matches_reference(spark, rows, 20)
    assert max(shuffle_sizes) < baseline_peak / 2


def test_texts_without_duplicates_are_unchanged(spark):
    assert_matches_reference(
        spark, [(n, corpus.generate_text(n, 50)) for n in range(5)], 50
    )


def test_sort_pairs_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(prefix_doubling, "scrambled", np.zeros_like)
    left = np.array([1, 2, 1, 2, 1], np.uint64)
    right = np.array([5, 5, 5, 5, 6], np.uint64)
    order, starts, _ = prefix_doubling._sort_pairs(left, right)
    assert [sorted(run) for run in np.split(order, starts[1:])] == [[0, 2], [4], [1, 3]]


@pytest.mark.parametrize("count", [0, 1, 1_000])
def test_parcels_round_trip(count):
    dtype = np.dtype([("big", "<u8"), ("small", "<i4")])
    values = parcels.records(dtype, big=np.arange(count) << 50, small=-np.arange(count))
    for delta_fields in ((), ("big", "small")):
        assert np.array_equal(
            parcels.unpack(parcels.pack(values, delta_fields), dtype, delta_fields),
            values,
        )
