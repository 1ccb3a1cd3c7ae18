"""Tests for the byte-level classifier: gradients, input coverage and held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from tallyvolt.llm import byte_network, queries
from tallyvolt.llm.byte_network import ByteNetwork, split_into_chunks
from tallyvolt.llm.classifier import fit_classifier, score_documents
from tallyvolt.operators.frames import create_small_df
from tests.llm import corpus


def test_predicts_held_out_labels(spark, medium_tables):
    labels = dict(corpus.read_rows(medium_tables, "labels"))
    rows = queries.quality_scores(spark, medium_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    for label in (0, 1):
        predictions = [
            row.predicted for row in held_out_rows if labels[row.doc_id] == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


@pytest.mark.parametrize(
    ("tables", "scores"), [("odd_corpus", {0.667}), ("empty_corpus", set())]
)
def test_single_class_training_predicts_smoothed_prior(spark, request, tables, scores):
    folder = request.getfixturevalue(tables)
    rows = queries.quality_scores(spark, folder).collect()
    assert len(rows) == len(corpus.read_rows(folder, "documents"))
    assert {round(row.score, 3) for row in rows} == scores
    assert all(row.held_out is not None and row.predicted == 1 for row in rows)


def test_fit_is_deterministic_and_scoring_does_not_truncate(spark):
    def make_noisy_text(seed, num_words):
        return corpus.generate_text(seed, num_words).replace(" ", "### ")

    rows = [
        (n, corpus.generate_text(n, 60) if n % 2 else make_noisy_text(n, 60))
        for n in range(60)
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, [*rows, (0, None), (None, "x")])
    )
    labels = create_small_df(
        spark, [(n, n % 2) for n in range(60)], "doc_id long, label int"
    )
    model, repartitioned_model = (
        fit_classifier(df, labels, max_examples=40, steps=40)
        for df in (docs, docs.repartition(3))
    )
    assert np.array_equal(model.filters, repartitioned_model.filters)
    clean_text = corpus.generate_text("good", 3_000)
    unseen = [
        (1, clean_text),
        (2, clean_text + make_noisy_text("bad", 20_000)),
        (3, None),
        (4, ""),
    ]
    scored = score_documents(
        corpus.with_conflicting_columns(corpus.documents(spark, unseen)), model
    )
    scores = {row.doc_id: row.score for row in scored.collect()}
    assert scores[1] > 0.9 and scores[2] < 0.1 and 0 <= scores[3] == scores[4] <= 1


def test_learns_signal_at_any_position_in_long_texts(spark):
    def make_text(seed, is_good):
        data = bytearray(
            corpus.generate_text(seed, 1_400).encode("ascii", "ignore")[: 62 * 94 + 96]
        )
        # Only the interior of every other chunk differs, which evenly spaced sampling would miss.
        for start in () if is_good else range(94 + 4, len(data) - 94, 2 * 94):
            data[start : start + 84] = b"#$" * 42
        return data.decode()

    rows = [(n, make_text(n, n % 2)) for n in range(40)] + corpus.EDGE_CASE_DOCUMENTS[
        14:17
    ]
    labels = create_small_df(
        spark, [(n, n % 2) for n in range(40)], "doc_id long, label int"
    )
    model = fit_classifier(corpus.documents(spark, rows), labels, steps=60)
    assert model.probability(make_text("new", False).encode()) < 0.1
    assert model.probability(make_text("new", True).encode()) > 0.6
    scored = score_documents(
        corpus.documents(spark, corpus.EDGE_CASE_DOCUMENTS), model
    ).collect()
    assert all(
        row.score == model.probability((row.text or "").encode()) for row in scored
    )


def test_training_excludes_held_out_labels(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        queries, "fit_classifier", lambda docs, labels: labels.collect()
    )
    folder = corpus.write_tables(tmp_path, labels=[(n, n % 2) for n in range(99)])
    train_labels = sorted(
        queries.train_quality_model(queries.table(spark, folder, "documents"), folder)
    )
    assert train_labels == [(n, n % 2) for n in range(99) if zlib.crc32(b"%d" % n) % 5]


def test_probability_matches_naive_convolution():
    rng = np.random.default_rng(0)
    initial_params = ByteNetwork.untrained(rng).parameters()
    model = ByteNetwork(
        *(param + rng.normal(0, 0.1, param.shape) for param in initial_params)
    )
    text = corpus.generate_text(1, 60).encode()[:250]
    hidden = []
    for chunk in (text[:96], text[94:190], text[-96:]):
        pooled = [
            max(
                sum(model.filters[k, chunk[i + k], channel] for k in range(3))
                for i in range(94)
            )
            for channel in range(byte_network.NUM_FILTERS)
        ]
        hidden.append(np.maximum(pooled @ model.hidden + model.hidden_bias, 0))
    logit = sum(hidden) / 3 @ model.output + model.output_bias[0]
    assert model.probability(text) == pytest.approx(1 / (1 + np.exp(-logit)))


@pytest.mark.parametrize("size", [3, 95, 96, 97, 190, 191, 250])
def test_chunks_cover_every_kernel_window(size):
    text = bytes(range(size))
    width = byte_network.KERNEL_WIDTH
    chunks = [chunk.tobytes() for chunk in split_into_chunks(text)]
    assert all(
        any(text[i : i + width] in c for c in chunks) for i in range(size - width + 1)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_params = ByteNetwork.untrained(rng).parameters()
    model = ByteNetwork(
        *(param + rng.normal(0, 0.1, param.shape) for param in initial_params)
    )
    text = corpus.generate_text(1, 100).encode()
    gradients = model.gradients(split_into_chunks(text)[None], np.ones(1))
    for weights, gradient in zip(model.parameters(), gradients):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = -np.log(model.probability(text))
        weights[index] += 1e-7
        loss_delta = -np.log(model.probability(text)) - base_loss
        assert loss_delta / 1e-7 == pytest.approx(gradient[index], rel=1e-3)
