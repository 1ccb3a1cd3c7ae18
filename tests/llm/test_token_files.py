"""Tests for token files: block encoding, file format and round trips against a reference tokenizer."""

from __future__ import annotations

import io
import os
import struct
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallyvolt.llm import patched_blocks, queries, token_files
from tallyvolt.llm.token_files import (
    find_corruption,
    read_token_files,
    write_token_files,
)
from tallyvolt.llm.token_format import (
    DOCUMENT_DTYPE,
    CorruptTokenFileError,
    TokenFileReader,
    TokenFileWriter,
)
from tallyvolt.llm.tokenizing import TextEncoder
from tallyvolt.llm.word_batches import sizes_to_offsets, rebatch
from tallyvolt.operators.frames import create_small_df
from tests.compare import assert_rows
from tests.llm import corpus

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0\u2003\0",
    *"aeΣİ~'s.1é😀",
    "\u0301",
    "<|endoftext|>",
    "The",
]


def tokenizer_path(name):
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


@pytest.fixture(scope="module")
def plain_ids():
    tokenizers = {
        name: Tokenizer.from_file(tokenizer_path(name)) for name in (WORD_BPE, BYTE_BPE)
    }

    def encode(text, name=WORD_BPE, eos_id=2):
        return [
            *tokenizers[name].encode(text or "", add_special_tokens=False).ids,
            eos_id,
        ]

    return encode


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(tokenizer_path(WORD_BPE), 2, by_word=True)


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_decode_block(data):
    """Decode one block bit by bit, following the format specification."""
    minimum, width, num_exceptions, high_bytes = struct.unpack_from("<IBBB", data)
    planes = [
        int.from_bytes(data[7 + 32 * bit :][:32], "little") for bit in range(width)
    ]
    values = [
        sum((plane >> i & 1) << bit for bit, plane in enumerate(planes))
        for i in range(256)
    ]
    patches = data[7 + 32 * width :]
    assert len(patches) == num_exceptions * (1 + high_bytes)
    for i in range(0, len(patches), 1 + high_bytes):
        values[patches[i]] += (
            int.from_bytes(patches[i + 1 :][:high_bytes], "little") << width
        )
    return [minimum + value for value in values]


@settings(max_examples=150)
@given(st.integers(1, 900), st.integers(0, 32), st.integers(0, 32), st.floats(0.1, 100))
def test_block_encoding_round_trips(count, typical_bits, outlier_bits, percentile):
    rng = np.random.default_rng(count)
    bits = np.where(rng.random(count) < 0.05, outlier_bits, typical_bits)
    values = (rng.integers(0, 2**bits) + count).astype(np.uint32)
    data, sizes = patched_blocks.encode(values, percentile)
    starts = sizes_to_offsets(sizes)[:-1]
    assert np.array_equal(patched_blocks.decode(data, starts)[:count], values)
    reference = [
        x
        for block in np.split(data, starts[1:])
        for x in reference_decode_block(block.tobytes())
    ]
    assert reference[:count] == values.tolist()


def test_outliers_are_patched_without_increasing_bit_width():
    values = 40_000 + np.arange(256, dtype=np.uint32) % 8
    values[[3, 200]] = 2**32 - 1, 49_000
    data, _ = patched_blocks.encode(values, 90)
    assert struct.unpack_from("<IBBB", data) == (40_000, 3, 2, 4)
    assert (
        len(data) == 7 + 3 * 32 + 2 * 5 < len(patched_blocks.encode(values, 100)[0]) / 9
    )


def test_range_read_decodes_only_overlapping_blocks():
    ids = np.random.default_rng(1).integers(0, 50_000, 2_000, np.uint32)
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, 90)
    for doc_id, doc_tokens in enumerate(np.split(ids, [1, 300, 1_999])):
        writer.add(
            np.array([(doc_id, True, len(doc_tokens))], DOCUMENT_DTYPE), doc_tokens
        )
    writer.finish()
    # Deliberately corrupt the first block.
    reader = TokenFileReader(io.BytesIO(b"?" * 99 + stream.getvalue()[99:]))
    assert reader.bounds.tolist() == [0, 1, 300, 1_999, 2_000]
    for start, stop in [(256, 2_000), (700, 701), (512, 512), (511, 1_024)]:
        assert np.array_equal(reader.ids(start, stop), ids[start:stop])
    with pytest.raises(IndexError):
        reader.ids(1_999, 2_001)
    for truncated in (stream.getvalue()[:-1], b""):
        with pytest.raises(ValueError):
            TokenFileReader(io.BytesIO(truncated))


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    ids, counts = encoder.encode(pa.array(texts))
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [
        *map(plain_ids, texts)
    ]


def test_encoding_is_correct_when_word_cache_overflows(plain_ids, monkeypatch):
    monkeypatch.setattr("tallyvolt.llm.tokenizing.REMEMBERED_BYTES", 4_000)
    encoder = TextEncoder(tokenizer_path(WORD_BPE), 2, by_word=True)
    for text in (corpus.generate_text(seed % 4, 300) for seed in range(8)):
        assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_per_word_encoding_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(tokenizer_path(BYTE_BPE), 2, by_word=True)


def test_rebatch_groups_by_size_and_preserves_order():
    texts = ["x" * size for size in (0, 5, 90, 3, 3, 3, 0, 0, 0, 0, 0, 7)]
    input_batches = [
        pa.record_batch({"text": texts[i : i + 5]}) for i in range(0, 12, 5)
    ]
    groups = [batch["text"].to_pylist() for batch in rebatch(input_batches, 8, 4)]
    assert groups == [texts[:3], texts[3:6], texts[6:10], texts[10:]]


def test_documents_round_trip_in_id_order(spark, folder, plain_ids):
    encoded = [
        (row[0], plain_ids(row[1])) for row in corpus.read_rows(folder, "documents")
    ]
    rows = queries.token_digests(spark, folder).orderBy("start").collect()
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in rows
    ) == Counter(
        (doc_id, len(ids), zlib.crc32(pack_token_ids(ids))) for doc_id, ids in encoded
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))


def test_multi_file_round_trip_with_byte_bpe_and_id_range(
    spark, tmp_path, plain_ids, monkeypatch
):
    monkeypatch.setattr(token_files, "TEXT_BYTES_PER_BATCH", 1_000)
    monkeypatch.setattr(token_files, "IDS_PER_BATCH", 500)
    rows = [(n, corpus.generate_text(n, n % 70)) for n in range(-20, 200)]
    path = str(tmp_path / "a [1] %")
    docs = corpus.with_conflicting_columns(corpus.documents(spark, reversed(rows)))
    encoder = TextEncoder(tokenizer_path(BYTE_BPE), 2**32 - 1)
    assert write_token_files(docs, path, encoder, 50, file_bytes=2_000).count() > 12
    encoded = [plain_ids(text, BYTE_BPE, 2**32 - 1) for _, text in rows]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (row[0], start, len(ids), pack_token_ids(ids))
        for row, start, ids in zip(rows, starts, encoded)
    ]
    assert_rows(read_token_files(spark, path), expected)
    assert_rows(read_token_files(spark, path, (37, 90)), expected[57:111])
    with pytest.raises(FileExistsError):
        write_token_files(docs, path, encoder)


def test_files_from_failed_task_attempts_are_ignored(
    spark, tmp_path, encoder, monkeypatch
):
    original_write_files = token_files._write_files

    def write_and_fail_first_attempt(batches, **options):
        yield from original_write_files(batches, **options)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    monkeypatch.setattr(token_files, "_write_files", write_and_fail_first_attempt)
    docs = corpus.documents(spark, [(n, "a") for n in range(40)])
    manifest = write_token_files(docs, str(tmp_path), encoder)
    assert len(list(tmp_path.glob("files/*.pfor"))) == 2 * manifest.count()
    actual_df = read_token_files(spark, str(tmp_path))
    assert_rows(actual_df.drop("ids"), [(n, 2 * n, 2) for n in range(40)])


def test_duplicate_rows_are_spread_across_tasks(spark, tmp_path, encoder):
    docs = spark.range(4_000, numPartitions=8).selectExpr("7 AS doc_id", "'a' AS text")
    sizes = [
        row.n_documents
        for row in write_token_files(docs, str(tmp_path), encoder).collect()
    ]
    assert sum(sizes) == 4_000 and max(sizes) <= 1_000


def test_detects_every_bit_flip_and_truncation():
    ids = np.random.default_rng(2).integers(0, 50_000, 600, np.uint32)
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, 90)
    writer.add(np.array([(1, True, 100), (2, True, 500)], DOCUMENT_DTYPE), ids)
    writer.finish()
    data = stream.getvalue()
    assert np.array_equal(TokenFileReader(stream).ids(0, 600), ids)
    # Deliberately corrupt the file at every byte offset, by truncating it or flipping one bit.
    for i in range(len(data)):
        flipped = (
            data[:i] + bytes([data[i] ^ 1 << bit]) + data[i + 1 :] for bit in range(8)
        )
        for corrupted in (data[:i], *flipped):
            with pytest.raises(CorruptTokenFileError):
                TokenFileReader(io.BytesIO(corrupted)).ids(0, 600)


def test_find_corruption_reports_affected_files_and_documents(
    spark, tmp_path, encoder, plain_ids
):
    text = "word " * 127
    path = str(tmp_path / "tokens")
    assert len(plain_ids(text)) == patched_blocks.BLOCK_VALUES // 2
    docs = create_small_df(
        spark, [(n, text) for n in range(80)], "doc_id long, text string"
    )
    write_token_files(docs, path, encoder)
    assert find_corruption(spark, path).isEmpty()
    # Deliberately corrupt one file, truncate another and delete a third.
    corrupted, truncated, missing, *_ = sorted(
        (tmp_path / "tokens" / "files").glob("*.pfor")
    )
    corrupted.write_bytes(b"?" + corrupted.read_bytes()[1:])
    truncated.write_bytes(truncated.read_bytes()[:-1])
    missing.unlink()
    file_errors = [(truncated.name, None, "index"), (missing.name, None, "missing")]
    document_errors = [(corrupted.name, doc_id, "block") for doc_id in (0, 1)]
    assert_rows(find_corruption(spark, path), file_errors + document_errors)
    assert read_token_files(spark, path, (2, 3)).count() == 2
    with pytest.raises(PythonException, match=f"{corrupted.name}: block 0"):
        read_token_files(spark, path, (1, 3)).collect()
