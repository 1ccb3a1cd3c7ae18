"""Tests for WARC archives: round trips, file format and random access."""

from __future__ import annotations

import io

import pytest
import zstandard

from tallyvolt.llm import queries, warc
from tallyvolt.llm.seekable import SeekableReader, SeekableWriter
from tests import samples
from tests.compare import assert_rows
from tests.llm import corpus, plain
from tests.test_scale import NO_BROADCAST_OR_AQE_SETTINGS

PAGES = [
    (n, f"https://a.example/{n}", corpus.generate_text(n % 50, 300)) for n in range(60)
]


def test_pages_round_trip_through_archive(spark, folder):
    expected = plain.archive_records(corpus.read_rows(folder, "pages"))
    assert_rows(queries.archived_pages(spark, folder).drop("record_id"), expected)


def test_bundles_are_valid_zstandard_and_support_random_access(spark, tmp_path):
    path = str(tmp_path / "an archive")
    pages = corpus.with_conflicting_columns(corpus.make_pages_df(spark, PAGES))
    warc.write_archive(pages.coalesce(1), path, frame_bytes=5_000, bundle_bytes=10_000)
    bundles = list(tmp_path.glob("*/bundles/*.warc.zst"))
    decoder = zstandard.ZstdDecompressor()
    streams = (
        decoder.stream_reader(p.read_bytes(), read_across_frames=True) for p in bundles
    )
    decompressed = b"".join(stream.read() for stream in streams)
    assert len(bundles) > 2 and decompressed.count(b"WARC/1.1\r\n") == len(PAGES)
    assert decompressed.count(b"WARC-Type: revisit") == 10

    # Simulate a partial file left by a failed task.
    bundles[0].with_name("stray.warc.zst").write_bytes(bundles[0].read_bytes()[:99])
    index = warc.read_index(spark, path)
    assert warc.read_records(index, path).count() == len(PAGES)
    (revisit,) = warc.read_records(index.filter("page_id = 3"), path).collect()
    referenced_entry = index.filter(index.record_id == revisit.refers_to_record)
    (response,) = warc.read_records(referenced_entry, path).collect()
    assert (response.page_id, response.url, response.payload.decode()) == PAGES[53]
    with pytest.raises(FileExistsError):
        warc.write_archive(pages, path)


def test_duplicate_pages_are_spread_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BROADCAST_ROWS", 0)
    monkeypatch.setattr("tallyvolt.operators.joins.MIN_HOT_ROWS", 100)
    html_expr = "repeat(string(id % 2 * id), 1000) AS html"
    pages = spark.range(2_000, numPartitions=4).selectExpr(
        "id AS page_id", "'u' AS url", html_expr
    )
    with samples.settings(spark, NO_BROADCAST_OR_AQE_SETTINGS):
        index = warc.write_archive(pages, str(tmp_path))
    assert (
        max(row["count"] for row in index.groupBy("bundle").count().collect())
        < 2_000 / 4
    )
    revisits = warc.read_records(index, str(tmp_path)).filter("record_type = 'revisit'")
    assert_rows(
        revisits.select("page_id", "refers_to"),
        [(n, 1_998) for n in range(0, 1_998, 2)],
    )


def test_frames_are_read_independently():
    stream = io.BytesIO()
    writer = SeekableWriter(stream, frame_bytes=10)
    locations = [
        writer.add(record) for record in (b"abcdef", b"ghijkl", b"mn", b"o" * 99, b"p")
    ]
    writer.finish()
    assert locations == [(0, 0), (0, 6), (1, 0), (1, 2), (2, 0)]
    # Deliberately corrupt the first frame.
    reader = SeekableReader(io.BytesIO(b"????" + stream.getvalue()[4:]))
    assert (len(reader), reader.frame(2), reader.frame(1)[:3]) == (3, b"p", b"mno")
    with pytest.raises(zstandard.ZstdError):
        reader.frame(0)
    with pytest.raises(ValueError):
        SeekableReader(io.BytesIO(stream.getvalue()[:-1]))
