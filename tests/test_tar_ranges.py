"""Tests for byte-range archive reads: task distribution, indexing, member lookup and recovery.

The archives are synthetic, and some are intentionally corrupt or misleading.
"""

from __future__ import annotations

import io
import tarfile
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from tallyvolt import layout, runs
from tallyvolt.operators.archives import members, unpack_archives
from tallyvolt.operators.frames import create_small_df
from tallyvolt.operators.tar_walk import ReadAheadReader, TarScanner, scan_tar_bytes
from tallyvolt.plans.resend import resend_lost_documents
from tallyvolt.plans.stage import stage_pending_archives
from tallyvolt.sources.staging import StagingArea
from tallyvolt.storage.member_index import MemberIndex
from tallyvolt.storage.workspace import scratch
from tests import samples
from tests.compare import assert_rows

TEST_SPLIT_BYTES = 4_096


@pytest.fixture
def staging(spark, tmp_path):
    return StagingArea(
        spark, str(tmp_path / "100% [staged]"), split_bytes=TEST_SPLIT_BYTES
    )


def write_landing_archives(staging, archives):
    folder = Path(staging.landing.folder(runs.LIST))
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in archives.items():
        (folder / f"{name}.tar").write_bytes(content)


def make_members(keys, name_template="{}.xml"):
    return [
        (name_template.format(key), f"<doc>{key}</doc>" * (key % 50)) for key in keys
    ]


def build_tar_with_sparse_member():
    buffer = io.BytesIO()
    entry = tarfile.TarInfo("5.xml")
    entry.size, entry.pax_headers = 4, {
        "GNU.sparse.map": "0,2,9000,2",
        "GNU.sparse.size": "9002",
    }
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        archive.addfile(entry, io.BytesIO(b"abcd"))
    return buffer.getvalue()


def test_range_reads_match_whole_file_reads(spark, staging):
    full_tar = samples.build_tar(make_members(range(30)))
    inner_tar = samples.build_tar(make_members(range(700, 720)))
    archives = {
        "whole": full_tar,
        "long names": samples.build_tar(make_members(range(25), "é" * 70 + "/{}.XML")),
        "holds an archive": samples.build_tar(
            [("1.xml", "a"), ("2.xml", inner_tar), ("3.xml", b"\xff")]
        ),
        "ends twice": full_tar + inner_tar,
        "cut in a member": full_tar[:20_000],
        "cut at a split": full_tar[: 4 * TEST_SPLIT_BYTES],
        "overwritten header": full_tar[:12_800] + b"?" * 512 + full_tar[13_312:],
        "sparse": build_tar_with_sparse_member(),
        "one split": full_tar[:2_560] + bytes(1_024),
        "junk": b"junk" * 3_000,
        "empty": b"",
    }
    write_landing_archives(staging, archives)
    rows = [
        samples.landing_row(f"list/{name}.tar", content)
        for name, content in archives.items()
    ]
    expected = unpack_archives(
        samples.frame(spark, layout.LANDING_SCHEMA, rows)
    ).collect()
    assert sum(row.damage is not None for row in expected) == 5
    with scratch(spark) as workspace:
        assert_rows(
            staging.landing.ranges.unpack(staging.landing.listing(), workspace),
            expected,
        )


def test_large_archive_is_split_across_tasks(spark, tmp_path):
    staging = StagingArea(spark, str(tmp_path), split_bytes=32 * TEST_SPLIT_BYTES)
    write_landing_archives(
        staging, {"large": samples.build_tar(make_members(range(2_000)))}
    )
    with scratch(spark) as workspace:
        members_df = members(
            staging.landing.ranges.unpack(staging.landing.listing(), workspace)
        )
        rows = members_df.select(
            "member_no", "member_name", spark_partition_id()
        ).collect()
    assert sorted(row[:2] for row in rows) == [
        (n + 1, f"{n}.xml") for n in range(2_000)
    ]
    partition_ids = [row[2] for row in rows]
    assert max(map(partition_ids.count, set(partition_ids))) < 2_000 / 3


def test_small_splits_are_combined_into_fewer_tasks(spark, staging):
    cores = spark.sparkContext.defaultParallelism
    large_tar = samples.build_tar(make_members(range(40 * cores)))
    write_landing_archives(
        staging,
        {"large": large_tar}
        | {key: large_tar[:512] + bytes(3_584) for key in range(8 * cores)},
    )
    with scratch(spark) as workspace:
        members_df = members(
            staging.landing.ranges.unpack(staging.landing.listing(), workspace)
        )
        assert members_df.count() == 48 * cores
        assert members_df.rdd.getNumPartitions() <= 4 * cores


def test_file_listing_uses_at_most_one_partition_per_core(spark, staging):
    cores = spark.sparkContext.defaultParallelism
    write_landing_archives(staging, dict.fromkeys(range(70 * cores), b"x"))
    listing_df = staging.landing.listing()
    assert (
        listing_df.count() == 70 * cores and listing_df.rdd.getNumPartitions() <= cores
    )


def test_range_scan_has_bounded_read_overhead():
    class CountingStream(io.BytesIO):
        bytes_read = 0

        def read(self, size):
            self.bytes_read += size
            return super().read(size)

    data = samples.build_tar((f"{key}.xml", "x") for key in range(1_000))
    stream = CountingStream(data)
    scanner = TarScanner(
        ReadAheadReader(pa.PythonFile(stream, "r"), 2_048), len(data), 102_400, 112_640
    )
    names = [member["member_name"] for member in scanner.members(with_content=True)]
    assert (
        names == [f"{key}.xml" for key in range(100, 110)]
        and scanner.next_header == 112_640
    )
    assert stream.bytes_read < 2 * 10_240


def test_negative_member_size_is_reported_as_corrupt_without_infinite_loop():
    entry = tarfile.TarInfo("2.xml")
    entry.size = -512
    scanner = scan_tar_bytes(
        samples.build_tar([("1.xml", "a")])[:1_024] + entry.tobuf(tarfile.GNU_FORMAT)
    )
    assert len(list(scanner.members(with_content=True))) == 1 and scanner.damage


def test_index_updates_incrementally_and_fetches_only_member_content(spark, staging):
    first_tar = samples.build_tar(
        [("1.xml", "one"), ("lot/2.XML", ""), ("1.xml", b"\xe9"), ("03.xml", "no")]
    )
    write_landing_archives(
        staging,
        {
            "first": first_tar,
            "sent again": samples.build_tar([("4.xml", "old")])[:1_024],
        },
    )
    index = MemberIndex(staging.landing, f"{staging.root}/index")
    assert index.update() == 2
    assert_rows(index.damaged().select("file_path"), [("list/sent again.tar",)])
    write_landing_archives(
        staging,
        {"sent again": samples.build_tar([("a.txt", ""), ("4.xml", "new")])[:2_560]},
    )
    assert (index.update(), index.update(), index.damaged().count()) == (1, 0, 0)

    ids_df = create_small_df(
        spark, [(1,), (1,), (2,), (3,), (4,), (None,)], "id_nf3e long"
    )
    originals_df = index.originals(ids_df)
    # Without its headers, the archive can only be read through the index.
    write_landing_archives(
        staging,
        {"first": bytes(512) + first_tar[512:1_024] + bytes(1_024) + first_tar[2_048:]},
    )
    assert_rows(
        originals_df,
        [
            (1, "list/first.tar", 1, 512, 3, "one"),
            (2, "list/first.tar", 2, 1_536, 0, ""),
            (1, "list/first.tar", 3, 2_048, 1, None),
            (3, None, None, None, None, None),
            (4, "list/sent again.tar", 1, 1_024, 3, "new"),
        ],
    )
    write_landing_archives(staging, {"first": first_tar[:-1]})
    with pytest.raises(Exception, match="has changed since"):
        originals_df.select("xml_text").collect()


def test_lost_and_altered_documents_are_resent_once_and_replacements_staged(
    spark, tmp_path
):
    staging = StagingArea(spark, str(tmp_path))
    reports_dir = str(tmp_path / "reports")
    xml_by_key = {key: samples.xml_with_value(key) for key in (1, 2, 3)} | {
        4: "",
        5: None,
    }
    copies = [
        (1, xml_by_key[1]),
        (1, xml_by_key[1]),
        (2, samples.xml_with_value(2, "9")),
        (4, ""),
        (3, xml_by_key[3]),
    ]
    truncated_tar = samples.build_tar((f"{key}.xml", text) for key, text in copies)[
        :4_100
    ]
    write_landing_archives(staging, {"cut": truncated_tar})
    rows = [{"nsu": key, "xml_text": text} for key, text in xml_by_key.items()]
    source_df = samples.frame(spark, layout.SOURCE_SCHEMA, rows)

    def resend():
        return resend_lost_documents(source_df, staging, runs.LIST, reports_dir).drop(
            layout.MODE
        )

    intact_rows = [(1, "intact", 2, 2), (4, "intact", 1, 1)]
    assert_rows(resend(), [*intact_rows, (2, "altered", 1, 1), (3, "lost", 0, 1)])
    landed_paths = sorted(Path(staging.landing.root).rglob("*"))
    assert_rows(resend(), [*intact_rows, (2, "intact", 2, 1), (3, "intact", 1, 1)])
    assert sorted(Path(staging.landing.root).rglob("*")) == landed_paths
    assert landed_paths[1].read_bytes() == truncated_tar
    staged_df = stage_pending_archives(staging, reports_dir, runs.LIST).filter(
        "_nsu > 1"
    )
    assert_rows(staged_df.select("nf3eproc.NF3e.infNF3e.total.vNF"), [("1.00",)] * 2)
