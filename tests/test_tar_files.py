"""Tests that packed archives are byte-identical to tarfile output."""

from __future__ import annotations

import io
import tarfile

import pyarrow as pa

from tallyvolt.storage import tar_files


def test_packed_archives_match_tarfile_without_rebuilding_headers(
    tmp_path, monkeypatch
):
    contents = {-(2**63): b"", 0: b"a" * 511, 7: b"\xff" * 512, 2**63 - 1: b"b" * 9_000}
    expected = io.BytesIO()
    with tarfile.open(
        fileobj=expected, mode="w|", format=tarfile.USTAR_FORMAT
    ) as archive:
        for key, content in contents.items():
            member = tarfile.TarInfo(f"{key}.xml")
            member.size = len(content)
            archive.addfile(member, io.BytesIO(content))

    monkeypatch.delattr(tarfile.TarInfo, "tobuf")
    batch = pa.record_batch(
        {"nsu": list(contents), "xml_text": list(contents.values())}
    )
    list(tar_files._pack_archives(tmp_path.as_uri(), "", 10, 1 << 20, iter([batch])))
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [expected.getvalue()]
