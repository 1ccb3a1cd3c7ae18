"""Tests that plain header parsing matches tarfile, using synthetic, intentionally corrupt archives."""

from __future__ import annotations

import random
import tarfile

from tallyvolt.operators.tar_walk import TarScanner, header_checksum, scan_tar_bytes
from tests import samples


def scan_archive(data):
    scanner = scan_tar_bytes(data)
    return list(scanner.members(with_content=True)), scanner.damage


def test_plain_headers_are_not_parsed_field_by_field(monkeypatch):
    data = samples.build_tar((f"{key}.xml", "x") for key in range(100))
    calls = []
    original_nti = tarfile.nti
    monkeypatch.setattr(
        tarfile, "nti", lambda field: calls.append(field) or original_nti(field)
    )
    members, error = scan_archive(data)
    assert (len(members), error) == (100, None) and len(calls) < 100


def test_fast_path_matches_tarfile_on_corrupt_headers(monkeypatch):
    rng = random.Random(1)
    full_tar = samples.build_tar((f"{key}.xml", "x" * key) for key in range(1, 5))
    archives = [full_tar[:size] for size in range(0, 5_200, 64)]
    for _ in range(3_000):
        offset = 1_024 * rng.randrange(4)
        header = bytearray(full_tar[offset : offset + 512])
        header[rng.randrange(350)] = rng.choice(b"\0 /01578xgLS\x80\xff")
        if rng.random() < 0.9:
            header[148:154] = b"%06o" % header_checksum(header)
        archives.append(full_tar[:offset] + header + full_tar[offset + 512 :])
    fast_path_results = [scan_archive(data) for data in archives]
    monkeypatch.setattr(TarScanner, "_plain_entry", lambda *_: None)
    assert fast_path_results == [scan_archive(data) for data in archives]
