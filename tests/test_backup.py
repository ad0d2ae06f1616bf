"""Backing up and restoring a folder of made-up files."""

import hashlib
import os
from datetime import datetime, timezone

import pytest

from lakehold.plans import queries as Q
from lakehold.sources import backup as B


def at(second):
    return datetime.fromtimestamp(second, timezone.utc)


def test_each_scan_comes_back_as_it_was(spark, tmp_path):
    folder, backup = str(tmp_path / "tables"), str(tmp_path / "backup")
    scans = {
        1: {"a/x y%.json": (100, b"[1]"), "a/sub/empty": (100, b""), "b/.hidden": (101, b"\x00\xff")},
        2: {"a/x y%.json": (100, b"[2]"), "c/copy": (200, b"\x00\xff"), "b/.hidden": (300, b"\x00\xff")},
        3: {"a/x y%.json": (400, b"[1]")},
    }
    rows = [(k, p, at(s), c) for k, files in scans.items() for p, (s, c) in files.items()]
    landing = spark.createDataFrame([*rows, rows[0]], "scan_id int, path string, modified_at timestamp, content binary")
    landing.write.parquet(f"{folder}/landing_files.parquet")

    def held():
        return {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(f"{backup}/contents") for f in fs if not f.endswith(".crc")}

    for k in scans:
        B.back_up_scan(landing.filter(landing.scan_id == k), k, backup)
    before = held()
    assert set(before) == {hashlib.sha256(c).hexdigest() for *_, c in rows}
    B.back_up_scan(landing.filter(landing.scan_id == 2), 2, backup)
    assert held() == before
    for k, files in scans.items():
        target = tmp_path / f"restored-{k}"
        found = {r.path: r for r in B.restore_scan(spark, backup, k, str(target)).collect()}
        on_disk = {str(f.relative_to(target)): (int(f.stat().st_mtime), f.read_bytes()) for f in target.rglob("*") if f.is_file()}
        assert on_disk == files and set(found) == set(files)
        assert all(found[p].n_bytes == len(c) and found[p].sha256 == hashlib.sha256(c).hexdigest() for p, (_, c) in files.items())
        with pytest.raises(FileExistsError):
            B.restore_scan(spark, backup, k, str(target))

    first = {c: min(k for k, *_, other in rows if other == c) for *_, c in rows}
    result = Q.restore_landing(spark, folder).collect()
    assert sorted((r.scan_id, r.path, r.stored_scan_id) for r in result) == sorted((k, p, first[c]) for k, p, _, c in rows)
