"""File traces and the completed immigration series against plain Python over the small tables."""

import datetime as dt
import json
import os
from collections import Counter

import pytest
from lakehold.plans import queries as Q
from tests import bruteforce as B


@pytest.fixture(scope="module")
def archive(spark, small_dir):
    return {r.row_key: r for r in Q.promote_archive(spark, small_dir).collect()}


def test_every_listed_file_is_traced(spark, small_dir, archive):
    landing = {(r["scan_id"], r["path"]): r for r in B.read_rows(os.path.join(small_dir, "landing_files.parquet"))}
    rows = {(r.scan_id, r.path): r for r in Q.trace_landing_files(spark, small_dir).collect()}
    assert rows.keys() == landing.keys()
    for at, row in rows.items():
        listed, found = landing[at], B.lineage(at[1])
        day, time = B.stamp(B.second(listed["modified_at"]))
        key = f"{found['source']}${found['file_format']}${found['stem']}${day}T{time}"
        assert row.row_key == (key if key in archive else None)
        if row.row_key is None:
            assert not row.recoverable
        elif archive[key].kind == "raw":
            assert row.recoverable == (bytes(archive[key].data_file) == listed["content"])
        elif row.recoverable:
            records, _ = B.parse_file(found["file_format"], listed["content"])
            assert len(records) == len(json.loads(archive[key].data_file))
    summary = {r.scan_id: r for r in Q.ingest_run_summary(spark, small_dir).collect()}
    counts = Counter((scan, r.outcome) for (scan, _), r in rows.items())
    for scan, s in summary.items():
        for outcome in ("already_staged", "typed", "raw", "dropped", "ignored"):
            assert counts[scan, outcome] == s[f"n_{outcome}"]


def test_loading_one_source_first_stages_the_same_files(spark, small_dir):
    source = "listings-capital"
    rows = Q.ingest_one_source(spark, small_dir, source).collect()
    assert all((r.source == source) == (r.load_no % 2 == 1) for r in rows)
    assert sorted(r[:4] for r in rows) == sorted(tuple(r) for r in Q.staging_manifest(spark, small_dir).select("staged_name", "kind", "source", "scan_id").collect())
