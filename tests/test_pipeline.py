import os

import pytest
from pyspark.sql import functions as F

from lakehold.operators.schemas import load_registry
from lakehold.plans.ingest import LoadInputs, ingest, read_archive, route_report
from lakehold.sources.landing import read_table
from tests import bruteforce as B


def _inputs(spark, d):
    schemas = read_table(spark, d, "source_schemas")
    return LoadInputs(
        landing=read_table(spark, d, "landing_files"),
        schemas=schemas,
        registry=load_registry(schemas),
        pages=read_table(spark, d, "catalogue_pages"),
        responses=read_table(spark, d, "api_responses"),
    )


def _expected(d, mode):
    landing = B.read_rows(os.path.join(d, "landing_files.parquet"))
    schemas = {r["source"]: r["schema_json"] for r in B.read_rows(os.path.join(d, "source_schemas.parquet"))}
    return B.stage(landing, schemas, mode)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def loaded(request, spark, data_root):
    import tempfile

    d = os.path.join(data_root, request.param)
    root = tempfile.mkdtemp(prefix="lakehold-pipe-")
    lake = ingest(spark, root, _inputs(spark, d))
    return d, root, lake


def _norm_ts(t):
    return t.replace(tzinfo=None) if t is not None else None


def test_typed_staging_matches_bruteforce(loaded):
    d, _, lake = loaded
    typed, _, _, _ = _expected(d, "typed")
    got = lake.read("manifest").filter((F.col("kind") == "typed") & F.col("version_ts").isNotNull())
    got = sorted(
        (r.staged_name, r.source, r.file_format, r.stem, _norm_ts(r.version_ts), r.scan_id, r.n_records)
        for r in got.collect()
    )
    exp = sorted((t[0], t[1], t[2], t[3], _norm_ts(t[4].astimezone(__import__("datetime").timezone.utc)), t[5], t[6]) for t in typed)
    assert got == exp


def test_raw_fallback_matches_bruteforce(loaded):
    d, _, lake = loaded
    _, raw, routes, _ = _expected(d, "typed")
    got = lake.read("staged_raw").filter(F.col("version_ts").isNotNull())
    got = sorted((r.staged_name, r.source, r.n_bytes, r.sha256, r.scan_id) for r in got.collect())
    assert got == sorted((w[0], w[1], w[6], w[7], w[5]) for w in raw)
    rr = route_report(lake).collect()
    assert sorted((r.scan_id, r.source, r.n_new_files, r.route, r.n_invalid) for r in rr) == sorted(routes)


def test_statuses_match_bruteforce(loaded):
    d, _, lake = loaded
    _, _, _, status = _expected(d, "typed")
    got = lake.read("file_report").select("scan_id", "path", "status").collect()
    assert sorted(tuple(r) for r in got) == sorted(status)


def test_rerun_changes_nothing(spark, loaded):
    d, root, lake = loaded
    before = sorted(r.row_key for r in read_archive(lake).select("row_key").collect())
    n_manifest = lake.read("manifest").count()
    lake2 = ingest(spark, root, _inputs(spark, d))
    assert sorted(r.row_key for r in read_archive(lake2).select("row_key").collect()) == before
    assert lake2.read("manifest").count() == n_manifest
    assert len(before) == len(set(before))


def test_raw_bytes_survive(loaded):
    d, _, lake = loaded
    a = read_archive(lake).filter(F.col("kind") == "raw").filter(F.col("version_ts").isNotNull())
    staged = lake.read("staged_raw").select("staged_name", "content")
    joined = a.join(staged, "staged_name").filter(F.col("data_file") != F.col("content"))
    assert joined.count() == 0


def test_restart_after_stop(spark, loaded, tmp_root):
    d, _, ref = loaded
    inputs = _inputs(spark, d)
    ingest(spark, tmp_root, inputs, stop_after=3)
    lake = ingest(spark, tmp_root, inputs)
    got = sorted((r.row_key, r.kind, r.n_records) for r in read_archive(lake).collect())
    exp = sorted((r.row_key, r.kind, r.n_records) for r in read_archive(ref).collect())
    assert got == exp


def test_raw_mode_matches_bruteforce(spark, small_dir, tmp_root):
    lake = ingest(spark, tmp_root, _inputs(spark, small_dir), mode="raw", promote=False)
    _, raw, _, _ = _expected(small_dir, "raw")
    got = lake.read("staged_raw").filter(F.col("version_ts").isNotNull())
    got = sorted((r.staged_name, r.source, r.n_bytes, r.sha256, r.scan_id) for r in got.collect())
    assert got == sorted((w[0], w[1], w[6], w[7], w[5]) for w in raw)
