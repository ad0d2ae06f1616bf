"""Small made-up loads exercising fallback, API staging, exports and streaming."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from lakehold.operators.schemas import load_registry
from lakehold.plans.ingest import LoadInputs, ingest, read_archive

UTC = dt.timezone.utc
ITEM = json.dumps({"type": "record", "name": "I", "fields": [{"name": "k", "type": "int"}, {"name": "v", "type": ["string", "null"]}]})
API = json.dumps({"type": "record", "name": "A", "fields": [{"name": "_id", "type": "int"}, {"name": "Any", "type": ["string", "null"]}]})

LANDING_SCHEMA = "path string, scan_id int, scanned_at timestamp, modified_at timestamp, n_bytes bigint, content binary"


def _landing(spark, rows):
    out = []
    for path, scan, mtime, content in rows:
        out.append((path, scan, dt.datetime(2024, scan, 28, tzinfo=UTC), mtime, len(content), bytearray(content)))
    return spark.createDataFrame(out, LANDING_SCHEMA)


def _schemas(spark):
    ts = dt.datetime(2023, 1, 1, tzinfo=UTC)
    return spark.createDataFrame(
        [("items", "json", ITEM, ts, None), ("immigration_rates", "json", API, ts, None)],
        "source string, declared_format string, schema_json string, registered_at timestamp, owner string",
    )


T1 = dt.datetime(2024, 1, 5, 10, 0, 0, 250000, tzinfo=UTC)
T2 = dt.datetime(2024, 2, 5, 10, 0, 0, tzinfo=UTC)


def test_bad_file_sends_source_raw_and_good_file_later_is_typed(spark):
    # Made-up listing runs: run 1 has one bad file, run 2 adds a good one.
    landing = _landing(
        spark,
        [
            ("items/a.json", 1, T1, b'[{"k": 1, "v": "x"}]'),
            ("items/b.json", 1, T1, b'[{"k": "bad"}]'),
            ("items/a.json", 2, T1, b'[{"k": 1, "v": "x"}]'),
            ("items/b.json", 2, T1, b'[{"k": "bad"}]'),
            ("items/c.json", 2, T2, b"[]"),
            ("items/sub/d.json", 2, T2, b"[]"),
        ],
    )
    schemas = _schemas(spark)
    lake = ingest(spark, tempfile.mkdtemp(), LoadInputs(landing, schemas, load_registry(schemas)))
    m = {r.staged_name: (r.kind, r.scan_id, r.fallback_reason) for r in lake.read("manifest").collect()}
    assert m["items%a%2024-01-05%10-00-00.json"] == ("raw", 1, "invalid_file")
    assert m["items%b%2024-01-05%10-00-00.json"] == ("raw", 1, "invalid_file")
    assert m["items%json%c%2024-02-05%10-00-00.avro"] == ("typed", 2, None)
    assert "sub%d%2024-02-05%10-00-00.json" not in m
    arch = {r.row_key: r for r in read_archive(lake).collect()}
    typed = arch["items$json$c$2024-02-05T10-00-00"]
    assert typed.kind == "typed" and bytes(typed.data_file) == b"[]" and json.loads(typed.metadata_schema) == json.loads(ITEM)["fields"]
    assert bytes(arch["items$json$a$2024-01-05T10-00-00"].data_file) == b'[{"k": 1, "v": "x"}]'


def _portal(spark, bad_record: bool):
    ts = dt.datetime(2024, 3, 1, tzinfo=UTC)
    # Made-up catalogue page and response log.
    html = (
        '<a class="heading" href="https://portal.example.test/r/r1" title="2015_rate.json">x</a>'
        '<a class="heading" href="https://portal.example.test/r/r2" title="2016_rate.json">y</a>'
    )
    pages = spark.createDataFrame([(1, "https://portal.example.test/d/rate-a-1/", ts, 200, html)],
                                  "page_id bigint, url string, fetched_at timestamp, http_status int, html string")
    good = json.dumps({"result": {"records": [{"_id": 1, "Any": "2015"}]}})
    second = json.dumps({"result": {"records": [{"_id": "2" if bad_record else 2, "Any": "2016"}]}})
    later = json.dumps({"result": {"records": [{"_id": 9, "Any": "2099"}]}})
    responses = spark.createDataFrame(
        [(1, "r1", ts, 200, good), (2, "r2", ts, 200, second), (3, "r1", ts + dt.timedelta(days=1), 200, later)],
        "response_id bigint, resource_id string, requested_at timestamp, http_status int, body string",
    )
    return pages, responses


def test_api_typed_or_raw(spark):
    landing = _landing(spark, [("items/c.json", 1, T2, b"[]")])
    schemas = _schemas(spark)
    for bad, kind in ((False, "typed"), (True, "raw")):
        pages, responses = _portal(spark, bad)
        lake = ingest(spark, tempfile.mkdtemp(), LoadInputs(landing, schemas, load_registry(schemas), pages, responses))
        api = lake.read("manifest").filter(F.col("source") == "immigration_rates").collect()
        assert sorted(r.kind for r in api) == [kind, kind]
        assert sorted(r.response_id for r in api) == [1, 2]
        arch = read_archive(lake).filter(F.col("source") == "immigration_rates").collect()
        keys = sorted(r.row_key for r in arch)
        assert keys == ["immigration_rates$json$2015_rate$2024-03-01T00-00-00", "immigration_rates$json$2016_rate$2024-03-01T00-00-00"]
        if kind == "raw":
            lines = bytes([r for r in arch if "2015" in r.row_key][0].data_file).decode().splitlines()
            assert [json.loads(x) for x in lines] == [{"_id": 1, "Any": "2015"}]


def test_one_source_load_leaves_the_rest_to_the_full_load(spark):
    landing = _landing(
        spark,
        [("items/a.json", 1, T1, b'[{"k": 1}]'), ("items/b.json", 2, T2, b"[]"), ("other/z.bin", 1, T1, b"\x00"), ("itemsX/y", 1, T1, b"y")],
    )
    schemas = _schemas(spark)
    inputs, root = LoadInputs(landing, schemas, load_registry(schemas)), tempfile.mkdtemp()

    def load(**options):
        lake = ingest(spark, root, inputs, **options)
        assert not lake.unpromoted()
        number = {c.attempt: c.load_no for c in lake.log("runs")}
        staged = {r.origin: number[r.attempt] for r in lake.read("manifest").collect()}
        assert read_archive(lake).count() == len(staged)
        return staged

    assert load(scans=[1], source="other") == {"other/z.bin": 1}
    assert load(scans=[1], source="items") == {"other/z.bin": 1, "items/a.json": 2}
    full = {"other/z.bin": 1, "items/a.json": 2, "itemsX/y": 3, "items/b.json": 4}
    assert load() == full
    assert load(source="items") == full


def test_deflate_staging_round_trips(spark):
    from lakehold.sources import avro_codec

    landing = _landing(spark, [("items/a.json", 1, T1, b'[{"k": 1, "v": "\\u00e9"}, {"k": 2}]')])
    schemas = _schemas(spark)
    lake = ingest(spark, tempfile.mkdtemp(), LoadInputs(landing, schemas, load_registry(schemas)), codec="deflate")
    row = lake.read("staged_typed").collect()[0]
    schema_json, recs = avro_codec.read_container(bytes(row.avro))
    assert recs == [{"k": 1, "v": "é"}, {"k": 2, "v": None}]
    assert avro_codec.read_header(bytes(row.avro))[0]["avro.codec"] == b"deflate"
    arch = read_archive(lake).collect()[0]
    assert json.loads(bytes(arch.data_file)) == recs


def test_repeated_key_replaces_whole_row(spark):
    # Made-up layout: a typed file, then (next run) a subfolder file whose parent folder
    # has the same name, so its raw name maps to the same archive key.
    landing = _landing(
        spark,
        [
            ("items/x.json", 1, T1, b'[{"k": 1}]'),
            ("other/items/x.json", 2, T1, b"not json at all"),
        ],
    )
    schemas = _schemas(spark)
    root = tempfile.mkdtemp()
    lake = ingest(spark, root, LoadInputs(landing, schemas, load_registry(schemas)))
    rows = read_archive(lake).filter(F.col("row_key") == "items$json$x$2024-01-05T10-00-00").collect()
    assert len(rows) == 1
    assert rows[0].kind == "raw" and bytes(rows[0].data_file) == b"not json at all" and rows[0].metadata_schema is None
    assert read_archive(lake).count() == 1
    # A rerun reads the same single row.
    again = ingest(spark, root, LoadInputs(landing, schemas, load_registry(schemas)))
    assert [r.kind for r in read_archive(again).collect()] == ["raw"]


def test_raw_file_keeps_its_name_beside_an_ignored_one(spark):
    # Made-up listing: both files would have the same raw name, but a typed source ignores its subfolders.
    landing = _landing(spark, [("items/a.json", 1, T1, b"[]"), ("items/sub/x.txt", 1, T1, b"one"), ("zeta/sub/x.txt", 1, T1, b"two")])
    schemas = _schemas(spark)
    lake = ingest(spark, tempfile.mkdtemp(), LoadInputs(landing, schemas, load_registry(schemas)))
    raw = [r for r in read_archive(lake).collect() if r.kind == "raw"]
    assert [bytes(r.data_file) for r in raw] == [b"two"]


def test_promotion_lists_the_parquet_files_it_skips(spark):
    landing = _landing(spark, [("007/a.parquet", 1, T1, b"one"), ("007/b.txt", 1, T1, b"two")])
    schemas = _schemas(spark)
    lake = ingest(spark, tempfile.mkdtemp(), LoadInputs(landing, schemas, load_registry(schemas)))
    assert [(r.source, r.file_format) for r in read_archive(lake).collect()] == [("007", "txt")]
    assert [(r.source, r.scan_id) for r in lake.read("skipped").collect()] == [("007", 1)]


def test_number_beyond_a_floats_range_does_not_end_the_load(spark):
    # Made-up record with numbers that 32 and 64 bits can't hold.
    schema = json.dumps({"type": "record", "name": "I", "fields": [{"name": "x", "type": "float"}, {"name": "y", "type": "double"}]})
    ts = dt.datetime(2023, 1, 1, tzinfo=UTC)
    schemas = spark.createDataFrame(
        [("items", "json", schema, ts, None)],
        "source string, declared_format string, schema_json string, registered_at timestamp, owner string",
    )
    landing = _landing(spark, [("items/a.json", 1, T1, b'[{"x": -1e39, "y": 2.5}, {"x": 0.5, "y": 1e300}]')])
    lake = ingest(spark, tempfile.mkdtemp(), LoadInputs(landing, schemas, load_registry(schemas)))
    (row,) = read_archive(lake).collect()
    assert json.loads(row.data_file) == [{"x": -3.4028234663852886e38, "y": 2.5}, {"x": 0.5, "y": 1e300}]


def test_small_loads_write_few_files(spark, tmp_path):
    """Small shuffle partitions are merged, so a load doesn't write a file for each of them."""
    landing = _landing(spark, [(f"notes/{i}.txt", 1, T1, b"made up for the test") for i in range(400)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        lake = ingest(spark, str(tmp_path), LoadInputs(landing, None, {}), mode="raw", promote=False)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert lake.read("staged").count() == 400
    for table in ("staged", "file_report"):
        assert len(lake.read(table).inputFiles()) <= 16
