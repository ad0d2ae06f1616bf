import json

import pytest
from pyspark.sql import functions as F

from lakehold.operators import validate as V
from lakehold.operators.schemas import parse_schema

SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "T",
        "fields": [
            {"name": "id", "type": "int"},
            {"name": "name", "type": ["string", "null"]},
            {"name": "price", "type": ["float", "null"]},
            {"name": "ok", "type": ["boolean", "null"]},
            {"name": "inner", "type": {"type": "record", "name": "I", "fields": [{"name": "t", "type": ["string", "null"]}]}},
            {"name": "opt", "type": [{"type": "record", "name": "O", "fields": [{"name": "p", "type": ["double", "null"]}]}, "null"]},
        ],
    }
)
CSV_SCHEMA = json.dumps(
    {"type": "record", "name": "C", "fields": [{"name": "a", "type": ["string", "null"]}, {"name": "b", "type": "string"}]}
)


def _validate(spark, fmt, content, schema=SCHEMA):
    reg = {"src": parse_schema("src", fmt, schema)}
    df = spark.createDataFrame([("src", fmt, bytearray(content), len(content))], "source string, file_format string, content binary, n_bytes bigint")
    return V.validate_files(df, reg).collect()[0]


GOOD = {"id": 1, "name": "x", "price": 2, "ok": True, "inner": {"t": "a"}}


@pytest.mark.parametrize(
    "change, error",
    [
        ({}, None),
        ({"name": None}, None),
        ({"id": None}, "missing_required"),
        ({"inner": None}, "missing_required"),
        ({"extra": 1}, "undeclared_field"),
        ({"Name": "x"}, "undeclared_field"),
        ({"inner": {"t": "a", "u": 1}}, "undeclared_field"),
        ({"id": 2.0}, "bad_type"),
        ({"id": 3000000000}, "bad_type"),
        ({"id": "1"}, "bad_type"),
        ({"name": 5}, "bad_type"),
        ({"price": "1"}, "bad_type"),
        ({"price": True}, "bad_type"),
        ({"ok": 1}, "bad_type"),
        ({"opt": {"p": 1}}, None),
        ({"opt": 3}, "bad_type"),
    ],
)
def test_json_rules(spark, change, error):
    rec = dict(GOOD, **change)
    row = _validate(spark, "json", json.dumps([rec]).encode())
    assert row.first_error == error
    assert row.valid == (error is None)


def test_missing_key_of_required_field(spark):
    rec = dict(GOOD)
    del rec["id"]
    assert _validate(spark, "json", json.dumps([rec]).encode()).first_error == "missing_required"


def test_conformed_record_shape(spark):
    rec = dict(GOOD, price=16777217)
    row = _validate(spark, "json", json.dumps([rec]).encode())
    out = json.loads(row.records_json[0])
    assert list(out) == ["id", "name", "price", "ok", "inner", "opt"]
    assert out["price"] == 16777216.0 and out["opt"] is None and out["id"] == 1


@pytest.mark.parametrize(
    "content, error, n",
    [
        (b"[]", None, 0),
        (b"[1]", "unparsable", None),
        (b'[{"id": 1', "unparsable", None),
        (b"\xff\xfe", "unparsable", None),
        (b"{}", "unparsable", None),
    ],
)
def test_json_file_level(spark, content, error, n):
    row = _validate(spark, "json", content)
    assert row.first_error == error and row.n_records == n


@pytest.mark.parametrize(
    "text, error, n",
    [
        ("a,b\r\n1,2\r\n", None, 1),
        ("a,b\n1\n", "missing_required", 1),
        ("b\n1\n", None, 1),
        ("a,b\n,\n", None, 1),
        ("a,b\n1,2,3\n", "too_many_values", 1),
        ("a,b,c\n1,2,3\n", "undeclared_field", 1),
        ("\ufeffa,b\n1,2\n", "undeclared_field", 1),
        ("a,b\n", None, 0),
    ],
)
def test_csv_rules(spark, text, error, n):
    row = _validate(spark, "csv", text.encode(), CSV_SCHEMA)
    assert row.first_error == error and row.n_records == n


def test_empty_field_stays_empty_string(spark):
    row = _validate(spark, "csv", b"a,b\n,x\n", CSV_SCHEMA)
    assert json.loads(row.records_json[0]) == {"a": "", "b": "x"}


def test_other_formats(spark):
    assert _validate(spark, "txt", b"").valid
    assert _validate(spark, "txt", b"hello").first_error == "not_empty_other_format"


def test_aligned_record_holds_each_field_once(spark):
    fields = parse_schema("src", "json", SCHEMA).fields[:2]
    record = F.parse_json(F.lit('{"more": 1, "name": "x"}')).cast("map<string,variant>")
    found = spark.range(1).select(V.aligned(record, fields).alias("r")).select(F.to_json("r.values"), "r.extra").first()
    assert tuple(found) == ('[null,"x"]', ["more"])
