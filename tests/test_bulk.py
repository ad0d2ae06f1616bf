"""Cutting made-up JSON arrays into elements at every possible range size."""

import json

import pytest

from lakehold.operators.schemas import parse_schema
from lakehold.plans.bulk import load_bulk_feeds
from lakehold.sources.bulk_json import array_elements

ITEM = '{"type": "record", "name": "item", "fields": [{"name": "k", "type": "int"}, {"name": "s", "type": ["string", "null"]}]}'
#: Made up: brackets, commas, quotes and backslashes inside strings, and broken records.
ELEMENTS = [
    '{"k": 1, "s": "],[{\\"\\\\"}',
    '{\n "k": 2,\r\n "s": "\\\\\\\\\\"," }',
    '{"k": "3"}',
    '{"k": 4, "x": [1, [2, {"a": ","}]]}',
    "null",
    '{"k": 5 "s"}',
    '{"k": 6, "s": "é"}',
    '{"k": 6, "s": "é"}',
    "",
    '{"k": 7}',
]


@pytest.mark.parametrize("range_bytes", [1, 2, 3, 7, 50, 10_000])
def test_elements_are_whole_however_the_file_is_divided(spark, tmp_path, range_bytes):
    texts = {"all": " [ " + " ,\n".join(ELEMENTS) + "]\n", "empty": "[ \n ]", "one": "[1]", "cut": '[{"a": 1}, {"a": "'}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    files = spark.createDataFrame([("s", str(tmp_path / n)) for n in texts], "source string, path string")
    rows = sorted(array_elements(files, range_bytes).collect(), key=lambda r: (r.range, r.place))
    found = {n: [r.element.decode() for r in rows if r.path.endswith(f"/{n}")] for n in texts}
    assert found == {"all": ELEMENTS, "empty": [], "one": ["1"], "cut": ['{"a": 1}', '{"a": "']}


def test_a_bad_record_costs_only_itself(spark, tmp_path):
    path = tmp_path / "items.json"
    path.write_bytes(("[" + ",".join(ELEMENTS)).encode() + b',{"k": 8, "s": "\xff"}]')
    files = spark.createDataFrame([("items", str(path)), ("unknown", str(path))], "source string, path string")
    rows = load_bulk_feeds(files, {"items": parse_schema("items", "json", ITEM)}, str(tmp_path / "out"), 40).orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(len(ELEMENTS) + 1))
    assert [json.loads(r.record_json)["k"] for r in rows if r.valid] == [1, 2, 6, 6, 7]
    errors = {r.pos: (bytes(r.element)[:8], r.errors[0].error, r.errors[0].field) for r in rows if not r.valid}
    assert errors == {
        2: (b'{"k": "3', "bad_type", "k"),
        3: (b'{"k": 4,', "undeclared_field", "x"),
        4: (b"null", "unparsable", None),
        5: (b'{"k": 5 ', "unparsable", None),
        8: (b"", "unparsable", None),
        10: (b'{"k": 8,', "unparsable", None),
    }
