import json

from lakehold.sources import avro_codec

SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "T",
        "fields": [
            {"name": "Índex RFD = 100", "type": ["string", "null"]},
            {"name": "n", "type": "int"},
            {"name": "f", "type": ["float", "null"]},
            {"name": "d", "type": "double"},
            {"name": "b", "type": ["boolean", "null"]},
            {"name": "r", "type": [{"type": "record", "name": "R", "fields": [{"name": "x", "type": "long"}]}, "null"]},
        ],
    }
)


def test_round_trip_and_float_narrowing():
    recs = [
        {"Índex RFD = 100": "é", "n": -5, "f": 16777217.0, "d": 0.1, "b": None, "r": {"x": 2**40}},
        {"Índex RFD = 100": None, "n": 2**31 - 1, "f": None, "d": -1.5, "b": True, "r": None},
    ]
    for codec in ("null", "deflate"):
        data = avro_codec.write_container(SCHEMA, recs, seed="s", codec=codec)
        schema_json, back = avro_codec.read_container(data)
        assert schema_json == SCHEMA
        assert back[0]["f"] == 16777216.0
        assert back[0]["r"] == {"x": 2**40}
        assert back[1] == recs[1]
        assert list(back[0]) == [f["name"] for f in json.loads(SCHEMA)["fields"]]


def test_empty_file_and_determinism():
    a = avro_codec.write_container(SCHEMA, [], seed="x")
    assert a == avro_codec.write_container(SCHEMA, [], seed="x")
    assert avro_codec.read_container(a)[1] == []
    assert a[:4] == b"Obj\x01"
