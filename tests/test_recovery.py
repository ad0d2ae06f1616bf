"""Rebuilding an archive from plain files, and mending raw rows, on a small made-up load."""

import json

import pytest

from lakehold.operators.schemas import load_registry
from lakehold.plans.ingest import Commit, Lake, LoadInputs, commit_archive, ingest, read_archive
from tests.test_scenarios import T1, T2, _landing, _portal, _schemas

KEYS = ["row_key", "source", "file_format", "stem", "version_ts", "kind", "n_records"]


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    files = [
        ("items/a.json", 1, T1, b'[{"k": 1, "v": "x"}]'),
        ("items/b.json", 1, T1, b'[{"k": "bad"}, {"k": 2}]'),
        ("items/c.json", 1, T1, b"[] ]"),
        ("items/100% a$b+c.json", 2, T2, b'[{"k": 3}]'),
        ("late/d.json", 1, T1, b'[{"k": 4, "v": "\xc3\xa9"}]'),
        ("late/no extension", 1, T1, b""),
        ("late/e.avro", 1, T1, b"no avro"),
        ("late/x%y.avro", 1, T1, b"Obj\x01 cut"),
        ("late/f.parquet", 1, T1, b"PAR1"),
    ]
    schemas = _schemas(spark)
    inputs = LoadInputs(_landing(spark, files), schemas, load_registry(schemas), *_portal(spark, True))
    return ingest(spark, str(tmp_path_factory.mktemp("lake")), inputs)


def rows(archive, columns=KEYS):
    found = archive.select(*columns, "data_file", "metadata_schema").collect()
    content = lambda r: json.loads(bytes(r.data_file)) if r.kind == "typed" else bytes(r.data_file)
    return {tuple(r[c] for c in columns): (content(r), r.metadata_schema and json.loads(r.metadata_schema)) for r in found}


def test_archive_files_follow_size_not_tasks(spark, lake, tmp_path):
    copy = Lake(spark, str(tmp_path))
    commit_archive(copy, read_archive(lake).drop("attempt").repartition(40), "x", [Commit(0, "x")])
    assert len(list(tmp_path.glob("archive/source=items/*.parquet"))) == 1
    assert rows(read_archive(copy)) == rows(read_archive(lake))
