"""Loading a real folder of made-up files."""

import os

from lakehold.plans import ingest
from lakehold.plans.ingest import ingest_folder, read_archive
from tests.test_scenarios import ITEM


def put(root, path, content, second):
    path = root / path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (second, second))


def test_every_file_of_a_folder_is_loaded(spark, tmp_path):
    landing, lake, schemas = tmp_path / "landing", str(tmp_path / "lake"), tmp_path / "schemas"
    put(schemas, "items.avsc", ITEM.encode(), 0)
    put(landing, "items/a b%c$d+e.json", b'[{"k": 1}]', 100)
    put(landing, "items/sub/ignored.json", b"[]", 100)
    put(landing, "other/.hidden", b"x", 100)
    put(landing, "other/_hidden", b"", 100)
    put(landing, "other/2023/deep", b"\x00\xff", 100)
    put(landing, "beside the folders", b"", 100)

    def load(number):
        rows = read_archive(ingest_folder(spark, lake, str(landing), str(schemas), number)).collect()
        return sorted((r.source, r.file_format, r.stem, r.version_ts.second, r.kind, bytes(r.data_file)) for r in rows)

    first = [
        ("2023", "", "deep", 40, "raw", b"\x00\xff"),
        ("items", "json", "a b%c$d+e", 40, "typed", b'[{"k": 1, "v": null}]'),
        ("other", "", "_hidden", 40, "raw", b""),
        ("other", "hidden", "", 40, "raw", b"x"),
    ]
    assert load(1) == first
    assert load(2) == first  # unchanged
    put(landing, "other/_hidden", b"more", 101)
    assert load(3) == sorted([*first, ("other", "", "_hidden", 41, "raw", b"more")])


def test_contents_are_never_broadcast(spark):
    """Contents that are read by path have no known size, so the planner could take them for small."""
    files = spark.createDataFrame([("a/x",)], "path string")
    joined = ingest._join_contents(files, files.mapInArrow(lambda batches: batches, "path string"))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
