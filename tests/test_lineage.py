import datetime as dt

from pyspark.sql import functions as F

from lakehold.functions import lineage as L


def _rows(spark, paths, ts=dt.datetime(2024, 3, 5, 7, 8, 9, 987654, tzinfo=dt.timezone.utc)):
    return spark.createDataFrame([(p, ts) for p in paths], "path string, modified_at timestamp")


def test_lineage_of_odd_names(spark):
    # Made-up landing paths exercising the naming edge cases.
    paths = [
        "listings.legacy/a.json",
        "other_files/notes 1+draft%v$3.txt",
        "other_files/manifest",
        "images/2023/photo.JPG",
        "src/x.v1.json",
    ]
    out = {r.path: r for r in L.with_lineage(_rows(spark, paths)).collect()}
    assert out["listings.legacy/a.json"].source == "listings.legacy"
    assert out["other_files/notes 1+draft%v$3.txt"].stem == "notes 1+draft%v$3"
    assert out["other_files/notes 1+draft%v$3.txt"].file_format == "txt"
    assert out["other_files/manifest"].file_format == ""
    assert out["other_files/manifest"].raw_name == "other_files%manifest%2024-03-05%07-08-09"
    assert out["images/2023/photo.JPG"].source == "2023"
    assert out["images/2023/photo.JPG"].typed_name is None
    assert out["images/2023/photo.JPG"].raw_name == "2023%photo%2024-03-05%07-08-09.JPG"
    assert out["src/x.v1.json"].stem == "x"
    assert out["src/x.v1.json"].typed_name == "src%json%x%2024-03-05%07-08-09.avro"


def test_stamp_ignores_session_zone(spark):
    df = _rows(spark, ["a/b.json"])
    before = df.select(L.date_part(F.col("modified_at")), L.time_part(F.col("modified_at"))).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = df.select(L.date_part(F.col("modified_at")), L.time_part(F.col("modified_at"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(r) for r in before] == [tuple(r) for r in after] == [("2024-03-05", "07-08-09")]


def test_parse_inverts_build(spark):
    df = _rows(spark, ["src/a.json", "src/sub/b.csv", "other/c"])
    names = L.with_lineage(df).select(F.explode(F.array_compact(F.array("typed_name", "raw_name"))).alias("n"))
    parsed = names.select("n", L.parse_staged_name(F.col("n")).alias("p")).select("n", "p.*").collect()
    assert all(r.valid for r in parsed)
    by = {r.n: r for r in parsed}
    t = by["src%json%a%2024-03-05%07-08-09.avro"]
    assert (t.kind, t.source, t.file_format, t.stem) == ("typed", "src", "json", "a")
    assert t.version_ts.replace(tzinfo=None) == dt.datetime(2024, 3, 5, 7, 8, 9)
    r = by["other%c%2024-03-05%07-08-09"]
    assert (r.kind, r.source, r.file_format, r.stem) == ("raw", "other", "", "c")
    bad = spark.createDataFrame([("a%b",), ("x%y%2024-13-01%00-00-00.csv",), ("nonsense",)], "n string")
    res = {r.n: r for r in bad.select("n", L.parse_staged_name(F.col("n")).alias("p")).select("n", "p.*").collect()}
    assert res["a%b"].valid and res["a%b"].kind == "raw"
    assert not res["x%y%2024-13-01%00-00-00.csv"].valid
    assert not res["nonsense"].valid and res["nonsense"].source is None
