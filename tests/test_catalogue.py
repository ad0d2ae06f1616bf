import datetime as dt
import json

from lakehold.sources import catalogue as C

# Made-up catalogue page covering link variants and decoys.
PAGE = """
<html><body>
<A CLASS="item heading" HREF="https://portal.example.test/d/x/resource/r1" TITLE="2015_rate.json">a</A>
<a class='heading' href='https://portal.example.test/d/x/resource/r2/' title='2016.rate.v2.json'>b</a>
<a class="heading-sub" href="https://portal.example.test/d/x/resource/decoy1" title="no.json">c</a>
<a class="nav-heading" href="/decoy2" title="no.json">d</a>
<a href="/decoy3" title="none.json">e</a>
<a class="heading" href="https://portal.example.test/d/x/resource/r3?format=json&amp;v=1" title="plain">f</a>
<a class="heading" href="https://portal.example.test/d/x/resource/r1" title="2015_rate.json">again</a>
<a class="heading" title="no_href.json">g</a>
</body></html>
"""


def test_links(spark):
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    pages = spark.createDataFrame(
        [(1, "https://portal.example.test/d/x/", ts, 200, PAGE), (2, "https://portal.example.test/d/y/", ts, 503, PAGE)],
        "page_id bigint, url string, fetched_at timestamp, http_status int, html string",
    )
    rows = [tuple(r) for r in C.extract_links(pages).select("page_id", "link_pos", "resource_id", "stem").collect()]
    assert sorted(rows) == [
        (1, 0, "r1", "2015_rate"),
        (1, 1, "", "2016"),
        (1, 2, "r3?format=json&v=1", "plain"),
        (1, 3, "r1", "2015_rate"),
        (1, 4, None, "no_href"),
    ]


def test_usable_responses(spark):
    # Made-up response log: good, empty, timeout, server error, no result, truncated.
    ok = json.dumps({"success": True, "result": {"records": [{"_id": 1, "Any": "2015"}, {"_id": 2.0}]}})
    empty = json.dumps({"success": True, "result": {"records": []}})
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    resp = spark.createDataFrame(
        [
            (1, "a", ts, 200, ok),
            (2, "b", ts, 200, empty),
            (3, "c", ts, None, None),
            (4, "d", ts, 500, "<html>"),
            (5, "e", ts, 200, json.dumps({"success": False})),
            (6, "f", ts, 200, ok[:-3]),
        ],
        "response_id bigint, resource_id string, requested_at timestamp, http_status int, body string",
    )
    got = {r.resource_id: (r.usable, r.error, r.records_json) for r in C.classify_responses(resp).collect()}
    assert got["a"][0] and got["a"][2] == ['{"_id":1,"Any":"2015"}', '{"_id":2.0}']
    assert got["b"][0] and got["b"][2] == []
    assert got["c"][1] == "timeout" and got["d"][1] == "http_500"
    assert got["e"][1] == "no_records" and got["f"][1] == "not_json"
    blob = spark.createDataFrame([(got["a"][2],)], "r array<string>").select(C.json_lines_blob("r").alias("b")).collect()[0].b
    lines = bytes(blob).decode("utf-8").split("\n")
    assert lines[-1] == "" and [json.loads(x) for x in lines[:-1]] == [{"_id": 1, "Any": "2015"}, {"_id": 2.0}]


def test_fetch_from_files(spark, tmp_root):
    import os

    from lakehold.sources.portal_fetch import fetch_responses

    # Made-up resource bodies served from local files; one resource is missing.
    path = os.path.join(tmp_root, "r1.json")
    with open(path, "w") as fh:
        fh.write(json.dumps({"result": {"records": [{"_id": 1}]}}))
    res = spark.createDataFrame(
        [(1, "r1", "file://" + path), (2, "r2", "file://" + os.path.join(tmp_root, "missing.json"))],
        "response_id bigint, resource_id string, url string",
    )
    got = {r.resource_id: r for r in fetch_responses(res, timeout=5, parallelism=2).collect()}
    assert got["r1"].http_status == 200 and json.loads(got["r1"].body)["result"]["records"] == [{"_id": 1}]
    assert got["r2"].http_status is None and got["r2"].error is not None
    usable = {r.resource_id: r.usable for r in C.classify_responses(fetch_responses(res, timeout=5)).collect()}
    assert usable == {"r1": True, "r2": False}


def _log(spark, folder):
    """A made-up catalogue page and response log of two resources, as tables on disk."""
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    body = json.dumps({"result": {"records": [{"_id": 1, "Any": "2015"}]}})
    answers = [(1, "r1", ts, 200, body), (2, "r1", ts, 200, body), (3, "plain", ts, 500, "")]
    spark.createDataFrame(answers, "response_id bigint, resource_id string, requested_at timestamp, http_status int, body string").write.parquet(f"{folder}/responses")
    spark.createDataFrame([(1, "u", ts, 200, PAGE)], "page_id bigint, url string, fetched_at timestamp, http_status int, html string").write.parquet(f"{folder}/pages")
    return spark.read.parquet(f"{folder}/pages"), spark.read.parquet(f"{folder}/responses")


def test_bodies_are_never_broadcast(spark, tmp_root):
    used = C.used_responses(*_log(spark, tmp_root))
    assert [(r.resource_id, r.response_id, r.records_json) for r in used.collect()] == [("r1", 1, ['{"_id":1,"Any":"2015"}'])]
    plan = used._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "response_id" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
