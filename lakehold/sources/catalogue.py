"""The open-data portal: catalogue pages, resource links and recorded API responses.

Catalogue pages list one resource per year as ``<a class="heading" href=".../<id>"
title="<stem>.<ext>">``. Responses of the record API are logged one row per
request; a response is *usable* when its status is 200 and its body is JSON whose
``result.records`` is an array. All of it is native column work: anchors and
attributes come out with regular expressions, bodies through the variant parser.
"""

from __future__ import annotations

import html as _html

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from lakehold.sources import records as R

# An opening <a> tag; quoted attribute values may hold '>'.
ANCHOR_RE = r"""(?is)<a\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""


def _attr_re(name: str) -> str:
    return rf"""(?is)[\s"']{name}\s*=\s*(?:"([^"]*)"|'([^']*)')"""


@pandas_udf(T.StringType())
def _unescape(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else _html.unescape(v))


def _attr(tag: Column, name: str) -> Column:
    pat = _attr_re(name)
    present = F.regexp_extract(tag, pat, 0) != ""
    raw = F.concat(F.regexp_extract(tag, pat, 1), F.regexp_extract(tag, pat, 2))
    return F.when(present, raw)


def _decode_entities(v: Column) -> Column:
    return F.when(F.instr(v, "&") > 0, _unescape(v)).otherwise(v)


def extract_links(pages: DataFrame) -> DataFrame:
    """One row per resource link of pages fetched with status 200.

    A link is an ``a`` element whose class attribute, split on white space, holds
    the token ``heading``. resource_id is the href after its last ``/``; stem is
    the title up to its first dot.
    """
    ok = pages.filter(F.col("http_status") == 200)
    tags = F.regexp_extract_all(F.col("html"), F.lit(ANCHOR_RE), F.lit(0))
    links = F.filter(
        tags,
        lambda t: F.array_contains(F.split(F.coalesce(_attr(t, "class"), F.lit("")), r"\s+"), "heading"),
    )
    exploded = ok.select(
        "page_id", "url", "fetched_at", F.posexplode(links).alias("link_pos", "tag")
    ).select(
        "page_id",
        "url",
        "fetched_at",
        F.col("link_pos").cast("bigint").alias("link_pos"),
        _attr(F.col("tag"), "href").alias("_href"),
        _attr(F.col("tag"), "title").alias("_title"),
    )
    href = _decode_entities(F.col("_href"))
    title = _decode_entities(F.col("_title"))
    return exploded.select(
        "page_id",
        "url",
        "fetched_at",
        "link_pos",
        F.substring_index(href, "/", -1).alias("resource_id"),
        F.substring_index(title, ".", 1).alias("stem"),
    )


def catalogued_resources(pages: DataFrame) -> DataFrame:
    """One row per non-empty resource_id: stem and dataset_url from the latest page listing it.

    Latest is by fetched_at, then larger page_id; within that page the first link wins.
    """
    links = extract_links(pages).filter(F.col("resource_id").isNotNull() & (F.col("resource_id") != ""))
    order = F.struct(F.col("fetched_at"), F.col("page_id"), -F.col("link_pos"))
    return links.groupBy("resource_id").agg(
        F.max_by(F.struct("stem", "url"), order).alias("_best"),
    ).select("resource_id", F.col("_best.stem").alias("stem"), F.col("_best.url").alias("dataset_url"))


def _judged(responses: DataFrame) -> DataFrame:
    """Adds ``error``: why a response isn't usable, null if it is."""
    # Read as texts, so that only single records, not whole bodies, must fit in a variant.
    parts = F.from_json(R.with_seal(F.col("body")), "array<string>")
    whole = (F.size(parts) == 2) & (F.get(parts, F.lit(1)) == f"[{R.SEAL}]")
    arr = R.variant_array(F.get_json_object(F.col("body"), "$.result.records"))
    status = F.col("http_status")
    error = (
        F.when(status.isNull(), F.lit("timeout"))
        .when(status != 200, F.concat(F.lit("http_"), status.cast("string")))
        .when(~F.coalesce(whole, F.lit(False)), F.lit("not_json"))
        .when(arr.isNull(), F.lit("no_records"))
    )
    # A body is parsed once here, and not before a join or shuffle that spreads the bodies.
    return R.materialize(responses.withColumn("error", error))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Adds ``usable``, ``error`` (why not usable) and ``records_json`` (element texts)."""
    return _judged(responses).withColumn("usable", F.col("error").isNull()).withColumn(
        "records_json",
        F.when(F.col("usable"), R.json_elements(F.get_json_object(F.col("body"), "$.result.records"))),
    )


def resolve_resources(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Per catalogued resource: requests made, the earliest usable response, or why none is.

    Columns: resource_id, stem, dataset_url, n_requests, response_id (used, or
    null), requested_at (of the used response), error (null when one is usable,
    else the failure of the latest request, or ``never_requested``).
    """
    res = catalogued_resources(pages)
    # Many bodies fit in one compressed file, which a single task would parse.
    spread = responses.select("response_id", "resource_id", "requested_at", "http_status", "body").repartition("response_id")
    cls = _judged(spread).withColumn("usable", F.col("error").isNull())
    order = F.struct(F.col("requested_at"), F.col("response_id"))
    agg = cls.groupBy("resource_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.min_by(F.when(F.col("usable"), F.struct("response_id", "requested_at")), F.when(F.col("usable"), order)).alias(
            "_used"
        ),
        F.max_by(F.col("error"), order).alias("_last_error"),
    )
    out = res.join(agg, "resource_id", "left")
    return out.select(
        "resource_id",
        "stem",
        "dataset_url",
        F.coalesce(F.col("n_requests"), F.lit(0)).cast("bigint").alias("n_requests"),
        F.col("_used.response_id").alias("response_id"),
        F.col("_used.requested_at").alias("requested_at"),
        F.when(F.col("_used").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("n_requests").isNull(), F.lit("never_requested"))
        .otherwise(F.col("_last_error"))
        .alias("error"),
    )


def used_responses(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Each resource with a usable response joined to that response's records (element JSON texts)."""
    res = resolve_resources(pages, responses).filter(F.col("response_id").isNotNull()).drop("error")
    # Merged, never broadcast: a small compressed table can hold large bodies.
    bodies = responses.select("response_id", "http_status", "body").hint("merge")
    return classify_responses(res.join(bodies, "response_id")).filter("usable").drop("http_status", "usable")


def unwrap_records(responses: DataFrame) -> DataFrame:
    """One row per record of every usable response: response_id, resource_id, pos, record_json."""
    cls = classify_responses(responses).filter("usable")
    return cls.select(
        "response_id", "resource_id", F.posexplode("records_json").alias("pos", "record_json")
    ).withColumn("pos", F.col("pos").cast("bigint"))


def api_url(base: str, resource_id: Column) -> Column:
    """URL of the remote query selecting all records of a resource (id inserted as is)."""
    return F.concat(F.lit(base), resource_id, F.lit("%22"))


def json_lines_blob(records_json: Column) -> Column:
    """Records as UTF-8 JSON Lines: one object and a newline each; empty for no records."""
    text = F.when(F.size(records_json) == 0, F.lit("")).otherwise(
        F.concat(F.array_join(records_json, "\n"), F.lit("\n"))
    )
    return F.encode(text, "UTF-8")

