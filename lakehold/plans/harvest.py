"""The portal harvest of a load: fetch the resources that aren't stored yet, and failures again next time.

The lake's ``api_report`` is the memory between loads: one row per resource and run that fetched
it, with the response that was stored or the reason why none was. A stored resource is never
fetched again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakehold.sources import catalogue as C
from lakehold.sources import portal_fetch as P

WANTED = ["resource_id", "stem", "dataset_url"]
ANSWER = ["resource_id", "response_id", "requested_at", "http_status", "body"]


@dataclass
class Portal:
    """How a load reaches the portal.

    ``pages(run)`` gives the catalogue pages (page_id, url, fetched_at, http_status, html) and
    ``answers(resources, run)`` at most one response (response_id, resource_id, requested_at,
    http_status, body) for each resource_id asked for. Both are called once per run.
    """

    pages: Callable[[int], DataFrame]
    answers: Callable[[DataFrame, int], DataFrame]


def live_portal(page_urls: DataFrame, query_base: str, **fetching) -> Portal:
    """The portal itself, fetched from executors: dataset pages by ``url``, records by a query on ``query_base``."""

    def fetched(rows: DataFrame, run: int) -> DataFrame:
        return P.fetch_responses(P.request_plan(rows, f"run {run}"), **fetching)

    def pages(run: int) -> DataFrame:
        found = fetched(page_urls.select(F.col("url").alias("resource_id"), "url"), run)
        return found.select(
            F.col("response_id").alias("page_id"), F.col("resource_id").alias("url"), F.col("requested_at").alias("fetched_at"), "http_status", F.col("body").alias("html")
        )

    def answers(resources: DataFrame, run: int) -> DataFrame:
        return fetched(resources.select("resource_id", C.api_url(query_base, F.col("resource_id")).alias("url")), run)

    return Portal(pages, answers)


def fetch_missing(lake, portal: Portal, run: int, attempt: str, api_source: str) -> tuple[DataFrame, DataFrame]:
    """Fetch every catalogued resource that no earlier run stored: (usable responses with records, report).

    What the portal says is written before it is used, so a lost executor asks for nothing twice.
    A resource is named by its stem; if that is missing or taken, by its id.
    """
    part, at = ["scan_id", "attempt"], {"scan_id": F.lit(run), "attempt": F.lit(attempt)}
    wanted = C.catalogued_resources(portal.pages(run))
    before = lake.read("api_report")
    if before is not None:
        wanted = wanted.join(before.filter("response_id IS NOT NULL").select("resource_id"), "resource_id", "left_anti")
    lake.append(wanted.select(WANTED).withColumns(at), "api_wanted", part)
    own = lambda table: lake.stored(table).filter((F.col("scan_id") == run) & (F.col("attempt") == attempt))
    wanted = own("api_wanted").select(WANTED)
    lake.append(portal.answers(wanted.select("resource_id"), run).select(ANSWER).withColumns(at), "api_answers", part)
    found = C.classify_responses(wanted.join(own("api_answers").select(ANSWER), "resource_id", "left"))

    asked = F.col("response_id").isNotNull()
    error = F.when(asked, F.col("error")).otherwise(F.lit("no_answer")).alias("error")
    stored = F.when(F.col("usable"), F.col("response_id")).alias("response_id")
    report = found.select(*WANTED, F.lit(1).cast("bigint").alias("n_requests"), stored, error)

    usable = found.filter(asked & F.col("usable")).select(*WANTED, "response_id", "requested_at", "records_json")
    manifest = lake.read("manifest")
    if manifest is not None:
        taken = manifest.filter(F.col("source") == api_source).select(F.col("stem").alias("taken")).distinct()
        usable = usable.join(taken, F.col("stem") == F.col("taken"), "left")
    else:
        usable = usable.withColumn("taken", F.lit(None).cast("string"))
    first = F.row_number().over(Window.partitionBy(F.coalesce("stem", "resource_id")).orderBy("requested_at", "response_id", "resource_id")) == 1
    free = F.col("stem").isNotNull() & F.col("taken").isNull() & first
    return usable.withColumn("stem", F.when(free, F.col("stem")).otherwise(F.col("resource_id"))).drop("taken"), report


def harvest_report(lake) -> DataFrame:
    """Per resource found in any run: the run, response and kind stored (null if none), fetches and the latest failure."""
    fetches = lake.read("api_report")
    kinds = lake.read("manifest").filter(F.col("response_id").isNotNull()).select(F.col("origin").alias("resource_id"), "kind")
    stored = F.col("response_id").isNotNull()
    found = fetches.groupBy("resource_id").agg(
        F.max(F.when(stored, F.col("scan_id"))).cast("int").alias("scan_id"),
        F.max("response_id").alias("response_id"),
        F.count(F.lit(1)).alias("n_attempts"),
        F.max_by("error", F.when(F.col("error").isNotNull(), F.col("scan_id"))).alias("last_error"),
    )
    return found.join(kinds, "resource_id", "left").select("resource_id", "scan_id", "response_id", "kind", "n_attempts", "last_error")
