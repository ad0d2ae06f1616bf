"""Fetching the portal's record API from executors.

The load normally reads a log of recorded responses (``api_responses``). This job
produces that log: resources are spread over tasks and fetched with a timeout in
Arrow-batched Python (``mapInPandas``); a failed request becomes a row with its
status (null on timeout or connection failure) and the error, never an exception,
so one missing resource does not stop the others.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE_SCHEMA = (
    "response_id bigint, resource_id string, requested_at timestamp, http_status int, body string, error string"
)


def _fetch_one(url: str, timeout: float, user_agent: str | None) -> tuple[int | None, str | None, str | None]:
    req = urllib.request.Request(url, headers={"User-Agent": user_agent} if user_agent else {})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return status, resp.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace"), f"http_{e.code}"
    except (urllib.error.URLError, OSError, ValueError) as e:
        return None, None, type(e).__name__


def fetch_responses(
    resources: DataFrame, timeout: float = 30.0, parallelism: int | None = None, user_agent: str | None = None
) -> DataFrame:
    """Fetch ``url`` for each row of (response_id, resource_id, url); one response row each."""
    n = parallelism or resources.sparkSession.sparkContext.defaultParallelism

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for rid, res, url in zip(b["response_id"], b["resource_id"], b["url"]):
                at = dt.datetime.now(dt.timezone.utc)
                status, body, err = _fetch_one(url, timeout, user_agent)
                out.append((rid, res, at, status, body, err))
            yield pd.DataFrame(out, columns=["response_id", "resource_id", "requested_at", "http_status", "body", "error"]).astype(
                {"http_status": "Int32"}
            )

    spread = resources.select("response_id", "resource_id", "url").repartition(n, "resource_id")
    return spread.mapInPandas(run, RESPONSE_SCHEMA)


def request_plan(resources: DataFrame, batch: str, url_col: str = "url") -> DataFrame:
    """Number the requests of one fetch batch with ids that survive task retries.

    The id is a hash of (batch, resource, url), so a recomputed partition gives the
    same ids; ``batch`` names the fetch run (for example its start time).
    """
    return resources.select(
        F.xxhash64(F.lit(batch), F.col("resource_id"), F.col(url_col)).alias("response_id"),
        "resource_id",
        F.col(url_col).alias("url"),
    )
