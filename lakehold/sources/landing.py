"""Reading the landing listing and its file versions.

The landing table has one row per file per scan (directory listing), with the
file's bytes. Rows equal in (path, scan_id) are exact copies. A *file version* is
a distinct (path, modified_at, content); it is identified by the SHA-256 of the
content so the dedupe compares 64-character keys, not whole files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.config import broadcast_if_small
from lakehold.functions import lineage as L
from lakehold.sources import records as R

TABLES = ("landing_files", "source_schemas", "catalogue_pages", "api_responses")

# Reference SQL (DuckDB, tables as views) for the listing jobs below.
FILE_MANIFEST_SQL = """
SELECT DISTINCT scan_id, path, split_part(path, '/', 1) AS source, split_part(path, '/', 2) AS file_name,
       modified_at, n_bytes
FROM landing_files
WHERE len(string_split(path, '/')) = 2
"""

BINARY_VERSIONS_SQL = """
SELECT path, string_split(path, '/')[-2] AS source, string_split(path, '/')[-1] AS file_name, modified_at,
       any_value(n_bytes) AS n_bytes, sha256(content) AS file_sha256, any_value(content) AS content
FROM landing_files
GROUP BY path, modified_at, sha256(content)
"""

SOURCES_PER_SCAN_SQL = """
SELECT scan_id, split_part(path, '/', 1) AS source, count(DISTINCT path) AS n_files
FROM landing_files GROUP BY 1, 2
UNION ALL
SELECT DISTINCT scan_id, 'immigration_rates' AS source, 0 AS n_files FROM landing_files
"""

LATE_ARRIVALS_SQL = """
WITH scans AS (SELECT scan_id, max(scanned_at) AS scanned_at FROM landing_files GROUP BY 1),
     firsts AS (SELECT path, min(scan_id) AS scan_id FROM landing_files GROUP BY 1),
     rows AS (SELECT DISTINCT path, scan_id, modified_at FROM landing_files)
SELECT f.path, f.scan_id, r.modified_at, s.scanned_at AS previous_scan_at,
       floor((epoch_us(s.scanned_at) - epoch_us(r.modified_at)) / 1000000)::BIGINT AS lag_seconds
FROM firsts f JOIN rows r USING (path, scan_id) JOIN scans s ON s.scan_id = f.scan_id - 1
WHERE f.scan_id >= 2 AND r.modified_at < s.scanned_at
"""

CONTENT_DUPLICATES_SQL = """
WITH v AS (SELECT DISTINCT path, modified_at, sha256(content) AS file_sha256 FROM landing_files)
SELECT path, modified_at, file_sha256,
       row_number() OVER w AS version_no,
       coalesce(lag(file_sha256) OVER w = file_sha256, false) AS same_as_previous
FROM v WINDOW w AS (PARTITION BY path ORDER BY modified_at, file_sha256)
"""


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    R.allow_repeated_keys(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def scan_listing(landing: DataFrame, scan_id: int | None = None) -> DataFrame:
    """One row per (scan_id, path) with its modification time and size; copies count once."""
    df = landing if scan_id is None else landing.filter(F.col("scan_id") == scan_id)
    return df.dropDuplicates(["scan_id", "path"])


def file_manifest(landing: DataFrame) -> DataFrame:
    """Per scan, each source folder's direct files (``<source>/<name>``) with mtime and size."""
    segs = L.path_segments(F.col("path"))
    return (
        landing.select("scan_id", "path", "modified_at", "n_bytes")
        .filter(F.size(segs) == 2)
        .dropDuplicates(["scan_id", "path"])
        .select(
            "scan_id",
            "path",
            F.element_at(segs, 1).alias("source"),
            F.element_at(segs, 2).alias("file_name"),
            "modified_at",
            "n_bytes",
        )
    )


def file_versions(landing: DataFrame, with_content: bool = True) -> DataFrame:
    """Distinct (path, modified_at, content) over all scans, with ``file_sha256``.

    The dedupe key is the hash, so map-side partial aggregation drops repeated
    listings before the shuffle; ``first_scan_id`` is the earliest scan listing it.
    """
    cols = ["path", "modified_at", "n_bytes", "scan_id"] + (["content"] if with_content else [])
    df = landing.select(*cols, R.sha256_hex(F.col("content")).alias("file_sha256"))
    aggs = [F.min("scan_id").alias("first_scan_id"), F.first("n_bytes").alias("n_bytes")]
    if with_content:
        aggs.append(F.first("content").alias("content"))
    return df.groupBy("path", "modified_at", "file_sha256").agg(*aggs)


def binary_versions(landing: DataFrame) -> DataFrame:
    """Every file version of the whole tree with its bytes, parent folder as source."""
    v = file_versions(landing)
    return v.select(
        "path",
        L.parent_folder(F.col("path")).alias("source"),
        L.file_name(F.col("path")).alias("file_name"),
        "modified_at",
        F.col("n_bytes").cast("bigint").alias("n_bytes"),
        "file_sha256",
        "content",
    )


def select_sources(landing: DataFrame, api_source: str, only: str | None = None) -> DataFrame:
    """Per scan, the sources a run covers: every first path segment plus the API source.

    With ``only``, the rows are those of that source alone, and the filter is
    pushed into the scan so nothing of other sources is read.
    """
    df = landing.select("scan_id", "path")
    if only is not None:
        df = df.filter(F.col("path").startswith(only + "/"))
    files = df.groupBy("scan_id", L.top_folder(F.col("path")).alias("source")).agg(
        F.countDistinct("path").alias("n_files")
    )
    scans = landing.select("scan_id").distinct()
    api = scans.select("scan_id", F.lit(api_source).alias("source"), F.lit(0).cast("bigint").alias("n_files"))
    if only is not None and only != api_source:
        return files
    if only == api_source:
        return api
    return files.unionByName(api)


def late_arrivals(landing: DataFrame) -> DataFrame:
    """Paths first listed in scan k >= 2 with a modification time before scan k-1 was taken."""
    scans = landing.groupBy("scan_id").agg(F.max("scanned_at").alias("scanned_at"))
    first = landing.groupBy("path").agg(F.min("scan_id").alias("scan_id"))
    rows = landing.select("path", "scan_id", "modified_at").dropDuplicates(["path", "scan_id"])
    prev = scans.select((F.col("scan_id") + 1).alias("scan_id"), F.col("scanned_at").alias("previous_scan_at"))
    out = first.filter(F.col("scan_id") >= 2).join(rows, ["path", "scan_id"]).join(broadcast_if_small(prev), "scan_id")
    return out.filter(F.col("modified_at") < F.col("previous_scan_at")).select(
        "path",
        "scan_id",
        "modified_at",
        "previous_scan_at",
        F.floor(
            (F.unix_micros(F.col("previous_scan_at")) - F.unix_micros(F.col("modified_at"))) / F.lit(1_000_000)
        ).cast("bigint").alias("lag_seconds"),
    )
