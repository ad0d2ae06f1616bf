"""Queries over the archive table: lookups, version history, latest versions, statistics.

The archive has one row per row key ``source$format$stem$version``; a *file* is
(source, file_format, stem) and its versions are its rows. Filters on source and
format are plain column predicates, so they prune the archive's ``source``
partitions instead of scanning key prefixes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakehold.functions import lineage as L

FILE_KEYS = ["source", "file_format", "stem"]


def lookup(archive: DataFrame, row_key: str | None = None, source: str | None = None, file_format: str | None = None) -> DataFrame:
    """Rows by exact key, by source, or by source and format (exact, case-sensitive)."""
    out = archive
    if row_key is not None:
        out = out.filter(F.col("row_key") == row_key)
    if source is not None:
        out = out.filter(F.col("source") == source)
    if file_format is not None:
        out = out.filter(F.col("file_format") == file_format)
    return out


def version_history(archive: DataFrame) -> DataFrame:
    w = Window.partitionBy(*FILE_KEYS).orderBy("version_ts")
    return archive.select(
        *FILE_KEYS,
        "version_ts",
        F.row_number().over(w).cast("bigint").alias("version_no"),
        F.lead("version_ts").over(w).alias("next_version_ts"),
        "row_key",
    )


def latest_versions(archive: DataFrame) -> DataFrame:
    """The current version of every file, via a partial-aggregating max_by (no window sort)."""
    return archive.groupBy(*FILE_KEYS).agg(
        F.max_by(F.struct("row_key", "version_ts", "kind"), F.struct("version_ts", "row_key")).alias("_l"),
        F.count(F.lit(1)).cast("bigint").alias("n_versions"),
    ).select(*FILE_KEYS, "_l.row_key", "_l.version_ts", "_l.kind", "n_versions")


def source_stats(archive: DataFrame) -> DataFrame:
    typed = F.col("kind") == "typed"
    return archive.groupBy("source", "file_format", "kind").agg(
        F.countDistinct("stem").cast("bigint").alias("n_files"),
        F.count(F.lit(1)).cast("bigint").alias("n_versions"),
        F.sum(F.when(typed, F.col("n_records"))).cast("bigint").alias("n_records"),
        F.sum(F.when(~typed, F.length("data_file"))).cast("bigint").alias("n_bytes"),
    ).withColumn("n_records", F.when(F.col("kind") == "typed", F.coalesce("n_records", F.lit(0)).cast("bigint"))).withColumn(
        "n_bytes", F.when(F.col("kind") == "raw", F.coalesce("n_bytes", F.lit(0)).cast("bigint"))
    )


def trace_files(report: DataFrame, archive: DataFrame, manifest: DataFrame, landing: DataFrame) -> DataFrame:
    """What became of every listed file, and whether the archive can give its content back.

    ``report``: the load's file report; ``manifest``: what each staged name was made from.
    A file is recoverable if the archive row under its key was made from the same bytes.
    Bytes are hashed where they are read; only hashes are joined.
    """
    hashed = landing.select("scan_id", "path", F.sha2("content", 256).alias("sha")).distinct()
    made_from = manifest.select("staged_name", "scan_id", F.col("origin").alias("path")).join(hashed, ["scan_id", "path"])
    held = (
        archive.select("row_key", "staged_name")
        .join(made_from.select("staged_name", F.col("sha").alias("held_sha")), "staged_name", "left")
        .select(F.col("row_key").alias("held_key"), "held_sha")
    )
    key = L.row_key(F.col("source"), F.col("file_format"), F.col("stem"), F.col("version_ts"))
    outcome = F.when(F.col("status") == "already_staged", F.col("status")).otherwise(F.col("outcome"))
    return (
        report.select("scan_id", "path", outcome.alias("outcome"), key.alias("key"))
        .join(hashed, ["scan_id", "path"])
        .join(held, F.col("key") == F.col("held_key"), "left")
        .select(
            "scan_id", "path", "outcome", F.col("held_key").alias("row_key"),
            F.coalesce(F.col("sha") == F.col("held_sha"), F.lit(False)).alias("recoverable"),
        )
    )


def cells(archive: DataFrame) -> DataFrame:
    """The archive as (row_key, column, value) cells, absent cells left out, ordered by key then column."""
    m = F.create_map(
        F.lit("data:file"), F.col("data_file"), F.lit("metadata:schema"), F.encode(F.col("metadata_schema"), "UTF-8")
    )
    return (
        archive.select("row_key", F.explode(m).alias("column", "value"))
        .filter(F.col("value").isNotNull())
        .orderBy(F.col("row_key").cast("binary"), "column")
    )
