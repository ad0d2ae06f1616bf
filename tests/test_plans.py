"""Plan shape: column pruning, partition pruning and no re-inlined parsing."""

import os

from pyspark.sql import functions as F
from lakehold.operators.schemas import load_registry
from lakehold.plans.ingest import LoadInputs, ingest, read_archive
from lakehold.plans import queries as Q
from lakehold.sources.landing import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_listing_scan_does_not_read_contents(spark, small_dir):
    plan = _plan(Q.scan_file_manifest(spark, small_dir))
    schemas = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert schemas and all("content" not in line for line in schemas)


def test_archive_reads_prune_sources(spark, small_dir, tmp_root):
    schemas = read_table(spark, small_dir, "source_schemas")
    lake = ingest(
        spark,
        tmp_root,
        LoadInputs(read_table(spark, small_dir, "landing_files"), schemas, load_registry(schemas)),
    )
    df = read_archive(lake, F.col("source") == "listings-capital")
    plan = _plan(df)
    archive_scans = [line for line in plan.split("\n") if "PartitionFilters" in line and "/archive" in line]
    assert archive_scans and all("listings-capital" in line for line in archive_scans)
    assert os.path.isdir(os.path.join(tmp_root, "archive"))
