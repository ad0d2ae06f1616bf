"""Binding a data folder to a lake root and building the load inputs from it."""

from __future__ import annotations

import hashlib
import pathlib
import threading

from pyspark.sql import SparkSession

from lakehold.config import work_root
from lakehold.operators.schemas import load_registry
from lakehold.plans.ingest import API_SOURCE, Lake, LoadInputs, ingest
from lakehold.sources.landing import TABLES, read_table

def _code_fingerprint() -> str:
    """Hash of this library's source, so a changed library never reuses an older lake."""
    root = pathlib.Path(__file__).resolve().parents[1]
    h = hashlib.sha1()
    for p in sorted(root.rglob("*.py")):
        h.update(p.relative_to(root).as_posix().encode("utf-8"))
        h.update(p.read_bytes())
    return h.hexdigest()[:12]


def _input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Hash of the input tables' paths, sizes and modification times."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha1(data_dir.rstrip("/").encode("utf-8"))
    for t in TABLES:
        p = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{t}.parquet")
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            st = fs.getContentSummary(p)
            h.update(f"{t}:{st.getLength()}:{st.getFileCount()}:{fs.getFileStatus(p).getModificationTime()}".encode())
    return h.hexdigest()[:12]


def lake_root(spark: SparkSession, data_dir: str, mode: str = "typed") -> str:
    """A lake folder per (input tables, library version, mode) under the checkpoint folder.

    A finished load is reused by later sessions (loads are idempotent and restart
    safely); different inputs or a different library version get their own lake.
    """
    tag = f"{_input_fingerprint(spark, data_dir)}-{_code_fingerprint()}"
    return f"{work_root(spark)}/lakehold/{tag}-{mode}"


def load_inputs(spark: SparkSession, data_dir: str) -> LoadInputs:
    schemas = read_table(spark, data_dir, "source_schemas")
    return LoadInputs(
        landing=read_table(spark, data_dir, "landing_files"),
        schemas=schemas,
        registry=load_registry(schemas),
        pages=read_table(spark, data_dir, "catalogue_pages"),
        responses=read_table(spark, data_dir, "api_responses"),
        api_source=API_SOURCE,
    )


_LOAD_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def loaded_lake(spark: SparkSession, data_dir: str, mode: str = "typed") -> Lake:
    """Run (or resume; a finished load is a no-op) the load of a data folder and return its lake.

    One load per lake root runs at a time in this process, so jobs started together
    wait for the same load instead of committing the same run twice.
    """
    root = lake_root(spark, data_dir, mode)
    with _LOCKS_GUARD:
        lock = _LOAD_LOCKS.setdefault(root, threading.Lock())
    with lock:
        return _load(spark, data_dir, mode, root)


def _load(spark: SparkSession, data_dir: str, mode: str, root: str) -> Lake:
    lake = Lake(spark, root)
    scans = {r.scan_id for r in read_table(spark, data_dir, "landing_files").select("scan_id").distinct().collect()}
    if scans and all(map(lake.staged_before, scans)) and not lake.unpromoted():
        return lake
    return ingest(spark, root, load_inputs(spark, data_dir), mode=mode)
