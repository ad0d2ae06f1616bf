"""A landing folder in storage: its files, their contents and its schema files.

Spark's own file reader leaves out empty and hidden files, so executors list and read the folder
themselves, through any file system that Arrow reaches (shared disks, HDFS, object stores).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.operators.schemas import MAX_REGISTRY_ROWS, RecordSchema, parse_schema

LISTING = "path string, modified_at timestamp, n_bytes bigint"


def list_folder(spark: SparkSession, folder: str, scan_id: int) -> DataFrame:
    """Every file under ``folder`` now, as a landing listing without contents.

    Columns: scan_id, scanned_at, path (relative, as ``source/name``), modified_at, n_bytes. One
    task per source folder lists it. Files beside the source folders belong to none and are left out.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for source in (name for b in batches for name in b["source"].to_pylist()):
            found = store.get_file_info(fs.FileSelector(f"{root}/{source}", recursive=True))
            files = [f for f in found if f.type == fs.FileType.File]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([f.path[len(root.rstrip("/")) + 1 :] for f in files], pa.string()),
                    pa.array([f.mtime_ns // 1000 for f in files], pa.timestamp("us", "UTC")),
                    pa.array([f.size for f in files], pa.int64()),
                ],
                ["path", "modified_at", "n_bytes"],
            )

    store, root = fs.FileSystem.from_uri(folder)
    sources = [(f.base_name,) for f in store.get_file_info(fs.FileSelector(root)) if f.type == fs.FileType.Directory]
    names = spark.createDataFrame(sources, "source string").repartition(max(1, len(sources)))
    listed = names.mapInArrow(walk, LISTING).select(F.lit(scan_id).alias("scan_id"), F.current_timestamp().alias("scanned_at"), "*")
    return listed.checkpoint()  # the folder may change while a load still uses its listing


def with_contents(files: DataFrame, folder: str) -> DataFrame:
    """Add ``content``, the bytes of each ``path`` under ``folder``, to (path) rows."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for path in (p for b in batches for p in b["path"].to_pylist()):
            with store.open_input_file(f"{root}/{path}") as f:
                yield pa.RecordBatch.from_pydict({"path": [path], "content": pa.array([f.read()], pa.binary())})

    return files.select("path").mapInArrow(read, "path string, content binary")


def schema_files(folder: str) -> dict[str, RecordSchema]:
    """The registry that ``<source>.avsc`` files in ``folder`` make up."""
    store, root = fs.FileSystem.from_uri(folder)
    files = [f for f in store.get_file_info(fs.FileSelector(root)) if f.type == fs.FileType.File and f.extension == "avsc"]
    if len(files) > MAX_REGISTRY_ROWS:
        raise ValueError(f"{folder} has {len(files)} schema files; at most {MAX_REGISTRY_ROWS} are supported")
    registry = {}
    for f in files:
        source = f.base_name.removesuffix(".avsc")
        with store.open_input_file(f.path) as data:
            registry[source] = parse_schema(source, "", data.read().decode("utf-8"))
    return registry
