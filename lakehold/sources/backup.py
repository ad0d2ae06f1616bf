"""Backups of a landing folder that hold equal contents once, and restoring a folder from them.

A backup is a folder with two parts: ``contents`` holds each distinct content as one file named
by its SHA-256, and ``listings/scan=<n>`` lists the paths of a scan with the content of each.
Contents go straight from the task that reads them to their file, so no shuffle carries them.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.config import hadoop_path_exists

LISTING = "path string, modified_at timestamp, n_bytes bigint, sha256 string"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``folder``, a path or URI, and the path there."""
    local = folder.removeprefix("file://").removeprefix("file:")
    return fs.FileSystem.from_uri(folder if ":" in local.split("/")[0] else local)


def _put(store: fs.FileSystem, path: str, content: bytes) -> None:
    """Write a file whole or not at all, also if the task is stopped or runs twice."""
    store.create_dir(os.path.dirname(path), recursive=True)
    draft = f"{os.path.dirname(path)}/.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        out.write(content)
    store.move(draft, path)


def _content_path(root: str, sha256: str) -> str:
    return f"{root}/contents/{sha256[:2]}/{sha256}"


def back_up_scan(files: DataFrame, scan_id: int, backup: str) -> None:
    """Add one scan's files (path, modified_at, content) to a backup.

    Only contents that the backup doesn't hold are written. A scan that is already backed up is
    left as it is; one that was stopped halfway is completed. Rows that repeat a path count once.
    """
    listing = f"{backup}/listings/scan={scan_id}"
    if hadoop_path_exists(files.sparkSession, f"{listing}/_SUCCESS"):
        return

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(backup)
        for batch in batches:
            hashes, sizes = [], []
            for cell in batch["content"]:
                content = cell.as_py()
                hashes.append(hashlib.sha256(content).hexdigest())
                sizes.append(len(content))
                path = _content_path(root, hashes[-1])
                if store.get_file_info(path).type == fs.FileType.NotFound:
                    _put(store, path, content)
            yield pa.RecordBatch.from_arrays([batch["path"], batch["modified_at"], pa.array(sizes, pa.int64()), pa.array(hashes, pa.string())], ["path", "modified_at", "n_bytes", "sha256"])

    kept = files.select("path", "modified_at", "content").mapInArrow(keep, LISTING)
    kept.dropDuplicates(["path"]).write.mode("append").parquet(listing)


def backed_up(spark: SparkSession, backup: str) -> DataFrame:
    """(scan, path, modified_at, n_bytes, sha256) of every file of every scan in a backup."""
    return spark.read.schema(f"{LISTING}, scan int").parquet(f"{backup}/listings").dropDuplicates(["scan", "path"])


def restore_scan(spark: SparkSession, backup: str, scan_id: int, target: str) -> DataFrame:
    """Write the landing folder as one scan saw it to the new folder ``target``.

    Returns (path, modified_at, n_bytes, sha256) as read back from the restored files; a file that
    differs from what was backed up fails the run. File systems without settable modification
    times (object stores) keep those of the restore.
    """
    if hadoop_path_exists(spark, target):
        raise FileExistsError(f"{target} exists; restore to a new folder")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source, root), (store, to) = _store(backup), _store(target)
        for batch in batches:
            sizes, times = [], []
            for path, micros, sha256 in zip(*(batch[c].to_pylist() for c in ("path", "micros", "sha256")), strict=True):
                if ".." in path.split("/"):
                    raise ValueError(f"{path} would lie outside the restored folder")
                with source.open_input_file(_content_path(root, sha256)) as f:
                    _put(store, f"{to}/{path}", f.read())
                if isinstance(store, fs.LocalFileSystem):
                    os.utime(f"{to}/{path}", ns=(micros * 1000, micros * 1000))
                    micros = os.stat(f"{to}/{path}").st_mtime_ns // 1000
                with store.open_input_file(f"{to}/{path}") as f:
                    restored = f.read()
                if hashlib.sha256(restored).hexdigest() != sha256:
                    raise OSError(f"{path} was not restored as it was backed up")
                sizes.append(len(restored))
                times.append(micros)
            yield pa.RecordBatch.from_arrays([batch["path"], pa.array(times, pa.timestamp("us", "UTC")), pa.array(sizes, pa.int64()), batch["sha256"]], ["path", "modified_at", "n_bytes", "sha256"])

    files = backed_up(spark, backup).filter(F.col("scan") == scan_id)
    # Written once here, since later uses of the result must not restore again.
    return files.select("path", F.unix_micros("modified_at").alias("micros"), "sha256").mapInArrow(write, LISTING).checkpoint()
