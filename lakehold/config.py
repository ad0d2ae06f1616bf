"""Session-level helpers: where the lake lives, and size-checked broadcasts."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension-like inputs (per-scan, per-source, per-run tables) are broadcast only
# after their row count is checked against this bound; beyond it the join is left
# to a shuffle (with adaptive skew handling).
BROADCAST_MAX_ROWS = 200_000

# Rows sent to a Python worker at once. Rows of the lake hold whole files.
PYTHON_BATCH_ROWS = 500


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (``spark.checkpoint.dir``).

    In local mode without one, a fresh folder is made and registered as the
    checkpoint directory; on a cluster the setting is required.
    """
    found = checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running loads")
    key = sc.applicationId
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="lakehold-")
        sc.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when the frame is proven small; otherwise leave it to the planner."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def limit_python_batches(spark: SparkSession) -> None:
    """Bound how many rows, each with a whole file, a Python worker holds at once; a lower setting is kept."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= PYTHON_BATCH_ROWS:
        spark.conf.set(key, PYTHON_BATCH_ROWS)


def merge_small_partitions(spark: SparkSession) -> None:
    """Let Spark merge small shuffle partitions in persisted tables too.

    Otherwise these keep every partition, however small, and so do the steps that join them: a load then
    runs and writes a task's worth of files for each.
    """
    spark.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")


def hadoop_path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def hadoop_delete_own(spark: SparkSession, path: str, created: set[str]) -> bool:
    """Delete a folder only if this process created it (tracked in ``created``)."""
    if path not in created:
        return False
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    created.discard(path)
    return fs.delete(p, True)
