"""Intermediate tables that outlive a lost executor."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from lakehold.config import work_root


def fresh_folder(spark, kind: str) -> str:
    """A path for a new folder under the cluster's shared checkpoint folder."""
    return f"{work_root(spark)}/lakehold-llm/{kind}-{uuid.uuid4().hex}"


def written(df: DataFrame, kind: str = "table") -> DataFrame:
    """Write ``df`` once and read it back: later steps share it, and its size is known to the planner."""
    path = fresh_folder(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
