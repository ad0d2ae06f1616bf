"""Loading feeds that are delivered as one huge JSON file, record by record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakehold.config import broadcast_if_small
from lakehold.operators.schemas import RecordSchema
from lakehold.operators.validate import validate_files
from lakehold.sources.bulk_json import RANGE_BYTES, array_elements


def load_bulk_feeds(files: DataFrame, registry: dict[str, RecordSchema], target: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Store the records of huge JSON array files, each judged alone by its source's schema.

    ``files`` has (source, path); sources without a schema are left out. The new folder ``target``
    gets one table: under ``valid=true`` the records as their schema has them (record_json), under
    ``valid=false`` the others as they came (element) with the rules they break (errors). Returns
    that table with ``pos``, the record's place in its file from 0.
    """
    elements = array_elements(files.filter(F.col("source").isin(list(registry))), range_bytes)
    # Each record is checked like a file that holds nothing else.
    alone = F.concat(F.lit(b"["), F.col("element"), F.lit(b"]"))
    checked = validate_files(
        elements.withColumn("content", alone).withColumn("file_format", F.lit("json")).withColumn("n_bytes", F.octet_length("content")), registry
    )
    valid = F.col("valid") & (F.col("n_records") == 1)
    whole = F.array(F.struct(F.coalesce("file_error", F.lit("unparsable")).alias("error"), F.lit(None).cast("string").alias("field")))
    rows = checked.select(
        "source",
        "path",
        "range",
        "place",
        valid.alias("valid"),
        F.when(valid, F.get("records_json", F.lit(0))).alias("record_json"),
        F.when(~valid, F.col("element")).alias("element"),
        F.when(~valid, F.coalesce(F.get("record_errors", F.lit(0)), whole)).alias("errors"),
    )
    rows.write.partitionBy("valid").parquet(target)
    stored = files.sparkSession.read.schema(rows.schema).parquet(target)
    before = Window.partitionBy("path").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored.groupBy("path", "range").agg(F.count(F.lit(1)).alias("n"))
    first = counts.select("path", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    placed = stored.join(broadcast_if_small(first), ["path", "range"])
    return placed.select("source", "path", (F.col("first") + F.col("place")).alias("pos"), "valid", "record_json", "element", "errors")
