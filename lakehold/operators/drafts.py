"""Drafting record schemas for sources that have none, from the files they delivered.

Every JSON object and CSV header is read once. Tasks count per field which kinds of values it
holds, so what is shuffled grows with the number of fields, not of records.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehold.functions import lineage as L
from lakehold.operators.schemas import RecordSchema, parse_schema
from lakehold.sources import records as R
from lakehold.sources.landing import file_versions

KINDS = {bool: "boolean", str: "string", dict: "record", list: "array", float: "double"}


def _count_fields(record: dict, level: str, counts: Counter) -> None:
    """Count the objects of each level and the kinds of their fields' values, under JSON Pointers."""
    counts[level, "object"] += 1
    for name, value in record.items():
        path = f"{level}/{name.replace('~', '~0').replace('/', '~1')}"
        if isinstance(value, dict):
            _count_fields(value, path, counts)
        kind = "int" if type(value) is int and -(2**31) <= value < 2**31 else KINDS.get(type(value), "double")
        counts[path, "null" if value is None else kind] += 1


def _field_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    whole = lambda digits: int(digits) if len(digits) < 12 else float(digits)
    for batch in batches:
        counts: dict[str, Counter] = {}
        for source, text in zip(batch["source"].to_pylist(), batch["element"].to_pylist(), strict=True):
            _count_fields(json.loads(text, parse_int=whole, strict=False), "", counts.setdefault(source, Counter()))
        rows = [(source, *key, n) for source, found in counts.items() for key, n in found.items()]
        names = ["source", "field_path", "kind", "n"]
        types = [pa.string(), pa.string(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)


def draft_fields(landing: DataFrame, schemas: DataFrame) -> DataFrame:
    """(source, field_path, type, required) of every field of sources without a schema.

    Read are all versions of csv and json files directly in the source's folder; JSON files count
    if they hold one array of objects. ``field_path`` is a JSON Pointer. Fields whose values differ
    in kind, or are arrays, are ``mixed`` and come without nested fields. A field is required if
    every object at its level has a value for it and no CSV file has to do without.
    """
    parts, text = L.path_segments(F.col("path")), R.decoded_text(F.col("content"))
    files = file_versions(landing).withColumn("source", F.element_at(parts, 1)).withColumn("format", L.format_of(L.file_name(F.col("path"))))
    files = files.filter((F.size(parts) == 2) & F.col("format").isin("json", "csv")).join(schemas.select("source").distinct(), "source", "left_anti")
    objects = F.when(R.all_objects(R.json_objects(R.variant_array(text))), R.json_elements(text))
    elements = files.filter("format = 'json'").select("source", F.explode(objects).alias("element"))
    header = files.filter("format = 'csv'").select("source", F.explode(R.csv_header(R.csv_records(text))).alias("name"))
    pointer = F.concat(F.lit("/"), F.replace(F.replace("name", F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")))
    columns = header.select("source", pointer.alias("field_path"), F.lit("csv").alias("kind"), F.lit(1).cast("long").alias("n"))
    counts = elements.mapInArrow(_field_counts, "source string, field_path string, kind string, n long").unionByName(columns)
    number = lambda *kinds: F.coalesce(F.sum(F.when(F.col("kind").isin(*kinds), F.col("n"))), F.lit(0))
    fields = counts.groupBy("source", "field_path").agg(
        number("object").alias("objects"),
        number("csv").alias("columns"),
        number("boolean", "string", "record", "array", "int", "double").alias("values"),
        F.collect_set(F.when(~F.col("kind").isin("object", "null"), F.col("kind"))).alias("kinds"),
    )
    kinds = F.array_sort(F.when(F.array_contains("kinds", "double"), F.array_remove("kinds", "int")).otherwise(F.col("kinds")))
    only = F.when(F.array_contains(kinds, "csv"), F.array_union(F.array_remove(kinds, "csv"), F.array(F.lit("string")))).otherwise(kinds)
    # A field that only ever held null in JSON counts as a string there.
    kind = F.when(F.size(only) == 0, "string").when((F.size(only) > 1) | F.array_contains(only, "array"), "mixed").otherwise(F.get(only, F.lit(0)))
    fields = fields.withColumn("type", kind).withColumn("level", F.regexp_replace("field_path", "/[^/]*$", "")).checkpoint()
    levels = fields.filter("objects > 0").select("source", F.col("field_path").alias("level"), F.col("objects").alias("all"))
    tabular = fields.filter("columns > 0").select("source").distinct().withColumn("tabular", F.lit(True))
    drafted = fields.filter("field_path != ''").join(levels, ["source", "level"], "left").join(tabular, "source", "left")
    required = (F.col("values") == F.col("all")) & ~((F.col("level") == "") & F.coalesce("tabular", F.lit(False)))
    mixed = fields.filter("type = 'mixed'").select(F.col("source").alias("of"), F.concat("field_path", F.lit("/")).alias("above"))
    below = (F.col("source") == F.col("of")) & F.col("field_path").startswith(F.col("above"))
    return drafted.join(mixed, below, "left_anti").select("source", "field_path", "type", F.coalesce(required, F.lit(False)).alias("required"))


def draft_registry(fields: DataFrame) -> dict[str, RecordSchema]:
    """The drafts as record schemas; sources with mixed fields, which no schema can state, are left out."""
    drafts: dict[str, dict] = {}
    mixed = set()
    for r in sorted(fields.collect(), key=lambda r: (r.source, r.field_path.split("/"))):
        *above, name = (p.replace("~1", "/").replace("~0", "~") for p in r.field_path.split("/")[1:])
        record = drafts.setdefault(r.source, {"type": "record", "name": "record", "fields": []})
        for step in above:
            kind = next(f["type"] for f in record["fields"] if f["name"] == step)
            record = kind[0] if isinstance(kind, list) else kind
        nested = {"type": "record", "name": "_".join([*above, name]), "fields": []}
        kind = nested if r.type == "record" else r.type
        record["fields"].append({"name": name, "type": kind if r.required else [kind, "null"]})
        mixed |= {r.source} if r.type == "mixed" else set()
    return {s: parse_schema(s, "", json.dumps(d, ensure_ascii=False)) for s, d in drafts.items() if s not in mixed}
