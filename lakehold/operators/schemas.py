"""The per-source schema registry.

A registry row binds a record schema (Avro-style JSON: ``{"type": "record",
"fields": [{"name", "type"}]}``) to a source folder by exact name. The registry is
small and does not grow with the data, so it is collected once to the driver to
build native validation and projection expressions; the records themselves never
leave the executors.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The registry is broadcast and compiled into expressions; refuse anything larger.
MAX_REGISTRY_ROWS = 10_000

# Reference SQL (DuckDB, tables as views) for binding schemas to landing paths.
SCHEMA_BINDING_SQL = """
WITH p AS (SELECT DISTINCT path, split_part(path, '/', 1) AS source FROM landing_files)
SELECT p.path, p.source, s.source IS NOT NULL AS has_schema, s.declared_format,
       json_array_length(json_extract(s.schema_json, '$.fields'))::BIGINT AS n_fields
FROM p LEFT JOIN source_schemas s ON s.source = p.source
"""

PRIMITIVES = ("string", "int", "long", "float", "double", "boolean", "bytes", "null")


@dataclass(frozen=True)
class Field:
    name: str
    type: str  # a primitive name or "record"
    nullable: bool
    fields: tuple = field(default=())  # sub-fields when type == "record"


@dataclass(frozen=True)
class RecordSchema:
    source: str
    declared_format: str
    schema_json: str
    fields: tuple

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    def fields_json(self) -> str:
        return json.dumps(json.loads(self.schema_json)["fields"], ensure_ascii=False)


def _parse_type(t) -> tuple[str, bool, tuple]:
    """Return (type name, nullable, sub-fields) of an Avro-style type declaration."""
    if isinstance(t, list):
        non_null = [x for x in t if x != "null"]
        nullable = len(non_null) < len(t)
        if len(non_null) != 1:
            raise ValueError(f"unsupported union {t!r}")
        name, _, sub = _parse_type(non_null[0])
        return name, nullable, sub
    if isinstance(t, dict):
        if t.get("type") == "record":
            return "record", False, tuple(_parse_fields(t["fields"]))
        return _parse_type(t.get("type"))
    if t in PRIMITIVES:
        return t, t == "null", ()
    raise ValueError(f"unsupported type {t!r}")


def _parse_fields(fields) -> list[Field]:
    out = []
    for f in fields:
        name, nullable, sub = _parse_type(f["type"])
        out.append(Field(f["name"], name, nullable, sub))
    return out


def parse_schema(source: str, declared_format: str, schema_json: str) -> RecordSchema:
    doc = json.loads(schema_json)
    return RecordSchema(source, declared_format, schema_json, tuple(_parse_fields(doc["fields"])))


def load_registry(schemas: DataFrame) -> dict[str, RecordSchema]:
    """Collect the (small, bounded) schema registry: source -> parsed schema."""
    n = schemas.count()
    if n > MAX_REGISTRY_ROWS:
        raise ValueError(f"schema registry has {n} rows; at most {MAX_REGISTRY_ROWS} are supported")
    rows = schemas.select("source", "declared_format", "schema_json").collect()
    return {r.source: parse_schema(r.source, r.declared_format, r.schema_json) for r in rows}


def schema_groups(registry: dict[str, RecordSchema]) -> dict[str, int]:
    """Map each source to the id of its distinct field list, so equal schemas share expressions."""
    ids: dict[tuple, int] = {}
    out = {}
    for src, s in sorted(registry.items()):
        out[src] = ids.setdefault(s.fields, len(ids))
    return out


def registry_frame(spark, registry: dict[str, RecordSchema]) -> DataFrame:
    """The registry as a small DataFrame: source, declared_format, n_fields, fields_json, schema_id."""
    groups = schema_groups(registry)
    rows = [
        (s.source, s.declared_format, len(s.fields), s.fields_json(), groups[s.source], s.schema_json)
        for s in registry.values()
    ]
    return spark.createDataFrame(
        rows,
        "source string, declared_format string, n_fields bigint, fields_json string, schema_id int, schema_json string",
    )


def bind_source_schema(listing: DataFrame, schemas: DataFrame) -> DataFrame:
    """Attach to each distinct landing path the schema named after its first path segment."""
    n = schemas.count()
    reg = schemas.select(
        F.col("source").alias("_src"),
        "declared_format",
        F.json_array_length(F.get_json_object("schema_json", "$.fields")).cast("bigint").alias("n_fields"),
    )
    if n <= MAX_REGISTRY_ROWS:
        reg = F.broadcast(reg)
    paths = listing.select("path").distinct().withColumn("source", F.split_part("path", F.lit("/"), F.lit(1)))
    return (
        paths.join(reg, paths.source == reg._src, "left")
        .select(
            "path",
            "source",
            F.col("_src").isNotNull().alias("has_schema"),
            "declared_format",
            "n_fields",
        )
    )
