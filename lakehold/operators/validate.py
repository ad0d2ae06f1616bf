"""Strict record validation and projection onto a source schema (native expressions).

Rules, per record and at every nesting level:

* a nullable field absent or null passes; a required one is ``missing_required``;
* a key the schema doesn't declare at that level is ``undeclared_field`` (exact,
  case-sensitive names);
* ``int`` takes JSON integers within 32 bits, ``long`` any JSON integer,
  ``float``/``double`` any number, ``string`` only strings, ``boolean`` only
  booleans; anything else is ``bad_type``; nested records are checked recursively;
* CSV rows bind values by header name; a row longer than the header is
  ``too_many_values``; short rows pad with null; empty fields stay ``""``.

A file is ``unparsable`` when it should be JSON and is not UTF-8 holding one array
of objects, or should be CSV and is not UTF-8. Other formats are valid only when
empty (``not_empty_other_format``).

The expressions are generated per distinct schema from the (small) registry and
selected per row with ``CASE schema_id``; they run inside ``transform`` over a
file's record array, so validation needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehold.operators.schemas import MAX_REGISTRY_ROWS, Field, RecordSchema, schema_groups
from lakehold.sources import records as R

ERROR_TYPE = "array<struct<error:string,field:string>>"


def _err(kind: str, field: Column | str | None) -> Column:
    f = F.lit(field) if isinstance(field, str) or field is None else field
    return F.struct(F.lit(kind).alias("error"), f.cast("string").alias("field"))


def _variant_type_ok(v: Column, ftype: str) -> Column:
    t = F.schema_of_variant(v)
    if ftype in ("string", "bytes"):
        return t == "STRING"
    if ftype == "int":
        return (t == "BIGINT") & F.try_variant_get(v, "$", "int").isNotNull()
    if ftype == "long":
        return t == "BIGINT"
    if ftype in ("float", "double"):
        return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    if ftype == "boolean":
        return t == "BOOLEAN"
    if ftype == "null":
        return F.lit(False)
    raise ValueError(ftype)


def _absent(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def aligned(m: Column, fields: tuple[Field, ...]) -> Column:
    """A JSON object (map<string,variant>) as struct(values in schema order, undeclared keys).

    Each field is looked up once here; the checks and the projection then take it by position.
    """
    names = F.array(*[F.lit(f.name) for f in fields]) if fields else F.array().cast("array<string>")
    return F.struct(
        F.transform(names, lambda n: F.try_element_at(m, n)).alias("values"),
        F.array_except(F.map_keys(m), names).alias("extra"),
    )


def json_record_errors(r: Column, fields: tuple[Field, ...], prefix: str = "") -> Column:
    """array<struct<error, field>> of one ``aligned`` JSON object."""
    parts: list[Column] = []
    own: list[Column] = []  # checks of neighbouring fields share one array
    for i, f in enumerate(fields):
        path = prefix + f.name
        v = F.get(r["values"], F.lit(i))
        missing = None if f.nullable else _err("missing_required", path)
        if f.type == "record":
            sub = v.try_cast("map<string,variant>")
            own.append(F.when(_absent(v), missing).when(sub.isNull(), _err("bad_type", path)))
            inner = R.computed_once(aligned(sub, f.fields), lambda x: json_record_errors(x, f.fields, path + "."))
            parts += [F.array(*own), F.when(sub.isNotNull(), inner).otherwise(F.array().cast(ERROR_TYPE))]
            own = []
        else:
            own.append(F.when(_absent(v), missing).when(~_variant_type_ok(v, f.type), _err("bad_type", path)))
    if own:
        parts.append(F.array(*own))
    parts.append(F.transform(r["extra"], lambda k: _err("undeclared_field", F.concat(F.lit(prefix), k))))
    return F.filter(F.concat(*parts), lambda e: e.isNotNull())


# Largest finite 32-bit and 64-bit floating point values.
FLOAT_MAX = 3.4028234663852886e38
DOUBLE_MAX = 1.7976931348623157e308


def _finite(v: Column, largest: float) -> Column:
    """Numbers beyond the type's range become its largest value: neither JSON nor the checks know infinity."""
    return F.when(v > largest, F.lit(largest)).when(v < -largest, F.lit(-largest)).otherwise(v)


def _variant_value(v: Column, ftype: str) -> Column:
    if ftype in ("string", "bytes"):
        return F.try_variant_get(v, "$", "string")
    if ftype == "int":
        return F.try_variant_get(v, "$", "int")
    if ftype == "long":
        return F.try_variant_get(v, "$", "bigint")
    if ftype == "float":
        # Narrow to 32 bits, shown as a double.
        return _finite(F.try_variant_get(v, "$", "float").cast("double"), FLOAT_MAX)
    if ftype == "double":
        return _finite(F.try_variant_get(v, "$", "double"), DOUBLE_MAX)
    if ftype == "boolean":
        return F.try_variant_get(v, "$", "boolean")
    return F.lit(None)


def json_conform(r: Column, fields: tuple[Field, ...]) -> Column:
    """An ``aligned`` record as a struct with exactly the schema's fields in schema order."""
    cols = []
    for i, f in enumerate(fields):
        v = F.get(r["values"], F.lit(i))
        if f.type == "record":
            sub = v.try_cast("map<string,variant>")
            inner = R.computed_once(aligned(sub, f.fields), lambda x: json_conform(x, f.fields))
            cols.append(F.when(sub.isNotNull(), inner).alias(f.name))
        else:
            cols.append(_variant_value(v, f.type).alias(f.name))
    return F.struct(*cols)


def _csv_value(header: Column, values: Column, name: str) -> Column:
    idx = F.array_position(header, F.lit(name)).cast("int")
    return F.when(idx > 0, F.try_element_at(values, idx))


def csv_record_errors(header: Column, values: Column, fields: tuple[Field, ...]) -> Column:
    parts: list[Column] = []
    for f in fields:
        v = _csv_value(header, values, f.name)
        missing = None if f.nullable else _err("missing_required", f.name)
        bad = None if f.type in ("string", "bytes") else _err("bad_type", f.name)
        parts.append(F.array(F.when(v.isNull(), missing).otherwise(bad)))
    names = F.array(*[F.lit(f.name) for f in fields])
    parts.append(F.transform(F.array_except(header, names), lambda k: _err("undeclared_field", k)))
    parts.append(F.array(F.when(F.size(values) > F.size(header), _err("too_many_values", None))))
    return F.filter(F.concat(*parts), lambda e: e.isNotNull())


def csv_conform(header: Column, values: Column, fields: tuple[Field, ...]) -> Column:
    cols = []
    for f in fields:
        v = _csv_value(header, values, f.name)
        cols.append((v if f.type in ("string", "bytes") else F.lit(None)).alias(f.name))
    return F.struct(*cols)


def _to_json(c: Column) -> Column:
    return F.to_json(c, {"ignoreNullFields": "false"})


def _switch(schema_id: Column, branches: dict[int, Column], default: Column | None = None) -> Column:
    out = None
    for sid, expr in branches.items():
        out = F.when(schema_id == sid, expr) if out is None else out.when(schema_id == sid, expr)
    if out is None:
        return default if default is not None else F.lit(None)
    return out.otherwise(default) if default is not None else out


def schema_id_column(source: Column, registry: dict[str, RecordSchema]) -> Column:
    """The registry's schema group of each source (null without a schema)."""
    if len(registry) > MAX_REGISTRY_ROWS:
        raise ValueError("schema registry too large")
    groups = schema_groups(registry)
    out = None
    for src, sid in groups.items():
        out = F.when(source == src, F.lit(sid)) if out is None else out.when(source == src, F.lit(sid))
    return out if out is not None else F.lit(None).cast("int")


def _fields_by_group(registry: dict[str, RecordSchema]) -> dict[int, tuple[Field, ...]]:
    groups = schema_groups(registry)
    return {sid: registry[src].fields for src, sid in groups.items()}


_COMPILED: dict = {}


def _compiled(registry: dict[str, RecordSchema]) -> tuple[Column, Column, Column, Column, Column]:
    """The per-record check and projection expressions of a registry, built once per session.

    Building thousands of column objects costs seconds of driver time, and the
    registry doesn't change between runs, so the expressions are cached.
    """
    from pyspark import SparkContext

    key = (id(SparkContext._active_spark_context), tuple(sorted(registry.items())))
    if key in _COMPILED:
        return _COMPILED[key]
    by_group = _fields_by_group(registry)
    sid_col = F.col("schema_id")
    json_recs = _switch(sid_col, {k: F.transform("_maps", lambda m: aligned(m, f)) for k, f in by_group.items()})
    json_errs = _switch(sid_col, {k: F.transform("_recs", lambda r: json_record_errors(r, f)) for k, f in by_group.items()})
    json_conf = _switch(sid_col, {k: F.transform("_recs", lambda r: _to_json(json_conform(r, f))) for k, f in by_group.items()})
    # The header rides along each row through zip_with: a column referenced from inside a
    # lambda body would be inlined there by the optimizer and re-parsed for every row.
    hdr_each = F.array_repeat(F.col("_hdr"), F.size("_rows"))
    csv_errs = F.zip_with(
        F.col("_rows"),
        hdr_each,
        lambda r, h: _switch(sid_col, {k: csv_record_errors(h, r, f) for k, f in by_group.items()}),
    )
    csv_conf = F.zip_with(
        F.col("_rows"),
        hdr_each,
        lambda r, h: _switch(sid_col, {k: _to_json(csv_conform(h, r, f)) for k, f in by_group.items()}),
    )
    _COMPILED[key] = (json_recs, json_errs, json_conf, csv_errs, csv_conf)
    return _COMPILED[key]


def validate_files(files: DataFrame, registry: dict[str, RecordSchema], schema_source: str = "source") -> DataFrame:
    """Validate and conform file versions of schema-bound sources, one row per file.

    ``files`` needs ``content`` (binary), ``file_format`` and ``n_bytes`` plus the
    column naming the source whose schema applies. Adds ``schema_id``,
    ``n_records``, ``valid``, ``first_error``, ``file_error`` (file-level error),
    ``record_errors`` (per record arrays of (error, field)) and ``records_json``
    (conformed records as JSON text, for valid files).
    """
    sid = schema_id_column(F.col(schema_source), registry)
    text = R.decoded_text(F.col("content"))
    fmt = F.col("file_format")

    df = files.withColumn("schema_id", sid).withColumn("_text", text)
    is_json = fmt == "json"
    is_csv = fmt == "csv"

    maps = R.json_objects(R.variant_array(F.col("_text")))
    df = df.withColumn("_maps", F.when(is_json, maps))
    recs = R.csv_records(F.col("_text"))
    df = df.withColumn("_csv", F.when(is_csv & F.col("_text").isNotNull(), recs))
    df = R.materialize(df)  # the steps below use the parsed records several times
    df = df.withColumn("_hdr", F.coalesce(R.csv_header(F.col("_csv")), F.array().cast("array<string>")))
    df = df.withColumn("_rows", F.coalesce(R.csv_rows(F.col("_csv")), F.array().cast("array<array<string>>")))

    json_ok = F.col("_maps").isNotNull() & R.all_objects(F.col("_maps"))
    file_error = (
        F.when(is_json & ~json_ok, F.lit("unparsable"))
        .when(is_csv & F.col("_text").isNull(), F.lit("unparsable"))
        .when(~is_json & ~is_csv & (F.col("n_bytes") > 0), F.lit("not_empty_other_format"))
    )
    json_recs, json_errs, json_conf, csv_errs, csv_conf = _compiled(registry)
    df = df.withColumn("file_error", file_error)
    ok = F.col("file_error").isNull()
    df = R.materialize(df.withColumn("_recs", F.when(ok & is_json, json_recs)).withColumn("_n", F.size("_maps")).drop("_maps"))

    df = df.withColumn(
        "record_errors",
        F.when(ok & is_json, json_errs).when(ok & is_csv, csv_errs).when(ok, F.array().cast(f"array<{ERROR_TYPE}>")),
    )
    df = df.withColumn(
        "n_records",
        F.when(ok & is_json, F.col("_n")).when(ok & is_csv, F.size("_rows")).when(ok, F.lit(0)).cast("bigint"),
    )
    df = R.materialize(df)
    first_bad = F.filter(F.col("record_errors"), lambda e: F.size(e) > 0)
    df = df.withColumn(
        "first_error",
        F.coalesce(F.col("file_error"), F.try_element_at(F.try_element_at(first_bad, F.lit(1)), F.lit(1))["error"]),
    )
    df = df.withColumn("valid", F.col("first_error").isNull())
    df = df.withColumn(
        "records_json",
        F.when(F.col("valid") & is_json, json_conf)
        .when(F.col("valid") & is_csv, csv_conf)
        .when(F.col("valid"), F.array().cast("array<string>")),
    )
    return df.drop("_text", "_n", "_recs", "_csv", "_hdr", "_rows")


def error_rows(validated: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (file, record, offending field); file-level errors have null pos and field."""
    per_record = (
        validated.filter(F.col("file_error").isNull())
        .select(*keys, F.posexplode("record_errors").alias("pos", "errs"))
        .select(*keys, F.col("pos").cast("bigint").alias("pos"), F.explode("errs").alias("e"))
        .select(*keys, "pos", F.col("e.error").alias("error"), F.col("e.field").alias("field"))
    )
    per_file = validated.filter(F.col("file_error").isNotNull()).select(
        *keys,
        F.lit(None).cast("bigint").alias("pos"),
        F.col("file_error").alias("error"),
        F.lit(None).cast("string").alias("field"),
    )
    return per_record.unionByName(per_file)


def validate_record_texts(texts: Column, schema: RecordSchema) -> Column:
    """Validate an array of JSON record texts in place: struct(errors, n_bad, records_json).

    ``errors`` holds one array of (error, field) per record; a record that is not
    an object is a ``bad_type`` of the whole record. ``records_json`` holds the
    conformed records.
    """
    maps = F.transform(texts, lambda t: F.try_parse_json(t).try_cast("map<string,variant>"))
    errs = F.transform(
        maps,
        lambda m: F.when(m.isNull(), F.array(_err("bad_type", None))).otherwise(
            R.computed_once(aligned(m, schema.fields), lambda r: json_record_errors(r, schema.fields))
        ),
    )
    conformed = F.transform(maps, lambda m: R.computed_once(aligned(m, schema.fields), lambda r: _to_json(json_conform(r, schema.fields))))
    n_bad = F.size(F.filter(errs, lambda e: F.size(e) > 0))
    return F.struct(errs.alias("errors"), n_bad.alias("n_bad"), conformed.alias("records_json"))
