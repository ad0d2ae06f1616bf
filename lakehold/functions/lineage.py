"""Column expressions for file lineage, version stamps, staged names and row keys.

Every function here returns a native Spark ``Column`` so the work stays inside
whole-stage code generation; nothing is evaluated in Python.

Conventions (shared by staging, promotion and the archive):

* ``stem`` is the file name up to its first dot (the whole name without a dot).
* ``file_format`` is the text after the last dot, case kept, ``""`` without a dot.
* ``D``/``H`` are ``yyyy-MM-dd`` / ``HH-mm-ss`` of the modification time truncated
  to the second, always in UTC whatever the session time zone.
* typed staged name ``source%format%stem%D%H.avro``; raw staged name
  ``parent%stem%D%H.format``; archive row key ``source$format$stem$DTH``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_SEP = "%"
KEY_SEP = "$"

# Reference SQL (DuckDB, tables as views) for lineage, stamps and names over landing_files.
FILE_LINEAGE_SQL = """
WITH p AS (SELECT DISTINCT path, string_split(path, '/') AS segs FROM landing_files)
SELECT path, segs[-2] AS source, segs[1] AS top_source, segs[-1] AS file_name,
       split_part(segs[-1], '.', 1) AS stem,
       CASE WHEN contains(segs[-1], '.') THEN string_split(segs[-1], '.')[-1] ELSE '' END AS file_format
FROM p
"""

VERSION_STAMP_SQL = """
SELECT DISTINCT modified_at, date_trunc('second', modified_at) AS version_ts,
       strftime(modified_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS date_part,
       strftime(modified_at AT TIME ZONE 'UTC', '%H-%M-%S') AS time_part
FROM landing_files
"""

STAGED_NAMES_SQL = """
WITH p AS (
  SELECT DISTINCT path, modified_at, string_split(path, '/') AS segs,
         strftime(modified_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS d,
         strftime(modified_at AT TIME ZONE 'UTC', '%H-%M-%S') AS h
  FROM landing_files),
q AS (
  SELECT *, split_part(segs[-1], '.', 1) AS stem,
         CASE WHEN contains(segs[-1], '.') THEN string_split(segs[-1], '.')[-1] ELSE '' END AS fmt
  FROM p)
SELECT path, modified_at,
       CASE WHEN len(segs) = 2 THEN concat_ws('%', segs[1], fmt, stem, d, h) || '.avro' END AS typed_name,
       concat_ws('%', segs[-2], stem, d, h) || CASE WHEN fmt = '' THEN '' ELSE '.' || fmt END AS raw_name
FROM q
"""


def path_segments(path: Column) -> Column:
    return F.split(path, "/")


def file_name(path: Column) -> Column:
    return F.element_at(path_segments(path), -1)


def parent_folder(path: Column) -> Column:
    """Immediate parent folder of the file (``images/2023/a.jpg`` -> ``2023``)."""
    segs = path_segments(path)
    return F.when(F.size(segs) >= 2, F.element_at(segs, -2))


def top_folder(path: Column) -> Column:
    """First path segment: the landing source folder."""
    return F.element_at(path_segments(path), 1)


def path_depth(path: Column) -> Column:
    return F.size(path_segments(path))


def stem_of(name: Column) -> Column:
    return F.substring_index(name, ".", 1)


def format_of(name: Column) -> Column:
    return F.when(F.instr(name, ".") > 0, F.substring_index(name, ".", -1)).otherwise(F.lit(""))


def version_second(ts: Column) -> Column:
    """Modification time truncated (not rounded) to the second, zone independent."""
    return F.timestamp_seconds(F.unix_seconds(ts))


def _utc_wall_clock(ts: Column) -> Column:
    # A TIMESTAMP_NTZ holding the UTC wall clock, so date_format ignores the session zone.
    return F.timestamp_add("SECOND", F.unix_seconds(ts), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def date_part(ts: Column) -> Column:
    return F.date_format(_utc_wall_clock(ts), "yyyy-MM-dd")


def time_part(ts: Column) -> Column:
    return F.date_format(_utc_wall_clock(ts), "HH-mm-ss")


def version_stamp(ts: Column) -> Column:
    """``<D>T<H>`` as used in archive row keys."""
    return F.concat(date_part(ts), F.lit("T"), time_part(ts))


def typed_staged_name(source: Column, fmt: Column, stem: Column, ts: Column) -> Column:
    return F.concat(F.concat_ws(NAME_SEP, source, fmt, stem, date_part(ts), time_part(ts)), F.lit(".avro"))


def raw_staged_name(source: Column, stem: Column, fmt: Column, ts: Column) -> Column:
    base = F.concat_ws(NAME_SEP, source, stem, date_part(ts), time_part(ts))
    return F.when(fmt == "", base).otherwise(F.concat(base, F.lit("."), fmt))


def api_typed_name(source: Column, stem: Column) -> Column:
    return F.concat(F.concat_ws(NAME_SEP, source, F.lit("json"), stem), F.lit(".avro"))


def api_raw_name(source: Column, stem: Column) -> Column:
    return F.concat(F.concat_ws(NAME_SEP, source, stem), F.lit(".json"))


def row_key(source: Column, fmt: Column, stem: Column, ts: Column) -> Column:
    return F.concat_ws(KEY_SEP, source, fmt, stem, version_stamp(ts))


def with_lineage(df, path_col: str = "path", ts_col: str = "modified_at"):
    """Add source/top_source/file_name/stem/file_format/version columns and both staged names."""
    p = F.col(path_col)
    out = (
        df.withColumn("file_name", file_name(p))
        .withColumn("source", parent_folder(p))
        .withColumn("top_source", top_folder(p))
        .withColumn("is_direct", path_depth(p) == 2)
        .withColumn("stem", stem_of(F.col("file_name")))
        .withColumn("file_format", format_of(F.col("file_name")))
    )
    if ts_col is not None:
        ts = F.col(ts_col)
        out = out.withColumn("version_ts", version_second(ts)).withColumn(
            "typed_name",
            F.when(
                F.col("is_direct"),
                typed_staged_name(F.col("top_source"), F.col("file_format"), F.col("stem"), ts),
            ),
        ).withColumn(
            "raw_name", raw_staged_name(F.col("source"), F.col("stem"), F.col("file_format"), ts)
        )
    return out


def parse_staged_name(name: Column) -> Column:
    """Parse a staged name back into a struct of (valid, kind, source, file_format, stem, version_ts).

    ``.avro`` with 5 parts is a typed file, with 3 parts a typed API file; otherwise
    4 parts is a raw file (the last part is ``H`` plus an optional ``.format``) and
    2 parts a raw API file. Any other shape, or a stamp that doesn't parse, is invalid.
    """
    parts = F.split(name, "%", -1)
    n = F.size(parts)
    is_avro = name.endswith(".avro")
    no_ext = F.regexp_replace(name, r"\.avro$", "")
    aparts = F.split(no_ext, "%", -1)

    def part(arr, i):
        return F.try_element_at(arr, F.lit(i))

    last = part(parts, 4)
    raw_h = F.substring_index(last, ".", 1)
    raw_fmt = F.when(F.instr(last, ".") > 0, F.substring(last, F.instr(last, ".") + 1, 1 << 30)).otherwise(
        F.lit("")
    )

    def stamp(d, h):
        # Stamps are UTC wall clocks: build the instant in UTC, whatever the session zone.
        dm = F.regexp_extract(d, r"^(\d{4})-(\d{2})-(\d{2})$", 0) != ""
        hm = F.regexp_extract(h, r"^(\d{2})-(\d{2})-(\d{2})$", 0) != ""
        y, mo, dd = (F.regexp_extract(d, r"^(\d{4})-(\d{2})-(\d{2})$", i).cast("int") for i in (1, 2, 3))
        hh, mi, ss = (F.regexp_extract(h, r"^(\d{2})-(\d{2})-(\d{2})$", i).cast("int") for i in (1, 2, 3))
        made = F.try_make_timestamp(y, mo, dd, hh, mi, ss.cast("decimal(16,6)"), F.lit("UTC"))
        return F.when(dm & hm, made)

    typed_ts = stamp(part(aparts, 4), part(aparts, 5))
    raw_ts = stamp(part(parts, 3), raw_h)
    api_last = part(parts, 2)
    api_stem = F.when(F.instr(api_last, ".") > 0, F.regexp_extract(api_last, r"^(.*)\.[^.]*$", 1)).otherwise(
        api_last
    )
    api_fmt = F.when(F.instr(api_last, ".") > 0, F.substring_index(api_last, ".", -1)).otherwise(F.lit(""))

    shape = (
        F.when(is_avro & (n == 5), F.lit("typed"))
        .when(is_avro & (n == 3), F.lit("typed_api"))
        .when(n == 4, F.lit("raw"))
        .when(n == 2, F.lit("raw_api"))
    )
    ts = F.when(shape == "typed", typed_ts).when(shape == "raw", raw_ts)
    valid = shape.isNotNull() & (shape.isin("typed_api", "raw_api") | ts.isNotNull())
    kind = F.when(shape.startswith("typed"), F.lit("typed")).otherwise(F.lit("raw"))
    source = F.when(shape.startswith("typed"), part(aparts, 1)).otherwise(part(parts, 1))
    fmt = (
        F.when(shape == "typed", part(aparts, 2))
        .when(shape == "typed_api", part(aparts, 2))
        .when(shape == "raw", raw_fmt)
        .otherwise(api_fmt)
    )
    stem = (
        F.when(shape == "typed", part(aparts, 3))
        .when(shape == "typed_api", part(aparts, 3))
        .when(shape == "raw", part(parts, 2))
        .otherwise(api_stem)
    )

    def guard(c):
        return F.when(valid, c)

    return F.struct(
        valid.alias("valid"),
        guard(kind).alias("kind"),
        guard(source).alias("source"),
        guard(fmt).alias("file_format"),
        guard(stem).alias("stem"),
        guard(ts).alias("version_ts"),
    )
