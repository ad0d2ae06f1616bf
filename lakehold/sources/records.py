"""Record extraction from landing file contents, as native column expressions.

A landing file version is one row holding its bytes. These helpers turn the bytes
into arrays of records inside that row (no shuffle): JSON through Spark's JSON reader,
one variant per element; CSV through two regular expressions (records, then fields) that
follow RFC 4180 quoting; text through a line split. A file is one Spark value, which
Spark limits to 2 GB.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A CSV field is quoted only when it starts with a quote: then it runs to the closing quote
# ("" stands for one quote, line breaks are text) and keeps what follows up to the next
# comma. Without a closing quote it runs to the end. Elsewhere a quote is an ordinary character.
CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"?+)?+[^,\r\n]*+'
# A CSV record: fields between commas. Blank lines match nothing.
CSV_RECORD_RE = rf"(?=[^\r\n]){CSV_FIELD}(?:,{CSV_FIELD})*+"
CSV_FIELD_RE = rf"(?<=^|,)({CSV_FIELD})"
# A quoted field: the quoted part and any text after it.
CSV_QUOTED_RE = r'(?s)^"([^"]*+(?:""[^"]*+)*+)(?:"(.*))?$'
# A number that no text holds by chance.
SEAL = 7046029254386353131
# Line terminators of text files.
LINE_BREAK_RE = r"\r\n|\r|\n"


def decoded_text(content: Column) -> Column:
    """The content as a string, or null when the bytes are not valid UTF-8."""
    s = content.cast("string")
    return F.when(F.is_valid_utf8(s), s)


def sha256_hex(content: Column) -> Column:
    return F.sha2(content, 256)


def computed_once(value: Column, step: Callable[[Column], Column]) -> Column:
    """``step(value)``, with the value computed once however often the step uses it."""
    return F.get(F.transform(F.array(value), step), F.lit(0))


def materialize(df: DataFrame) -> DataFrame:
    """Compute each column once per row before the next step uses it.

    Projections are collapsed by the optimizer, which copies a column's whole
    expression into every place that uses it (including lambda bodies, where it
    then runs once per array element). A one-row generator is a boundary that
    projections are not merged across, so parsed arrays are built once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


# ---------------------------------------------------------------- JSON arrays


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let objects repeat a key, the last value counting, as most JSON parsers do. Spark's default is to reject them."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_elements(text: Column) -> Column:
    """Elements of a JSON array document as JSON text, or null when it isn't one.

    The JSON reader copies each element's tokens, so ``2`` and ``2.0`` stay apart.
    String elements are re-quoted from the variant.
    """
    texts = F.from_json(text, "array<string>")
    element = lambda v, t: F.when(F.schema_of_variant(v) == "STRING", F.to_json(v)).when(t.isNull(), F.lit("null")).otherwise(t)
    return computed_once(variant_array(text), lambda arr: F.when(arr.isNotNull(), F.zip_with(arr, texts, element)))


def variant_array(text: Column) -> Column:
    """array<variant> of a document holding exactly one JSON array; null otherwise.

    Each element becomes a variant of its own, so only single records, not whole files,
    must fit in one.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    wrapped = F.from_json(with_seal(text), "array<array<variant>>", strict)
    seal = lambda w: F.try_variant_get(F.get(F.get(w, F.lit(1)), F.lit(0)), "$", "bigint")
    return computed_once(wrapped, lambda w: F.when((F.size(w) == 2) & (seal(w) == SEAL), F.get(w, F.lit(0))))


def with_seal(text: Column) -> Column:
    """``[text, [SEAL]]``, to tell whether a text is one JSON value and nothing more.

    The JSON reader stops after the first complete value. A stray bracket in the text closes the
    outer array early, and then the seal isn't found where it should be.
    """
    return F.concat(F.lit("["), text, F.lit(f",[{SEAL}]]"))


def json_objects(arr: Column) -> Column:
    """array<map<string,variant>>: each element as an object map (null for non-objects)."""
    return F.transform(arr, lambda e: e.try_cast("map<string,variant>"))


def only_objects(maps: Column) -> Column:
    """The object maps without the nulls that stand for other elements."""
    return F.filter(maps, lambda m: m.isNotNull())


def all_objects(maps: Column) -> Column:
    return F.forall(maps, lambda m: m.isNotNull())


# ---------------------------------------------------------------- CSV


def _unquote(f: Column) -> Column:
    inner = F.regexp_replace(F.regexp_extract(f, CSV_QUOTED_RE, 1), '""', '"')
    return F.when(f.rlike(CSV_QUOTED_RE), F.concat(inner, F.regexp_extract(f, CSV_QUOTED_RE, 2))).otherwise(f)


def csv_fields(line: Column) -> Column:
    return F.transform(F.regexp_extract_all(line, F.lit(CSV_FIELD_RE), F.lit(1)), _unquote)


def csv_records(text: Column) -> Column:
    """array<array<string>> of all records, header first; blank lines are skipped."""
    return F.transform(F.regexp_extract_all(text, F.lit(CSV_RECORD_RE), F.lit(0)), csv_fields)


def csv_header(recs: Column) -> Column:
    return F.try_element_at(recs, F.lit(1))


def csv_rows(recs: Column) -> Column:
    return F.when(F.size(recs) > 1, F.slice(recs, 2, F.size(recs))).otherwise(
        F.array().cast("array<array<string>>")
    )


def csv_cells(header: Column, values: Column) -> Column:
    """array<struct<field_pos, field, value>> binding each value to its header name.

    Values beyond the header get a null field; header names beyond a short row
    get a null value. Empty fields stay ``""``.
    """
    n = F.greatest(F.size(header), F.size(values))
    positions = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(
        positions,
        lambda i: F.struct(
            i.cast("bigint").alias("field_pos"),
            F.try_element_at(header, i + 1).alias("field"),
            F.try_element_at(values, i + 1).alias("value"),
        ),
    )


# ---------------------------------------------------------------- text


def text_lines(text: Column) -> Column:
    """Lines split at LF, CRLF or CR; a final terminator starts no extra line."""
    parts = F.split(text, LINE_BREAK_RE, -1)
    return F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
