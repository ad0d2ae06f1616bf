"""Web pages as WARC archives: writing them, and reading them back in parallel.

Archives are read in splits, which begin anywhere, and the text that opens a record may also
stand inside a payload. So every place that looks like a record is a candidate, and its
length says where its successor starts. Only what the chain from the start of the file
reaches is a record. Tasks follow the chain inside their split; pointer jumping connects the
splits.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakehold.llm.storage import written

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
REVISIT_BYTES = 100
#: Characters other than ASCII controls that some readers take for line ends, and their codes in URLs.
LINE_MARKS = {"\x85": "%C2%85", "\u2028": "%E2%80%A8", "\u2029": "%E2%80%A9"}


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per page (page_id, url, html) to uncompressed archives in the new folder ``path``.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest page_id
    holds it and the others refer to it. A null html is an empty payload. Rows that repeat
    the smallest id all hold their payload.
    """
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size"))
    keyed = keyed.filter((F.col("size") >= REVISIT_BYTES) & F.col("page_id").isNotNull())
    shared = keyed.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
    shared = written(shared.filter("first < last").withColumnRenamed("digest", "shared"), "payloads")
    revisits = keyed.join(shared, F.col("digest") == F.col("shared")).filter("page_id > first")
    revisits = written(revisits.select(F.col("page_id").alias("revisit"), "first").distinct(), "revisits")

    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    urn = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    old = F.col("revisit").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(html).cast("string"),
        F.lit(END),
    )
    block = F.when(old, http).otherwise(F.concat(http, html))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")
    for mark, code in LINE_MARKS.items():
        url = F.replace(url, F.lit(mark), F.lit(code))
    record = F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(old, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", urn(F.col("page_id"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", url),
        F.when(old, line("WARC-Refers-To", urn(F.col("first")))).otherwise(F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.sha2(html, 256))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    rows = pages.select("page_id", "url", "html").join(revisits, F.col("page_id") == F.col("revisit"), "left")
    rows.select(record).write.option("lineSep", END).text(path)


def _field(head: Column, name: str) -> Column:
    """Value of a header line, or null. Only line feeds end a line (flag d)."""
    return F.nullif(F.regexp_extract(head, rf"(?imd)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut at every MAGIC: (file, split, value), in file order within a split."""
    source = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split")]
    return spark.read.option("lineSep", MAGIC).text(path).select(*source, "value")


def _with_long(df: DataFrame, name: str) -> T.StructType:
    return T.StructType([*df.schema.fields, T.StructField(name, T.LongType())])


def _placed(pieces: DataFrame) -> DataFrame:
    """Add ``place``: where a piece (``size`` bytes and the MAGIC after it) begins within its split's pieces."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, now = 0, None
        for batch in batches:
            places = []
            for source in zip(*(batch[c].to_pylist() for c in ("file", "split", "size")), strict=True):
                at, now = (at if source[:2] == now else 0), source[:2]
                places.append(at)
                at += source[2] + len(MAGIC)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int64())], [*batch.schema.names, "place"])

    return pieces.mapInArrow(place, _with_long(pieces, "place"))


def _leave(table: pa.Table) -> pa.Table:
    """For each candidate of a split, the first successor that lies outside the split."""
    after, leaves = dict(zip(table["at"].to_pylist(), table["next"].to_pylist(), strict=True)), {}
    for at in sorted(after, reverse=True):
        leaves[at] = leaves.get(after[at], after[at])
    return table.append_column("leaves", pa.array([leaves[a] for a in table["at"].to_pylist()], pa.int64()))


def _reject(table: pa.Table) -> pa.Table:
    """Follow a split's chain from ``entry``; return what is no record, and records that hold a MAGIC themselves."""
    rows = {r["at"]: r for r in table.to_pylist()}
    at, reached = next(iter(rows.values()))["entry"], set()
    while at in rows:
        reached.add(at)
        at = rows[at]["next"]
    odd = [r for a, r in rows.items() if a not in reached or r["next"] is None or r["next"] > r["until"]]
    return pa.table(
        {
            "odd_file": pa.array([r["file"] for r in odd], pa.string()),
            "odd_at": pa.array([r["at"] for r in odd], pa.int64()),
            "odd_next": pa.array([r["next"] if r["at"] in reached else None for r in odd], pa.int64()),
        }
    )


def _entries(links: DataFrame) -> DataFrame:
    """Where the chain from each file's start enters each split, by pointer jumping over ``leaves``."""
    reached = links.filter("at = 0").select("file", "at")
    jumps, known = links.select("file", F.col("at").alias("from"), F.col("leaves").alias("to")), reached.count()
    while True:
        met = reached.join(jumps.withColumnRenamed("from", "at"), ["file", "at"]).select("file", F.col("to").alias("at"))
        reached = written(reached.unionAll(met.join(links.select("file", "at"), ["file", "at"], "left_semi")).distinct(), "reached")
        if (now := reached.count()) == known:
            return reached
        known, onward = now, jumps.select("file", F.col("from").alias("to"), F.col("to").alias("onward"))
        jumps = written(jumps.join(onward, ["file", "to"]).select("file", "from", F.col("onward").alias("to")), "jumps")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read uncompressed WARC 1.1 archives: (record_type, record_id, refers_to, url, digest, http, payload).

    ``http`` is the HTTP header inside the record, ``payload`` the bytes after it. Text before
    the first record, damaged records and all that follows them in the file are left out.
    """
    pieces, magic = _pieces(spark, path), len(MAGIC)
    head = F.substring_index("value", END, 1)
    length = _field(head, "Content-Length").try_cast("long")
    sizes = pieces.select("file", "split", F.octet_length("value").alias("size"), (F.octet_length(head) + length + magic + 2 * len(END)).alias("record"))
    spans = written(_placed(sizes), "spans")
    offset = F.sum("bytes").over(Window.partitionBy("file").orderBy("split")) - F.col("bytes") - magic
    splits = spans.groupBy("file", "split").agg(F.max(F.col("place") + F.col("size") + magic).alias("bytes"))
    splits = written(splits.select("file", "split", offset.alias("offset")), "splits")
    at = F.col("offset") + F.col("place")
    links = spans.join(splits, ["file", "split"]).select(
        "file", "split", at.alias("at"), (at + F.col("record")).alias("next"), (at + magic + F.col("size")).alias("until")
    )
    links = links.filter("at >= 0")
    links = written(links.groupBy("file", "split").applyInArrow(_leave, _with_long(links, "leaves")), "links")
    entries = links.join(_entries(links), ["file", "at"]).groupBy("file", "split").agg(F.min("at").alias("entry"))
    odd = links.join(entries, ["file", "split"], "left").groupBy("file", "split")
    odd = written(odd.applyInArrow(_reject, "odd_file string, odd_at long, odd_next long"), "rejected")

    located = _placed(pieces.withColumn("size", F.octet_length("value")).withColumn("value", F.col("value").cast("binary")))
    located = located.join(splits, ["file", "split"], "left")
    # splits are those of the first pass unless the session's settings changed meanwhile
    known = F.coalesce("offset", F.raise_error(F.lit("archives are split otherwise than when their records were located")))
    located = located.select("file", (known + F.col("place")).alias("at"), "value").filter("at >= 0")
    whole = located.join(odd, (F.col("file") == F.col("odd_file")) & (F.col("at") == F.col("odd_at")), "left_anti")
    records = whole.select("value")
    broken = odd.filter("odd_next IS NOT NULL")
    if not broken.isEmpty():
        inside = (F.col("file") == F.col("odd_file")) & (F.col("at") >= F.col("odd_at")) & (F.col("at") < F.col("odd_next"))
        parts = located.join(broken, inside).groupBy("odd_file", "odd_at").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("parts"))
        joined = F.aggregate(
            F.slice("parts", 2, F.size("parts")), F.col("parts")[0]["value"], lambda all_, p: F.concat(all_, F.lit(MAGIC).cast("binary"), p["value"])
        )
        records = records.unionAll(parts.select(joined.alias("value")))
    return _parsed(records)


def _parsed(records: DataFrame) -> DataFrame:
    text, end = F.col("value").cast("string"), len(END)
    head = F.substring_index(text, END, 1)
    length = _field(head, "Content-Length").cast("int")
    rows = records.select(head.alias("head"), F.substring("value", F.octet_length(head) + end + 1, length).alias("block"))
    http = F.substring_index(F.col("block").cast("string"), END, 1)
    rows = rows.select("head", http.alias("http"), F.substring("block", F.octet_length(http) + end + 1, F.octet_length("block")).alias("payload"))
    bare = lambda name, start: F.regexp_extract(_field(F.col("head"), name), rf"^<?{start}([^>]*)>?$", 1)
    return rows.select(
        _field(F.col("head"), "WARC-Type").alias("record_type"),
        bare("WARC-Record-ID", "").alias("record_id"),
        bare("WARC-Refers-To", "").alias("refers_to"),
        _field(F.col("head"), "WARC-Target-URI").alias("url"),
        bare("WARC-Payload-Digest", "sha256:").alias("digest"),
        "http",
        "payload",
    )


def archived_pages(records: DataFrame) -> DataFrame:
    """Per record of :func:`write_archives`: page_id, the full payload's size and SHA-256, record_type, refers_to."""
    page = lambda urn: F.regexp_extract(urn, r"^urn:page:(.*)$", 1).try_cast("long")
    stored = F.col("record_type") == "response"
    declared = _field(F.col("http"), "Content-Length").cast("long")
    return records.select(
        page(F.col("record_id")).alias("page_id"),
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(declared).alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.col("digest")).alias("payload_digest"),
        "record_type",
        page(F.col("refers_to")).alias("refers_to"),
    )
