"""How text filters interact: what each removes, and what others would have removed before it.

Whatever the order of the filters, a document's fate follows from which of them it fails. So each
set of failed filters has one wide integer with a field for every outcome at every step of every
order. Multiplied by the number of documents and summed, its fields are the counts of all orders
at once.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

FILTERS = "ABCDE"
FIELDS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
ORDERS = ["".join(p) for p in permutations(FILTERS)]
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Bytes that go on with a character of UTF-8 text.
CONTINUING = bytes(range(0x80, 0xC0))


def failures(text: bytes, words: int = 50, distinct: int = 65, capitals: int = 5, marks: bytes = b"#$%&*|") -> int:
    """The filters that one text fails by itself, as bits: 1 for A, 2 for B, 4 for C, 8 for D.

    A: fewer than ``words`` words. B: under ``distinct`` percent of them differ. C: over
    ``capitals`` percent of the characters are A to Z. D: any of ``marks`` occurs.
    """
    found = text.split()
    without = lambda some: len(text.translate(None, some))
    return (
        (len(found) < words)
        | (100 * len(set(found)) < distinct * len(found)) << 1
        | (100 * (len(text) - without(CAPITALS)) > capitals * without(CONTINUING)) << 2
        | (without(marks) < len(text)) << 3
    )


def failures_column(text: Column) -> Column:
    @arrow_udf("int")
    def failed(texts: pa.Array) -> pa.Array:
        return pa.array((failures(t.as_py()) for t in texts), pa.int32())

    return failed.asNondeterministic()(text.cast("binary"))


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, good, toxic, n): number of documents by source, failed filters and labels.

    16 in ``failed`` stands for E: a smaller doc_id has the same text. Equal texts meet by their
    SHA-256, after rows of one text, source and labels are added up; so a text that fills a third
    of the table is a few rows per source by then.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.sha2(text, 256).alias("same"), failures_column(text).alias("failed"))
    rows = rows.groupBy("doc_id", "part", "same", "failed").agg(F.count(F.lit(1)).alias("n"))
    marked = labels.groupBy(F.col("doc_id").alias("of")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    has = lambda name: F.coalesce(name, F.lit(False)).alias(name)
    rows = rows.join(marked, F.col("doc_id") == F.col("of"), "left").select("doc_id", "part", "same", "failed", has("good"), has("toxic"), "n")

    unnamed = F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("n_unnamed")
    first, n_first = F.min("doc_id").alias("first"), F.min_by("n", "doc_id").alias("n_first")
    rows = rows.groupBy("same", "part", "failed", "good", "toxic").agg(first, n_first, unnamed, F.sum("n").alias("n"))
    rows = rows.withColumn("first_of_all", F.min("first").over(Window.partitionBy("same")))
    original = F.col("n_unnamed") + F.when(F.col("first") == F.col("first_of_all"), F.col("n_first")).otherwise(0)
    both = F.array(F.struct(F.col("failed"), original.alias("n")), F.struct((F.col("failed") + 16).alias("failed"), (F.col("n") - original).alias("n")))
    rows = rows.select("part", "good", "toxic", F.explode(both).alias("f")).filter("f.n > 0")
    return rows.groupBy("part", "f.failed", "good", "toxic").agg(F.sum("f.n").alias("n"))


@lru_cache
def outcomes(failed: int, good: bool, toxic: bool) -> int:
    """All outcomes of a document: 64 bits for each of FIELDS, at each step of each order, the first lowest."""
    counts = np.zeros((len(ORDERS), len(FILTERS), len(FIELDS)), "<u8")
    for order, steps in zip(ORDERS, counts, strict=True):
        gone = False
        for name, step in zip(order, steps, strict=True):
            bit = 1 << FILTERS.index(name)
            fails = bool(failed & bit)
            lost = fails and not gone
            step[:] = not (gone or fails), lost, fails and gone, failed == bit, lost and good, lost and toxic
            gone |= fails
    return int.from_bytes(counts.tobytes(), "little")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count what every filter does at every place in every order, per source of ``docs`` (doc_id, text, source).

    Filters A to D are those of :func:`failures`; E fails texts that a smaller doc_id has too.
    ``labels`` has (doc_id, quality, toxic). Returns, for each source (``part``; null and empty are
    one), ``filter_order`` and ``step``: documents kept after the step, removed there, redundant
    (failed but removed before), unique_fails (failing nothing else), good_lost and toxic_lost
    (removed there with quality or toxic 1), and shapley: what the step's filter removes, summed
    over all orders.

    A null text is empty. Rows count each on their own, also where they repeat an id; they
    aren't copies of each other. Rows without an id never fail E and have no labels. Labels that
    repeat an id count if any of them says 1. No documents give no rows.
    """

    def count(table: pa.Table) -> pa.Table:
        # a field can't overflow into the next: no source has 2**64 documents
        total = sum(r["n"] * outcomes(r["failed"], r["good"], r["toxic"]) for r in table.to_pylist())
        size = len(ORDERS) * len(FILTERS) * len(FIELDS)
        counts = np.frombuffer(total.to_bytes(8 * size, "little"), "<u8").astype(np.int64).reshape(-1, len(FIELDS))
        order, step = np.repeat(ORDERS, len(FILTERS)), np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS))
        at = np.array([FILTERS.index(f) for o in ORDERS for f in o])
        removed = np.bincount(at, counts[:, FIELDS.index("removed")]).astype(np.int64)
        part = pa.array([table["part"][0].as_py()] * len(at), pa.string())
        return pa.table([part, pa.array(order), pa.array(step), *map(pa.array, counts.T), pa.array(removed[at])], ["part", "filter_order", "step", *FIELDS, "shapley"])

    schema = f"part string, filter_order string, step int, {', '.join(f'{f} long' for f in FIELDS)}, shapley long"
    return failed_filters(docs, labels).groupBy("part").applyInArrow(count, schema)
