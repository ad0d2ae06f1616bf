"""Mixing document sources to target weights by entropy balancing.

Of all ways to weight the documents so that each source yields its target of words, the
mix takes the one closest (in relative entropy) to taking every word once. Its convex
dual has one multiplier per source and a document's rate is the exponential of its
source's multiplier. Newton steps need only the sums that one distributed aggregation
gathers, whatever the number of documents. Rates are then rounded to whole copies.

Only DataFrame functions run here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakehold.llm.storage import written

WORD = r"[^\x20\x09-\x0D]+"
NEWTON_STEPS = 80


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def repeating_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """(source, weight): ``weights`` dealt in turn to the sources by code point, null last."""
    sources = docs.select("source").distinct()
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.select("source", F.lit(list(map(float, weights)))[place % len(weights)].alias("weight"))


def _targets(sizes: DataFrame, weights: DataFrame, most: float) -> DataFrame:
    """Share all words out by weight, no source above ``most`` times its own words.

    What capped sources leave is reshared by weight, which ends at one level of words per
    unit of weight: the highest of those that result from capping the first k sources in
    the order of their caps per weight.
    """
    sizes, weights = sizes.alias("s"), weights.alias("w")
    known = sizes.join(weights, F.col("s.source").eqNullSafe(F.col("w.source")), "left").select(
        "s.source", "source_size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight")
    )
    cap = most * F.col("source_size")
    order = Window.orderBy(F.col("weight") == 0, cap / F.nullif("weight", F.lit(0.0)), F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    level = F.max("level").over(Window.partitionBy())
    return known.withColumn("level", left / F.nullif(F.sum("weight").over(onward), F.lit(0.0))).select(
        "source", "source_size", F.least(cap, F.coalesce(level * F.col("weight"), F.lit(0.0))).alias("target")
    )


def _rate(most: float) -> Column:
    """Minimize size·exp(x) - target·x by Newton's method, from the upper bound down; the rate is exp(x)."""
    size, target = F.col("source_size"), F.col("target")
    step = lambda x, _: x - (size * F.exp(x) - target) / (size * F.exp(x))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.log(F.lit(float(most))), step)
    return F.when((size > 0) & (target > 0), F.least(F.exp(found), F.lit(float(most)))).otherwise(0.0)


def _copies(most: float) -> Column:
    """Round a rate up or down by a hash of the id, so that its expected value stays."""
    drawn = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("mix")), F.lit(2**52)) / F.lit(2.0**52)
    return F.least(F.floor(F.col("rate") + drawn), F.lit(int(most))).cast("long")


def _corrections(drawn: DataFrame, most: float) -> DataFrame:
    """(corrected_id, change): single copies to add or take so that each source meets its target.

    Rounding leaves a source off by a few documents' words. Per source and size class one
    document stands ready; from the largest down, each that still fits the gap is used.
    """
    gaps = drawn.groupBy("source").agg((F.max("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    gaps = written(gaps.withColumnRenamed("source", "gap_of"), "gaps")
    open_ = F.when(F.col("gap") > 0, F.col("copies") < int(most)).otherwise(F.col("copies") > 0)
    ready = (
        drawn.join(gaps, F.col("source").eqNullSafe(F.col("gap_of")))
        .filter(open_ & F.col("doc_id").isNotNull() & (F.col("size") > 0) & (F.col("size") <= F.abs("gap")))
        .groupBy("source", "gap", F.floor(F.log("size") * 8).alias("class"))
        .agg(F.max_by(F.struct("size", "doc_id"), F.struct(F.xxhash64("doc_id"), "doc_id")).alias("doc"))
        .groupBy("source", "gap")
        .agg(F.sort_array(F.collect_list("doc"), asc=False).alias("docs"))
    )
    start = F.struct(F.abs("gap").alias("left"), F.filter("docs", lambda d: F.lit(False)).alias("used"))
    take = lambda s, d: F.when(
        d["size"] <= s["left"],
        F.struct((s["left"] - d["size"]).alias("left"), F.concat(s["used"], F.array(d)).alias("used")),
    ).otherwise(s)
    used = F.aggregate("docs", start, take)["used"]
    return ready.select(F.explode(used).alias("d"), F.signum("gap").cast("long").alias("change")).select(
        F.col("d.doc_id").alias("corrected_id"), "change"
    )


class Mix:
    """The mix of one document table: what every source and document contributes.

    ``weights`` has (source, weight); sources missing there weigh nothing. A document's size
    is its number of words (null text: 0). Null is a source like any other. Rows that repeat
    an id are drawn alike. A source holding most rows is only ever summed, never gathered.
    """

    def __init__(self, docs: DataFrame, weights: DataFrame, most: float = 3.0):
        self.most = most
        self.sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
        sizes = self.sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        rates = _targets(sizes, weights, most).withColumn("rate", _rate(most))
        self.rates = written(rates.withColumnRenamed("source", "of"), "rates")
        self.changes = written(_corrections(self._drawn(self.sized), most), "changes")

    def _drawn(self, docs: DataFrame) -> DataFrame:
        return docs.join(self.rates, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", _copies(self.most))

    def _final(self, docs: DataFrame) -> DataFrame:
        drawn = self._drawn(docs).join(self.changes, F.col("doc_id") == F.col("corrected_id"), "left")
        return drawn.withColumn("copies", F.col("copies") + F.coalesce("change", F.lit(0)))

    def shares(self) -> DataFrame:
        """Per document: doc_id, size, source_size, target, taken (words, repeats counted), copies."""
        taken = (F.col("copies") * F.col("size")).alias("taken")
        return self._final(self.sized).select("doc_id", "size", "source_size", "target", taken, "copies")

    def apply(self, docs: DataFrame) -> DataFrame:
        """The mixed table: each document as often as the mix takes it, with its own columns."""
        kept = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row")
        rows = self._final(docs.select("doc_id", "source", kept)).filter("copies > 0")
        return rows.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_row.*")
