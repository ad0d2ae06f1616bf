"""Scoring documents by an n-gram language model of the whole corpus, with stupid backoff.

The corpus is cut into windows of words. Each window sends its distinct n-grams, packed by
range of their hash, to the count tables, which are partitioned the same way; the totals
come back to the window, where the words are scored and summed per document. An n-gram that
occurs everywhere is still sent only once per window. Hashes travel in order, each as its
distance from the one before, and windows wait for their totals as compressed text.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BACKOFF = 0.4
#: Text whose n-grams of one length a range of hashes holds; longer n-grams make ranges narrower.
PART_BYTES = 1 << 24
#: An n-gram is sent once per window, so large windows send less.
WINDOW_WORDS = 300_000
#: All words of the corpus are counted under this hash.
TOTAL = np.uint64(0)
#: Hash bytes that travel; the range a packet belongs to gives further bits. As ranges hold equal
#: shares of the corpus, about one n-gram in a million share a hash at any size.
HASH_BYTES = 5


def _planes(numbers: np.ndarray) -> bytes:
    """First all lowest bytes, then all second ones and so on: small numbers compress to little."""
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<i8").ravel()


class Window:
    """The n-grams of some texts, of which the first ``context`` words belong to the window before.

    ``distinct`` holds the window's hashes of n-grams in order, also of those that only give
    context, and ``at[k][i]`` is the place there of the k + 1 words that end at word i, or 0
    where the text has fewer before it. Hashes keep ``bits`` bits and HASH_BYTES.
    """

    def __init__(self, texts: list[bytes], context: int, order: int, bits: int):
        least = np.uint64(1 << 64 - 8 * HASH_BYTES - bits)
        kept = lambda hashes: np.maximum(hashes & ~(least - np.uint64(1)), least)
        split = [t.split() for t in texts]
        sizes = np.array([len(w) for w in split])
        word = np.fromiter((xxhash.xxh3_64_intdigest(w) for words in split for w in words), np.uint64, sizes.sum())
        place = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        grams = np.zeros((order, len(word)), np.uint64)
        grams[0] = kept(word)
        for k in range(1, order):
            mixed = (grams[k - 1, :-1] * np.uint64(0x9E3779B97F4A7C15)) ^ word[1:]
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            grams[k, 1:] = np.where(place[1:] >= k, kept(mixed ^ mixed >> np.uint64(32)), TOTAL)
        self.distinct, at = np.unique(np.concatenate([[TOTAL], grams.ravel()]), return_inverse=True)
        self.at, self.context = at[1:].reshape(grams.shape), context
        self.words = np.concatenate([[sizes[0] - context], sizes[1:]])

    def counts(self) -> np.ndarray:
        found = np.bincount(self.at[:, self.context :].ravel(), minlength=len(self.distinct))
        found[0] = self.words.sum()  # n-grams cut short by the document's start count for nothing
        return found

    def log_scores(self, totals: np.ndarray, least: int) -> np.ndarray:
        """Per text, the sum of its words' log scores: each by its longest n-gram seen ``least`` times, relative to its context."""
        now = totals[self.at]
        score = np.log(now[0] / totals[0])
        for k in range(1, len(now)):
            before = np.concatenate([[1], now[k - 1, :-1]])
            seen = np.log(np.maximum(now[k], 1) / np.maximum(before, 1))
            score = np.where(self.at[k] == 0, score, np.where(now[k] >= least, seen, np.log(BACKOFF) + score))
        return np.add.reduceat(score[self.context :], np.cumsum(self.words) - self.words)


def windows(texts: list[bytes | None], order: int, width: int) -> Iterator[tuple[list[int], list[bytes], int]]:
    """Cut texts into runs of ``width`` words: their rows, their words joined by spaces, and the words of context.

    Words are lower-cased runs of anything but ASCII white space. A text that goes on in the next
    window lends it its last words as context.
    """
    rows, parts, held, context = [], [], 0, 0
    for row, text in enumerate(texts):
        words, a = (text or b"").lower().split(), 0
        while a < len(words):
            b, start = min(len(words), a + width - held), max(0, a - order + 1)
            context = context if parts else a - start
            rows.append(row)
            parts.append(b" ".join(words[start:b]))
            held, a = held + b - a, b
            if held == width:
                yield rows, parts, context
                rows, parts, held = [], [], 0
    if parts:
        yield rows, parts, context


def _total(table: pa.Table) -> pa.Table:
    """Add up the counts of one hash range and answer every window that asked."""
    grams = [np.cumsum(_numbers(g)) for g in table["grams"].to_pylist()]
    counts = [_numbers(c) for c in table["counts"].to_pylist()]
    distinct, at = np.unique(np.concatenate(grams), return_inverse=True)
    totals = np.bincount(at, np.concatenate(counts), len(distinct))[at]
    answers = [_planes(t) for t in np.split(totals, np.cumsum([len(c) for c in counts])[:-1])]
    return pa.table({"window": table["window"], "part": table["part"], "totals": pa.array(answers, pa.binary())})


def backoff_scores(docs: DataFrame, order: int = 2, least: int = 2) -> DataFrame:
    """Mean log score per word of every document, under counts from all documents.

    N-grams of up to ``order`` words count as seen from ``least`` occurrences on; others back off
    to shorter ones at a factor of 0.4. Returns (doc_id, n_words, log_score, mean_log_score);
    null and blank texts have no words, a sum of 0 and a null mean. Rows that share an id are
    summed. ``docs`` is read twice and should be a stored table; a run in which both readings
    differ fails.
    """
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(1, ceil(log2(max(1, order * size / PART_BYTES))))
    width = WINDOW_WORDS

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for _, texts, context in windows(batch["text"].to_pylist(), order, width):
                w = Window(texts, context, order, bits)
                parts = (w.distinct >> np.uint64(64 - bits)).astype(np.int64)
                cuts = np.flatnonzero(np.diff(parts)) + 1
                short = (w.distinct << np.uint64(bits) >> np.uint64(64 - 8 * HASH_BYTES)).astype(np.int64)
                yield pa.RecordBatch.from_pydict(
                    {
                        "window": pa.array([number] * (len(cuts) + 1), pa.int64()),
                        "part": parts[np.concatenate([[0], cuts])],
                        "grams": pa.array([_planes(np.diff(g, prepend=0)) for g in np.split(short, cuts)], pa.binary()),
                        "counts": pa.array([_planes(c) for c in np.split(w.counts(), cuts)], pa.binary()),
                    }
                )
                number += 1

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows, texts, context in windows(batch["text"].to_pylist(), order, width):
                words = b"\n".join(texts)
                columns = [[number], [batch["doc_id"].take(pa.array(rows)).to_pylist()], [context], [len(words)], [pa.compress(words, "zstd", asbytes=True)]]
                types = [pa.int64(), pa.list_(batch["doc_id"].type), pa.int32(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["of", "docs", "context", "size", "words"])
                number += 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                texts = pa.decompress(row["words"], row["size"], "zstd", asbytes=True).split(b"\n")
                w = Window(texts, row["context"], order, bits)
                totals = np.concatenate([np.empty(0, np.int64), *(_numbers(p["totals"]) for p in row["answers"] or [])])
                if len(totals) != len(w.distinct):
                    raise RuntimeError("the documents were read in another order the second time; store them as a table first")
                yield pa.RecordBatch.from_arrays([pa.array(row["docs"], kind), pa.array(w.words), pa.array(w.log_scores(totals, least))], ["doc_id", "n_words", "log_score"])

    doc = docs.schema["doc_id"].dataType.simpleString()
    kind = {"bigint": pa.int64(), "int": pa.int32()}.get(doc, pa.string())
    asked = docs.mapInArrow(ask, "window long, part long, grams binary, counts binary")
    answers = asked.groupBy("part").applyInArrow(_total, "window long, part long, totals binary")
    answers = answers.groupBy("window").agg(F.sort_array(F.collect_list(F.struct("part", "totals"))).alias("answers"))
    kept = docs.mapInArrow(keep, f"of long, docs array<{doc}>, context int, size long, words binary")
    scored = kept.join(answers, F.col("of") == F.col("window"), "left").select("docs", "context", "size", "words", "answers")
    scored = scored.mapInArrow(score, f"doc_id {doc}, n_words long, log_score double")
    blank = docs.select("doc_id", F.lit(0).cast("long").alias("n_words"), F.lit(0.0).alias("log_score"))
    sums = scored.unionAll(blank).groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score"))
    return sums.withColumn("mean_log_score", F.col("log_score") / F.nullif("n_words", F.lit(0)))
