"""Near-duplicate documents by SimHash, found through a Gray-order hierarchical index.

Distinct fingerprints are sorted by Gray rank, so that neighbours share most of their
bits, and cut into leaves. A leaf stores which bits all its fingerprints share and their
values; inside a leaf, runs of 16 fingerprints do the same. A search adds up the
differences between shared patterns from the top down and drops a whole group as soon as
they exceed the distance, so only few fingerprints are ever compared one by one.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lakehold.llm.links import spanning_links
from lakehold.llm.storage import written
from lakehold.operators.components import connected_components

LEAF = 1024
RUN = 16
_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """SimHash of a text's word shingles (XXH64, seed 42), unsigned.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased. Shorter
    texts are one shingle; a text without words has fingerprint 0.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)), strict=False))
    hashes = np.fromiter(map(_hash, shingles if len(found) >= words else [b" ".join(found)]), np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, words: int = 3) -> Column:
    """:func:`fingerprint` of a text column, as the signed long of the same bits."""

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t, words) for t in texts.to_pylist()], np.uint64)
        return pa.array(found.view(np.int64))

    return fingerprints.asNondeterministic()(text.cast("binary"))


def gray_rank(code: Column) -> Column:
    """Place of a 64-bit code in reflected Gray order."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _leaves(codes: DataFrame, depth: int) -> DataFrame:
    """Cut (code, node) rows, sorted by Gray rank, into leaves of one ``depth``-bit prefix each.

    Range partitions split the distinct codes evenly, however many of them share a prefix.
    """
    shift = np.uint64(64 - depth)

    def cut(batches):
        code, node = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            code = np.concatenate([code, batch["code"].to_numpy().view(np.uint64)])
            node = np.concatenate([node, batch["node"].to_numpy()])
            if len(code) > 64 * LEAF:
                done = len(code) - LEAF
                yield leaves(code[:done], node[:done])
                code, node = code[done:], node[done:]
        if len(code):
            yield leaves(code, node)

    def leaves(code, node):
        prefix = code >> shift if depth else np.zeros(len(code), np.uint64)
        starts = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]]))
        ends = [*starts[1:], len(code)]
        spans = [(i, min(i + LEAF, e)) for s, e in zip(starts, ends, strict=True) for i in range(s, e, LEAF)]
        low = np.array([np.bitwise_and.reduce(code[i:j]) for i, j in spans], np.uint64)
        high = np.array([np.bitwise_or.reduce(code[i:j]) for i, j in spans], np.uint64)
        return pa.RecordBatch.from_pydict(
            {
                "prefix": prefix[[i for i, _ in spans]].view(np.int64),
                "first": code[[i for i, _ in spans]].view(np.int64),
                "shared": (~(low ^ high)).view(np.int64),
                "pattern": low.view(np.int64),
                "codes": pa.array([code[i:j].tobytes() for i, j in spans], pa.binary()),
                "nodes": pa.array([node[i:j].tobytes() for i, j in spans], pa.binary()),
            }
        )

    ranked = codes.withColumn("rank", gray_rank(F.col("code"))).repartitionByRange("rank").sortWithinPartitions("rank")
    return ranked.select("code", "node").mapInArrow(
        cut, "prefix long, first long, shared long, pattern long, codes binary, nodes binary"
    )


def _near(a: np.ndarray, b: np.ndarray, bits: int):
    """Places in ``a`` and ``b`` of codes at most ``bits`` apart, in blocks."""

    def runs(codes):
        rows = np.concatenate([codes, np.repeat(codes[-1:], -len(codes) % RUN)]).reshape(-1, RUN)
        low, high = np.bitwise_and.reduce(rows, 1), np.bitwise_or.reduce(rows, 1)
        return rows, low, ~(low ^ high)

    (rows_a, low_a, shared_a), (rows_b, low_b, shared_b) = runs(a), runs(b)
    apart = np.bitwise_count((low_a[:, None] ^ low_b) & shared_a[:, None] & shared_b)
    i, j = np.nonzero(apart <= bits)
    for k in range(0, len(i), 2048):
        x, y = i[k : k + 2048], j[k : k + 2048]
        pair, p, q = np.nonzero(np.bitwise_count(rows_a[x][:, :, None] ^ rows_b[y][:, None, :]) <= bits)
        yield np.minimum(x[pair] * RUN + p, len(a) - 1), np.minimum(y[pair] * RUN + q, len(b) - 1)


def near_codes(codes: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) that connect the nodes of all codes at most ``bits`` apart.

    ``codes``: distinct (code, node) longs. Within a task, links are reduced to as many as
    keep the same nodes connected.
    """
    depth = max(0, ceil(log2(max(1, codes.count()) / LEAF)))
    leaves = written(_leaves(codes, depth), "leaves")
    flips = [sum(1 << i for i in c) for k in range(min(bits, depth) + 1) for c in combinations(range(depth), k)]
    near = F.explode(F.filter(F.transform(F.lit(flips), lambda m: m.bitwiseXOR(F.col("prefix"))), lambda p: p >= F.col("prefix")))
    visits = leaves.select(near.alias("at"), *(F.col(c).alias(f"v_{c}") for c in leaves.columns))
    apart = F.bit_count(
        F.col("pattern").bitwiseXOR(F.col("v_pattern")).bitwiseAND(F.col("shared")).bitwiseAND(F.col("v_shared"))
    )
    once = (F.col("v_prefix") < F.col("prefix")) | (F.col("v_first") <= F.col("first"))
    met = visits.join(leaves, (F.col("at") == F.col("prefix")) & once & (apart <= bits))

    def compare(batches):
        for batch in batches:
            for a, b, m, n in zip(*(batch[c].to_pylist() for c in ("codes", "v_codes", "nodes", "v_nodes")), strict=True):
                m, n = np.frombuffer(m, np.int64), np.frombuffer(n, np.int64)
                for i, j in _near(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), bits):
                    if np.any(differ := m[i] != n[j]):
                        x, y = spanning_links(m[i][differ], n[j][differ])
                        yield pa.RecordBatch.from_pydict({"a": x, "b": y})

    return met.select("codes", "v_codes", "nodes", "v_nodes").mapInArrow(compare, "a long, b long")


def simhash_groups(docs: DataFrame, words: int = 3, bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document and group those that chains of near fingerprints connect.

    Returns (doc_id, fingerprint, component_id) per row: 16 lower-case hex digits, and the
    smallest doc_id of the group. Null and blank texts have fingerprint zero and group like
    any other; rows with a null id get the group of their fingerprint; repeated rows are
    kept; an empty table gives an empty result. Other columns are ignored.
    """
    prints = written(
        docs.select(F.col(id_col).alias("doc_id"), fingerprint_column(F.col(text_col), words).alias("code")), "simhash"
    )
    groups = written(prints.groupBy("code").agg(F.min("doc_id").alias("node")), "codes")
    components = connected_components(near_codes(groups.filter("node IS NOT NULL"), bits))
    named = groups.join(components.withColumnRenamed("node", "of"), F.col("node") == F.col("of"), "left").select(
        F.col("code").alias("of_code"), F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, F.col("code") == F.col("of_code"), "left").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, words: int = 3, bits: int = 2) -> DataFrame:
    """Keep the document with the smallest doc_id of each group; rows with a null id stay."""
    groups = simhash_groups(docs, words, bits)
    dropped = written(groups.filter("doc_id != component_id").select("doc_id").distinct(), "dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
