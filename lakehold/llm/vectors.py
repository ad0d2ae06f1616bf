"""Near-duplicate embeddings through binary codes.

Iterative quantization learns rotations under which the signs of a vector's components make
a balanced binary code. Codes are cut into substrings, one hash table each; near vectors
agree in at least one substring. The more the vectors of a table have in common, the less
their codes tell near ones apart, so trial pairs decide how many substrings there are. Vectors that meet in a table are compared by their exact
cosine, and each pair counts in the first table it meets in only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehold.llm.links import spanning_links
from lakehold.llm.storage import written
from lakehold.operators.components import connected_components

SUBSTRING = 16
#: Axes of the greatest spread that one rotation turns.
AXES = 192
#: Tables are added until this share of pairs at the least cosine meets, or there are MOST_TABLES.
MEETING = 0.95
MOST_TABLES = 256
BLOCK = 1024


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # squares of very small or large values stay in range
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _trial_pairs(units: np.ndarray, least: float, number: int = 2000) -> tuple[np.ndarray, np.ndarray]:
    """Pairs at cosine ``least``: vectors of the sample, each turned towards another one."""
    one, to = units[np.random.default_rng(12).integers(0, len(units), (2, number))]
    away = to - one * np.einsum("ij,ij->i", one, to)[:, None]
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    return one, _units(least * one + (1 - least**2) ** 0.5 * away)


def learn_rotations(sample: np.ndarray, least: float, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection (dimensions x bits) for as many substrings as pairs at cosine ``least`` need, from unit vectors.

    One rotation gives as many bits as there are axes; more bits take more rotations,
    each learned from its own random start.
    """
    rng, mean = np.random.default_rng(11), sample.mean(0)
    _, _, axes = np.linalg.svd(sample - mean, full_matrices=False)
    axes = axes[:AXES].T
    seen, projection = (sample - mean) @ axes, np.empty((sample.shape[1], 0))
    one, other = _trial_pairs(sample, least)
    while True:
        turn, _ = np.linalg.qr(rng.normal(size=(axes.shape[1], axes.shape[1])))
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.sign(seen @ turn).T @ seen)
            turn = (left @ right).T
        projection = np.hstack([projection, axes @ turn])
        tables = min(projection.shape[1] // SUBSTRING, MOST_TABLES)
        if not tables:
            continue
        ready = projection[:, : SUBSTRING * tables]
        alike = _substrings(one, mean, ready) == _substrings(other, mean, ready)
        short = int((np.logical_or.accumulate(alike, axis=1).mean(0) < MEETING).sum())
        if short < tables or tables == MOST_TABLES:
            return mean, ready[:, : SUBSTRING * min(short + 1, tables)]


def _substrings(units: np.ndarray, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    signs = np.packbits((units - mean) @ projection > 0, axis=1)
    return np.ascontiguousarray(signs).view(np.uint16)


def _meetings(group: np.ndarray, part: np.ndarray, table: np.ndarray, codes: np.ndarray, units: np.ndarray, least: float):
    """Pairs of rows in one group that link there: adjacent rows first, then rows ever further apart."""
    ends = np.searchsorted(group, group, "right")
    i = np.arange(len(group))
    for step in range(1, len(group)):
        i = i[i + step < ends[i]]
        if not len(i):
            return
        j = i + step
        due = (part[i, 0] == part[i, 1]) | (part[i, 2] != part[j, 2])  # blocks meet others here, themselves elsewhere
        a, b = i[due], j[due]
        first = np.argmax(codes[a] == codes[b], axis=1) == table[a]
        a, b = a[first], b[first]
        near = np.einsum("ij,ij->i", units[a], units[b]) >= least
        yield a[near], b[near]


def _compared(members: DataFrame, least: float, dtype: str) -> DataFrame:
    """(node, other, links): copies that ``node`` links to, with null ``other``; and links that connect nodes."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= 16 * BLOCK:
                rows = pa.Table.from_batches(held).combine_chunks()
                group = rows["group"].to_numpy()
                done = int(np.searchsorted(group, group[-1]))  # the last group may go on
                yield from found(rows.slice(0, done))
                held = rows.slice(done).to_batches()
        if held:
            yield from found(pa.Table.from_batches(held))

    def found(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        size = pc.binary_length(rows["vector"])
        for n in pc.unique(size):  # a group's vectors have one length
            yield from found_alike(rows.filter(pc.equal(size, n)))

    def found_alike(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        if len(rows) < 2:
            return
        node, copies, table = (rows[c].to_numpy() for c in ("node", "copies", "table"))
        part = np.stack([rows[c].to_numpy() for c in ("low", "high", "part")], 1)
        codes = np.frombuffer(b"".join(rows["codes"].to_pylist()), np.uint16).reshape(len(rows), -1)
        units = _units(np.frombuffer(b"".join(rows["vector"].to_pylist()), dtype).reshape(len(rows), -1))
        count, ends = np.zeros(len(rows), np.int64), ([], [])
        for a, b in _meetings(rows["group"].to_numpy(), part, table, codes, units, least):
            np.add.at(count, a, copies[b])
            np.add.at(count, b, copies[a])
            ends[0].append(a)
            ends[1].append(b)
        some = np.flatnonzero(count)
        if len(some):
            a, b = spanning_links(node[np.concatenate(ends[0])], node[np.concatenate(ends[1])])
            other = pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(b, pa.int64())])
            links = np.concatenate([count[some], np.zeros(len(a), np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([node[some], a])), other, pa.array(links)], ["node", "other", "links"])

    return members.mapInArrow(compare, "node long, other long, links long")


def near_vectors(embeddings: DataFrame, least: float = 0.95, sample: int = 20_000) -> DataFrame:
    """Link vectors (vec_id, embedding) of cosine ``least`` or more and name their components.

    Returns (vec_id, n_links, component_id, kept) per row: how many other rows the vector links
    to, the smallest vec_id that links lead to, and whether that is its own. Rotations are
    learned from at most ``sample`` distinct vectors of each length; all are indexed, and those
    of one length are compared. Where a length has few vectors, all its pairs are. Every reported link was
    checked; about one in twenty of the pairs just above ``least`` may be missed, and more if
    the vectors' mean cosine comes near ``least``. Null vectors, zero vectors
    and those with null or non-finite components link with nothing.
    Equal vectors are compared once for all copies. Rows that repeat an id count as copies.
    """
    spark, vector = embeddings.sparkSession, F.col("embedding")
    dtype = "<f4" if embeddings.schema["embedding"].dataType.elementType.typeName() == "float" else "<f8"
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    sound = F.coalesce(sound, F.lit(False))
    groups = embeddings.filter(sound & F.col("vec_id").isNotNull()).groupBy(vector.alias("vector"))
    groups = written(groups.agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "vectors")
    lengths = {r["n"]: r["count"] for r in groups.groupBy(F.size("vector").alias("n")).count().collect()}
    rows = embeddings.select("vec_id", F.when(sound, vector).alias("embedding"))
    if not lengths:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    learned = {}
    for n in (n for n, count in lengths.items() if count > BLOCK):
        drawn = groups.filter(F.size("vector") == n).orderBy(F.xxhash64("node"), "node").limit(sample).select("vector").toArrow()
        learned[n] = learn_rotations(_units(np.array(drawn["vector"].to_pylist())), least)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.filter(pc.equal(size, n)) for b in batches for size in [pc.list_value_length(b["vector"])] for n in pc.unique(size)):
            vectors = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            # few vectors share one code and so meet in one bucket
            codes = _substrings(_units(vectors), *learned[vectors.shape[1]]) if vectors.shape[1] in learned else np.zeros((len(batch), 1), np.uint16)
            columns = [
                batch["node"],
                batch["copies"],
                pa.array([v.tobytes() for v in vectors.astype(dtype)], pa.binary()),
                pa.array([c.tobytes() for c in codes], pa.binary()),
                pa.array(codes.astype(np.int32).tolist(), pa.list_(pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["node", "copies", "vector", "codes", "keys"])

    coded = written(groups.mapInArrow(encode, "node long, copies long, vector binary, codes binary, keys array<int>"), "codes")
    table = F.octet_length("vector").cast("long") * MOST_TABLES + F.col("table")
    group = (table * (1 << SUBSTRING) + F.col("key")).alias("bucket")
    members = coded.select("node", "copies", "vector", "codes", F.posexplode("keys").alias("table", "key")).withColumn("bucket", group)
    full = coded.select("vector", F.posexplode("keys").alias("table", "key")).groupBy(group).count().filter(F.col("count") > BLOCK)
    full = written(full.select(F.col("bucket").alias("full"), F.ceil(F.col("count") / BLOCK).alias("parts")), "buckets")
    members = members.join(full, F.col("bucket") == F.col("full"), "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    members = members.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    members = members.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    members = members.withColumns({"low": F.least("part", "with"), "high": F.greatest("part", "with")})
    # a number for each pair of blocks in each bucket: rows of one number are compared with each other
    members = members.withColumn("group", F.xxhash64("bucket", "low", "high"))
    members = members.repartition("group").sortWithinPartitions("group", "bucket", "low", "high", "node")
    found = written(_compared(members, least, dtype), "links")

    links = found.filter("other IS NULL").groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.filter("other IS NOT NULL").select("node", "other"))
    named = groups.join(links, "node", "left").join(components, "node", "left").select(
        "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    named = written(named, "named")
    joined = rows.join(named, F.col("embedding") == F.col("vector"), "left")
    component = F.coalesce("component_id", "vec_id").alias("component_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component, F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")
    )
