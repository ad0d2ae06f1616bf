"""Fingerprints that stay close when a text is edited.

Byte triplets of a text are hashed into buckets and counted. The digest keeps for each
bucket only the quartile its count falls in, and the text's length on a log scale.
"""

from __future__ import annotations

from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

BUCKETS = 256
#: Places of a triplet's bytes in a window of four.
TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 2, 3))
#: Mean difference of two unrelated quartiles.
UNRELATED = 1.25


def digest(text: bytes) -> str:
    """2 hex digits for the length, then 2 bits per bucket. Texts under 4 bytes have equal counts everywhere."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    for k, places in enumerate(TRIPLETS):
        a, b, c = (data[p : max(p, len(data) - 3 + p)] for p in places)
        mixed = (a | b << 8 | c << 16) * np.uint32(0x9E3779B1) + np.uint32(k * 0x1B873593)
        counts += np.bincount((mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(24), minlength=BUCKETS)
    limits = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quartiles = np.searchsorted(limits, counts, "left").astype(np.uint8).reshape(-1, 4)
    body = quartiles[:, 0] | quartiles[:, 1] << 2 | quartiles[:, 2] << 4 | quartiles[:, 3] << 6
    return bytes([min(255, round(8 * log2(len(text) + 1)))]).hex() + body.astype(np.uint8).tobytes().hex()


def likeness(a: list[str | None], b: list[str | None]) -> list[float | None]:
    """1 for equal digests, 0 for those as different as unrelated texts or more; null if either is null."""
    known = [i for i, pair in enumerate(zip(a, b, strict=True)) if None not in pair]
    x, y = (np.frombuffer(bytes.fromhex("".join(d[i] for i in known)), np.uint8).reshape(len(known), -1) for d in (a, b))
    bits = np.arange(0, 8, 2, dtype=np.uint8)
    quartiles = lambda z: (z[:, 1:, None] >> bits & 3).astype(np.int16)
    apart = np.abs(quartiles(x) - quartiles(y)).mean((1, 2)) / UNRELATED
    longer = np.abs(x[:, 0].astype(int) - y[:, 0]) / 256
    out: list[float | None] = [None] * len(a)
    for i, value in zip(known, np.clip(1 - apart - longer, 0, 1).tolist(), strict=True):
        out[i] = value
    return out


def digest_column(text: Column) -> Column:
    """:func:`digest` of whole texts in UTF-8; null counts as empty."""

    @arrow_udf("string")
    def digests(texts: pa.Array) -> pa.Array:
        return pa.array([digest(t.as_py() or b"") for t in texts], pa.string())

    return digests.asNondeterministic()(text.cast("binary"))


def likeness_column(a: Column, b: Column) -> Column:
    @arrow_udf("double")
    def compared(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array(likeness(x.to_pylist(), y.to_pylist()), pa.float64())

    return compared(a, b)
