"""Language identification with n-gram filters that answer for all languages at once.

Every slot of a Bloom filter holds one bit per language. Looking an n-gram up in its three
slots and combining them with AND gives all languages that contain it. A text's language is
the one that contains most of its n-grams, after false positives are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lakehold.llm.packing import blocks

UNKNOWN = "und"
SLOT_BITS = 20
HASHES = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
#: Lower-case letters and bytes of longer characters stay; all else becomes a space.
LETTERS = bytes(i if i >= 0x80 or 0x61 <= i <= 0x7A else 0x20 for i in range(256))


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """4-byte n-grams of all texts, which of them count, and where each text begins."""
    parts = [b"  " + t.lower().translate(LETTERS) + b"  \0" for t in texts]
    data = np.frombuffer(b"".join(parts) + b"\0\0\0", np.uint8)
    wide, end = data.astype(np.uint32), data == 0
    grams = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    counted = ~(end[:-3] | end[1:-2] | end[2:-1] | end[3:]) & (grams != 0x20202020)
    return grams, counted, np.cumsum([0, *map(len, parts[:-1])])


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    return ((grams * np.uint32(h)) >> np.uint32(32 - SLOT_BITS) for h in HASHES)


@dataclass
class LanguageFilter:
    """``planes``: one array of slots per 64 languages; ``false``: each language's false positive rate."""

    languages: list[str]
    planes: np.ndarray
    false: np.ndarray

    @classmethod
    def of(cls, texts: dict[str, list[bytes]], least: int = 2) -> LanguageFilter:
        """Build from texts by language; n-grams seen fewer than ``least`` times are left out."""
        languages = sorted(texts)
        planes = np.zeros((len(languages) // 64 + 1, 1 << SLOT_BITS), np.uint64)
        filled = []
        for k, language in enumerate(languages):
            found = [np.unique(g[c], return_counts=True) for _, block in blocks(texts[language]) for g, c, _ in [_grams(block)]]
            grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
            grams = grams[np.bincount(at, np.concatenate([n for _, n in found])) >= least]
            for slots in _slots(grams):
                planes[k // 64, slots] |= np.uint64(1 << k % 64)
            filled.append(np.mean(planes[k // 64] >> np.uint64(k % 64) & np.uint64(1)))
        return cls(languages, planes, np.array(filled) ** len(HASHES))

    def identify(self, texts: list[bytes]) -> tuple[list[str | None], np.ndarray]:
        """The language of each text and the share of its n-grams found there. Ties go to the first name."""
        if not self.languages:
            return [None] * len(texts), np.zeros(len(texts))
        grams, counted, starts = _grams(texts)
        number = np.maximum(np.add.reduceat(counted, starts, dtype=np.int64), 1)
        slots, shares = list(_slots(grams)), []
        for p, plane in enumerate(self.planes):
            holding = plane[slots[0]] & plane[slots[1]] & plane[slots[2]]
            holding[~counted] = 0
            for k in range(64 * p, min(64 * p + 64, len(self.languages))):
                hits = np.add.reduceat((holding >> np.uint64(k % 64) & np.uint64(1)).astype(bool), starts, dtype=np.int64)
                shares.append((hits / number - self.false[k]) / max(1 - self.false[k], 1e-9))
        best = np.argmax(shares, 0)
        return [self.languages[k] for k in best], np.clip(np.max(shares, 0), 0, 1)


def learn_languages(docs: DataFrame, per_language: int = 500) -> LanguageFilter:
    """Fit on about ``per_language`` documents of each language, picked by a hash of their id.

    Rows without a language or text teach nothing.
    """
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageFilter.of({})
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))))
    drawn = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("language")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    texts: dict[str, list[bytes]] = {}
    for row in known.filter(drawn < share[F.col("lang")]).select("lang", F.col("text").cast("binary")).toLocalIterator():
        texts.setdefault(row[0], []).append(bytes(row[1]))
    return LanguageFilter.of(texts)


def language_column(text: Column, model: LanguageFilter) -> Column:
    """Struct (lang_pred, score) of whole texts: ``und`` and 0 for null texts and those without a letter.

    ``lang_pred`` is null only if the model knows no language.
    """

    @arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for _, block in blocks(texts.to_pylist()):
            found, share = model.identify(block)
            names += found
            scores += share.tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = identify.asNondeterministic()(text.cast("binary"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(unknown)
