"""Toxicity scores from a factorization machine over hashed words.

Besides a weight per word, the model learns a short vector per word; the product of two
words' vectors is the weight of their meeting in one text. A pair such as an insult and the
mention of a group can so count for more than both words alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

HASH_BITS = 20
#: Highest bias of a model that can't tell texts apart: a score of 0.25, so that none counts as toxic.
UNTOLD = -1.0986
FACTORS = 8
#: ASCII marks and controls end a word; letters, digits and longer characters form it.
WORD_BYTES = bytes(i if i >= 0x80 or chr(i).isalnum() else 0x20 for i in range(256))


def terms(text: bytes | None) -> np.ndarray:
    """Hashes of a text's distinct lower-cased words and of their first 4 and 6 bytes, which inflected forms share."""
    words = set((text or b"").lower().translate(WORD_BYTES).split())
    words |= {w[:6] for w in words}
    words |= {w[:4] for w in words}
    return np.unique(np.fromiter(map(crc32, words), np.uint32, len(words)) >> np.uint32(32 - HASH_BITS))


@dataclass
class ToxicityModel:
    """``place``: each hashed term's row in ``weights`` and ``factors``, or -1 for terms that tell nothing."""

    place: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, found: np.ndarray) -> float:
        at = self.place[found]
        at = at[at >= 0]
        v = self.factors[at]
        pairs = 0.5 * float((v.sum(0) ** 2 - (v**2).sum(0)).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at].sum() + pairs, -30, 30))))


def fit(texts: list[np.ndarray], toxic: np.ndarray, kept: int = 1024, steps: int = 1500, shift: float = 0.0) -> ToxicityModel:
    """Train on hashed terms and 0/1 labels, with AdaGrad on the log loss, for about ``steps`` batches.

    Only the ``kept`` terms that best tell the labels apart (by the chi-squared statistic)
    take part. ``shift`` is added to the learned bias. Without examples of both labels or without
    telling terms, every text gets the same score, of 0.25 at most.
    """
    place = np.full(1 << HASH_BITS, -1, np.int32)
    yes, n = float(toxic.sum()), float(len(toxic))
    bias = float(np.log((yes + 0.5) / (n - yes + 0.5)))
    untold = ToxicityModel(place, min(bias + shift, UNTOLD), np.zeros(1), np.zeros((1, FACTORS)))
    if not 0 < yes < n:
        return untold
    doc, term = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate(texts)
    seen = np.bincount(term, minlength=len(place)).astype(float)
    with_toxic = np.bincount(term, toxic[doc].astype(float), len(place))
    expected = seen * yes / n
    spread = expected * (1 - yes / n) * (1 - seen / n) + 1e-9
    chosen = np.argsort(-np.where(seen >= 5, (with_toxic - expected) ** 2 / spread, 0), kind="stable")[:kept]
    chosen = chosen[seen[chosen] >= 5]
    if not len(chosen):
        return untold
    place[chosen] = np.arange(len(chosen))
    at, rng = place[term], np.random.default_rng(7)
    doc, at = doc[at >= 0], at[at >= 0]
    first = np.searchsorted(doc, np.arange(len(texts) + 1))
    w, v = np.zeros(len(chosen)), rng.normal(0, 0.01, (len(chosen), FACTORS))
    w_sum, v_sum, b_sum = np.full_like(w, 1e-6), np.full_like(v, 1e-6), 1e-6
    for _ in range(min(400, max(5, steps * 256 // len(texts)))):
        for batch in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 256)):
            size = first[batch + 1] - first[batch]
            row = np.repeat(np.arange(len(batch)), size)
            f = at[np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first[batch], size)]
            total, squares = np.zeros((len(batch), FACTORS)), np.zeros((len(batch), FACTORS))
            np.add.at(total, row, v[f])
            np.add.at(squares, row, v[f] ** 2)
            out = bias + np.bincount(row, w[f], len(batch)) + 0.5 * (total**2 - squares).sum(1)
            error = (1 / (1 + np.exp(-np.clip(out, -30, 30))) - toxic[batch]) / len(batch)
            w_step = np.bincount(f, error[row], len(w)) + 1e-5 * w
            v_step = 1e-4 * v
            np.add.at(v_step, f, error[row, None] * (total[row] - v[f]))
            w_sum, v_sum, b_sum = w_sum + w_step**2, v_sum + v_step**2, b_sum + error.sum() ** 2
            w -= 0.3 * w_step / np.sqrt(w_sum)
            v -= 0.03 * v_step / np.sqrt(v_sum)
            bias -= 0.3 * error.sum() / np.sqrt(b_sum)
    return ToxicityModel(place, bias + shift, w, v)


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 8000) -> ToxicityModel:
    """Fit on at most ``per_label`` documents of each label (doc_id, toxic 0/1), picked by a hash of their id.

    The bias is set back to the labels' shares among all rows, which the sample may not keep.
    """
    known = labels.filter("doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    clean_rate, toxic_rate = (min(1.0, per_label / counts.get(k, 1)) for k in (0, 1))
    order = F.xxhash64(F.col("doc_id").cast("string"), F.lit("toxicity"))
    pick = [known.filter(F.col("toxic") == k).orderBy(order, "doc_id").limit(per_label) for k in (0, 1)]

    @arrow_udf("array<int>")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([terms(t).astype(np.int32) for t in texts.to_pylist()], pa.list_(pa.int32()))

    # two times per_label rows of an id and a label: small enough to send everywhere
    sample = docs.select("doc_id", "text").join(F.broadcast(pick[0].unionAll(pick[1])), "doc_id")
    rows = sample.select("toxic", hashed(F.col("text").cast("binary"))).toArrow()
    found = rows.column(1).combine_chunks()
    texts = np.split(found.flatten().to_numpy().astype(np.int64), found.offsets.to_numpy()[1:-1] - found.offsets[0].as_py()) if len(rows) else []
    return fit(texts, rows["toxic"].to_numpy().astype(np.int64), shift=-float(np.log(toxic_rate / clean_rate)))


def toxicity_column(text: Column, model: ToxicityModel) -> Column:
    """Score of whole texts from 0 to 1; null and empty texts get that of a text without telling words."""

    @arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(terms(t)) for t in texts.to_pylist()], pa.float64())

    return scores.asNondeterministic()(text.cast("binary"))
