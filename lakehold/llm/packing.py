"""Packing tokenized documents into fixed-length sequences.

Partitions pack their pieces best-fit decreasing and compute a lower bound on the bins any
packing needs (dual feasible functions). A partition that meets its bound is done. The
others exchange the pieces of their unfilled bins, meet in fewer partitions and pack again,
for as long as that saves bins.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakehold.llm.storage import written

GROUP_ROWS = 50_000
CACHED_WORDS = 200_000
#: A word's letters and the marks after them are split from each other. Apostrophes may belong to letters ('s).
LETTERS = re.compile(rb"(?:[a-z]++|\xc3[\x9f-\xb6\xb8-\xbf])*+")
MARKS = b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'
ACCENTED = "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"


class WordIds:
    """Token ids, as little-endian unsigned 32-bit bytes, of whole texts.

    A tokenizer that drops white space and splits words from punctuation gives a text's ids
    as those of its words in order. Words seen first stay in memory (the frequent ones come
    early); others are encoded once per block of texts. Plain words (Western European letters in
    lower case) go straight to the tokenizer's merges. Added tokens such as ``<|endoftext|>`` are
    found before anything is split or lower-cased, so texts that hold one in any case are encoded
    whole.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model, self.known = tokenizer, tokenizer.model, {}
        # How the tokenizer spells each accented letter for its merges.
        self.spelled = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(c))[0][0] for c in ACCENTED}
        self.added = [t.content.encode().lower() for t in tokenizer.get_added_tokens_decoder().values()]

    def _ids(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _merged(self, part: bytes) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(part.decode().translate(self.spelled))]).tobytes()

    def _fresh(self, words: list[bytes]) -> dict[bytes, bytes]:
        # Words that differ only in the marks after them share their letters, which stay in memory.
        bare = [w.rstrip(MARKS) for w in words]
        marks = [w[len(b) :] for w, b in zip(words, bare, strict=True)]
        parts = {b: self.known.get(b) for b in set(bare) if LETTERS.fullmatch(b)} | dict.fromkeys(marks)
        new = {p: self._merged(p) for p, ids in parts.items() if ids is None}
        parts |= new
        self.known.update(islice(new.items(), CACHED_WORDS - len(self.known)))
        other = [w for w, b in zip(words, bare, strict=True) if b not in parts]
        found = dict(zip(other, self._ids(other), strict=True))
        return found | {w: parts[b] + parts[m] for w, b, m in zip(words, bare, marks, strict=True) if b in parts}

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text. ``texts`` should be some megabytes at most."""
        lowered = [t.lower() for t in texts]
        whole = [any(a in t for a in self.added) for t in lowered]
        split = [[] if w else t.split() for t, w in zip(lowered, whole, strict=True)]
        words = set().union(*split)
        found = {w: self.known[w] for w in words if w in self.known}
        found |= self._fresh(list(words - found.keys()))
        return (self._ids([t])[0] if w else b"".join(map(found.__getitem__, words)) for t, w, words in zip(texts, whole, split, strict=True))


@lru_cache(maxsize=2)
def _word_ids(definition: str) -> WordIds:
    """One for all tasks of a Python worker, which so share the words in memory."""
    return WordIds(Tokenizer.from_str(definition))


def blocks(texts: list[bytes | None], size: int = 1 << 21) -> Iterator[tuple[int, list[bytes]]]:
    """Split ``texts`` into runs of about ``size`` bytes, each with its first place; null is empty."""
    first, block, held = 0, [], 0
    for i, text in enumerate(texts):
        block.append(text or b"")
        held += len(block[-1])
        if held >= size or i == len(texts) - 1:
            yield first, block
            first, block, held = i + 1, [], 0


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Tokenize whole documents and cut those over ``capacity`` tokens.

    ``tokenizer_path``: a ``tokenizers`` JSON file that lower-cases and drops white space.
    Each document ends with ``end_id`` (a null or empty text is just that). Returns (doc_id,
    piece, start, length, ids): ids holds little-endian unsigned 32-bit values.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    last, width = np.array([end_id], "<u4").tobytes(), 4 * capacity
    names, types = ["doc_id", "piece", "start", "length", "ids"], [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        words = _word_ids(definition)
        for batch in batches:
            for first, texts in blocks(batch["text"].to_pylist()):
                rows = [
                    (row, i // width, i // 4, len(x) // 4, x)
                    for row, found in enumerate(words.encode(texts), first)
                    for ids in [found + last]
                    for i in range(0, len(ids), width)
                    for x in [ids[i : i + width]]
                ]
                row, *columns = map(pa.array, zip(*rows, strict=True), types)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(row), *columns], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary"
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Bin and offset of each length, and the number of bins. Ties keep their order."""
    bins, offsets, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: some bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            b, room, made = made, capacity, made + 1
        bins[i], offsets[i] = b, capacity - room
        if room > size:
            by_room[room - size].append(b)
            rooms |= 1 << (room - size)
    return bins, offsets, made


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can undercut, from two families of dual feasible functions."""
    count = np.bincount(lengths, minlength=capacity + 1)[: capacity + 1]
    size = np.arange(capacity + 1)
    number, total = np.concatenate([[0], np.cumsum(count)]), np.concatenate([[0], np.cumsum(count * size)])
    small = np.arange(capacity // 2 + 1)  # lengths below are left out; those that fit with none of the rest fill a bin
    large = number[-1] - number[capacity - small + 1]
    best = int((large - (-(total[capacity - small + 1] - total[small]) // capacity)).max())
    for k in range(1, 33):
        scaled = (k + 1) * size
        value = np.where(scaled % capacity == 0, k * size, scaled // capacity * capacity)
        best = max(best, -int(-(count * value).sum() // (k * capacity)))
    return best


def _packed(rows: DataFrame, groups: int, level: int, capacity: int) -> DataFrame:
    """Pack (row_id, length) in ``groups`` partitions; ``open`` marks what may be packed better with others."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("row_id")
        lengths = table["length"].to_numpy()
        bins, offsets, made = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(bins, lengths, made)[bins] == capacity
        first = (level << 56) + (int(table["part"][0].as_py()) << 24)
        return pa.table(
            {
                "row_id": table["row_id"],
                "length": lengths,
                "sequence_id": first + bins,
                "offset": offsets,
                "open": ~filled & (made > fewest_bins(lengths, capacity)),
            }
        )

    part = F.pmod(F.xxhash64("row_id", F.lit(level)), F.lit(groups)).alias("part")
    return rows.select("row_id", "length", part).groupBy("part").applyInArrow(
        pack, "row_id long, length long, sequence_id long, offset long, open boolean"
    )


def packed(pieces: DataFrame, capacity: int) -> DataFrame:
    """Place pieces of 1 to ``capacity`` tokens (column ``length``) in as few sequences as found.

    Adds ``sequence_id`` and ``offset``, in place of any columns so named. Every row is placed,
    repeated ones too; no rows give no sequences.
    """
    kept = pieces.drop("sequence_id", "offset", "row_id").withColumn("row_id", F.monotonically_increasing_id())
    kept = written(kept, "pieces")
    whole = kept.filter(F.col("length") == capacity).select("row_id", F.col("row_id").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest, done, level = kept.filter(F.col("length") < capacity).select("row_id", "length"), [whole], 1
    groups = ceil(rest.count() / GROUP_ROWS)
    now = written(_packed(rest, groups, level, capacity), "packed") if groups else None
    while now is not None:
        waiting = now.filter("open")
        rows, bins = waiting.agg(F.count(F.lit(1)), F.count_distinct("sequence_id")).first()
        again = None
        if rows and groups > 1:
            groups, level = min(groups - 1, ceil(rows / GROUP_ROWS)), level + 1
            again = written(_packed(waiting.select("row_id", "length"), groups, level, capacity), "packed")
            if again.select("sequence_id").distinct().count() >= bins:
                again = None
        done.append((now if again is None else now.filter("NOT open")).select("row_id", "sequence_id", "offset"))
        now = again
    placed = done[0]
    for more in done[1:]:
        placed = placed.unionAll(more)
    return kept.join(placed, "row_id").drop("row_id")
