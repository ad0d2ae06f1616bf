"""SentencePiece ids of whole texts, with the bytes of the text that each piece stands for.

A text is normalized first: at each place the longest entry of the model's compiled character
map that starts there is replaced. For every normalized byte, the byte of the text that it came
from is noted, and through these notes each piece leads back to its span of the text. Pieces
never hold a space after another character, so words are segmented one by one, and those seen
before aren't segmented again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from lakehold.llm.packing import blocks

SPACE = "▁"  # stands for a space in pieces


class CharacterMap:
    """A compiled character map: byte sequences and what replaces them.

    The format: the size of a double-array trie (unsigned 32 bits), the trie's units, and the
    replacements, each ended by a zero byte. A unit holds a label (bits 0 to 7 and 31), whether a
    key ends there (bit 8) and the way to its children (from bit 10, times 256 if bit 9 is set);
    the child by the zero byte holds the place of the replacement.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.texts = compiled[4 + size :]
        # whether a key starts with these two bytes, or is the first of them
        self.starts = np.zeros(1 << 16, bool)
        for first in range(1, 256) if self.units else ():
            if (at := self._child(self._base(0), first)) is None:
                continue
            ends = self.units[at] >> 8 & 1
            base = self._base(at)
            for second in range(256):
                if ends or (second and self._child(base, second) is not None):
                    self.starts[first << 8 | second] = True

    def _base(self, at: int) -> int:
        unit = self.units[at]
        return at ^ (unit >> 10) << ((unit & 1 << 9) >> 6)

    def _child(self, base: int, byte: int) -> int | None:
        at = base ^ byte
        return at if at < len(self.units) and self.units[at] & 0x800000FF == byte else None

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest key at ``start``."""
        found, base = None, self._base(0)
        for i in range(start, len(text)):
            at = self._child(base, text[i])
            if at is None:
                break
            base = self._base(at)
            if self.units[at] >> 8 & 1:
                place = self.units[base] & 0x7FFFFFFF
                found = i + 1 - start, self.texts[place : self.texts.index(b"\0", place)]
        return found

    def replace(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The text with all keys replaced, and for each of its bytes (and its end) the place it came from."""
        data = np.frombuffer(text + b"\0", np.uint8).astype(np.int64)
        parts, widths, done = [], np.ones(len(data), np.int64), 0
        for start in np.flatnonzero(self.starts[data[:-1] << 8 | data[1:]]).tolist():
            if start >= done and (found := self.longest(text, start)):
                parts += text[done:start], found[1]
                done = start + found[0]
                widths[start:done] = 0
                widths[start] = len(found[1])
        return b"".join([*parts, text[done:]]), np.repeat(np.arange(len(data)), widths)


class Pieces:
    """Encodes texts with one SentencePiece model file's contents."""

    def __init__(self, model: bytes):
        proto = ModelProto()
        proto.ParseFromString(model)
        self.rules = type(proto.normalizer_spec)()
        self.rules.CopyFrom(proto.normalizer_spec)
        if proto.trainer_spec.treat_whitespace_as_suffix or any(p.type == p.USER_DEFINED for p in proto.pieces):
            raise ValueError("models with spaces after words or with user-defined pieces aren't supported")
        self.map = CharacterMap(self.rules.precompiled_charsmap) if self.rules.precompiled_charsmap else None
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == p.UNKNOWN)
        self.sizes = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces])
        # the same pieces for texts that are normalized already
        plain = type(self.rules)(add_dummy_prefix=False, remove_extra_whitespaces=False, escape_whitespaces=False)
        proto.normalizer_spec.CopyFrom(plain)
        self.segmenter = SentencePieceProcessor(model_proto=proto.SerializeToString())

    def normalized(self, text: bytes) -> tuple[str, np.ndarray]:
        """The normalized text, and for each of its bytes (and its end) the place in ``text`` it came from."""
        origin = np.arange(len(text) + 1)
        if self.map:
            text, origin = self.map.replace(text)
        space = np.frombuffer(text, np.uint8) == 0x20
        if self.rules.remove_extra_whitespaces:
            inner = ~space
            inner[1:] |= inner[:-1]  # the first space after a word
            end = len(re.sub(rb"(?: |\xe2\x96\x81)+\Z", b"", text))  # its sign counts as a space there
            inner[end:] = False
            origin = np.append(origin[:-1][inner], origin[end])
            text, space = np.frombuffer(text, np.uint8)[inner].tobytes(), space[inner]
        if text and self.rules.add_dummy_prefix:
            text, space = b" " + text, np.append(True, space)
            origin = np.append(origin[0], origin)
        return text.decode().replace(" ", SPACE), np.repeat(origin, np.append(np.where(space, 3, 1), 1))

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a text in UTF-8, and where each piece's bytes start and end in it."""
        normal, origin = self.normalized(text)
        ids = self.segmenter.encode(normal, return_type="numpy")
        sizes = self.sizes[ids]
        if self.unknown in ids:  # stands for any text
            sizes = np.array([len(p.encode()) for p in self.segmenter.encode(normal, return_type=str)])
        ends = np.cumsum(sizes)
        return ids, origin[ends - sizes], origin[ends]


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


@lru_cache(maxsize=2)
def _library(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def _lists(values: list[np.ndarray]) -> pa.Array:
    places = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(np.concatenate(values), pa.int32()))


def encoded_texts(docs: DataFrame, model_path: str, add_end: bool = True) -> DataFrame:
    """Encode whole texts as the ``sentencepiece`` library does without sampling: (doc_id, ids, starts, ends).

    ``starts`` and ``ends`` are each piece's places in the text's UTF-8 bytes. Pieces that share one
    replaced character all start with it; a piece that only holds the space put before a text is
    empty. ``add_end`` appends the model's end id with an empty span. A null text counts as empty
    and has no other piece. There is one row for each of ``docs``, repeated ones too.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, end = _pieces(model), [_library(model).eos_id()] if add_end else []
        for batch in batches:
            for first, texts in blocks(batch["text"].to_pylist()):
                columns = ([], [], [])
                for text in texts:
                    last = [len(text)] * len(end)
                    for column, found, more in zip(columns, pieces.encode(text), (end, last, last), strict=True):
                        column.append(np.append(found, more).astype(np.int32))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(texts)), *map(_lists, columns)], ["doc_id", "ids", "starts", "ends"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.make_valid_utf8("text").cast("binary").alias("text"))
    return texts.mapInArrow(encode, f"doc_id {kind}, ids array<int>, starts array<int>, ends array<int>")


def decoded_column(ids: Column, model_path: str) -> Column:
    """The text that ids stand for; null for null."""
    with open(model_path, "rb") as f:
        model = f.read()

    @arrow_udf("string")
    def decoded(rows: pa.Array) -> pa.Array:
        library = _library(model)
        return pa.array((library.decode(r.as_py()) if r.is_valid else None for r in rows), pa.string())

    return decoded(ids)
