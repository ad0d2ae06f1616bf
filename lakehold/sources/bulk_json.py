"""Reading JSON arrays of any size in byte ranges, so that one file keeps many tasks busy.

Whether a byte lies inside a string, and how deep, depends on everything before it. So each range
is first summed up for both cases, starting inside and outside a string; adding up the sums of a
file gives each range its true start, and then every range cuts out the elements that begin in it.
No task holds more than a range and one element.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_BYTES = 8 << 20
#: Read at a time beyond a range, to the end of its last element.
NEXT_BYTES = 64 << 10
#: Most tasks that ranges are dealt to.
MOST_TASKS = 20_000
BLANK = b" \t\r\n"
#: How a byte changes the depth; commas are marks that don't.
STEPS = np.zeros(256, np.int64)
STEPS[list(b"[{")], STEPS[list(b"]}")] = 1, -1
IS_MARK = STEPS != 0
IS_MARK[ord(",")] = True


def opened(path: str) -> pa.NativeFile:
    """A file for reading, by path or URI."""
    store, name = fs.FileSystem.from_uri(path.removeprefix("file:") if path.startswith("file:/") and not path.startswith("file://") else path)
    return store.open_input_file(name)


def _escaped(file: pa.NativeFile, at: int) -> bool:
    """Whether the byte at ``at`` follows an odd number of backslashes."""
    run = 0
    while at - run > 0 and file.read_at(1, at - run - 1) == b"\\":
        run += 1
    return run % 2 == 1


def _marks(data: bytes, escaped: bool) -> tuple[np.ndarray, np.ndarray, int]:
    """Places of brackets and commas, how many quotes precede each, and the number of all quotes.

    Escaped quotes don't count. ``escaped``: whether that goes for the first byte.
    """
    codes = np.frombuffer(data, np.uint8)
    slash = codes == ord("\\")
    starts = np.flatnonzero(slash & ~np.concatenate([[False], slash[:-1]]))  # of runs of backslashes
    quotes = np.flatnonzero(codes == ord('"'))
    after = slash[quotes - 1] & (quotes > 0)
    run = np.zeros(len(quotes), np.int64)
    if len(starts):
        start = starts[np.searchsorted(starts, quotes[after]) - 1]
        run[after] = quotes[after] - start + (escaped & (start == 0))
    run[quotes == 0] = escaped
    quotes = quotes[run % 2 == 0]
    marks = np.flatnonzero(IS_MARK[codes])
    return marks, np.searchsorted(quotes, marks), len(quotes)


def _elements(file: pa.NativeFile, start: int, stop: int, inside: int, depth: int) -> Iterator[bytes]:
    """The elements that begin between ``start`` and ``stop``, each as its text; the last may be cut short by the file's end."""
    size, text, first = file.size(), None, False
    while start < size and (start < stop or text is not None):
        data = file.read_at(stop - start if start < stop else NEXT_BYTES, start)
        codes = np.frombuffer(data, np.uint8)
        marks, before, quotes = _marks(data, _escaped(file, start))
        marks = marks[(before + inside) % 2 == 0]
        levels = depth + np.cumsum(STEPS[codes[marks]])
        opening = (levels == 1) & np.isin(codes[marks], list(b"[,"))
        closing = (levels == 0) & (codes[marks] == ord("]"))
        done = 0
        for at in marks[opening | closing].tolist():
            if text is not None:
                text.append(data[done:at])
                whole = b"".join(text).strip(BLANK)
                if whole or not first or data[at] != ord("]"):  # else the array is empty
                    yield whole
                text = None
                if start >= stop:
                    return
            if data[at] != ord("]"):
                text, first = [], data[at] == ord("[")
            done = at + 1
        if text is not None:
            text.append(data[done:])
        inside, depth, start = (inside + quotes) % 2, int(levels[-1]) if len(levels) else depth, start + len(data)
    if text is not None:
        yield b"".join(text).strip(BLANK)


def array_elements(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Cut files that each hold one JSON array into its elements.

    ``files`` has (source, path), one row per file. Returns (source, path, range, place, element):
    the element's bytes as they came, in order of range and place. Elements needn't be valid, but
    their brackets must pair up for the next ones to be found. What follows the array is left out;
    a file that doesn't begin with one fails the run.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = []
            for path in batch["path"].to_pylist():
                with opened(path) as file:
                    sizes.append(file.size())
            yield pa.RecordBatch.from_arrays([batch["source"], batch["path"], pa.array(sizes, pa.int64())], ["source", "path", "size"])

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            with opened(row["path"]) as file:
                start = row["range"] * range_bytes
                data = file.read_at(range_bytes, start)
                if start == 0 and not file.read_at(NEXT_BYTES, 0).lstrip(BLANK).startswith(b"["):
                    raise ValueError(f"{row['path']} doesn't hold a JSON array")
                marks, before, quotes = _marks(data, _escaped(file, start))
            steps = STEPS[np.frombuffer(data, np.uint8)[marks]]
            row |= {"quotes": quotes, "outside": int(steps[before % 2 == 0].sum()), "within": int(steps[before % 2 == 1].sum())}
            yield pa.RecordBatch.from_pylist([row])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            start = row["range"] * range_bytes
            with opened(row["path"]) as file:
                found = list(_elements(file, start, min(start + range_bytes, file.size()), row["inside"], row["depth"]))
            n = len(found)
            columns = [[row["source"]] * n, [row["path"]] * n, [row["range"]] * n, range(n), found]
            types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["source", "path", "range", "place", "element"])

    key = "source string, path string, range long"
    sized = files.select("source", "path").mapInArrow(measure, "source string, path string, size long").filter("size > 0")
    last = F.floor((F.col("size") - 1) / range_bytes)
    ranges = sized.select("source", "path", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("range"))
    tasks = max(1, min(ranges.count(), MOST_TASKS))
    sums = ranges.repartition(tasks).mapInArrow(sum_up, f"{key}, quotes long, outside long, within long")
    before = Window.partitionBy("path").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    states = sums.withColumn("inside", total(F.col("quotes")) % 2)
    states = states.withColumn("depth", total(F.when(F.col("inside") == 1, F.col("within")).otherwise(F.col("outside"))))
    states = states.select("source", "path", "range", "inside", "depth").repartition(tasks)
    return states.mapInArrow(cut, f"{key}, place long, element binary")
