"""The filter audit compared with running every order of the filters over the rows."""

import re
from collections import Counter
from itertools import permutations

from lakehold.llm.audit import audit_filters
from lakehold.llm.queries import filter_interactions


def plain(docs, labels):
    """All rows of the audit, by removing documents one filter after the other."""
    good = {d for d, quality, _ in labels if d is not None and quality == 1}
    toxic = {d for d, _, toxic in labels if d is not None and toxic == 1}
    smallest = {}
    for d, text, _ in docs:
        if d is not None:
            smallest[text or ""] = min(d, smallest.get(text or "", d))

    def fails(d, text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": d is not None and smallest[text] < d,
        }
        return {f for f, failed in found.items() if failed}

    parts = {}
    for d, text, source in docs:
        parts.setdefault(source or "", []).append((d, fails(d, text)))
    out = []
    for part, members in parts.items():
        rows, removed = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, name in enumerate(order, 1):
                lost = [m for m in left if name in m[1]]
                left = [m for m in left if name not in m[1]]
                removed[name] += len(lost)
                redundant = sum(name in f for _, f in members) - len(lost)
                unique = sum(f == {name} for _, f in members)
                rows.append((part, order, step, len(left), len(lost), redundant, unique, sum(d in good for d, _ in lost), sum(d in toxic for d, _ in lost)))
        out += [(*r, removed[r[1][r[2] - 1]]) for r in rows]
    return sorted(out)


# Made up for the test: texts on either side of every limit.
LONG = " ".join(f"word{i}" for i in range(50))
TEXTS = [None, "", LONG, LONG, "same " * 60, LONG + " | x", "A" * 6 + "é" * 114, "A" * 6 + "é" * 113, LONG.upper(), "x " * 50 + LONG, LONG, "\x1cone\x85word", "#"]


def test_equals_running_all_orders(spark):
    docs = [(i, t, ["web", "news", None, ""][i % 4]) for i, t in enumerate(TEXTS * 4)]
    docs += [(3, LONG, "news"), (0, "", "web"), (None, LONG, "web"), (None, "only here", "web")]
    labels = [(i, i % 3 and i % 2, None if i % 5 == 0 else int(i % 7 == 0)) for i in range(0, 50, 2)] + [(6, 0, 1), (6, 1, 0), (None, 1, 1)]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, n int").repartition(5)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, audit_filters(frame, marks).collect())) == plain(docs, labels)
    assert audit_filters(frame.limit(0), marks).collect() == []
    assert audit_filters(frame, marks.limit(0)).count() == 3 * 600


def test_query_on_odd_tables(spark, odd_dir):
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{odd_dir}/{name}.parquet").select(*columns).collect()]
    expected = plain(read("documents", "doc_id", "text", "source"), read("labels", "doc_id", "quality", "toxic"))
    assert sorted(map(tuple, filter_interactions(spark, odd_dir).collect())) == expected
