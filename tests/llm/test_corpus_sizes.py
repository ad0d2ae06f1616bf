"""Packing, mixing and corpus scores on small made-up rows."""

import math
import os
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from lakehold.llm import packing, queries, scoring
from lakehold.llm.mixing import Mix, repeating_weights
from lakehold.llm.storage import fresh_folder, written

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [None, "", " ", "It's here... isn't it?!", "Ünïcode wörds, “quoted” – é   x　y", "a.b,c. d.\n\ne", "word " * 3000, "###$$$ 12345 x9y"]
#: Made up: texts that quote the tokenizer's own marks.
TEXTS += ["end <|endoftext|> next", "an<|ENDOFTEXT|>other", "<|startoftext|>A b.<|endoftext|>", "<|EndOfText|> and <|endoftext|>", "a <|b|> c"]


def test_pieces_hold_the_tokenizers_ids(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = packing.token_pieces(docs, PATH, 100).orderBy("doc_id", "piece").collect()
    slow = Tokenizer.from_file(PATH)
    for i, text in enumerate(TEXTS):
        mine = [r for r in rows if r.doc_id == i]
        ids = np.frombuffer(b"".join(r.ids for r in mine), "<u4").tolist()
        assert ids == [*slow.encode(text or "", add_special_tokens=False).ids, 0]
        assert [(r.piece, r.start) for r in mine] == [(k, 100 * k) for k in range(len(mine))]
        assert all(r.length == 100 for r in mine[:-1])


def test_accented_words_go_straight_to_the_merges(monkeypatch):
    slow = Tokenizer.from_file(PATH)
    texts = ["garçon, été! señora à la ñandú... straße", "GARÇON garçon; déjà\u0301 ×÷ l'été", f"{packing.ACCENTED} {'a' * 5000}"]
    wanted = [np.array(slow.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    words = packing.WordIds(slow)
    assert list(words.encode([t.encode() for t in texts])) == wanted
    whole = []
    monkeypatch.setattr(packing.WordIds, "_ids", lambda self, found: whole.extend(found) or [])
    assert list(packing.WordIds(slow).encode([texts[0].encode()])) == wanted[:1]
    assert not whole


def test_packing_places_every_piece_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ROWS", 250)  # partitions have to exchange pieces
    lengths = np.random.default_rng(4).integers(1, 65, 1000).tolist()
    pieces = spark.createDataFrame([(i, n, "x") for i, n in enumerate(lengths)], "doc_id long, length long, offset string")
    rows = packing.packed(pieces, 64).collect()
    assert sorted((r.doc_id, r.length) for r in rows) == list(enumerate(lengths))
    bins = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == bins.get(r.sequence_id, 0)
        bins[r.sequence_id] = r.offset + r.length
    assert max(bins.values()) <= 64
    # partitions this small lose some bins at their edges
    assert packing.fewest_bins(np.array(lengths), 64) <= len(bins) <= 1.04 * packing.best_fit_decreasing(np.array(lengths), 64)[2]
    assert packing.packed(pieces.limit(0), 64).count() == 0


def test_lower_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(5)
    assert packing.fewest_bins(np.full(7, 33), 64) == 7
    for _ in range(200):
        lengths = rng.integers(1, 65, rng.integers(1, 40))
        assert math.ceil(lengths.sum() / 64) <= packing.fewest_bins(lengths, 64) <= packing.best_fit_decreasing(lengths, 64)[2]


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(6)
    rows = [(i, "w " * int(rng.integers(1, 60)), ["a", "b", "c", None][min(3, i % 9)]) for i in range(900)]
    rows += [(900, None, "a"), (901, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = Mix(docs, repeating_weights(docs, [1, 2, 3]))
    shares = {r.doc_id: r for r in mix.shares().collect()}
    sizes, taken, target = Counter(), Counter(), {}
    for i, text, source in rows:
        r = shares[i]
        assert r.size == len((text or "").split()) and r.taken == r.copies * r.size <= 3 * r.size
        sizes[source], taken[source], target[source] = sizes[source] + r.size, taken[source] + r.taken, r.target
    weight, cap = {"a": 1, "b": 2, "c": 3, "empty": 1, None: 2}, {s: 3 * n for s, n in sizes.items()}
    capped: set = set()
    while True:  # reshare what capped sources leave, until none is above its cap
        level = (sum(sizes.values()) - sum(cap[s] for s in capped)) / sum(w for s, w in weight.items() if s not in capped)
        if not (over := {s for s in weight if s not in capped and level * weight[s] > cap[s]}):
            break
        capped |= over
    for s in sizes:
        assert math.isclose(target[s], cap[s] if s in capped else level * weight[s], rel_tol=1e-9)
        assert abs(taken[s] - target[s]) <= 2 + 0.002 * target[s]
    mixed = Counter(r.doc_id for r in mix.apply(docs).collect())
    assert mixed == Counter({i: r.copies for i, r in shares.items() if r.copies})


def test_odd_wording_of_common_pairs_scores_lower(spark):
    """All pairs of words in the last two texts are equally common; only the first one's three words are."""
    texts = ["a b c"] * 4 + ["d b e"] * 4 + ["a b c", "a b e"]
    folder = fresh_folder(spark, "texts")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: r.log_score for r in queries.corpus_scores(spark, folder).collect()}
    assert math.isclose(found[8] - found[9], math.log(5 / 6) - math.log(0.4 * 5 / 10), rel_tol=1e-6)


def test_backoff_scores_match_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(scoring, "PART_BYTES", 500)
    monkeypatch.setattr(scoring, "WINDOW_WORDS", 777)  # the last text goes on through many windows
    rng = np.random.default_rng(7)
    texts = {i: " ".join(f"w{k}" for k in rng.zipf(1.5, 50) % 40) for i in range(60)} | {90: None, 91: "", 92: "w1", 93: "w1 w2 " * 40000}
    docs = written(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    words = {i: (t or "").split() for i, t in texts.items()}
    counts = Counter(tuple(w[i : i + k]) for w in words.values() for k in (1, 2, 3) for i in range(len(w) - k + 1))
    total = sum(map(len, words.values()))

    def score(gram):
        if len(gram) == 1:
            return math.log(counts[gram] / total)
        return math.log(counts[gram] / counts[gram[:-1]]) if counts[gram] >= 2 else math.log(0.4) + score(gram[1:])

    for r in scoring.backoff_scores(docs, order=3).collect():
        w = words[r.doc_id]
        assert r.n_words == len(w)
        assert math.isclose(r.log_score, sum(score(tuple(w[max(0, i - 2) : i + 1])) for i in range(len(w))), rel_tol=1e-6, abs_tol=1e-6)
