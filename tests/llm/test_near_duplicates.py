"""SimHash and embedding groups against brute force on small made-up rows."""

import numpy as np
import xxhash

from lakehold.llm import simhash, vectors
from lakehold.llm.links import spanning_links


def components(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if sum(h >> k & 1 for h in hashes) * 2 > len(hashes))


def test_spanning_links_keep_components():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 300, (2, 250))
    x, y = spanning_links(a, b)
    assert len(x) < 300
    assert components(range(300), list(zip(a, b, strict=True))) == components(range(300), list(zip(x, y, strict=True)))


def test_simhash_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", 32)  # several leaves and levels although rows are few
    rng = np.random.default_rng(2)
    base = [" ".join(f"w{k}" for k in rng.integers(0, 5000, 400)) for _ in range(60)]
    near = [t.replace(t.split()[9], "other") for t in base for _ in range(3)]
    odd = [None, "", " \t ", "one", "One", "two words", base[0], base[0].upper(), "é " * 50000]
    rows = list(enumerate(base + near + odd))
    docs = spark.createDataFrame([(i, t, "x", t) for i, t in rows], "doc_id long, text string, fingerprint string, code string")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(docs).collect()}
    prints = {i: slow_fingerprint(t) for i, t in rows}
    links = [(i, j) for i in prints for j in prints if i < j and (prints[i] ^ prints[j]).bit_count() <= 2]
    groups = components(prints, links)
    assert found == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    assert simhash.without_near_duplicates(docs).count() == len(set(groups.values()))


def test_simhash_of_no_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (5, "a b c"), (5, "a b c")], "doc_id long, text string")
    assert [r.component_id for r in simhash.simhash_groups(docs).collect()] == [5, 5, 5]
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


def test_embedding_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 16)  # the large group is compared in several blocks
    rng = np.random.default_rng(3)
    centre = rng.normal(size=(40, 32))
    rows = [*centre, *(centre[0] + rng.normal(size=(60, 32)) * 0.1), *(centre[1:20] + rng.normal(size=(19, 32)) * 0.15), *[centre[5]] * 4]
    rows = [r.astype(np.float32).tolist() for r in rows]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0]]
    data = list(enumerate(rows + odd))
    found = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<float>")).collect()}
    units = np.array(rows) / np.linalg.norm(np.array(rows), axis=1)[:, None]
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    got = np.array([found[i].n_links for i in range(len(rows))])
    assert (got <= near.sum(1)).all() and got.sum() >= 0.9 * near.sum()
    groups = components(range(len(rows)), np.argwhere(near))
    assert np.mean([found[i].component_id == groups[i] for i in groups]) >= 0.9
    for i in range(len(rows), len(data)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)


def test_pairs_near_the_threshold_meet_despite_a_common_direction(spark):
    rng = np.random.default_rng(9)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    common = unit(rng.normal(size=64))
    one = unit(0.7**0.5 * common + 0.3**0.5 * unit(rng.normal(size=(1500, 64))))
    away = rng.normal(size=one.shape)
    away = unit(away - one * (one * away).sum(1, keepdims=True))
    cosine = rng.uniform(0.9501, 0.97, (1500, 1))
    rows = np.concatenate([one, cosine * one + (1 - cosine**2) ** 0.5 * away])
    found = vectors.near_vectors(spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")).collect()
    near = rows @ rows.T >= 0.95
    assert sum(r.n_links for r in found) >= 0.9 * (near.sum() - len(rows))


def test_embeddings_link_within_every_length(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 8)  # two lengths have more vectors, one has fewer
    rng, rows = np.random.default_rng(10), []
    for size, number in ((32, 30), (24, 20), (5, 3)):
        base = rng.normal(size=(number, size))
        rows += [v.tolist() for v in np.concatenate([base, base * 2 + 0.01])]
    found = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()}
    first = 0
    for number in (30, 20, 3):
        for i in range(first, first + number):
            assert found[i].n_links >= 1 and found[i].component_id == found[i + number].component_id
        first += 2 * number


def test_embeddings_without_any_sound_vector(spark):
    rows = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<double>")
    assert {(r.vec_id, r.n_links, r.kept) for r in vectors.near_vectors(rows).collect()} == {(1, 0, True), (2, 0, True)}
