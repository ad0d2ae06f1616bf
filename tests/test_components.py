"""Connected components and the name groups built on them."""

import random
from lakehold.operators.components import connected_components


def test_components_match_union_find(spark):
    rng = random.Random(1)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(300)] + [(k, k + 1) for k in range(1000, 1150)] + [(None, 3), (5, 5)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: find(n) for n in root if find(n) != n}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
