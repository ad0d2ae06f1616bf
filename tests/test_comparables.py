"""Comparable prices against comparing every pair of made-up properties."""

import math
import random
from statistics import median

from lakehold.operators.comparables import EARTH_RADIUS, comparable_prices


def metres(a, b):
    (la, lo), (lb, mo) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - mo) / 2) ** 2
    return 2 * EARTH_RADIUS * math.asin(min(1, math.sqrt(h)))


def test_medians_match_all_pairs(spark):
    rng = random.Random(3)
    centres = [(41.4, 2.17), (0.0, 180.0), (89.999, 10.0), (-33.0, -70.0)]
    rows = []
    for i in range(400):
        lat, lon = rng.choice(centres)
        place = (lat + rng.uniform(-0.02, 0.02) * (lat < 89), lon + rng.uniform(-0.02, 0.02) * (1 if lat < 89 else 9000))
        place = (place[0], place[1] - 360 if place[1] > 180 else place[1])
        rows.append((f"s{i % 3}", str(i // 3), rng.choice(["sale", "rent"]), float(rng.randint(0, 6)), *place))
    rows += [("t", str(i), "sale", 5.0, 10.0, 10.0) for i in range(4)]  # one spot, one price
    rows += [("t", "alone", "sale", 5.0, 20.0, 20.0), ("t", "null", "sale", None, 10.0, 10.0), ("t", "nowhere", "sale", 5.0, None, 10.0)]
    df = spark.createDataFrame(rows, "source string, propertyCode string, operation string, priceByArea double, latitude double, longitude double")
    found = {(r.source, r.propertyCode): r for r in comparable_prices(df).collect()}
    known = [r for r in rows if None not in r]
    assert len(found) == len(known)
    for r in known:
        others = [o[3] for o in known if o is not r and o[2] == r[2] and metres(r[4:], o[4:]) <= 1000]
        got = found[r[0], r[1]]
        assert (got.n_comparables, got.median_m2) == (len(others), median(others) if others else None)
        assert got.gap_pct == (100 * (r[3] - got.median_m2) / got.median_m2 if got.median_m2 else None)
    assert comparable_prices(df.limit(0)).count() == 0
