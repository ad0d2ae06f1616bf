"""Comparing the prices of listed properties with those of all similar ones nearby.

Space is cut into cubes a little wider than the search distance, so whatever lies near a place
is in its own cube or one of the 26 around it. Places are joined on cubes, at any latitude and
across the date line alike. Properties that share place and price travel as one row with their
number, so towers of equal flats cost no more than one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EARTH_RADIUS = 6_371_000.0
PLACE_FIELDS = (T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()))


def _cube(side: float) -> Column:
    """The cube that holds a place on the sphere."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return F.struct(*(F.floor(a * EARTH_RADIUS / side).alias(n) for a, n in zip(axes, "xyz", strict=True)))


def _metres(a: str, b: str) -> Column:
    """Great-circle distance; exactly 0 for equal places and the same in both directions."""
    lat = [F.radians(f"{s}.latitude") for s in (a, b)]
    half = lambda c: F.pow(F.sin(F.radians(F.col(f"{a}.{c}") - F.col(f"{b}.{c}")) / 2), 2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(F.lit(1.0), half("latitude") + F.cos(lat[0]) * F.cos(lat[1]) * half("longitude"))))


def comparable_prices(properties: DataFrame, metres: float = 1000.0) -> DataFrame:
    """Each property beside the median price per square metre of its comparables.

    ``properties`` has one row per (source, propertyCode) with operation, priceByArea, latitude
    and longitude; rows where one of these four is null are left out. Comparable are all other
    properties of the same operation at most ``metres`` away, whatever their feed. Adds
    n_comparables, median_m2 (null without any) and gap_pct, the price's distance from the median
    in percent (null without a median or where it is 0).
    """
    kind = ["operation", "latitude", "longitude", "priceByArea"]
    known = properties.select("source", "propertyCode", *kind).dropna(subset=kind)
    kinds = known.groupBy(*kind).agg(F.count(F.lit(1)).alias("n")).withColumn("cube", _cube(metres * 1.001))
    steps = F.array(*(F.lit(i).cast("long") for i in (-1, 0, 1)))
    near = lambda c: F.transform(steps, lambda i: F.col(f"cube.{c}") + i)
    around = kinds.withColumn("x", F.explode(near("x"))).withColumn("y", F.explode(near("y"))).withColumn("z", F.explode(near("z")))
    around = around.withColumn("cube", F.struct("x", "y", "z"))
    same = F.lit(True)
    for c in kind[1:]:
        same &= F.col(f"a.{c}") == F.col(f"b.{c}")
    others = F.col("b.n") - F.when(same, 1).otherwise(0)  # a property isn't its own comparable
    pairs = around.alias("a").join(kinds.alias("b"), (F.col("a.operation") == F.col("b.operation")) & (F.col("a.cube") == F.col("b.cube")))
    found = (
        pairs.filter(_metres("a", "b") <= metres)
        .select(*(F.col(f"a.{c}") for c in kind), F.col("b.priceByArea").alias("price"), others.alias("others"))
        .groupBy(*kind)
        .agg(F.sum("others").alias("n_comparables"), F.percentile("price", 0.5, F.col("others")).alias("median_m2"))
    )
    gap = 100 * (F.col("priceByArea") - F.col("median_m2")) / F.nullif("median_m2", F.lit(0.0))
    return known.join(found, kind).select("source", "propertyCode", "operation", "priceByArea", "n_comparables", "median_m2", gap.alias("gap_pct"))
