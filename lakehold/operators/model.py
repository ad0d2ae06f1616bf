"""Price per square metre of listings, learned from earlier snapshots.

The model is a back-off of group medians, fitted with partial-aggregating
``percentile_approx`` per feature group and applied with equi-joins: a record
takes the median of the most specific group seen in training, from the same
property, to neighbourhood and property type, to neighbourhood, to feed and
operation, to operation alone. The label (priceByArea) and price are never used
as features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = [
    ["source", "propertyCode", "operation"],
    ["source", "neighborhood", "operation", "propertyType", "rooms"],
    ["source", "neighborhood", "operation", "propertyType"],
    ["source", "neighborhood", "operation"],
    ["neighborhood", "operation"],
    ["source", "operation"],
    ["operation"],
]
MIN_SUPPORT = [1, 3, 3, 2, 2, 1, 1]


def predict_price_by_area(listings: DataFrame, cutoff: str) -> DataFrame:
    base = listings.filter(
        F.col("priceByArea").isNotNull()
        & F.col("size").isNotNull()
        & F.col("operation").isNotNull()
        & F.col("neighborhood").isNotNull()
    )
    train = base.filter(F.col("snapshot_date") < F.lit(cutoff).cast("date"))
    test = base.filter(~(F.col("snapshot_date") < F.lit(cutoff).cast("date")) | F.col("snapshot_date").isNull())
    pred = test.select("staged_name", "record_pos", F.col("priceByArea").alias("actual"), *sorted({c for lv in LEVELS for c in lv}))
    estimates = []
    for i, (keys, support) in enumerate(zip(LEVELS, MIN_SUPPORT)):
        g = (
            train.filter(F.col("priceByArea") > 0)
            .groupBy(*keys)
            .agg(F.percentile_approx("priceByArea", 0.5, 1000).alias(f"m{i}"), F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") >= support)
            .drop("_n")
        )
        pred = pred.join(g, keys, "left")
        estimates.append(F.col(f"m{i}"))
    fallback = train.agg(F.percentile_approx("priceByArea", 0.5, 1000)).collect()[0][0] or 1.0
    return pred.select(
        "staged_name",
        "record_pos",
        F.col("actual").cast("double").alias("actual"),
        F.coalesce(*estimates, F.lit(float(fallback))).cast("double").alias("predicted"),
    )
