"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehold.config import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """Name each node's component after the smallest node in it.

    ``links`` has two columns of one orderable type; direction, repeats, self-links
    and links with a null end don't matter. Returns (node, component) for every node
    that isn't the smallest of its own component.

    Each round points nodes at their neighbour's smallest neighbour and then gathers
    the smaller neighbours of each node under the smallest, so long chains shrink
    geometrically. It ends when a round changes nothing. Minima are materialized
    before they are joined, which leaves both join sides open to skew splitting: one
    node may be linked to a large share of all others.
    """
    work_root(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    parents = (
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .filter(a.isNotNull() & b.isNotNull() & (a != b))
        .distinct()
        .checkpoint()
    )
    before, now = None, _signature(parents)
    while now != before and now[0]:
        parents = _gathered(_jumped(parents)).checkpoint()
        before, now = now, _signature(parents)
    return parents


def _lowest(parents: DataFrame) -> DataFrame:
    lowest = parents.groupBy("node").agg(F.min("component").alias("lowest")).checkpoint()
    return lowest.withColumnRenamed("node", "of")


def _jumped(parents: DataFrame) -> DataFrame:
    """Point each node at the smallest neighbour of the node it points at."""
    met = parents.join(_lowest(parents), F.col("component") == F.col("of"), "left")
    return met.select("node", F.coalesce("lowest", "component").alias("component")).distinct().checkpoint()


def _gathered(parents: DataFrame) -> DataFrame:
    """Link all smaller neighbours of a node, and the node itself, to the smallest."""
    met = parents.join(_lowest(parents), F.col("node") == F.col("of"))
    ends = F.explode(F.array("node", "component")).alias("node")
    return met.select(ends, F.col("lowest").alias("component")).filter("node != component").distinct()


def _signature(parents: DataFrame) -> tuple:
    row = parents.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
    return tuple(row)
