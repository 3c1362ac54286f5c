"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.keys import attach, with_run
from dockflow.session import materialize


def _least_neighbours(links: DataFrame) -> DataFrame:
    """Links with the least node among ``a`` and its neighbours as ``least``, without gathering a hub's links."""
    links = materialize(with_run(links))
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return attach(links, least, ["a"])


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and root for each node of ``links`` (columns a and b, of one sortable type, not NULL).

    ``root`` is the least node that can be reached. Each turn links every larger
    neighbour of a node to the node's least neighbour, then every smaller one,
    until each component is a star around its root; the number of turns grows
    with the logarithm of the number of nodes. Links of a node to itself and
    repeated links change nothing. No links give an empty result.
    """
    links = links.where("a <> b").distinct()
    before = None
    while True:
        large = _least_neighbours(_both_ways(links)).where("b > a and b <> least")
        links = large.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _least_neighbours(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
        links = materialize(
            small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        )
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select(F.col("b"), F.col("b")).distinct())
