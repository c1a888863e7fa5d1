"""Multi-source breadth-first search."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factmill.plans.skew import skew_join
from factmill.plans.workspace import written

# Each hop adds a table to the next hop's query plan, so the tables are merged periodically on long paths.
_HOPS_PER_MERGE = 12


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``sources`` with its minimum ``hops`` and nearest source as ``origin``.

    Ties go to the smallest source. Each hop joins the edges (``source``, ``target``) with the frontier and materializes
    only newly visited nodes. Duplicate sources and edges are ignored, and empty ``sources`` yield an empty result.
    """
    edges = written(edges.select(F.col("source").alias("node"), "target"))
    visited = frontier = written(
        sources.select("node")
        .distinct()
        .selectExpr("node", "0 AS hops", "node AS origin")
    )
    for hops in itertools.count(1):
        neighbours = skew_join(edges, frontier, ["node"]).selectExpr(
            "target AS node", "hops + 1 AS hops", "origin"
        )
        candidates = neighbours.unionByName(
            visited.drop("origin"), allowMissingColumns=True
        )
        nearest = candidates.groupBy("node").agg(
            F.min("hops").alias("hops"), F.min("origin").alias("origin")
        )
        frontier = written(nearest.filter(F.col("hops") == hops))
        if frontier.isEmpty():
            return visited
        visited = visited.union(frontier)
        if hops % _HOPS_PER_MERGE == 0:
            visited = written(visited)
