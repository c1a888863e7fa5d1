"""Connected components of an undirected graph.

Alternates the large-star and small-star steps of Kiveris et al., "Connected components in MapReduce and beyond" (2014),
until every component is a star centered on its smallest node. This takes a logarithmic number of iterations even on
long chains. Each step is an aggregation and a join that splits hot keys, so no task ever holds all edges of a hub.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factmill.plans.skew import skew_join
from factmill.plans.workspace import written


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its neighbourhood's minimum. ``hub`` is an edge's smaller endpoint."""
    min_neighbors = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("hub").alias("smallest")
    )
    with_min_neighbor = skew_join(
        edges.withColumnRenamed("hub", "via"), min_neighbors, ["via"], "left"
    )
    return with_min_neighbor.select(
        "node", F.coalesce("smallest", "via").alias("hub")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_neighbor = skew_join(
        edges, edges.groupBy("node").agg(F.min("hub").alias("smallest")), ["node"]
    )
    return with_min_neighbor.selectExpr(
        "if(hub = smallest, node, hub) AS node", "smallest AS hub"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a star's center or a leaf with exactly one hub."""
    endpoints = edges.select(
        F.posexplode(F.array("hub", "node")).alias("has_hub", "node")
    )
    node_stats = endpoints.groupBy("node").agg(
        F.max("has_hub").alias("has_hub"), F.count("*").alias("links")
    )
    return node_stats.filter("has_hub = 1 AND links > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its ``component``, identified by its smallest node.

    Nodes must be non-null and of an orderable type. Use a self-loop to include an isolated node.
    """
    edges = written(
        edges.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("hub")
        ).distinct()
    )
    stars = edges.filter("node != hub")
    while not _is_star_forest(stars):
        stars = written(_small_star(_large_star(stars)))
    self_loops = edges.select(F.col("hub").alias("node"), "hub")
    return written(
        stars.unionByName(self_loops)
        .groupBy("node")
        .agg(F.min("hub").alias("component"))
    )
