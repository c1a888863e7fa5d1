"""Compute subtree sums for every node of a forest using parallel tree contraction.

See Miller and Reif, "Parallel tree contraction and its application" (1985). Each round *rakes* all leaves into their
parents and then *compresses* chains by splicing out non-adjacent single-child nodes. In both cases, the removed node
adds its partial sum to its parent. Each round removes a constant fraction of the nodes, so the number of rounds is
logarithmic regardless of tree depth, and the total data shuffled is a small multiple of the input.

A raked node's total is final. A spliced node is still missing the total of its child at the time of removal, which is
added in the expansion phase by replaying the rounds in reverse. Children are combined with an aggregation, so fan-out
is unrestricted.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factmill.plans.workspace import materialize_and_clean_up, written


def _accumulate_totals(totals: Sequence[str]) -> list[Column]:
    return [
        (F.col(name) + F.coalesce(f"more_{name}", F.lit(0))).alias(name)
        for name in totals
    ]


def _rake(active_nodes: DataFrame, totals: Sequence[str]) -> DataFrame:
    """Remove the leaves and add their totals to their parents. ``child`` is one of a node's remaining ``children``."""
    is_leaf = F.col("children") == 0
    child_stats = active_nodes.groupBy(F.col("parent").alias("above")).agg(
        F.count_if(~is_leaf).alias("children"),
        F.max(F.when(~is_leaf, F.col("node"))).alias("child"),
        *(F.sum(F.when(is_leaf, F.col(name))).alias(f"more_{name}") for name in totals),
    )
    internal_nodes = (
        active_nodes.filter(~is_leaf)
        .drop("children")
        .join(child_stats.withColumnRenamed("above", "node"), "node")
    )
    return internal_nodes.select(
        "node", "parent", "children", "child", *_accumulate_totals(totals)
    )


def _is_spliced(round_number: int) -> Column:
    """Match single-child nodes that hash higher than their parent and child, so adjacent nodes are never both spliced."""
    node_hash, parent_hash, child_hash = (
        F.xxhash64(F.lit(round_number), name) for name in ("node", "parent", "child")
    )
    return (
        (F.col("children") == 1) & (node_hash > parent_hash) & (node_hash > child_hash)
    )


def _compress(
    active_nodes: DataFrame, is_spliced: Column, totals: Sequence[str]
) -> DataFrame:
    """Remove each spliced node, adding its totals to its parent and reattaching its child to that parent."""
    spliced = active_nodes.filter(is_spliced)
    spliced_totals = spliced.groupBy("parent").agg(
        *(F.sum(name).alias(f"more_{name}") for name in totals)
    )
    new_parents = spliced.selectExpr(
        "child AS node", "parent AS grandparent", "TRUE AS moves_up"
    )
    return (
        active_nodes.filter(~is_spliced)
        .join(spliced_totals.withColumnRenamed("parent", "node"), "node", "left")
        .join(new_parents, "node", "left")
        .select(
            "node",
            F.expr("if(moves_up, grandparent, parent) AS parent"),
            "children",
            *_accumulate_totals(totals),
        )
    )


def _contract_and_expand(forest: DataFrame, totals: Sequence[str]) -> DataFrame:
    child_counts = forest.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("children")
    )
    active_nodes = all_nodes = written(
        forest.join(child_counts, "node", "left").fillna({"children": 0})
    )
    rounds = []
    while not (leaves := active_nodes.filter("children = 0")).isEmpty():
        raked = written(_rake(active_nodes, totals))
        is_spliced = _is_spliced(len(rounds))
        spliced = raked.filter(is_spliced)
        spliced = None if spliced.isEmpty() else spliced
        active_nodes = (
            raked.drop("child")
            if spliced is None
            else written(_compress(raked, is_spliced, totals))
        )
        rounds.append((leaves, spliced))
    if not active_nodes.isEmpty():
        raise ValueError("The parents of some nodes form a cycle.")

    resolved = active_nodes.select("node", *totals)
    for leaves, spliced in reversed(rounds):
        if spliced is not None:
            child_totals = resolved.toDF("child", *(f"more_{name}" for name in totals))
            resolved = written(
                resolved.union(
                    spliced.join(child_totals, "child").select(
                        "node", *_accumulate_totals(totals)
                    )
                )
            )
        resolved = resolved.union(leaves.select("node", *totals))
    return all_nodes.select("node", "children").join(resolved, "node")


def subtree_totals(nodes: DataFrame, **values: Column) -> DataFrame:
    """Return each ``node`` with ``n_children`` and the sum of each of ``values`` over the node and its descendants.

    ``nodes`` has one row per ``node`` with its ``parent``. A node with a null or unknown parent is a root, and rows
    with a null node are dropped. Values are integers, with null treated as 0. Raises ValueError if there is a cycle.
    """
    totals = [f"total_{k}" for k in range(len(values))]
    value_columns = (
        F.coalesce(value.cast("long"), F.lit(0)).alias(name)
        for name, value in zip(totals, values.values())
    )
    forest = nodes.filter("node IS NOT NULL").select("node", "parent", *value_columns)
    result = materialize_and_clean_up(
        nodes.sparkSession, partial(_contract_and_expand, forest, totals)
    )
    return result.toDF("node", "n_children", *values)
