"""Tests for the graph algorithms and built-in graph jobs against Python reference implementations."""

import random
from collections import defaultdict

import numpy as np
import pytest

from factmill.graphs import queries
from factmill.graphs.components import connected_components
from factmill.graphs.pagerank import pagerank
from factmill.graphs.reach import find_nearest_sources
from tests import brute_force
from tests.support import assert_same_rows


def _find_connected_components(groups):
    component_by_node = {}
    for group in groups:
        members = set(group).union(*(component_by_node.get(node, ()) for node in group))
        component_by_node.update(dict.fromkeys(members, members))
    return component_by_node


def _compute_pagerank(weights, damping=0.85):
    nodes = sorted({node for edge in weights for node in edge})
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        transitions[node_index[target], node_index[source]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * transitions / transitions.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
            ).tolist(),
        )
    )


def _breadth_first_search(start_labels, get_neighbours):
    """Return the minimum hop count for each reachable node, with the smallest label at that distance.

    ``get_neighbours(node, label)`` returns the (node, label) pairs one hop away.
    """
    visited, frontier, hops = {}, dict(start_labels), 0
    while frontier:
        visited |= {node: (hops, label) for node, label in frontier.items()}
        candidates = sorted(
            (
                candidate
                for item in frontier.items()
                for candidate in get_neighbours(*item)
            ),
            reverse=True,
        )
        frontier, hops = {
            node: label for node, label in candidates if node not in visited
        }, hops + 1
    return visited


def _build_argument_rows(article, sentence):
    tokens = sentence["tokens"]
    edges = brute_force.get_valid_edges(sentence)
    for gov, reln, dep in edges:
        if reln in brute_force.SUBJECT_RELATIONS + brute_force.OBJECT_RELATIONS:
            members, allowed_edges = {dep}, [
                (src, dst)
                for src, name, dst in edges
                if name != "conj_and" and dst != gov
            ]
            while (
                frontier := {dst for src, dst in allowed_edges if src in members}
                - members
            ):
                members |= frontier
            phrase = brute_force.join_words(tokens[i] for i in sorted(members))
            yield article["article_id"], sentence["idx"], gov, reln, dep, tokens[gov][
                "word"
            ], phrase, len(members)


def _build_path_rows(article, sentence):
    adjacency = defaultdict(list)
    for gov, reln, dep in brute_force.get_valid_edges(sentence):
        adjacency[gov].append((dep, f">{reln}"))
        adjacency[dep].append((gov, f"<{reln}"))
    persons, organizations = (
        [
            run[-1]["i"]
            for _, run in brute_force.find_entity_runs(sentence["tokens"], [entity])
        ]
        for entity in ("PERSON", "ORGANIZATION")
    )
    for person in persons:
        paths = _breadth_first_search(
            {person: ""},
            lambda node, path: [
                (dst, f"{path} {step}".strip()) for dst, step in adjacency[node]
            ],
        )
        for organization in paths.keys() & organizations:
            yield article["article_id"], sentence["idx"], person, organization, *paths[
                organization
            ]


@pytest.fixture(scope="module")
def arcs():
    """Return the edges of a random skewed graph, about a third of which start at one hub node."""
    rng = random.Random(3)
    return sorted(
        {
            (
                rng.choice(["hub", *(f"n{rng.randrange(40)}",) * 2]),
                f"n{rng.randrange(60)}",
            )
            for _ in range(90)
        }
    )


def test_pagerank_converges_with_hub_and_cycles(spark, arcs):
    weights = {
        edge: i % 3 + 1 for i, edge in enumerate([*arcs, ("n1", "hub"), ("n2", "hub")])
    }
    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()],
        ["source", "target", "weight"],
    )
    assert_same_rows(pagerank(edges_df), _compute_pagerank(weights).items())
    assert pagerank(edges_df.limit(0)).isEmpty()


def test_nearest_sources_with_hub_and_chain(spark, arcs):
    chain = ["n1", *(f"c{i}" for i in range(12)), "hub"]
    arcs, sources = [*arcs, *zip(chain, chain[1:])], [
        "n1",
        "n2",
        "n3",
        "n4",
        "unlinked",
    ]
    expected = _breadth_first_search(
        {source: source for source in sources},
        lambda node, origin: [(dst, origin) for src, dst in arcs if src == node],
    )
    result_df = find_nearest_sources(
        spark.createDataFrame(arcs, ["source", "target"]),
        spark.createDataFrame(zip(sources), ["node"]),
    )
    assert max(hops for hops, _ in expected.values()) > 12
    assert_same_rows(result_df, ((node, *label) for node, label in expected.items()))


def test_nearest_sources_writes_one_table_per_hop_without_duplicate_nodes(spark):
    edges = [
        ("a", "c"),
        ("b", "c"),
        ("b", "c"),
        ("c", "a"),
        ("c", "d"),
        ("d", "d"),
        ("a", None),
        ("d", None),
    ]
    edges = spark.createDataFrame(edges, ["source", "target"])
    sources = spark.createDataFrame(zip("bab"), ["node"])
    result_df = find_nearest_sources(edges, sources)
    assert_same_rows(
        result_df,
        [("a", 0, "a"), ("b", 0, "b"), ("c", 1, "a"), (None, 1, "a"), ("d", 2, "a")],
    )
    table_dirs = {path.rpartition("/")[0] for path in result_df.inputFiles()}
    assert sorted(
        [row.hops for row in spark.read.parquet(path).collect()] for path in table_dirs
    ) == [[0, 0], [1, 1], [2]]
    assert find_nearest_sources(edges, sources.limit(0)).isEmpty()


def test_connected_components_with_hub_and_long_chain(spark, arcs):
    chain = [f"c{i}" for i in random.Random(5).sample(range(1000), 200)]
    edges = [*arcs, *zip(chain, chain[1:]), ("alone", "alone")]
    result_df = connected_components(spark.createDataFrame(edges, ["a", "b"]))
    assert_same_rows(
        result_df,
        (
            (node, min(members))
            for node, members in _find_connected_components(edges).items()
        ),
    )
