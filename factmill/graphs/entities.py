"""Graph analytics on named entities across all articles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factmill.analytics.facts import extract_entity_actions
from factmill.annotation.flat import explode_per_sentence
from factmill.functions.arrays import each, let
from factmill.functions.mentions import mentions
from factmill.functions.quoting import struct
from factmill.graphs.components import connected_components
from factmill.graphs.pagerank import pagerank
from factmill.graphs.reach import find_nearest_sources
from factmill.plans.skew import skew_join
from factmill.plans.workspace import written

FUNDING_VERBS = ("fund", "give", "send", "lend")


def _node_id(entity: str, name: str) -> Column:
    return F.concat_ws(":", entity, name)


def _split_node_id(node: str) -> tuple[Column, Column]:
    parts = F.split(node, ":", 2)
    return parts[0].alias("entity"), parts[1].alias("name")


def _build_arcs(actions: DataFrame) -> DataFrame:
    endpoints = {
        "source": _node_id("subject_entity", "subject_name"),
        "target": _node_id("object_entity", "object_name"),
    }
    return actions.withColumns(endpoints).filter("source != target")


def find_person_networks(articles: DataFrame) -> DataFrame:
    """Group multi-token person names by sentence co-occurrence, with each component's smallest name and size."""
    # Linking every person in a sentence to one of them connects them all without generating all pairs.
    edges = let(
        persons=f"filter({mentions('tokens', ['PERSON'])}, one -> one.last_token > one.first_token).name",
        smallest="array_min(persons)",
        then=each("persons", f"person -> {struct(a='person', b='smallest')}"),
    )
    members = connected_components(explode_per_sentence(articles, edges)).toDF(
        "person", "network"
    )
    return skew_join(
        members,
        members.groupBy("network").agg(F.count("*").alias("network_size")),
        ["network"],
    )


def compute_influence(articles: DataFrame) -> DataFrame:
    """Compute PageRank and in/out degrees on the subject-to-object graph, weighting arcs by distinct article count."""
    actions = _build_arcs(extract_entity_actions(articles, "article_id"))
    arcs = written(
        actions.groupBy("source", "target").agg(
            F.count_distinct("article_id").alias("weight")
        )
    )
    endpoints = arcs.select(
        F.posexplode(F.array("target", "source")).alias("side", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.expr("count_if(side = 0) AS n_in"), F.expr("count_if(side = 1) AS n_out")
    )
    return (
        pagerank(arcs)
        .join(degrees, "node")
        .select(*_split_node_id("node"), "n_in", "n_out", "score")
    )


def trace_funding_chains(
    articles: DataFrame, funders: DataFrame, verbs: Sequence[str] = FUNDING_VERBS
) -> DataFrame:
    """Find entities that funding from ``funders`` (``entity``, ``entry``) reaches, with ``hops`` and nearest ``origin``."""
    funding_actions = extract_entity_actions(articles).filter(
        F.col("verb_lemma").isin(*verbs) & ~F.col("negated")
    )
    arcs = _build_arcs(funding_actions).select("source", "target").distinct()
    reachable = find_nearest_sources(
        arcs, funders.select(_node_id("entity", "entry").alias("node"))
    )
    return reachable.select(
        *_split_node_id("node"), "hops", _split_node_id("origin")[1].alias("origin")
    )
