"""Predefined graph jobs over the parsed articles."""

from pyspark.sql import DataFrame, SparkSession

from factmill.dictionaries.terms import distinct_terms
from factmill.graphs import entities, sentences
from factmill.model import Layer
from factmill.sources.inputs import read_articles, read_table

_PARSE_LAYERS = Layer.LEMMAS | Layer.ENTITIES | Layer.EDGES


def person_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find networks of people linked, directly or transitively, by co-occurrence in a sentence."""
    return entities.find_person_networks(read_articles(spark, data_dir, Layer.ENTITIES))


def entity_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank named entities by their influence in the subject-object graph."""
    return entities.compute_influence(read_articles(spark, data_dir, _PARSE_LAYERS))


def funding_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the entities reachable from watchlist organizations through chains of reported funding."""
    funders = distinct_terms(read_table(spark, data_dir, "watchlist"), ["ORGANIZATION"])
    return entities.trace_funding_chains(
        read_articles(spark, data_dir, _PARSE_LAYERS), funders
    )


def argument_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand single-token subjects and objects to full phrases."""
    return sentences.expand_argument_phrases(
        read_articles(spark, data_dir, Layer.EDGES)
    )


def entity_dependency_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest dependency path for each person-organization pair in a sentence, to help write patterns."""
    articles = read_articles(spark, data_dir, Layer.ENTITIES | Layer.EDGES)
    paths = sentences.shortest_paths_between(articles, "PERSON", "ORGANIZATION")
    return paths.withColumnsRenamed(
        {"start_idx": "person_idx", "end_idx": "organization_idx"}
    )
