"""Distributional similarity: find similar names and synonymous dependency paths from their contexts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factmill.annotation.flat import explode_per_sentence
from factmill.functions.arrays import each, flat_map, let, cartesian_product
from factmill.functions.dependencies import (
    group_by_governor,
    has_any_relation,
    valid_edges,
)
from factmill.functions.mentions import mentions, names_by_token
from factmill.functions.quoting import Sql, literal, struct
from factmill.graphs.components import connected_components
from factmill.learning.neighbours import context_vectors, nearest_neighbours
from factmill.model import ARGUMENT_RELATIONS, SUBJECT_RELATIONS
from factmill.plans.skew import skew_join
from factmill.plans.workspace import checkpoint

# Sentinel context added to every occurrence of an item, so one aggregation counts both contexts and occurrences.
_OCCURRENCE_MARKER = "''"

# Matches the lemmas that are valid in a graph pattern.
_PATTERN_VALUE = literal(r"\A[\p{L}\p{N}_]+\z")


def _count_frequent_items(
    occurrences: DataFrame, min_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent items with their ``count``, and their context counts, from (``item``, ``contexts``) rows."""
    contexts = F.expr(
        f"explode(array_append(contexts, {_OCCURRENCE_MARKER})) AS context"
    )
    counts = checkpoint(
        occurrences.select("item", contexts).groupBy("item", "context").count()
    )
    items = counts.filter(
        f"context = {_OCCURRENCE_MARKER} AND count >= {min_count}"
    ).drop("context")
    return items, skew_join(
        counts.filter(f"context != {_OCCURRENCE_MARKER}"),
        items.select("item"),
        ["item"],
    )


def name_vectors(articles: DataFrame, min_mentions: int = 5) -> DataFrame:
    """Build a context vector for each frequent name from the words around its mentions, ignoring its spelling."""

    def word_at(position: Sql) -> Sql:
        # Adjacent names are too sparse to compare, so all capitalized words map to the same placeholder.
        word = f"get(tokens, {position}).word"
        return f"CASE WHEN {word} IS NULL THEN '|' WHEN {word} = lower({word}) THEN {word} ELSE 'X' END"

    contexts = let(
        before=word_at("one.first_token - 1"),
        after=word_at("one.last_token + 1"),
        then=f"""array(
            before || ' _',
            '_ ' || after,
            concat_ws(' ', {word_at("one.first_token - 2")}, before, '_'),
            concat_ws(' ', '_', after, {word_at("one.last_token + 2")}))""",
    )
    occurrences = each(
        mentions("tokens"), f"one -> {struct(item='one.name', contexts=contexts)}"
    )
    _, counts = _count_frequent_items(
        explode_per_sentence(articles, occurrences), min_mentions
    )
    return context_vectors(counts)


def find_similar_names(
    articles: DataFrame, top_k: int = 5, min_mentions: int = 5
) -> DataFrame:
    """For each frequent name, find the ``top_k`` other frequent names with the most similar contexts."""
    return nearest_neighbours(
        name_vectors(articles, min_mentions), top_k
    ).withColumnRenamed("item", "name")


def _path_occurrences(articles: DataFrame) -> DataFrame:
    """Extract each occurrence of a subject-verb-argument dependency path, formatted as a graph pattern."""

    def slot_fillers(slot: str, reln: Sql) -> Sql:
        filler = "coalesce(get(named, edge.dep).entity, nullif(tokens[edge.dep].ner, 'O'), tokens[edge.dep].lemma, '')"
        return each(
            f"filter(leaving, edge -> edge.reln = {reln})",
            f"edge -> '{slot} ' || {filler}",
        )

    def relations(condition: Sql) -> Sql:
        return f"array_distinct(filter(leaving, edge -> {condition}).reln)"

    occurrence = struct(
        item="format_string('{lemma:%s}=verb >/%s/ {}=subject >/%s/ {}=object', lemma, acting, other)",
        contexts=f"array_union({slot_fillers('subject', 'acting')}, {slot_fillers('object', 'other')})",
    )
    is_subject = has_any_relation(*SUBJECT_RELATIONS)
    verb_paths = let(
        lemma="tokens[leaving[0].gov].lemma",
        then=cartesian_product(
            acting=relations(is_subject),
            other=relations(f"NOT {is_subject}"),
            then=occurrence,
        ),
    )
    verb = "get(tokens, edge.gov)"
    is_argument = (
        f"({has_any_relation(*ARGUMENT_RELATIONS)} OR edge.reln RLIKE '^prep_[a-z_]+$') "
        f"AND startswith({verb}.pos, 'VB') AND {verb}.lemma RLIKE {_PATTERN_VALUE} "
        "AND NOT coalesce(get(tokens, edge.dep).ner, '') IN ('DATE', 'TIME')"
    )
    edges_by_verb = group_by_governor(valid_edges("tokens", "edges", is_argument))
    sentence_paths = let(
        named=names_by_token("tokens"),
        then=flat_map(edges_by_verb, f"leaving -> {verb_paths}"),
    )
    return explode_per_sentence(articles, sentence_paths)


def cluster_relations(
    articles: DataFrame,
    min_count: int = 5,
    num_neighbours: int = 5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Cluster the frequent dependency paths between a verb's arguments by the similarity of their slot fillers.

    Paths with similar fillers tend to be synonymous (Lin and Pantel, "DIRT: discovery of inference rules from text",
    2001). Clusters are the connected components of the mutual nearest-neighbour graph. Each row has a ``pattern`` that
    the relation extractor accepts, its ``n_occurrences``, its cluster's most frequent pattern as ``relation_group``,
    and the ``group_size``.
    """
    patterns, counts = _count_frequent_items(_path_occurrences(articles), min_count)
    mutual_pairs = (
        nearest_neighbours(context_vectors(counts), num_neighbours)
        .filter(F.col("similarity") >= min_similarity)
        .groupBy(
            F.least("item", "neighbour").alias("a"),
            F.greatest("item", "neighbour").alias("b"),
        )
        .count()
        .filter("count = 2")
    )
    edges = mutual_pairs.select("a", "b").union(patterns.select("item", "item"))
    members = connected_components(edges).join(
        patterns.toDF("node", "n_occurrences"), "node"
    )
    clusters = members.groupBy("component").agg(
        F.expr("min_by(node, struct(-n_occurrences, node)) AS relation_group"),
        F.count("*").alias("group_size"),
    )
    clustered = skew_join(members, clusters, ["component"])
    return clustered.select(
        "relation_group", "group_size", F.col("node").alias("pattern"), "n_occurrences"
    )
