"""Arbitrary-depth traversals of a sentence's dependency graph. They run within a single row and need no shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from factmill.annotation.flat import explode_per_sentence
from factmill.functions.arrays import each, flat_map, let
from factmill.functions.dependencies import (
    index_by_governor,
    has_any_relation,
    reachable_tokens,
    shortest_paths,
    valid_edges,
    bidirectional_adjacency,
)
from factmill.functions.mentions import entity_runs
from factmill.functions.quoting import literal, struct
from factmill.model import ARGUMENT_RELATIONS


def expand_argument_phrases(
    articles: DataFrame, relations: Sequence[str] = ARGUMENT_RELATIONS
) -> DataFrame:
    """Return each subject or object edge with its ``phrase``: the dependent's subtree, skipping ``conj_and`` edges."""
    argument = let(
        members=reachable_tokens("outgoing", "argument.dep", barred="argument.gov"),
        then=struct(
            gov="argument.gov",
            reln="argument.reln",
            dep="argument.dep",
            gov_word="tokens[argument.gov].word",
            phrase="array_join(transform(members, i -> tokens[i].word), ' ')",
            n_tokens="size(members)",
        ),
    )
    arguments = let(
        sound=valid_edges("tokens", "edges", "edge.reln != 'conj_and'"),
        outgoing=index_by_governor("sound"),
        then=each(
            f"filter(sound, edge -> {has_any_relation(*relations)})",
            f"argument -> {argument}",
        ),
    )
    return explode_per_sentence(articles, arguments, "article_id")


def shortest_paths_between(
    articles: DataFrame, start_type: str, end_type: str
) -> DataFrame:
    """Find the shortest path between the last tokens of each pair of ``start_type`` and ``end_type`` mentions."""
    path = struct(
        start_idx="origin", end_idx="visit.node", hops="visit.hops", path="visit.path"
    )
    end_tag = literal(end_type)
    is_mention_end = f"tokens[visit.node].ner = {end_tag} AND NOT get(tokens, visit.node + 1).ner <=> {end_tag}"
    is_target = f"visit.hops > 0 AND {is_mention_end}"
    origin_paths = each(
        f"filter({shortest_paths('steps', 'origin')}, visit -> {is_target})",
        f"visit -> {path}",
    )
    all_paths = let(
        steps=bidirectional_adjacency(valid_edges("tokens", "edges")),
        then=flat_map(
            f"{entity_runs('tokens', [start_type])}.last", f"origin -> {origin_paths}"
        ),
    )
    has_both_types = f"array_contains(tokens.ner, {literal(start_type)}) AND array_contains(tokens.ner, {end_tag})"
    return explode_per_sentence(
        articles, f"if({has_both_types}, {all_paths}, NULL)", "article_id"
    )
