"""Tests for the full graph pattern syntax on nested annotations and flat tables, against a brute-force reference."""

import random
import re

import pytest

from factmill import GraphPatternExtractor, InvalidCall, match_flat_tables
from factmill.annotation.flat import explode_per_sentence, explode_tokens
from factmill.errors import BadPattern
from factmill.operators.patterns import GraphPattern
from factmill.sources.inputs import article_schema
from tests import brute_force
from tests.support import assert_same_rows, collect_rows
from tests.test_extractors import make_annotated_df, collect_matches

_PATTERNS = [
    "{pos:A}=only",
    "{pos:A} </a|b/=r {}=up !</c/ {pos:/B|C/} ?</c/ ({}=other >/a/ {}=sibling)",
    "{pos:C} >> {pos:C}=below ?<</a|c/=last {pos:B}=above !>>/b/ {pos:A}",
    "{} >/a/ ({}=x >/b/ {}=y) >/[ac]/ {}=y !>/c/ {pos:A} ?>/b/ {}=z",
    "{}=x >/a/ {}=y !</a/ {}=y >>/c/ {}=x",
    "{pos:B} ?>/a/ {}=x >/b|c/ ({}=y ?>/.*/=r {}=x) </./ {}=x",
]


def _matches_token_test(token_test, token):
    return all(
        token[condition.attribute] is not None
        and re.fullmatch(condition.regex or condition.value, token[condition.attribute])
        for condition in token_test.conditions
    )


def _find_branch_targets(branch, start_idx, edges):
    edges = (
        [(dep, reln, gov) for gov, reln, dep in edges] if branch.is_upward else edges
    )
    visited = {start_idx}
    while branch.is_deep and (
        frontier := {dep for gov, _, dep in edges if gov in visited} - visited
    ):
        visited |= frontier
    targets = [
        (dep, reln)
        for gov, reln, dep in edges
        if gov in visited and re.fullmatch(branch.relation or ".*", reln)
    ]
    return dict(sorted(targets, reverse=True)).items() if branch.is_deep else targets


def _search_bindings(node, branches, token_idx, bindings, tokens, edges):
    """Return all extensions of ``bindings`` that match at ``token_idx``, evaluating relations left to right."""
    if not _matches_token_test(node.test, tokens[token_idx]) or (
        node.name and bindings.get(node.name, token_idx) != token_idx
    ):
        return []
    candidates = [bindings | {node.name: token_idx}]
    for branch in branches:
        extended = []
        for candidate in candidates:
            matches = [
                match
                for dep, reln in _find_branch_targets(branch, token_idx, edges)
                for match in _search_bindings(
                    branch.node,
                    branch.branches,
                    dep,
                    candidate | {branch.name: reln},
                    tokens,
                    edges,
                )
            ]
            extended += [] if branch.negated else matches
            extended += (
                [candidate]
                if not matches and (branch.optional or branch.negated)
                else []
            )
        candidates = extended
    return candidates


def _find_reference_matches(pattern_text, articles):
    pattern = GraphPattern.parse(pattern_text)
    names = dict.fromkeys(re.findall(r"=(\w+)", pattern_text))
    for article in articles:
        for sentence in article["sentences"] or []:
            tokens, edges = sentence["tokens"], brute_force.get_valid_edges(sentence)
            words = {token["i"]: token["word"] for token in tokens}
            for root in words:
                for bindings in _search_bindings(
                    pattern.root, pattern.branches, root, {}, tokens, edges
                ):
                    values = (
                        words.get(bindings.get(name), bindings.get(name))
                        for name in names
                    )
                    yield article["article_id"], sentence["idx"], words[root], *values


@pytest.fixture(scope="module")
def graphs(spark):
    """Return random graphs with cycles, self-loops, duplicate and invalid edges, duplicate words and null tags."""
    rng = random.Random(0)

    def generate_sentence(idx):
        size = rng.randint(0, 7)
        tokens = [
            (i, f"w{i % 5}", None, rng.choice([*"ABC", None]), "O", 0, 0)
            for i in range(size)
        ]
        endpoints = [*range(size)] * 6 + [size, -1, None]
        relations = [*"aaabbbccc", None]
        edges = [
            (rng.choice(endpoints), rng.choice(relations), rng.choice(endpoints))
            for _ in range(rng.randint(0, 16))
        ]
        return idx, tokens, edges + edges[:2] or None

    rows = [
        (i, None, None, "", [generate_sentence(idx) for idx in range(i % 4)] or None)
        for i in range(200)
    ]
    return spark.createDataFrame(rows, article_schema()).cache()


@pytest.fixture(scope="module")
def flat(spark, graphs, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("flat")
    tables = {
        "tokens": explode_tokens(graphs, "article_id"),
        "edges": explode_per_sentence(graphs, "edges", "article_id"),
    }
    for name, df in tables.items():
        df.repartition(3).write.parquet(f"{output_dir}/{name}")
    return [spark.read.parquet(f"{output_dir}/{name}") for name in tables]


@pytest.mark.parametrize("pattern", _PATTERNS)
def test_nested_and_flat_results_match_brute_force_reference(graphs, flat, pattern):
    expected = list(_find_reference_matches(pattern, graphs.toArrow().to_pylist()))
    assert len(expected) > 10
    extractor = GraphPatternExtractor(pattern, details=["sentence_idx"])
    joined_df = match_flat_tables(pattern, *flat)
    assert joined_df.columns == ["article_id", "sentence_idx", *extractor.results]
    assert_same_rows(extractor(graphs).select(joined_df.columns), expected)
    assert_same_rows(joined_df, expected)


def test_predicates_are_pushed_down_and_most_selective_is_joined_first(flat):
    def get_pushed_filters(pattern):
        scans = (
            match_flat_tables(pattern, *flat)
            ._jdf.queryExecution()
            .sparkPlan()
            .collectLeaves()
        )
        return [
            scans.apply(i).metadata().apply("PushedFilters")
            for i in range(scans.size())
        ]

    selective_filters, edge_filters, broad_filters = get_pushed_filters(
        "{pos:/A|B/} >/a/ {pos:C;word:w4}"
    )
    assert (
        "EqualTo(word,w4)" in selective_filters
        and "EqualTo(reln,a)" in edge_filters
        and "In(pos, [A,B])" in broad_filters
    )
    assert (
        "EqualTo(word,w4)" in get_pushed_filters("{pos:C;word:w4} >/a/ {pos:/A|B/}")[0]
    )


def test_transitive_relations_match_very_long_paths(spark):
    words = [f"w{i}" for i in range(1500)]
    edges = [f"{i}-next-{i + 1}" for i in range(1499)]
    chain_df = make_annotated_df(spark, f"{' '.join(words)} | {' '.join(edges)}")
    extractor = GraphPatternExtractor(
        "{word:w700} << {word:w0}=top >>/next/ {word:w1499}=end", details=["top_begin"]
    )
    assert collect_matches(extractor, chain_df) == [(0, "w700", "w0", "w1499", 1)]


def test_flat_tables_support_custom_join_keys(spark):
    tokens_df = spark.createDataFrame(
        [("x", 7, "Ana"), ("x", 9, "left"), ("y", 7, "Bo")],
        ["match", "token_idx", "word"],
    )
    edges_df = spark.createDataFrame(
        [("x", 9, "nsubj", 7), ("y", 9, "nsubj", 7)], ["match", "gov", "reln", "dep"]
    )
    result_df = match_flat_tables("{} << {}=verb", tokens_df, edges_df, keys=["match"])
    assert result_df.columns == ["match", "match_2", "verb"] and collect_rows(
        result_df
    ) == [("x", "Ana", "left")]


def test_invalid_patterns_and_missing_columns_are_rejected_before_reading_data(flat):
    for pattern in ("{} < {}", "{} <<< {}", "{} !<< {}=new", "{} >/(a/ {}"):
        with pytest.raises(BadPattern):
            match_flat_tables(pattern, *flat)
    with pytest.raises(BadPattern, match="basic"):
        GraphPattern.parse("{} >> {}", basic=True)
    with pytest.raises(InvalidCall, match="lacks lemma"):
        match_flat_tables("{lemma:a}", flat[0].drop("lemma"), flat[1])
