"""Shallow rule-based parsing of subject and object edges from part-of-speech tags."""

from factmill.functions.arrays import flat_map, let, cartesian_product, label_runs
from factmill.functions.dependencies import make_edge
from factmill.functions.quoting import Sql


def is_nominal(token: Sql) -> Sql:
    """Return a SQL predicate that matches nouns, proper nouns, personal pronouns and numbers."""
    return f"(startswith({token}.pos, 'NN') OR {token}.pos IN ('PRP', 'CD'))"


def noun_list_spans(tokens: Sql, nominal_mask: Sql) -> Sql:
    """Return the spans of noun groups, merging groups separated only by a comma or 'and' into one list.

    ``nominal_mask`` is a boolean array marking the tokens that can be part of a group.
    """
    is_connector = f"get({nominal_mask}, _i - 1) AND get({nominal_mask}, _i + 1) AND lower({tokens}[_i].word) IN (',', 'and')"
    return label_runs(
        f"transform({nominal_mask}, (_member, _i) -> if(_member OR {is_connector}, TRUE, NULL))"
    )


def shallow_edges(tokens: Sql) -> Sql:
    """Link each verb to the nearest noun list on its left (``nsubj``) and on its right (``dobj``).

    An edge points to the last token of each group in the list. Each list only scans for verbs between the previous
    and next lists, so each token is visited a constant number of times.
    """
    search_range = "sequence(coalesce(get(lists, k - 1).last, 0), coalesce(get(lists, k + 1).first, size(tokens) - 1))"
    noun_list_edges = cartesian_product(
        verb=f"filter({search_range}, i -> startswith(tokens[i].pos, 'VB'))",
        head="filter(sequence(own.first, own.last), i -> nominal[i] AND NOT get(nominal, i + 1) <=> TRUE)",
        then=make_edge("verb", "if(head < verb, 'nsubj', 'dobj')", "head"),
    )
    edges = let(
        nominal=f"transform(tokens, token -> {is_nominal('token')})",
        lists=noun_list_spans("tokens", "nominal"),
        then=flat_map("lists", f"(own, k) -> {noun_list_edges}"),
    )
    return let(
        tokens=tokens,
        then=f"if(exists(tokens, token -> startswith(token.pos, 'VB')), {edges}, array())",
    )
