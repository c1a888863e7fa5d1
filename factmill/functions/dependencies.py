"""Expressions over a sentence's dependency graph. Edges are deduplicated and invalid edges are ignored."""

from collections.abc import Sequence

from factmill.functions.arrays import (
    between,
    each,
    flat_map,
    let,
    spans_to_labels,
    label_runs,
    sorted_distinct,
    make_span,
)
from factmill.functions.quoting import Sql, is_in, struct


def make_edge(gov: Sql, reln: Sql, dep: Sql) -> Sql:
    """Build an edge from token ``gov`` to token ``dep``."""
    return struct(gov=gov, reln=reln, dep=dep)


def is_valid_edge(edge: Sql, tokens: Sql) -> Sql:
    """Check that an edge has a relation and both endpoints are tokens of the sentence; never null."""
    endpoint_checks = (
        f"get({tokens}, {edge}.{endpoint}) IS NOT NULL" for endpoint in ("gov", "dep")
    )
    return f"({edge}.reln IS NOT NULL AND {' AND '.join(endpoint_checks)})"


def has_any_relation(*relations: str) -> Sql:
    """Build a predicate that checks whether ``edge`` has one of the given relations."""
    return is_in("edge.reln", relations)


def valid_edges(tokens: Sql, edges: Sql, condition: Sql = "TRUE") -> Sql:
    """Return the distinct valid edges that satisfy a condition on ``edge``, sorted by governor."""
    return sorted_distinct(
        f"filter({edges}, edge -> ({condition}) AND {is_valid_edge('edge', tokens)})"
    )


def group_by_governor(edges: Sql) -> Sql:
    """Group edges into one array per governor. The input must be sorted by governor."""
    return let(
        ordered=edges,
        then=each(
            label_runs("ordered.gov"),
            f"run -> {between('ordered', 'run.first', 'run.last')}",
        ),
    )


def index_by_governor(edges: Sql) -> Sql:
    """Build an adjacency list from edges sorted by governor: element ``i`` holds token ``i``'s outgoing edges, or null.

    Use ``get`` to avoid out-of-bounds errors.
    """
    return spans_to_labels(
        each(
            group_by_governor(edges),
            f"leaving -> {make_span('leaving[0].gov', 'leaving[0].gov', 'leaving')}",
        )
    )


def edges_from(adjacency: Sql, governor: Sql, relations: Sequence[str]) -> Sql:
    """Return a token's outgoing edges that have one of the given relations; never null."""
    return f"coalesce(filter(get({adjacency}, {governor}), edge -> {has_any_relation(*relations)}), array())"


def _expand_frontier(initial_state: Sql, step: Sql, max_steps: Sql) -> Sql:
    """Apply ``step`` to the search state, bound as ``now``, until its ``frontier`` is empty; return its ``seen`` field.

    ``aggregate`` cannot exit early, so steps run in batches of doubling size that are skipped once the search is done.
    """
    skip_if_done = "if(size(now.frontier) = 0, now, {})".format
    batch = f"aggregate(array_repeat(0, shiftleft(2, _burst)), now, (now, _) -> {skip_if_done(step)})"
    return f"aggregate(sequence(0, int(log2({max_steps} + 1))), {initial_state}, (now, _burst) -> {skip_if_done(batch)}).seen"


def reachable_tokens(adjacency: Sql, start: Sql, barred: Sql) -> Sql:
    """Return the sorted positions of ``start`` and its descendants, never traversing into token ``barred``."""
    children = flat_map("now.frontier", f"_node -> get({adjacency}, _node).dep")
    step = let(
        fresh=f"array_except(array_remove({children}, {barred}), now.seen)",
        then="named_struct('seen', concat(now.seen, fresh), 'frontier', fresh)",
    )
    initial_state = f"named_struct('seen', array({start}), 'frontier', array({start}))"
    return f"sort_array({_expand_frontier(initial_state, step, f'size({adjacency})')})"


def reverse_edges(edges: Sql) -> Sql:
    """Swap the endpoints of each edge, so that traversals go from dependents to governors."""
    return each(edges, f"edge -> {make_edge('edge.dep', 'edge.reln', 'edge.gov')}")


def path_endpoints(adjacency: Sql, start: Sql, condition: Sql) -> Sql:
    """Return each token ``dep`` that ends a path from ``start`` whose last ``edge`` satisfies a condition.

    Tokens are deduplicated, keeping the smallest ``reln`` of those edges. A cycle can make ``start`` an endpoint too.
    """
    last_edges = flat_map(
        reachable_tokens(adjacency, start, "-1"),
        f"via -> filter(get({adjacency}, via), edge -> {condition})",
    )
    endpoints = each(last_edges, f"edge -> {struct(dep='edge.dep', reln='edge.reln')}")
    return let(
        ends=f"sort_array({endpoints})",
        then="filter(ends, (one, k) -> NOT one.dep <=> get(ends, k - 1).dep)",
    )


def bidirectional_adjacency(edges: Sql) -> Sql:
    """Build a bidirectional adjacency list from valid edges: ``>reln`` leads to a dependent, ``<reln`` to a governor."""
    forward = make_edge("edge.gov", "'>' || edge.reln", "edge.dep")
    backward = make_edge("edge.dep", "'<' || edge.reln", "edge.gov")
    return index_by_governor(
        f"sort_array({flat_map(edges, f'edge -> array({forward}, {backward})')})"
    )


def shortest_paths(adjacency: Sql, start: Sql) -> Sql:
    """Run a breadth-first search over the output of :func:`bidirectional_adjacency`.

    Returns the ``hops`` and ``path`` to each reachable ``node``. Ties go to the lexicographically smallest path.
    """
    neighbors = each(
        f"get({adjacency}, _here.node)",
        "edge -> named_struct('node', edge.dep, 'hops', _here.hops + 1, 'path', concat_ws(' ', _here.path, edge.reln))",
    )
    # Edges are bidirectional, so a revisited token must be in the last two levels. Its earlier visit sorts first.
    step = let(
        visits=f"sort_array(concat(now.previous, now.frontier, {flat_map('now.frontier', f'_here -> {neighbors}')}))",
        level="now.frontier[0].hops",
        fresh="filter(visits, (one, k) -> one.hops > level AND NOT one.node <=> get(visits, k - 1).node)",
        then="named_struct('seen', concat(now.seen, fresh), 'previous', now.frontier, 'frontier', fresh)",
    )
    origin = f"array(named_struct('node', {start}, 'hops', 0, 'path', string(NULL)))"
    initial_state = (
        f"named_struct('seen', {origin}, 'previous', {origin}, 'frontier', {origin})"
    )
    return _expand_frontier(initial_state, step, f"size({adjacency})")
