"""Match a pattern against the dependency graph of each sentence."""

from collections.abc import Callable, Mapping, Sequence

from factmill.functions.arrays import (
    each,
    flat_map,
    array_length,
    let,
    pad_empty_with_null,
)
from factmill.functions.dependencies import (
    index_by_governor,
    path_endpoints,
    valid_edges,
    reverse_edges,
)
from factmill.functions.quoting import Sql, struct
from factmill.model import Layer
from factmill.operators.base import AnnotationExtractor
from factmill.operators.patterns import (
    Branch,
    GraphPattern,
    Step,
    all_present,
    walk_steps,
    required_layers,
)

_Bindings = Mapping[int, Sql]
"""Maps each matched node's number to a struct of its token index ``dep`` and the ``reln`` traversed to reach it."""

_INDEX_NAMES = {False: "outgoing", True: "incoming"}


def _edge_predicate(branch: Branch) -> Sql:
    return f"({branch.admits('edge.reln')} AND {branch.node.test.on('get(s.tokens, edge.dep)')})"


def _build_edge_indexes(pattern: GraphPattern) -> dict[str, Sql]:
    """Index edges by source token for each direction the pattern uses, keeping only edges that a step may need."""
    predicates_by_direction = {}
    for step in walk_steps(pattern.steps):
        predicate = f"{pattern.nodes[step.origin].test.on('get(s.tokens, edge.gov)')} AND {_edge_predicate(step.branch)}"
        predicates_by_direction.setdefault(step.branch.is_upward, []).append(
            "TRUE" if step.branch.is_deep else predicate
        )
    return {
        _INDEX_NAMES[is_upward]: index_by_governor(
            valid_edges(
                "s.tokens",
                reverse_edges("s.edges") if is_upward else "s.edges",
                " OR ".join(predicates),
            )
        )
        for is_upward, predicates in predicates_by_direction.items()
    }


def _bound_node_numbers(step: Step) -> list[int]:
    return [substep.number for substep in walk_steps([step]) if substep.binds]


def _match_step(step: Step, bindings: _Bindings) -> Sql:
    """Build SQL for the matches of a step and its descendants, as structs with a field ``n<number>`` per bound node.

    A satisfied negated step, or an optional step with no match, yields a single null element.
    """
    branch = step.branch
    origin = f"{bindings[step.origin]}.dep"
    predicate = _edge_predicate(step.branch)
    if step.same_as:
        predicate += f" AND coalesce({', '.join(f'{bindings[number]}.dep' for number in step.same_as)}, edge.dep) = edge.dep"
    index = _INDEX_NAMES[branch.is_upward]
    edge = f"edge{step.number}"
    edges = (
        path_endpoints(index, origin, predicate)
        if branch.is_deep
        else f"filter(get({index}, {origin}), edge -> {predicate})"
    )

    def build_match(all_bindings: _Bindings) -> Sql:
        return struct(
            **{
                f"n{number}": all_bindings[number]
                for number in _bound_node_numbers(step) or [step.number]
            }
        )

    inner_bindings = {**bindings, step.number: edge}
    if step.below:
        matches = flat_map(
            edges,
            f"{edge} -> {_combine_step_matches(step.below, inner_bindings, build_match)}",
        )
    else:
        matches = each(edges, f"{edge} -> {build_match(inner_bindings)}")
    if branch.negated:
        return f"if({array_length(matches)} = 0, array(NULL), array())"
    return pad_empty_with_null(matches) if branch.optional else matches


def _combine_step_matches(
    steps: Sequence[Step], bindings: _Bindings, build_result: Callable[[_Bindings], Sql]
) -> Sql:
    """Apply ``build_result`` to every combination of one match per step. Independent steps are evaluated only once."""
    outer_nodes = set(bindings)
    independent_matches = {}
    matches_by_var = {}
    for step in steps:
        match_var = f"way{step.number}"
        matches_by_var[match_var] = _match_step(step, bindings)
        if {
            number
            for substep in walk_steps([step])
            for number in substep.same_as
            if number < step.number
        } <= outer_nodes:
            independent_matches[f"{match_var}s"], matches_by_var[match_var] = (
                matches_by_var[match_var],
                f"{match_var}s",
            )
        bindings = {
            **bindings,
            **{
                number: f"{match_var}.n{number}" for number in _bound_node_numbers(step)
            },
        }
    combined = build_result(bindings)
    for depth, (match_var, matches) in enumerate(reversed(matches_by_var.items())):
        combined = (flat_map if depth else each)(matches, f"{match_var} -> {combined}")
    return let(**independent_matches, then=combined)


def _first_bound_token(node_numbers: Sequence[int]) -> Sql:
    return f"s.tokens[coalesce({', '.join(f'found.n{number}.dep' for number in node_numbers)})]"


class GraphPatternExtractor(AnnotationExtractor):
    """Emits a row for each token matching the root node and each combination of one matching edge per relation.

    ``match`` is the root node's word, and each name in the pattern adds a column. An edge matches only if the relations
    nested under its node also match. An optional relation is left unbound, with null columns, only if no edge matches
    it; a negated relation requires that none does. The ``<name>_begin`` detail column is a named node's start offset.
    """

    def __init__(self, pattern: str | GraphPattern, *, details: Sequence[str] = ()):
        self.pattern = (
            pattern
            if isinstance(pattern, GraphPattern)
            else GraphPattern.parse(pattern)
        )
        captures, offsets = {}, {}
        for name, (kind, node_numbers) in self.pattern.names.items():
            if kind == "word":
                captures[name], offsets[f"{name}_begin"] = (
                    f"{_first_bound_token(node_numbers)}.word",
                    f"{_first_bound_token(node_numbers)}.begin_char",
                )
            else:
                captures[name] = f"found.n{node_numbers[0]}.reln"
        self.known_details = ("match_pos", "sentence_idx", "token_idx", *offsets)
        super().__init__(details)
        self._offsets = {
            name: offset for name, offset in offsets.items() if name in details
        }
        self.results, self._values = zip(*self._outputs(captures))
        self.layers = required_layers(node.test for node in self.pattern.nodes)
        if self.pattern.branches:
            self.layers |= Layer.EDGES
        if self._offsets:
            self.layers |= Layer.OFFSETS
        self.required = self.pattern.required_tests
        self.focus = next((test.lemmas for test in self.required if test.lemmas), ())
        self.regexes = self.pattern.regexes

    def _outputs(self, captures: dict[str, Sql]) -> list[tuple[str, Sql]]:
        return [("match", f"{_first_bound_token([0])}.word"), *captures.items()]

    def matches(self, text: Sql, sentences: Sql) -> Sql:
        match = struct(
            sentence_idx="s.idx",
            token_idx="found.n0.dep",
            values=f"array({', '.join(self._values)})",
            offsets=f"array({', '.join(self._offsets.values())})",
        )
        prefilter = f"size(roots) > 0 AND {all_present(self.required[1:], 's.tokens')}"
        sentence_matches = let(
            roots=f"filter(s.tokens, token -> {self.pattern.root.test.on('token')})",
            then=f"if({prefilter}, {each(self._found_at_roots(), f'found -> {match}')}, NULL)",
        )
        return self._rows(
            flat_map(sentences, f"s -> {sentence_matches}"),
            [f"m.values[{k}]" for k in range(len(self._values))],
            sentence_idx="m.sentence_idx",
            token_idx="m.token_idx",
            **{name: f"m.offsets[{k}]" for k, name in enumerate(self._offsets)},
        )

    def _found_at_roots(self) -> Sql:
        def build_match(bindings: _Bindings) -> Sql:
            return struct(**{f"n{number}": node for number, node in bindings.items()})

        steps = self.pattern.steps
        root_bindings = {0: struct(dep="root.i")}
        if not steps:
            return each("roots", f"root -> {build_match(root_bindings)}")
        required_index = next(
            (_INDEX_NAMES[step.branch.is_upward] for step in steps if step.is_required),
            None,
        )
        roots = (
            f"filter(roots, root -> get({required_index}, root.i) IS NOT NULL)"
            if required_index
            else "roots"
        )
        return let(
            **_build_edge_indexes(self.pattern),
            then=flat_map(
                roots,
                f"root -> {_combine_step_matches(steps, root_bindings, build_match)}",
            ),
        )
