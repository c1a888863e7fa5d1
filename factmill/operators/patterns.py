"""Syntax trees and parsers for graph patterns and token patterns.

A *test* is a token predicate: empty, ``attr:value`` or ``attr:/regex/``, where ``attr`` is word, lemma, pos or ner. A
regex cannot contain a slash and must match the whole value. A null attribute satisfies only the empty test.

A *graph pattern* is a node ``{test}`` followed by pairs of a relation, ``>/regex/`` or the optional ``?>/regex/``, and
a node. Every relation starts at the root node. Nodes and relations can be named with an ``=name`` suffix.

A *token pattern* is a sequence of ``[test]``, ``(pattern)`` and ``(?:pattern)``, each with an optional greedy ``*``,
``+`` or ``?``.

The above is the *basic* syntax. In the extended syntax:

- tests can be combined with AND, as in ``{lemma:a;pos:b}`` and ``[lemma:a & pos:b]``;
- ``!>/regex/`` requires that no edge matches, and a node in parentheses can have its own relations;
- ``</regex/`` follows an edge up to its governor, and ``>>`` and ``<<`` follow any number of edges down or up, the last
  of which must match the regex if one is given;
- a repeated node name is a backreference to the same token;
- an element can be repeated ``{m}``, ``{m,}`` or ``{m,n}`` times, and ``|`` separates alternative sequences.
"""

import itertools
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import or_

from factmill.errors import BadPattern, InvalidCall
from factmill.functions.quoting import Sql, fully_matches, literal
from factmill.model import Layer, layer_of

_ATTRIBUTES = ("word", "lemma", "pos", "ner")
_ATTRIBUTE_TEST = re.compile(
    rf"(?P<attribute>{'|'.join(_ATTRIBUTES)}):(?:(?P<value>\w+)|/(?P<regex>[^/]*)/)"
)
_NODE_START = re.compile(r"\{")
_NODE_AND = re.compile(r" *; *")
_NODE_END = re.compile(r"\}(?:=(?P<name>\w+))?")
_TOKEN_START = re.compile(r"\[")
_TOKEN_AND = re.compile(r" *& *")
_TOKEN_END = re.compile(r"\]")
_RELATION = re.compile(
    r" +(?P<mode>[?!]?)(?P<arrow>>>|<<|[<>](?=/))(?:/(?P<regex>[^/]*)/)?(?:=(?P<name>\w+))? +"
)
_BRANCHING_START = re.compile(r"\( *")
_GROUP_START = re.compile(r"\((?P<plain>\?:)? *")
_GROUP_END = re.compile(r" *\)")
_QUANTIFIER = re.compile(r"[*+?]?")
_COUNTED_QUANTIFIER = re.compile(
    r"\{(?P<least>[0-9]{1,9})(?P<comma>,(?P<most>[0-9]{1,9})?)?\}"
)
_SEPARATOR = re.compile(r" +(?=[\[(])")
_OR = re.compile(r" *\| *")
_END = re.compile(r"\Z")

_ARROWS = (">", "<", ">>", "<<")
_QUANTIFIER_BOUNDS = {"": (1, 1), "?": (0, 1), "*": (0, None), "+": (1, None)}


@dataclass(frozen=True)
class TokenTest:
    """A predicate on one token attribute, ANDed with the predicates in ``also``. An empty test matches every token."""

    attribute: str | None = None
    value: str | None = None
    regex: str | None = None
    also: tuple["TokenTest", ...] = ()

    def __post_init__(self):
        if self.attribute not in (None, *_ATTRIBUTES):
            raise BadPattern(
                f"A test reads one of {', '.join(_ATTRIBUTES)}, not {self.attribute!r}."
            )

    @property
    def conditions(self) -> tuple["TokenTest", ...]:
        """The test flattened into single-attribute conditions."""
        head = (replace(self, also=()),) if self.attribute else ()
        return (
            *head,
            *(condition for conjunct in self.also for condition in conjunct.conditions),
        )

    def on(self, token: Sql) -> Sql:
        """Return the test as a SQL predicate on ``token``."""
        predicates = (
            (
                f"{token}.{cond.attribute} = {literal(cond.value)}"
                if cond.regex is None
                else fully_matches(f"{token}.{cond.attribute}", cond.regex)
            )
            for cond in self.conditions
        )
        return f"({' AND '.join(predicates) or 'TRUE'})"

    @property
    def lemmas(self) -> tuple[str, ...]:
        """The literal lemma the test requires as a one-element tuple, or an empty tuple if there is none."""
        return tuple(
            cond.value
            for cond in self.conditions
            if cond.attribute == "lemma" and cond.regex is None
        )[:1]

    @property
    def regexes(self) -> tuple[str, ...]:
        """The regular expressions in the test."""
        return tuple(cond.regex for cond in self.conditions if cond.regex is not None)


def all_present(tests: Iterable[TokenTest], tokens: Sql) -> Sql:
    """Return a SQL predicate checking that every test matches at least one token.

    Literal comparisons are cheaper than regexes, so they are evaluated first.
    """
    sorted_tests = sorted(
        dict.fromkeys(test for test in tests if test.conditions),
        key=lambda test: len(test.regexes),
    )
    return (
        " AND ".join(
            f"exists({tokens}, token -> {test.on('token')})" for test in sorted_tests
        )
        or "TRUE"
    )


def required_layers(tests: Iterable[TokenTest]) -> Layer:
    """Return the annotation layers needed to evaluate the tests."""
    return reduce(
        or_,
        (layer_of(cond.attribute) for test in tests for cond in test.conditions),
        Layer.WORDS,
    )


class _Cursor:
    """Scans a pattern string from left to right."""

    def __init__(self, text: str, basic: bool):
        if not isinstance(text, str):
            raise InvalidCall(f"The pattern must be a constant string, not {text!r}.")
        self._written = text.strip(" ")
        self._position = 0
        self._basic = basic

    def accept(self, regex: re.Pattern) -> re.Match | None:
        if match := regex.match(self._written, self._position):
            self._position = match.end()
        return match

    def expect(self, regex: re.Pattern, description: str) -> re.Match:
        if match := self.accept(regex):
            return match
        raise BadPattern(
            f"Expected {description} at position {self._position} of the pattern {self._written!r}."
        )

    def beyond_basic(self, feature: str) -> None:
        if self._basic:
            raise BadPattern(
                f"The basic syntax has no {feature}, as at position {self._position} of {self._written!r}."
            )

    def test(self, separator: re.Pattern) -> TokenTest:
        if not (first := self.accept(_ATTRIBUTE_TEST)):
            return TokenTest()
        conjuncts = []
        while self.accept(separator):
            self.beyond_basic("joined tests")
            conjuncts.append(
                TokenTest(**self.expect(_ATTRIBUTE_TEST, "a test").groupdict())
            )
        return TokenTest(**first.groupdict(), also=tuple(conjuncts))


@dataclass(frozen=True)
class Node:
    """A token in a graph pattern. A named node outputs its word as a column."""

    test: TokenTest = TokenTest()
    name: str | None = None


@dataclass(frozen=True)
class Branch:
    """An edge to ``node`` whose label matches ``relation``, with optional child ``branches`` starting at that node.

    ``arrow`` sets the direction and whether the relation is transitive, meaning other edges may precede the matching
    one. A token reachable by several such paths counts once. A named branch outputs the edge label, or the smallest
    label if several match.
    """

    relation: str | None
    node: Node = Node()
    optional: bool = False
    name: str | None = None
    negated: bool = False
    branches: tuple["Branch", ...] = ()
    arrow: str = ">"

    def __post_init__(self):
        if self.arrow not in _ARROWS:
            raise BadPattern(
                f"A relation's arrow is one of {' '.join(_ARROWS)}, not {self.arrow!r}."
            )
        if self.negated and self.optional:
            raise BadPattern("A negated relation cannot be optional.")

    @property
    def is_upward(self) -> bool:
        """Whether edges are followed from dependent to governor."""
        return self.arrow[0] == "<"

    @property
    def is_deep(self) -> bool:
        """Whether the relation is transitive, following any number of edges."""
        return len(self.arrow) > 1

    def admits(self, reln: Sql) -> Sql:
        """Return a SQL predicate checking that the edge label ``reln`` matches this relation."""
        return (
            f"{reln} IS NOT NULL"
            if self.relation is None
            else fully_matches(reln, self.relation)
        )


@dataclass(frozen=True)
class Step:
    """A branch with its position in a pattern, whose nodes are numbered from 0 in source order.

    The step leads from node ``origin`` to node ``number``, which must bind the same token as the earlier nodes in
    ``same_as`` unless they are all unbound. ``binds`` is false inside a negation, and ``is_required`` is true if the
    step is part of every match.
    """

    branch: Branch
    origin: int
    number: int
    same_as: tuple[int, ...]
    binds: bool
    is_required: bool
    below: tuple["Step", ...]


def walk_steps(steps: Iterable[Step]) -> Iterator[Step]:
    """Yield the steps and their descendants in pre-order, which is also source order."""
    for step in steps:
        yield step
        yield from walk_steps(step.below)


@dataclass(frozen=True)
class GraphPattern:
    """A root node and the branches that start at it."""

    root: Node
    branches: tuple[Branch, ...] = ()

    def __post_init__(self):
        for step in walk_steps(self.steps):
            if not step.binds and (
                step.branch.name or (step.branch.node.name and not step.same_as)
            ):
                raise BadPattern(
                    "A negated relation binds nothing, so it cannot hold a new name."
                )

    @classmethod
    def parse(cls, text: str, basic: bool = False) -> "GraphPattern":
        """Parse a graph pattern string, rejecting extended syntax if ``basic`` is set.

        In the basic syntax, relations are independent and a repeated name applies only to the first node that uses it.
        """
        cursor, seen_names = _Cursor(text, basic), set()

        def parse_operand() -> tuple[Node, tuple[Branch, ...]]:
            if cursor.accept(_BRANCHING_START):
                cursor.beyond_basic("parentheses")
                subpattern = parse_subpattern()
                cursor.expect(_GROUP_END, "a closing parenthesis")
                return subpattern
            cursor.expect(_NODE_START, "a node")
            test = cursor.test(_NODE_AND)
            name = cursor.expect(_NODE_END, "the end of a node")["name"]
            node = Node(test, None if basic and name in seen_names else name)
            seen_names.add(name)
            return node, ()

        def parse_subpattern() -> tuple[Node, tuple[Branch, ...]]:
            root, branches = parse_operand()
            while relation := cursor.accept(_RELATION):
                mode, arrow = relation["mode"], relation["arrow"]
                if mode == "!":
                    cursor.beyond_basic("negation")
                if arrow != ">":
                    cursor.beyond_basic("upward or any-depth relations")
                node, children = parse_operand()
                branches += (
                    Branch(
                        relation["regex"],
                        node,
                        mode == "?",
                        relation["name"],
                        mode == "!",
                        children,
                        arrow,
                    ),
                )
            return root, branches

        pattern = cls(*parse_subpattern())
        cursor.expect(_END, "a relation and a node")
        return pattern

    @cached_property
    def steps(self) -> tuple[Step, ...]:
        """The steps that start at the root node."""
        node_ids = itertools.count(1)
        ids_by_name = {self.root.name: (0,)}

        def build_step(
            branch: Branch, origin: int, binds: bool, is_required: bool
        ) -> Step:
            node_id, name, binds = (
                next(node_ids),
                branch.node.name,
                binds and not branch.negated,
            )
            same_as = ids_by_name.get(name, ()) if name else ()
            is_required = is_required and binds and not branch.optional
            if binds:
                ids_by_name[name] = (*same_as, node_id)
            children = tuple(
                build_step(child, node_id, binds, is_required)
                for child in branch.branches
            )
            return Step(branch, origin, node_id, same_as, binds, is_required, children)

        return tuple(build_step(branch, 0, True, True) for branch in self.branches)

    @property
    def nodes(self) -> tuple[Node, ...]:
        """All nodes, indexed by node number."""
        return (self.root, *(step.branch.node for step in walk_steps(self.steps)))

    @property
    def names(self) -> dict[str, tuple[str, tuple[int, ...]]]:
        """The output kind and node numbers for each name, in order of first appearance.

        A name outputs either the 'reln' of a step or the 'word' of the first bound node.
        """
        bindings = {self.root.name: ("word", (0,))}
        for step in (step for step in walk_steps(self.steps) if step.binds):
            bindings.setdefault(step.branch.name, ("reln", (step.number,)))
            if bindings.get(step.branch.node.name, ("word",))[0] == "word":
                bindings[step.branch.node.name] = ("word", (*step.same_as, step.number))
        return {name: binding for name, binding in bindings.items() if name}

    @property
    def required_tests(self) -> tuple[TokenTest, ...]:
        """The tests that at least one token satisfies in every match."""
        return (
            self.root.test,
            *(
                step.branch.node.test
                for step in walk_steps(self.steps)
                if step.is_required
            ),
        )

    @property
    def regexes(self) -> tuple[str, ...]:
        """The regular expressions in the pattern."""
        node_regexes = (regex for node in self.nodes for regex in node.test.regexes)
        relations = (step.branch.relation for step in walk_steps(self.steps))
        return (
            *node_regexes,
            *(relation for relation in relations if relation is not None),
        )


@dataclass(frozen=True)
class Element:
    """A token or group in a token pattern, repeated greedily from ``least`` to ``most`` times (None is unbounded).

    For a capturing group, ``capture`` is the 1-based group number.
    """

    body: "TokenTest | TokenPattern"
    least: int = 1
    most: int | None = 1
    capture: int = 0

    def __post_init__(self):
        if self.least < 0 or (self.most is not None and self.most < max(self.least, 1)):
            raise BadPattern(
                f"A repetition cannot go from {self.least} to {self.most} times."
            )

    @property
    def required_tests(self) -> tuple[TokenTest, ...]:
        """The tests that at least one token satisfies in every match of this element."""
        if not self.least:
            return ()
        return (
            (self.body,)
            if isinstance(self.body, TokenTest)
            else self.body.required_tests
        )


@dataclass(frozen=True)
class TokenPattern:
    """A sequence of elements that match adjacent tokens. ``otherwise`` is the alternative to try on backtracking."""

    elements: tuple[Element, ...]
    otherwise: "TokenPattern | None" = None

    @classmethod
    def parse(cls, text: str, basic: bool = False) -> "TokenPattern":
        """Parse a token pattern string, rejecting extended syntax if ``basic`` is set."""
        cursor = _Cursor(text, basic)
        group_numbers = itertools.count(1)

        def parse_quantifier() -> tuple[int, int | None]:
            if not (bounds := cursor.accept(_COUNTED_QUANTIFIER)):
                return _QUANTIFIER_BOUNDS[cursor.accept(_QUANTIFIER)[0]]
            cursor.beyond_basic("counted repetition")
            max_count = bounds["most"] if bounds["comma"] else bounds["least"]
            return int(bounds["least"]), max_count and int(max_count)

        def parse_element() -> Element:
            if group := cursor.accept(_GROUP_START):
                capture = 0 if group["plain"] else next(group_numbers)
                body = parse_alternatives()
                cursor.expect(_GROUP_END, "the end of a group")
                return Element(body, *parse_quantifier(), capture)
            cursor.expect(_TOKEN_START, "a token or a group")
            test = cursor.test(_TOKEN_AND)
            cursor.expect(_TOKEN_END, "the end of a token")
            return Element(test, *parse_quantifier())

        def parse_alternatives() -> TokenPattern:
            elements = [parse_element()]
            while cursor.accept(_SEPARATOR):
                elements.append(parse_element())
            if not cursor.accept(_OR):
                return cls(tuple(elements))
            cursor.beyond_basic("alternatives")
            return cls(tuple(elements), parse_alternatives())

        pattern = parse_alternatives()
        cursor.expect(_END, "a space and then a token or a group")
        return pattern

    def _walk(self) -> Iterator[Element]:
        for element in self.elements:
            yield element
            if isinstance(element.body, TokenPattern):
                yield from element.body._walk()
        if self.otherwise:
            yield from self.otherwise._walk()

    @property
    def tests(self) -> tuple[TokenTest, ...]:
        """The distinct non-empty tests in the pattern."""
        bodies = (element.body for element in self._walk())
        return tuple(
            dict.fromkeys(
                body
                for body in bodies
                if isinstance(body, TokenTest) and body.conditions
            )
        )

    @property
    def required_tests(self) -> tuple[TokenTest, ...]:
        """The tests that at least one token satisfies in every match."""
        sequence_tests = [
            test for element in self.elements for test in element.required_tests
        ]
        alternative_tests = (
            self.otherwise.required_tests if self.otherwise else sequence_tests
        )
        return tuple(test for test in sequence_tests if test in alternative_tests)

    @property
    def group_count(self) -> int:
        """The number of capturing groups."""
        return max(element.capture for element in self._walk())

    @property
    def regexes(self) -> tuple[str, ...]:
        """The regular expressions in the pattern."""
        return tuple(regex for test in self.tests for regex in test.regexes)
