"""Compile a token pattern into *states*, each of which consumes one token, and the *transitions* between them.

This is the position automaton of a regular expression, using a counter for each counted element instead of unrolling it
(Gelade et al., "Regular expressions with counting: weak versus strong determinism", 2012). The transitions from a state
are listed in the order in which a backtracking search would try them.
"""

import itertools
from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import NamedTuple

from factmill.operators.patterns import Element, TokenPattern, TokenTest


@dataclass
class Counter:
    """Lower and upper bounds on the number of non-empty iterations of a counted element."""

    least: int
    most: int | None


class Transition(NamedTuple):
    """A transition to the state ``target``, or out of the pattern if ``target`` is None.

    The outermost ``kept`` counters are preserved, and if ``repeats`` is set, the last of them is incremented. The
    source state's other counters are discarded and the target's are initialized. ``idles`` lists the counters exited
    after an extra empty iteration. ``marks`` holds the number of each capture group opened and the negated number of
    each one closed.
    """

    target: int | None = None
    kept: int = 0
    repeats: bool = False
    idles: tuple[int, ...] = ()
    marks: frozenset[int] = frozenset()


@dataclass(frozen=True)
class State:
    """A single-token element with its enclosing ``counters`` (outermost first) and outgoing transitions (``moves``)."""

    test: TokenTest
    counters: tuple[Counter, ...]
    moves: tuple[Transition, ...] = (Transition(),)


def _chain_transitions(
    transitions: Iterable[Transition], successors: Iterable[Transition]
) -> tuple[Transition, ...]:
    """Compose each exit transition with every successor, then deduplicate, ignoring marks and keeping the first."""
    unique, successors = {}, tuple(successors)
    for transition in transitions:
        composed = (
            s._replace(
                idles=transition.idles + s.idles, marks=transition.marks | s.marks
            )
            for s in successors
        )
        for candidate in composed if transition.target is None else [transition]:
            unique.setdefault(candidate._replace(marks=frozenset()), candidate)
    return tuple(unique.values())


def _with_kept_counters(
    transitions: Iterable[Transition], num_kept: int
) -> list[Transition]:
    return [t if t.target is None else t._replace(kept=num_kept) for t in transitions]


class TransitionTable:
    """A pattern's states (``places``), initial transitions (``starts``) and transition IDs (``numbers``).

    An iteration that consumes no tokens ends the loop and satisfies any remaining required iterations.
    """

    def __init__(self, pattern: TokenPattern):
        self.places: list[State] = []
        self.starts = tuple(
            t
            for t in _with_kept_counters(self._add_pattern(pattern, ()), 0)
            if t.target is not None
        )
        unique_transitions = dict.fromkeys(
            itertools.chain(self.starts, *(state.moves for state in self.places))
        )
        self.numbers = {
            transition: i for i, transition in enumerate(unique_transitions)
        }

    def _lead_on(self, state_ids: range, successors: list[Transition]) -> None:
        for i in state_ids:
            self.places[i] = replace(
                self.places[i],
                moves=_chain_transitions(self.places[i].moves, successors),
            )

    def _add_pattern(
        self, pattern: TokenPattern, counters: tuple[Counter, ...]
    ) -> tuple[Transition, ...]:
        """Add a subpattern's states and return the transitions that enter it or skip it with an empty match."""
        first_state = len(self.places)
        entries = (Transition(),)
        for element in pattern.elements:
            preceding_states = range(first_state, len(self.places))
            successors = _with_kept_counters(
                self._add_element(element, counters), len(counters)
            )
            self._lead_on(preceding_states, successors)
            entries = _chain_transitions(entries, successors)
        return (
            (*entries, *self._add_pattern(pattern.otherwise, counters))
            if pattern.otherwise
            else entries
        )

    def _add_element(
        self, element: Element, counters: tuple[Counter, ...]
    ) -> tuple[Transition, ...]:
        first_state = len(self.places)
        is_counted = element.least > 1 or element.most not in (1, None)
        body_counters = (
            (*counters, Counter(element.least, element.most))
            if is_counted
            else counters
        )
        if isinstance(element.body, TokenTest):
            self.places.append(State(element.body, body_counters))
            entries = (Transition(first_state),)
        else:
            entries = self._add_pattern(element.body, body_counters)
        body_states = range(first_state, len(self.places))
        if element.capture:
            opening, closing = (
                [Transition(marks=frozenset([mark]))]
                for mark in (element.capture, -element.capture)
            )
            entries = _chain_transitions(_chain_transitions(opening, entries), closing)
            self._lead_on(body_states, closing)
        if is_counted and any(t.target is None for t in entries):
            body_counters[-1].least = 0
        if element.most != 1:
            idle_counters = (len(counters),) * is_counted
            loop_transitions = (
                (
                    t._replace(idles=idle_counters)
                    if t.target is None
                    else t._replace(repeats=is_counted)
                )
                for t in _with_kept_counters(entries, len(body_counters))
            )
            self._lead_on(body_states, [*loop_transitions, Transition()])
        return entries if element.least else (*entries, Transition())
