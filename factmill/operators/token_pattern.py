"""Matching a pattern against the token sequence of each sentence.

A sentence is folded twice. From right to left, each token learns at which places of the pattern it could stand so that
the tokens after it complete a match, and with how many further repetitions of the counted elements around that place.
From left to right, the most preferred move that leads to such a place is taken. No choice ever has to be taken back,
so the search is linear in the length of a sentence, and neither it nor the plan grows with an upper bound on a count.
"""

from collections.abc import Sequence

from factmill.functions.arrays import each, flat_map, let, scan
from factmill.functions.quoting import Sql, struct
from factmill.functions.text import chunks, slice_chunks
from factmill.model import Layer
from factmill.operators.base import AnnotationExtractor
from factmill.operators.patterns import TokenPattern, all_present, required_layers
from factmill.operators.token_moves import Counter, Transition, TransitionTable, State

_EMPTY_COUNTS = "CAST(array() AS array<int>)"
_EMPTY_REACHABILITY = "CAST(array() AS array<array<int>>)"


def _conjunction(conditions: Sequence[Sql]) -> Sql:
    return " AND ".join(conditions) or "TRUE"


def _within_bounds(counter: Counter, total: Sql) -> Sql:
    return f"{total} >= {counter.least}" + (
        f" AND {total} <= {counter.most}" if counter.most else ""
    )


def _reachability_via(move: Transition, place: State, table: TransitionTable) -> Sql:
    """What making ``move`` to the next token, whose prospects are ``ahead``, adds to those of a token at ``place``.

    Outside counted elements prospects are just true or false. Inside, they list the possible numbers of repetitions
    still to come, one number for each counter.
    """
    left = ["0"] * (len(place.counters) - move.kept)
    if move.target is None or not (counters := table.places[move.target].counters):
        is_open = "TRUE" if move.target is None else f"ahead.at{move.target}"
        return (
            f"if({is_open}, array(array({', '.join(left)})), {_EMPTY_REACHABILITY})"
            if left
            else is_open
        )

    fits = [
        _within_bounds(counter, f"rest[{d}] + 1")
        for d, counter in enumerate(counters)
        if d >= move.kept
    ]
    if not place.counters:
        return f"exists(ahead.at{move.target}, rest -> {_conjunction(fits)})"
    carried = [f"rest[{d}]" for d in range(move.kept)]
    if move.repeats and (most := counters[move.kept - 1].most):
        fits.append(f"{carried[-1]} + 1 < {most}")
        carried[-1] += " + 1"
    elif move.repeats:
        carried[-1] = f"least({carried[-1]} + 1, {counters[move.kept - 1].least})"
    return each(
        f"filter(ahead.at{move.target}, rest -> {_conjunction(fits)})",
        f"rest -> array({', '.join(carried + left)})",
    )


def _state_reachability(place: State, table: TransitionTable) -> Sql:
    """The prospects of the token ``item`` at a place."""
    by_move = list(
        dict.fromkeys(_reachability_via(move, place, table) for move in place.moves)
    )
    if not place.counters:
        return f"(({' OR '.join(by_move)}) AND {place.test.on('item')}) <=> TRUE"
    # Once a counter's least number is reached, fewer repetitions to come serve wherever more would.
    no_worse = [
        f"(listed[n - 1][{d}] = rest[{d}] OR listed[n - 1][{d}] BETWEEN {counter.least - 1} AND rest[{d}])"
        for d, counter in enumerate(place.counters)
    ]
    needed = (
        f"filter(listed, (rest, n) -> if(n = 0, TRUE, NOT ({_conjunction(no_worse)})))"
    )
    merged = let(listed=f"sort_array(concat({', '.join(by_move)}))", then=needed)
    return f"if({place.test.on('item')}, {merged}, {_EMPTY_REACHABILITY})"


def _counts_after(move: Transition, table: TransitionTable) -> list[Sql]:
    """The repetitions begun of each counter around the move's target, given those ``before`` it."""
    counts = [
        f"before.counts[{d}]" if d < move.kept else "1"
        for d in range(len(table.places[move.target].counters))
    ]
    if move.repeats:
        counts[move.kept - 1] += " + 1"
    return counts


def _choose_transition(
    moves: Sequence[Transition], counters: Sequence[Counter], table: TransitionTable
) -> Sql:
    """The number of the first move that the counts allow and after which the token ``item`` has prospects."""
    cases = []
    for move in moves:
        allowed = [
            f"before.counts[{d}] >= {one.least}"
            for d, one in enumerate(counters)
            if d >= move.kept
        ]
        allowed += [
            f"before.counts[{d}] < {counters[d].most}"
            for d in move.idles
            if counters[d].most
        ]
        if move.target is not None and (around := table.places[move.target].counters):
            totals = [
                _within_bounds(around[d], f"{done} + rest[{d}]")
                for d, done in enumerate(_counts_after(move, table))
            ]
            allowed.append(
                f"exists(item.at{move.target}, rest -> {_conjunction(totals)})"
            )
        elif move.target is not None:
            allowed.append(f"item.at{move.target}")
        cases.append(f"WHEN {_conjunction(allowed)} THEN {table.numbers[move]}")
    return f"CASE {' '.join(cases)} END"


def _is_transition_in(
    number: Sql, moves: Sequence[Transition], table: TransitionTable
) -> Sql:
    return (
        f"{number} IN ({', '.join(str(table.numbers[move]) for move in moves)})"
        if moves
        else "FALSE"
    )


def _trace_transitions(table: TransitionTable, tokens: Sql) -> Sql:
    """Element ``k + 1`` has the move that ``ends`` a match before token ``k``, and the one that leads ``on`` to it."""
    hopeless = struct(
        **{
            f"at{k}": _EMPTY_REACHABILITY if one.counters else "FALSE"
            for k, one in enumerate(table.places)
        }
    )
    prospects = struct(
        **{
            f"at{k}": _state_reachability(place, table)
            for k, place in enumerate(table.places)
        }
    )
    from_the_right = scan(
        f"reverse({tokens})", hopeless, let(ahead="{state}", then=prospects)
    )

    onward = [move for move in table.numbers if move.target is not None]
    targets = ", ".join(
        "NULL" if move.target is None else str(move.target) for move in table.numbers
    )
    choices = (
        f"WHEN {k} THEN {_choose_transition(one.moves, one.counters, table)}"
        for k, one in enumerate(table.places)
    )
    counts = (
        f"WHEN {table.numbers[one]} THEN array({', '.join(_counts_after(one, table))})"
        for one in onward
    )
    is_counted = any(place.counters for place in table.places)
    step = let(
        before="{state}",
        made=f"if(before.on IS NULL, NULL, CASE before.place {' '.join(choices)} END)",
        taken=f"if({_is_transition_in('made', onward, table)}, made, {_choose_transition(table.starts, (), table)})",
        then=struct(
            ends="nullif(made, taken)",
            on="taken",
            place=f"array({targets})[taken]",
            counts=(
                f"CASE taken {' '.join(counts)} ELSE {_EMPTY_COUNTS} END"
                if is_counted
                else _EMPTY_COUNTS
            ),
        ),
    )
    idle = struct(
        ends="int(NULL)", on="int(NULL)", place="int(NULL)", counts=_EMPTY_COUNTS
    )
    starts_somewhere = f"exists(prospects, item -> {_choose_transition(table.starts, (), table)} IS NOT NULL)"
    from_the_left = scan("prospects", idle, step)
    return let(
        prospects=f"reverse({from_the_right})",
        then=f"if({starts_somewhere}, {from_the_left}, NULL)",
    )


def find_spans(pattern: TokenPattern, tokens: Sql) -> Sql:
    """The successive leftmost, greedy, non-empty matches in one sentence.

    A match is an array of the ``first`` and ``last`` token of the whole match and then of each capturing group, null
    for a group without tokens. A repeated group gives its last repetition.
    """
    table = TransitionTable(pattern)

    def last_border(mark: int) -> Sql:
        move = "if(border = stop, trail[border + 1].ends, trail[border + 1].on)"
        marks = _is_transition_in(
            move, [one for one in table.numbers if mark in one.marks], table
        )
        return f"array_max(filter(sequence(start, stop), border -> {marks}))"

    covered = f"if(opened < closed, {struct(first='opened', last='closed - 1')}, NULL)"
    numbers = range(1, pattern.group_count + 1)
    groups = (
        let(opened=last_border(n), closed=last_border(-n), then=covered)
        for n in numbers
    )
    spans = f"array({', '.join([struct(first='start', last='stop - 1'), *groups])})"
    begins = "trail[k + 1].on IS NOT NULL AND (trail[k].on IS NULL OR trail[k + 1].ends IS NOT NULL)"
    starts, stops = (
        f"filter(borders, k -> {condition})"
        for condition in (begins, "trail[k + 1].ends IS NOT NULL")
    )
    matches = let(
        borders="sequence(0, size(trail) - 2)",
        then=f"zip_with({starts}, {stops}, (start, stop) -> {spans})",
    )
    search = let(
        trail=_trace_transitions(table, tokens),
        then=f"if(trail IS NULL, NULL, {matches})",
    )
    # Most sentences lack a token that every match needs.
    return f"if({all_present(pattern.required_tests, tokens)}, {search}, NULL)"


class TokenPatternExtractor(AnnotationExtractor):
    """Gives the original text of each match as ``match`` and of its capturing groups as ``groupNum1`` and so on."""

    known_details = ("match_pos", "sentence_idx")

    def __init__(self, pattern: str | TokenPattern, *, details: Sequence[str] = ()):
        super().__init__(details)
        self.pattern = (
            pattern
            if isinstance(pattern, TokenPattern)
            else TokenPattern.parse(pattern)
        )
        self.results = (
            "match",
            *(f"groupNum{group + 1}" for group in range(self.pattern.group_count)),
        )
        self.layers = required_layers(self.pattern.tests) | Layer.OFFSETS
        self.required = self.pattern.required_tests
        self.focus = next((test.lemmas for test in self.required if test.lemmas), ())
        self.regexes = self.pattern.regexes

    def matches(self, text: Sql, sentences: Sql) -> Sql:
        extent = struct(
            begin_char="s.tokens[one.first].begin_char",
            end_char="s.tokens[one.last].end_char",
        )
        match = struct(sentence_idx="s.idx", extents=each("spans", f"one -> {extent}"))
        found = flat_map(
            sentences,
            f"s -> {each(find_spans(self.pattern, 's.tokens'), f'spans -> {match}')}",
        )
        extents = (f"m.extents[{k}]" for k in range(len(self.results)))
        texts = [
            slice_chunks("pieces", f"{one}.begin_char", f"{one}.end_char")
            for one in extents
        ]
        rows = let(
            pieces=chunks("whole_text"),
            then=self._rows("located", texts, sentence_idx="m.sentence_idx"),
        )
        return let(
            whole_text=text,
            located=found,
            then=f"if(whole_text IS NOT NULL AND size(located) > 0, {rows}, NULL)",
        )
