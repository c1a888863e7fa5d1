"""SQL array helpers that scale to very long arrays.

Unpunctuated text can produce a sentence of a hundred thousand tokens, so nothing here takes quadratic time. A *span*
is a struct with inclusive positions ``first`` and ``last`` and a ``label``. SQL variables in scope around a caller's
expression start with an underscore to avoid shadowing the caller's variables.
"""

from factmill.functions.quoting import Sql, struct

_SHORT_ARRAY_LENGTH = 128


def let(*, then: Sql, **variables: Sql) -> Sql:
    """Bind each variable once, in order, for use in ``then``; Spark does no subexpression elimination in lambdas."""
    for name, value in reversed(variables.items()):
        then = f"aggregate(array(), {value}, (kept, _) -> kept, {name} -> {then})"
    return then


def each(values: Sql, function: Sql) -> Sql:
    """Map a SQL lambda over an array. The lambda takes an element, or an element and its index."""
    return f"transform({values}, {function})"


def flat_map(values: Sql, function: Sql) -> Sql:
    """Concatenate the arrays that ``function`` returns, treating a null array as empty."""
    return f"flatten(array_compact({each(values, function)}))"


def cartesian_product(*, then: Sql, **arrays: Sql) -> Sql:
    """Evaluate ``then`` for every combination of elements, binding each variable to one element of its array."""
    *outer_names, innermost_name = arrays
    product = each(f"_all_{innermost_name}", f"{innermost_name} -> {then}")
    for name in reversed(outer_names):
        product = flat_map(f"_all_{name}", f"{name} -> {product}")
    return let(
        **{f"_all_{name}": values for name, values in arrays.items()}, then=product
    )


def pad_empty_with_null(values: Sql) -> Sql:
    """Replace a null or empty array with a one-element array holding null, giving outer join semantics."""
    return f"zip_with(coalesce({values}, array()), array(0), (value, _) -> value)"


def array_length(values: Sql) -> Sql:
    """Return the number of elements, or 0 for a null array."""
    return f"coalesce(array_size({values}), 0)"


def between(values: Sql, first: Sql, last: Sql) -> Sql:
    """Return elements ``first`` to ``last`` inclusive; unlike ``slice``, this does not unpack the rest of the array."""
    return each(f"sequence({first}, {last})", f"_position -> {values}[_position]")


def sorted_distinct(values: Sql) -> Sql:
    """Sort and deduplicate an array. Avoids ``array_distinct``, which is quadratic for struct elements."""
    return let(
        ordered=f"sort_array({values})",
        then="filter(ordered, (value, k) -> NOT value <=> get(ordered, k - 1))",
    )


def scan(values: Sql, initial: Sql, step: Sql) -> Sql:
    """Return all states of a left fold: element ``k`` is the state before ``values[k]``, the last is the final state.

    ``step`` computes the next state from ``item`` and the placeholder ``{state}``.
    """

    def sequential_scan(items: Sql, state: Sql, step_template: Sql = step) -> Sql:
        next_state = step_template.replace("{state}", "element_at(_states, -1)")
        return f"aggregate({items}, array({state}), (_states, item) -> array_append(_states, {next_state}))"

    # Appending copies the array, so split long inputs into blocks and fold those first to get each initial state.
    block = between("_items", "_first", "least(_first + _width, size(_items)) - 1")
    block_fold = f"aggregate(item, {{state}}, (_state, item) -> {step.replace('{state}', '_state')})"
    block_states = each(
        "_blocks",
        f"(_block, _k) -> slice({sequential_scan('_block', '_starts[_k]')}, 1, size(_block))",
    )
    blocked_scan = let(
        _width="int(cbrt(size(_items))) + 1",
        _blocks=each("sequence(0, size(_items) - 1, _width)", f"_first -> {block}"),
        _starts=sequential_scan("_blocks", initial, block_fold),
        then=f"array_append(flatten({block_states}), element_at(_starts, -1))",
    )
    return let(
        _items=values,
        then=f"if(size(_items) > {_SHORT_ARRAY_LENGTH}, {blocked_scan}, {sequential_scan('_items', initial)})",
    )


def make_span(first: Sql, last: Sql, label: Sql) -> Sql:
    """Build a span struct."""
    return struct(first=first, last=last, label=label)


def label_runs(labels: Sql) -> Sql:
    """Return one span per maximal run of equal, non-null labels, in order."""
    return let(
        labels=labels,
        labelled="array_compact(transform(labels, (label, k) -> if(label IS NULL, NULL, k)))",
        then=f"""zip_with(
            filter(labelled, k -> NOT labels[k] <=> get(labels, k - 1)),
            filter(labelled, k -> NOT labels[k] <=> get(labels, k + 1)),
            (a, z) -> {make_span("a", "z", "labels[a]")})""",
    )


def spans_to_labels(spans: Sql) -> Sql:
    """Expand sorted, disjoint spans into one label per position, null in the gaps; the inverse of :func:`label_runs`.

    The array ends at the last span, so use ``get`` to avoid out-of-bounds errors.
    """
    gap = "one.first - coalesce(get(spans, k - 1).last + 1, 0)"
    expanded_spans = each(
        "spans",
        f"(one, k) -> array(array_repeat(NULL, {gap}), array_repeat(one.label, one.last - one.first + 1))",
    )
    return let(spans=spans, then=f"flatten(flatten({expanded_spans}))")


def drop_overlapping_spans(spans: Sql) -> Sql:
    """Greedily select non-overlapping spans. The input must be sorted by start position, then by priority."""
    selected = let(
        taken_up_to=scan("spans", "-1", "if(item.first > {state}, item.last, {state})"),
        then="filter(spans, (one, k) -> one.first > taken_up_to[k])",
    )
    return let(spans=spans, then=f"if(size(spans) > 1, {selected}, spans)")
