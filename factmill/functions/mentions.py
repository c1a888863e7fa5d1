"""Extract mentions: maximal runs of adjacent tokens that share an entity type."""

from collections.abc import Sequence

from factmill.functions.arrays import each, spans_to_labels, label_runs, make_span
from factmill.functions.quoting import Sql, is_in, literal, struct
from factmill.model import NAME_TYPES


def join_words(tokens: Sql, first: Sql, last: Sql, separator: str = " ") -> Sql:
    """Join the words from position ``first`` to ``last`` inclusive, skipping out-of-range positions."""
    words = each(
        f"sequence({first}, {last})", f"_position -> get({tokens}, _position).word"
    )
    return f"array_join({words}, {literal(separator)})"


def entity_runs(tokens: Sql, types: Sequence[str]) -> Sql:
    """Return one span per token run of the given entity types, labelled with its type."""
    return label_runs(
        f"transform({tokens}.ner, ner -> if({is_in('ner', types)}, ner, NULL))"
    )


def _mention_struct(tokens: Sql, **extra_fields: Sql) -> Sql:
    return struct(
        entity="_run.label",
        name=join_words(tokens, "_run.first", "_run.last"),
        **extra_fields,
    )


def mentions(tokens: Sql, types: Sequence[str] = NAME_TYPES) -> Sql:
    """Return a sentence's mentions: ``entity``, ``name`` (space-joined words), ``first_token`` and ``last_token``."""
    mention = _mention_struct(tokens, first_token="_run.first", last_token="_run.last")
    return each(entity_runs(tokens, types), f"_run -> {mention}")


def names(tokens: Sql, types: Sequence[str] = NAME_TYPES) -> Sql:
    """Return the ``entity`` and ``name`` of each mention in a sentence."""
    return each(entity_runs(tokens, types), f"_run -> {_mention_struct(tokens)}")


def names_by_token(tokens: Sql, types: Sequence[str] = NAME_TYPES) -> Sql:
    """Map each token position to the ``entity`` and ``name`` of its mention. Index the result with ``get``."""
    return spans_to_labels(
        each(
            entity_runs(tokens, types),
            f"_run -> {make_span('_run.first', '_run.last', _mention_struct(tokens))}",
        )
    )
