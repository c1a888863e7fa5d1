"""Rule-based detection and replacement of text spans in pure Spark SQL.

A *span* is a struct of ``start``, ``end`` (exclusive, both in code points) and ``kind``. All operations run in
near-linear time in the text length, regardless of the number of spans.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from factmill.functions.arrays import each, let, scan
from factmill.functions.quoting import Sql, literal, struct
from factmill.functions.text import chunks, slice_chunks


@dataclass(frozen=True)
class Rule:
    """Finds the leftmost, non-overlapping matches of a Java regex, which must not match the empty string.

    A match is kept if it satisfies the SQL predicate ``accept``, which refers to the matched text as ``found``.
    Rejected matches are not searched for nested matches. Texts that do not contain ``keyword`` are skipped.
    """

    kind: str
    pattern: str
    accept: Sql = "TRUE"
    keyword: str = ""

    @property
    def version(self) -> str:
        """The rule's kind plus a hash of its definition, which changes whenever the rule changes."""
        definition = repr((self.pattern, self.accept, self.keyword))
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"

    def spans(self, text: Sql, **fields: Sql) -> Sql:
        """Return SQL for the rule's spans in ``text``, in order. Null text yields an empty array.

        ``fields`` are extra struct fields, whose expressions may reference ``found``.
        """
        pattern = literal(self.pattern)
        span = struct(
            start="_ends[k + 1] - length(found)",
            end="_ends[k + 1]",
            kind=literal(self.kind),
            **fields,
        )
        accepted_spans = let(
            _gaps=f"split({text}, {pattern}, -1)",
            _ends=scan(
                each("_matches", "(found, k) -> length(_gaps[k]) + length(found)"),
                "0",
                "{state} + item",
            ),
            then=f"array_compact({each('_matches', f'(found, k) -> if({self.accept}, {span}, NULL)')})",
        )
        matches = f"if(contains({text}, {literal(self.keyword)}), regexp_extract_all({text}, {pattern}, 0), array())"
        return let(
            _matches=matches, then=f"if(size(_matches) > 0, {accepted_spans}, array())"
        )


def sort_spans(spans: Sql, kinds: Sequence[str]) -> Sql:
    """Return SQL that sorts spans by start offset, breaking ties by the order of ``kinds``."""
    kinds_array = f"array({', '.join(map(literal, kinds))})"
    sort_key = struct(
        start="span.start",
        turn=f"array_position({kinds_array}, span.kind)",
        span="span",
    )
    return f"sort_array({each(spans, f'span -> {sort_key}')}).span"


def replace_spans(text: Sql, spans: Sql, replacement: Sql) -> Sql:
    """Return SQL that replaces each of the sorted ``spans`` with ``replacement``, which may reference ``span``.

    All text covered by any span is removed. A span that starts inside an earlier one gets no separate replacement.
    """
    prefix = slice_chunks("_pieces", "_covered[k]", "span.start")
    parts = each(
        spans,
        f"(span, k) -> if(span.start < _covered[k], '', concat({prefix}, {replacement}))",
    )
    suffix = slice_chunks("_pieces", "element_at(_covered, -1)", f"length({text})")
    replaced = let(
        _pieces=chunks(text),
        _covered=scan(spans, "0", "greatest({state}, item.end)"),
        then=f"concat(array_join({parts}, ''), {suffix})",
    )
    return f"if(size({spans}) > 0, {replaced}, {text})"
