"""Extract named entities by type, as single tokens or as runs of adjacent tokens."""

from collections.abc import Sequence

from factmill.errors import InvalidCall
from factmill.functions.arrays import each, flat_map, let
from factmill.functions.mentions import entity_runs, join_words
from factmill.functions.quoting import Sql, is_in, literal, struct
from factmill.model import Layer
from factmill.operators.base import AnnotationExtractor, normalize_entity_types
from factmill.operators.patterns import TokenTest

_COMMON_DETAILS = ("entity", "match_pos", "begin_char", "end_char")


class EntityExtractor(AnnotationExtractor):
    """Extracts tokens tagged with one or more entity types.

    With ``grouped``, adjacent tokens of the same type form one match, even across sentence boundaries. ``match`` then
    holds all their words if ``join`` is 'full', or only the first and last if it is 'first_last'. The ``match_pos``
    detail column numbers a row's matches per entity type, in text order.
    """

    def __init__(
        self,
        entity_type: str | Sequence[str],
        grouped: bool,
        *,
        join: str = "full",
        details: Sequence[str] = (),
    ):
        self.types = normalize_entity_types(entity_type)
        if not isinstance(grouped, bool):
            raise InvalidCall(
                f"The grouping flag must be True or False, not {grouped!r}."
            )
        if join not in ("full", "first_last"):
            raise InvalidCall(
                f"The way of joining words must be 'full' or 'first_last', not {join!r}."
            )
        self.grouped, self.join = grouped, join
        mode_details = (
            ("full_match", "n_tokens") if grouped else ("sentence_idx", "token_idx")
        )
        self.known_details = _COMMON_DETAILS + mode_details
        super().__init__(details)
        self.required = (TokenTest("ner", regex="|".join(self.types)),)
        self.layers = Layer.ENTITIES | (
            Layer.OFFSETS if {"begin_char", "end_char"} & set(details) else Layer.WORDS
        )

    def matches(self, text: Sql, sentences: Sql) -> Sql:
        return self._runs(sentences) if self.grouped else self._tokens(sentences)

    def _tokens(self, sentences: Sql) -> Sql:
        entity_tokens = each(
            f"filter(s.tokens, t -> {is_in('t.ner', self.types)})",
            f"t -> {struct(idx='s.idx', token='t')}",
        )
        rows = self._rows_by_type(
            "m.token.ner",
            "m.token.word",
            sentence_idx="m.idx",
            token_idx="m.token.i",
            begin_char="m.token.begin_char",
            end_char="m.token.end_char",
        )
        return let(found=flat_map(sentences, f"s -> {entity_tokens}"), then=rows)

    def _runs(self, sentences: Sql) -> Sql:
        full_match = join_words("tokens", "m.first", "m.last")
        first_last_match = "concat_ws(' ', tokens[m.first].word, if(m.last > m.first, tokens[m.last].word, NULL))"
        rows = self._rows_by_type(
            "m.label",
            full_match if self.join == "full" else first_last_match,
            full_match=full_match,
            n_tokens="m.last - m.first + 1",
            begin_char="tokens[m.first].begin_char",
            end_char="tokens[m.last].end_char",
        )
        tokens = f"flatten(array_compact({sentences}.tokens))"
        return let(tokens=tokens, found=entity_runs("tokens", self.types), then=rows)

    def _rows_by_type(self, entity_type: Sql, match: Sql, **details: Sql) -> Sql:
        rows = self._rows(
            f"filter(found, m -> {entity_type} = wanted)",
            [match],
            entity="wanted",
            **details,
        )
        return flat_map(
            f"array({', '.join(map(literal, self.types))})", f"wanted -> {rows}"
        )
