"""Extract (subject, object, verb) triples by graph pattern or by verb lemma."""

import re
from collections.abc import Sequence

from factmill.errors import MissingName
from factmill.functions.arrays import (
    each,
    flat_map,
    pad_empty_with_null,
    cartesian_product,
    sorted_distinct,
)
from factmill.functions.dependencies import (
    group_by_governor,
    has_any_relation,
    valid_edges,
)
from factmill.functions.quoting import Sql, is_in, struct
from factmill.model import (
    ARGUMENT_RELATIONS,
    OBJECT_RELATIONS,
    SUBJECT_RELATIONS,
    Layer,
)
from factmill.operators.base import AnnotationExtractor, lemmas
from factmill.operators.graph_pattern import GraphPatternExtractor
from factmill.operators.patterns import TokenTest

TRIPLE_COLUMNS = ("subject", "object", "verb")


class RelationPatternExtractor(GraphPatternExtractor):
    """Extracts the words of the pattern nodes named subject, object and verb. Triples are not deduplicated."""

    def _outputs(self, bindings: dict[str, Sql]) -> list[tuple[str, Sql]]:
        node_names = {node.name for node in self.pattern.nodes}
        if missing := [name for name in TRIPLE_COLUMNS if name not in node_names]:
            raise MissingName(f"The pattern has no node named {' or '.join(missing)}.")
        return [(name, bindings[name]) for name in TRIPLE_COLUMNS]


class VerbRelationExtractor(AnnotationExtractor):
    """Pairs every subject with every object of each token that has one of the given lemmas.

    A missing subject or object is null, and a verb with neither produces no rows. Triples are deduplicated within an
    input row, but not across rows.
    """

    results = TRIPLE_COLUMNS
    known_details = ("lemma",)
    layers = Layer.LEMMAS | Layer.EDGES

    def __init__(self, verb: str | Sequence[str], *, details: Sequence[str] = ()):
        super().__init__(details)
        self.focus = lemmas(verb)

    @classmethod
    def of_any_lemma(cls, lemma: str) -> "VerbRelationExtractor":
        """Create an extractor without validating the lemma, since one read from annotations may not be a plain word."""
        extractor = cls("_")
        extractor.focus = (lemma,)
        return extractor

    @property
    def required(self) -> tuple[TokenTest, ...]:
        return (TokenTest("lemma", regex="|".join(map(re.escape, self.focus))),)

    def matches(self, text: Sql, sentences: Sql) -> Sql:
        def collect_dependents(relations: Sequence[str]) -> Sql:
            words = each(
                f"filter(leaving, edge -> {has_any_relation(*relations)})",
                "edge -> s.tokens[edge.dep].word",
            )
            return pad_empty_with_null(f"array_distinct({words})")

        verb = "s.tokens[leaving[0].gov]"
        triples = cartesian_product(
            subject=collect_dependents(SUBJECT_RELATIONS),
            object=collect_dependents(OBJECT_RELATIONS),
            then=struct(
                subject="subject",
                object="object",
                verb=f"{verb}.word",
                lemma=f"{verb}.lemma",
            ),
        )
        is_argument = f"{is_in('get(s.tokens, edge.gov).lemma', self.focus)} AND {has_any_relation(*ARGUMENT_RELATIONS)}"
        edges_by_verb = group_by_governor(
            valid_edges("s.tokens", "s.edges", is_argument)
        )
        unique_triples = sorted_distinct(
            flat_map(
                sentences, f"s -> {flat_map(edges_by_verb, f'leaving -> {triples}')}"
            )
        )
        return self._rows(
            unique_triples, [f"m.{name}" for name in TRIPLE_COLUMNS], lemma="m.lemma"
        )
