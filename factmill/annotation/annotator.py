"""The annotator interface and its rule-based implementation."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factmill.annotation.edges import shallow_edges
from factmill.annotation.gazetteer import Gazetteer
from factmill.annotation.lexicon import Lexicon
from factmill.annotation.numerics import numeric_spans
from factmill.errors import InvalidCall
from factmill.functions.arrays import each, let, spans_to_labels
from factmill.functions.quoting import Sql, identifier, is_in, literal, struct
from factmill.functions.text import (
    segment_offsets,
    sentence_segments,
    token_boundaries,
    tokenize,
)
from factmill.model import EDGE_SCHEMA, NO_ENTITY, TOKEN_SCHEMA, Layer
from factmill.plans.concurrency import run_in_parallel
from factmill.plans.lookup import (
    INLINE_LIMIT,
    Recipe,
    recipe_to_expression,
    with_recipe_column,
)
from factmill.plans.sizing import SizeLimit

_LEXICON_LAYERS = Layer.LEMMAS | Layer.EDGES
_NULL_EDGES = f"CAST(NULL AS array<{EDGE_SCHEMA.simpleString()}>)"

Splitter = Callable[[DataFrame, str, str], DataFrame]
"""Takes a DataFrame and its text and output column names, and adds an array of contiguous sentence segments."""


def split_by_rule(df: DataFrame, text: str, output: str) -> DataFrame:
    """Split text into sentences at line feeds and at ``. ! ?`` followed by whitespace."""
    return df.withColumn(output, F.expr(sentence_segments(identifier(text))))


class Annotator(ABC):
    """Adds an annotation column (see :func:`factmill.model.sentences_type`) to a DataFrame with a text column."""

    provides: Layer = Layer.ALL

    @abstractmethod
    def annotate(
        self,
        df: DataFrame,
        text: str = "text",
        output: str = "sentences",
        layers: Layer = Layer.ALL,
        focus: Collection[str] = (),
    ) -> DataFrame:
        """Add the ``output`` column with at least ``layers`` populated. Null text yields null annotations.

        Callers that only need sentences containing certain lemmas can pass those lemmas in ``focus``. Other sentences
        may then have no tokens.
        """

    def require(self, layers: Layer) -> None:
        """Load the resources needed for ``layers``, raising ``InvalidCall`` if any layer is unsupported."""
        if missing := layers & ~self.provides:
            raise InvalidCall(f"The annotator does not provide {missing.name}.")


class RuleAnnotator(Annotator):
    """Annotates using only built-in expressions, with a gazetteer for entity tags and a lexicon for lemmas and edges.

    If the word lists fit within ``limit``, annotation is just a projection. Streaming supports lists of any size.
    See :func:`factmill.functions.text.tokenize` for ``whole_names``.
    """

    def __init__(
        self,
        gazetteer: DataFrame | None = None,
        lexicon: DataFrame | None = None,
        splitter: Splitter = split_by_rule,
        limit: SizeLimit = INLINE_LIMIT,
        whole_names: bool = False,
    ):
        self._spark = next(
            (table.sparkSession for table in (gazetteer, lexicon) if table is not None),
            None,
        )
        self._splitter = splitter
        self._whole_names = whole_names
        self.provides = Layer.OFFSETS
        self._gazetteer = self._lexicon = None
        if gazetteer is not None:
            self._gazetteer = Gazetteer(gazetteer, limit)
            self.provides |= Layer.ENTITIES
        if lexicon is not None:
            self._lexicon = Lexicon(lexicon, limit)
            self.provides |= _LEXICON_LAYERS

    def require(self, layers: Layer) -> None:
        super().require(layers)
        sources = ((self._gazetteer, Layer.ENTITIES), (self._lexicon, _LEXICON_LAYERS))
        if loaders := [
            word_list.load
            for word_list, provided_layers in sources
            if layers & provided_layers
        ]:
            run_in_parallel(self._spark, *loaders)

    def annotate(
        self,
        df: DataFrame,
        text: str = "text",
        output: str = "sentences",
        layers: Layer = Layer.ALL,
        focus: Collection[str] = (),
    ) -> DataFrame:
        self.require(layers)
        return with_recipe_column(
            self._splitter(df, text, "_pieces"), self._recipe(output, layers, focus)
        ).drop("_pieces")

    def expression(
        self, text: Sql, layers: Layer = Layer.ALL, focus: Collection[str] = ()
    ) -> Sql:
        """Return the annotations as a single SQL expression. Requires the rule-based sentence splitter.

        If a word list exceeds the size limit, the expression calls Python to look up the keys found in the text, so
        do not use it inside SQL lambdas.
        """
        self.require(layers)
        if self._splitter is not split_by_rule:
            raise InvalidCall(
                "Only splitting by rule can be part of an expression; annotate the texts beforehand."
            )
        recipe = {
            "_pieces": sentence_segments(text),
            **self._recipe("_sentences", layers, focus),
        }
        return recipe_to_expression(recipe, tokenize(text, self._whole_names))

    def _recipe(self, output: str, layers: Layer, focus: Collection[str]) -> Recipe:
        """Build the steps that derive the annotations from the sentence segments in ``_pieces``."""
        recipe = {
            "_words": each(
                "_pieces", f"piece -> {self._words_in_focus('piece', focus)}"
            )
        }

        # Compute each layer as arrays parallel to the words, so that each token struct is built only once.
        # Bind text-level values outside the lambdas, so that they are evaluated once per row.
        text_bindings, sentence_bindings, token_fields = (
            {"pieces": "_pieces"},
            {},
            {"i": "i", "word": "word"},
        )
        if Layer.OFFSETS in layers:
            text_bindings["starts"] = segment_offsets("pieces")
            boundaries = token_boundaries(
                "pieces[idx]", "starts[idx]", self._whole_names
            )
            sentence_bindings["borders"] = f"if(size(sentence) = 0, NULL, {boundaries})"
            token_fields |= {
                "begin_char": "borders[i + 1] - length(word)",
                "end_char": "borders[i + 1]",
            }
        if Layer.ENTITIES in layers:
            recipe |= self._gazetteer.spans("_words", "_names")
            text_bindings["all_names"] = "_names"
            sentence_bindings |= {
                "names": spans_to_labels("all_names[idx]"),
                "numbers": spans_to_labels(numeric_spans("sentence")),
            }
            token_fields["ner"] = (
                f"coalesce(get(names, i), get(numbers, i), {literal(NO_ENTITY)})"
            )
        if layers & _LEXICON_LAYERS:
            recipe["_readings"] = self._lexicon.readings("_words")
            text_bindings["all_readings"] = "_readings"
            sentence_bindings["readings"] = "all_readings[idx]"
            token_fields |= {"lemma": "readings[i].lemma", "pos": "readings[i].pos"}

        token = struct(
            **{
                name: token_fields[name]
                for name in TOKEN_SCHEMA.names
                if name in token_fields
            }
        )
        sentence = let(
            **sentence_bindings,
            tokens=each("sentence", f"(word, i) -> {token}"),
            then=struct(
                idx="idx",
                tokens="tokens",
                edges=shallow_edges("tokens") if Layer.EDGES in layers else _NULL_EDGES,
            ),
        )
        return recipe | {
            output: let(
                **text_bindings, then=each("_words", f"(sentence, idx) -> {sentence}")
            )
        }

    def _words_in_focus(self, segment: Sql, focus: Collection[str]) -> Sql:
        forms = self._lexicon.forms_of(focus) if focus and self._lexicon else None
        words = tokenize(segment, self._whole_names)
        if forms is None:
            return words
        return let(
            found=words,
            then=f"if(exists(found, word -> {is_in('lower(word)', forms)}), found, array())",
        )
