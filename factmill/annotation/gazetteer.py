"""Recognize person, place and organization names by matching tokens against a gazetteer of known phrases."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factmill.functions import text
from factmill.functions.arrays import (
    between,
    each,
    flat_map,
    make_span,
    drop_overlapping_spans,
)
from factmill.functions.quoting import Sql
from factmill.model import NAME_TYPES
from factmill.plans.concurrency import run_in_parallel
from factmill.plans.lookup import (
    INLINE_LIMIT,
    DeferredLookup,
    Lookup,
    Recipe,
    with_recipe_column,
)
from factmill.plans.sizing import SizeLimit


class Gazetteer:
    """A dictionary of known names (``phrase``, ``entity``). Matching is token by token, so whitespace is ignored.

    Matching takes two lookups: the first gets the lengths of the phrases that start with a token, and the second
    looks up the n-gram of each length. The cost per token is thus independent of how many phrases share a first word.
    """

    def __init__(self, names: DataFrame, limit: SizeLimit = INLINE_LIMIT):
        phrases_df = (
            names.filter(F.col("entity").isin(*NAME_TYPES))
            .selectExpr("entity", f"{text.tokenize('phrase')} AS words")
            .filter("array_size(words) > 0")
        )
        lengths_desc = F.expr("sort_array(collect_set(size(words)), FALSE) AS value")
        preferred_type = F.min_by(
            "entity", F.array_position(F.lit(list(NAME_TYPES)), F.col("entity"))
        ).alias("value")
        self._lengths = phrases_df.groupBy(F.expr("get(words, 0) AS key")).agg(
            lengths_desc
        )
        self._types = phrases_df.groupBy(F.expr("array_join(words, ' ') AS key")).agg(
            preferred_type
        )
        self._limit = limit
        self._lookups = None

    def load(self) -> list[Lookup]:
        """Load and cache the two lookups: phrase lengths by first word, and entity types by phrase."""
        if self._lookups is None:
            loaders = (
                partial(Lookup, df, self._limit) for df in (self._lengths, self._types)
            )
            self._lookups = run_in_parallel(self._types.sparkSession, *loaders)
        return self._lookups

    def with_spans(self, df: DataFrame, words: Sql, output_col: str) -> DataFrame:
        """Add a column with the name spans in ``words``, which holds one array of words per sentence."""
        return with_recipe_column(df, self.spans(words, output_col))

    def spans(self, words: Sql, output_col: str) -> Recipe:
        """Build the recipe for the name spans in ``words``, using greedy left-to-right longest matching."""
        phrase = f"if(n = 1, sentence[i], array_join({between('sentence', 'i', 'i + n - 1')}, ' '))"
        candidates_at_token = each(
            "filter(lengths, n -> i + n <= size(sentence))",
            f"n -> {make_span('i', 'i + n - 1', phrase)}",
        )
        candidate_spans = flat_map("options", f"(lengths, i) -> {candidates_at_token}")
        selected_spans = drop_overlapping_spans("array_compact(found)")

        length_lookup, type_lookup = self.load()
        return {
            "_lengths": DeferredLookup(
                length_lookup, words, key="item", result="value"
            ),
            "_phrases": DeferredLookup(
                type_lookup,
                f"zip_with({words}, _lengths, (sentence, options) -> {candidate_spans})",
                key="item.label",
                result=f"if(value IS NULL, NULL, {make_span('item.first', 'item.last', 'value')})",
            ),
            output_col: each("_phrases", f"found -> {selected_spans}"),
        }
