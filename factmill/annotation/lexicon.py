"""Lexicon-based lemmatization and part-of-speech (POS) tagging, with spelling heuristics for unknown words."""

from collections.abc import Collection

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factmill.functions.quoting import Sql, literal, struct
from factmill.functions.text import starts_with_digit
from factmill.plans.lookup import INLINE_LIMIT, DeferredLookup, Lookup
from factmill.plans.sizing import SizeLimit, broadcast_if_small
from factmill.plans.skew import skew_join

_NAME_START = literal(r"\A(?:\p{Lu}|@(?s:.))")
_NOUN_START = literal(r"\A(?!https?://)\p{L}")


def guess_lemma_and_pos(word: Sql, form: Sql) -> Sql:
    """Guess the ``lemma`` and ``pos`` of an out-of-vocabulary word. ``form`` is the lowercased word."""

    def make_tags(pos: str, lemma: Sql = form) -> Sql:
        return struct(lemma=lemma, pos=literal(pos))

    # String comparisons short-circuit the common ASCII cases before any regex is evaluated.
    return f"""CASE
        WHEN {word} < '0' THEN {make_tags("SYM")}
        WHEN {starts_with_digit(word)} THEN {make_tags("CD")}
        WHEN {word} BETWEEN 'A' AND 'Z~' OR {word} RLIKE {_NAME_START} THEN {make_tags("NNP")}
        WHEN NOT {word} RLIKE {_NOUN_START} THEN {make_tags("SYM")}
        WHEN NOT endswith({form}, 's') OR endswith({form}, 'ss') OR length({form}) < 4 THEN {make_tags("NN")}
        WHEN endswith({form}, 'ies') THEN {make_tags("NNS", f"left({form}, length({form}) - 3) || 'y'")}
        ELSE {make_tags("NNS", f"left({form}, length({form}) - 1)")}
    END"""


class Lexicon:
    """Maps each lowercase word form to its most frequent entry (``form``, ``lemma``, ``pos``, ``freq``)."""

    def __init__(self, entries_df: DataFrame, limit: SizeLimit = INLINE_LIMIT):
        most_frequent = F.expr("min_by(struct(lemma, pos), struct(~freq, lemma, pos))")
        self._best = entries_df.groupBy(F.col("form").alias("key")).agg(
            most_frequent.alias("value")
        )
        self._limit = limit
        self._lookup = None

    def load(self) -> Lookup:
        """Load and cache the lexicon lookup."""
        if self._lookup is None:
            self._lookup = Lookup(self._best, self._limit)
        return self._lookup

    def readings(self, words: Sql) -> DeferredLookup:
        """Look up a ``lemma`` and ``pos`` struct for each of ``words``, which holds one array of words per sentence."""
        tags_expr = f"coalesce(value, {guess_lemma_and_pos('item', 'key')})"
        return DeferredLookup(
            self.load(), words, "lower(item)", tags_expr, spelling="lower(word)"
        )

    def forms_of(self, lemmas: Collection[str]) -> list[str] | None:
        """Return all lowercase forms that may map to ``lemmas``, or None if the lexicon is too large to collect."""
        entries = self.load().content
        if entries is None:
            return None
        known_forms = entries.filter(pc.field("value", "lemma").isin(list(lemmas)))[
            "key"
        ].to_pylist()
        guessed_forms = [
            form
            for lemma in lemmas
            for form in (lemma, f"{lemma}s", f"{lemma[:-1]}ies")
        ]
        return sorted({*known_forms, *guessed_forms})

    def tag_rows(self, tokens_df: DataFrame) -> DataFrame:
        """Add ``lemma``, ``pos`` and ``known`` to a DataFrame with one ``word`` per row."""
        lexicon_df = broadcast_if_small(self._best.toDF("_form", "_listed"))
        return (
            skew_join(
                tokens_df.withColumn("_form", F.lower("word")),
                lexicon_df,
                ["_form"],
                "left",
            )
            .withColumn(
                "_reading",
                F.expr(f"coalesce(_listed, {guess_lemma_and_pos('word', '_form')})"),
            )
            .select(
                *tokens_df.columns,
                "_reading.lemma",
                "_reading.pos",
                F.col("_listed").isNotNull().alias("known"),
            )
        )
