"""Extract one row per span from raw text, for inspecting and tuning the rule-based taggers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factmill.annotation.gazetteer import Gazetteer
from factmill.annotation.numerics import numeric_spans
from factmill.functions.arrays import each, flat_map, let
from factmill.functions.quoting import Sql, struct
from factmill.functions.text import (
    tokenize_with_whitespace,
    sentence_segments,
    tokenize,
)


def extract_name_spans(
    df: DataFrame, gazetteer: Gazetteer, *keep_cols: str
) -> DataFrame:
    """Extract person, place and organization names from the ``text`` column."""
    return _explode_spans(
        gazetteer.with_spans(_tokenize(df), "_words", "_spans"), "_spans", keep_cols
    )


def extract_numeric_spans(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Extract monetary amounts, percentages, dates and times from the ``text`` column."""
    return _explode_spans(
        _tokenize(df),
        each("_words", f"sentence -> {numeric_spans('sentence')}"),
        keep_cols,
    )


def _tokenize(df: DataFrame) -> DataFrame:
    segmented_df = df.withColumn("_pieces", F.expr(sentence_segments("text")))
    return segmented_df.withColumn(
        "_words", F.expr(each("_pieces", f"piece -> {tokenize('piece')}"))
    )


def _explode_spans(
    tokenized_df: DataFrame, spans: Sql, keep_cols: tuple[str, ...]
) -> DataFrame:
    # Build the surface text by concatenating tokens, since slicing by offset would scan the text once per span.
    surface_tokens = each(
        "sequence(one.first, one.last)",
        f"i -> if(i = one.first, {tokenize('padded[i]')}[0], padded[i])",
    )
    span_struct = struct(
        sentence_idx="idx",
        first_token="one.first",
        last_token="one.last",
        entity="one.label",
        surface=f"array_join({surface_tokens}, '')",
    )
    sentence_spans = let(
        padded=tokenize_with_whitespace("pieces[idx]"),
        then=each("found", f"one -> {span_struct}"),
    )
    all_spans = let(
        pieces="_pieces",
        then=flat_map(
            spans, f"(found, idx) -> if(size(found) = 0, NULL, {sentence_spans})"
        ),
    )
    return tokenized_df.select(*keep_cols, F.inline(F.expr(all_spans)))
