"""Flatten nested annotations. Each function keeps the columns in ``keep_cols`` and adds ``sentence_idx``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factmill.functions.dependencies import valid_edges
from factmill.functions.mentions import mentions
from factmill.functions.quoting import Sql
from factmill.model import NAME_TYPES


def explode_sentences(annotated_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per sentence, with its ``tokens`` and, if they were loaded, its ``edges``."""
    # Exploding a bare column makes Spark infer a non-empty filter, which would compute the annotations twice.
    return annotated_df.select(
        *keep_cols, F.inline(F.array_compact("sentences"))
    ).withColumnRenamed("idx", "sentence_idx")


def explode_per_sentence(
    annotated_df: DataFrame, array_expr: Sql, *keep_cols: str
) -> DataFrame:
    """Return one row per struct in ``array_expr``, an array computed from a sentence's ``tokens`` and ``edges``."""
    return explode_sentences(annotated_df, *keep_cols).select(
        *keep_cols, "sentence_idx", F.inline(F.expr(array_expr))
    )


def explode_tokens(annotated_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per token, with its position in ``token_idx``."""
    return explode_per_sentence(annotated_df, "tokens", *keep_cols).withColumnRenamed(
        "i", "token_idx"
    )


def explode_edges(annotated_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per distinct valid dependency edge."""
    return explode_per_sentence(
        annotated_df, valid_edges("tokens", "edges"), *keep_cols
    )


def explode_mentions(
    annotated_df: DataFrame, *keep_cols: str, types: Sequence[str] = NAME_TYPES
) -> DataFrame:
    """Return one row per entity mention, with ``entity``, ``name``, ``first_token`` and ``last_token``."""
    return explode_per_sentence(annotated_df, mentions("tokens", types), *keep_cols)
