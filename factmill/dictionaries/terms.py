"""Validate and deduplicate dictionary rows. A *term* is a distinct pair of entity type and entry."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factmill.model import ENTITY_TYPES

TERM_KEY = ["entity", "entry"]


def is_valid_entry(types: Sequence[str] = ENTITY_TYPES) -> Column:
    """Check for a non-empty entry and one of ``types``, case-insensitive. Entries are never trimmed or normalized."""
    return F.upper("entity").isin(*types) & (F.col("entry") != "")


def valid_entries(
    dictionary: DataFrame, types: Sequence[str] = ENTITY_TYPES
) -> DataFrame:
    """Return the valid rows with all their columns and ``entity`` uppercased."""
    return dictionary.filter(is_valid_entry(types)).withColumn(
        "entity", F.upper("entity")
    )


def distinct_terms(
    dictionary: DataFrame, types: Sequence[str] = ENTITY_TYPES
) -> DataFrame:
    """Return the distinct valid (``entity``, ``entry``) pairs of a dictionary."""
    return valid_entries(dictionary, types).select(*TERM_KEY).distinct()
