"""Fuzzy-match names that have no exact dictionary match to entries at edit distance 1."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factmill.annotation.flat import explode_mentions
from factmill.dictionaries.terms import distinct_terms
from factmill.plans.sizing import ensure_parallelism
from factmill.plans.skew import skew_join
from factmill.plans.workspace import checkpoint


def _with_wildcard_variants(df: DataFrame, text_col: str) -> DataFrame:
    """Explode a string into one row per wildcard variant, with the wildcard replacing a code point or inserted.

    Two distinct strings are one insertion, deletion or substitution apart if and only if they share a variant.
    """
    text = F.col(text_col)
    position = F.col("_position")
    prefix = F.left(text, position)
    suffix = F.substr(text, position + F.col("_covered") + 1)
    return (
        ensure_parallelism(df)
        .withColumn("_position", F.explode(F.sequence(F.lit(0), F.length(text))))
        .withColumn("_covered", F.explode(F.lit([0, 1])))
        .filter(position + F.col("_covered") <= F.length(text))
        .select(*df.columns, F.xxhash64("entity", prefix, suffix).alias("_form"))
    )


def find_misspellings(
    articles: DataFrame, dictionary: DataFrame, min_length: int = 6
) -> DataFrame:
    """Pair each unlisted name with every entry of the same type at Levenshtein distance 1.

    The join key is the full wildcard variant, so the join yields only true matches, however similar the names are.
    """
    terms = distinct_terms(dictionary)
    max_entry_length = dictionary.select(F.max(F.length("entry"))).scalar()
    unlisted = (
        explode_mentions(articles)
        .filter(F.length("name").between(min_length, max_entry_length + 1))
        .groupBy("entity", "name")
        .agg(F.count("*").alias("n_mentions"))
        .join(terms.toDF("entity", "name"), ["entity", "name"], "left_anti")
    )
    # Force a sort-merge join: explode multiplies the rows on both sides, which Spark's size estimate ignores.
    pairs = checkpoint(
        _with_wildcard_variants(unlisted, "name")
        .join(
            _with_wildcard_variants(terms, "entry").hint("merge"), ["_form", "entity"]
        )
        .select("entity", "name", "entry", "n_mentions")
        .distinct()
        .filter(F.levenshtein("name", "entry") == 1)
    )
    candidate_counts = pairs.groupBy("entity", "name").agg(
        F.count("*").alias("n_candidates")
    )
    return skew_join(pairs, candidate_counts, ["entity", "name"])
