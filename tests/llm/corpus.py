"""Helpers for building small synthetic corpora."""

import random

from pyspark.sql import functions as F

# Column names the operators use internally or in their output, added to inputs to expose name collisions.
_CONFLICTING_COLUMNS = """a b blob content copies count digest group label layout n_shingles rank row rows score size spans start
    stratum value vector weight _block _route""".split()


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: F.lit("other")
            for name in _CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text) tuples, or from plain texts using their index as the ID."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )


def generate_words(seed, length, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def mutate_words(words, seed, n_changes):
    rng, words = random.Random(seed), list(words)
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"x{rng.random()}"
    return words
