"""Bootstrap a dictionary from seed names using the contexts in which known names appear."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factmill.annotation.flat import explode_per_sentence
from factmill.functions.arrays import each, label_runs
from factmill.functions.mentions import join_words
from factmill.functions.quoting import struct
from factmill.plans.skew import skew_join
from factmill.plans.workspace import written

_CONTEXT_COLUMNS = ["second_before", "word_before"]


def _name_context_pairs(articles: DataFrame) -> DataFrame:
    """Return distinct pairs of a name (a run of proper nouns) and its context (the two preceding words)."""
    pair_struct = struct(
        name=join_words("tokens", "run.first", "run.last"),
        second_before="tokens[run.first - 2].word",
        word_before="tokens[run.first - 1].word",
    )
    name_spans = label_runs("transform(tokens.pos, pos -> if(pos = 'NNP', TRUE, NULL))")
    pairs_expr = each(
        f"filter({name_spans}, run -> run.first >= 2)", f"run -> {pair_struct}"
    )
    return (
        explode_per_sentence(articles, pairs_expr)
        .select("name", *_CONTEXT_COLUMNS)
        .distinct()
    )


def bootstrap_dictionary(
    articles: DataFrame, seeds: DataFrame, max_iterations: int = 5
) -> DataFrame:
    """Expand ``seeds``, a DataFrame with a ``name`` column, until convergence or ``max_iterations`` is reached.

    A context is trusted if at least two, and more than half, of its names are known; all its names are then added.
    ``found_in`` is the iteration that added a name (0 for seeds) and ``n_contexts`` counts its supporting contexts.
    """
    # Most contexts have fewer than three names and can never contribute a new one, so filter them out up front.
    pairs = _name_context_pairs(articles)
    eligible = written(
        skew_join(
            pairs,
            pairs.groupBy(*_CONTEXT_COLUMNS).count().filter("count > 2"),
            _CONTEXT_COLUMNS,
        )
    )
    known_names = seeds.select(
        "name", F.lit(0).alias("found_in"), F.lit(0).cast("long").alias("n_contexts")
    ).distinct()
    for iteration in range(1, max_iterations + 1):
        labeled_pairs = skew_join(eligible, known_names, ["name"], "left")
        trusted_contexts = (
            labeled_pairs.groupBy(*_CONTEXT_COLUMNS)
            .agg(F.count("found_in").alias("n_known"), F.count("*").alias("n_names"))
            .filter("n_known >= 2 AND 2 * n_known > n_names AND n_known < n_names")
        )
        new_names = written(
            skew_join(
                labeled_pairs.filter(F.col("found_in").isNull()),
                trusted_contexts,
                _CONTEXT_COLUMNS,
            )
            .groupBy("name")
            .agg(F.lit(iteration).alias("found_in"), F.count("*").alias("n_contexts"))
        )
        if new_names.isEmpty():
            break
        known_names = known_names.unionByName(new_names)
    return known_names
