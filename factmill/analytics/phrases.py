"""Reports on the most frequent noun phrases and verb-object pairs."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factmill.annotation.flat import explode_per_sentence
from factmill.functions.arrays import each
from factmill.functions.dependencies import has_any_relation, valid_edges
from factmill.functions.mentions import join_words
from factmill.functions.quoting import struct
from factmill.operators.patterns import TokenPattern
from factmill.operators.token_pattern import find_spans
from factmill.plans.skew import skew_join
from factmill.plans.workspace import checkpoint
from factmill.session import allow_deep_expressions

NOUN_PHRASE_PATTERN = "[pos:JJ]* [pos:/NN|NNS/]+"


def top_phrases_per_outlet(articles: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each outlet's top multi-word noun phrases by article count. Ties favor phrases used by fewer outlets."""
    allow_deep_expressions(articles.sparkSession)
    spans = f"filter({find_spans(TokenPattern.parse(NOUN_PHRASE_PATTERN), 'tokens')}, m -> m[0].last > m[0].first)"
    phrase = struct(phrase=f"lower({join_words('tokens', 'm[0].first', 'm[0].last')})")
    phrase_counts = checkpoint(
        explode_per_sentence(
            articles.dropna(subset="outlet"),
            each(spans, f"m -> {phrase}"),
            "outlet",
            "article_id",
        )
        .groupBy("outlet", "phrase")
        .agg(
            F.count("*").alias("n_matches"),
            F.count_distinct("article_id").alias("n_articles"),
        )
    )
    outlet_counts = phrase_counts.groupBy("phrase").agg(F.count("*").alias("n_outlets"))
    rank_window = Window.partitionBy("outlet").orderBy(
        F.desc("n_articles"), "n_outlets", "phrase"
    )
    return (
        skew_join(phrase_counts, outlet_counts, ["phrase"])
        .withColumn("ranking", F.row_number().over(rank_window))
        .filter(F.col("ranking") <= top_n)
        .select("outlet", "ranking", "phrase", "n_matches", "n_articles", "n_outlets")
    )


def frequent_verb_objects(
    articles: DataFrame, min_support: float = 1 / 500
) -> DataFrame:
    """Return all verb-object lemma pairs with a relative frequency of at least ``min_support``, and none below half that.

    Each task builds a fixed-size frequent-items sketch in a single pass, so the long tail is never shuffled. The count
    error is less than ``min_support * n_total / 8``.
    """
    pair = struct(
        verb_lemma="tokens[edge.gov].lemma", object_lemma="tokens[edge.dep].lemma"
    )
    pairs = explode_per_sentence(
        articles,
        each(
            valid_edges("tokens", "edges", has_any_relation("dobj")), f"edge -> {pair}"
        ),
    )
    top_k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(24 / min_support)
    summary = pairs.dropna().selectExpr(
        f"approx_top_k(to_json(array(verb_lemma, object_lemma)), {top_k}, {max_items_tracked}) AS top",
        "count(*) AS n_total",
    )
    return (
        summary.select("n_total", F.inline("top"))
        .filter(F.col("count") >= 0.75 * min_support * F.col("n_total"))
        .withColumn("lemmas", F.from_json("item", "array<string>"))
        .selectExpr(
            "lemmas[0] AS verb_lemma",
            "lemmas[1] AS object_lemma",
            "count AS approx_count",
            "n_total",
        )
    )
