"""Sentence-level co-occurrence counts and association scores for pairs of entity names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factmill.annotation.flat import explode_sentences
from factmill.functions.arrays import sorted_distinct
from factmill.functions.mentions import names
from factmill.plans.skew import salted_pairs, skew_join
from factmill.plans.workspace import checkpoint

_SENTENCE_KEY = ["article_id", "sentence_idx"]
_PAIR_KEY = ["entity_a", "name_a", "entity_b", "name_b"]


def cooccurring_names(articles: DataFrame, long_list: int = 256) -> DataFrame:
    """Return name pairs that co-occur in at least two sentences, with counts and pointwise mutual information.

    Sentences with up to ``long_list`` names are expanded into pairs without a shuffle. Sentences with more names
    only generate the candidate pairs that could also occur in another sentence.
    """
    items = F.expr(
        f"explode(filter(array({sorted_distinct(names('tokens'))}), items -> size(items) > 0))"
    )
    sentences = checkpoint(
        explode_sentences(articles, "article_id").select(
            *_SENTENCE_KEY, items.alias("items")
        )
    )
    n_sentences, max_list_size = sentences.agg(
        F.count("*"), F.max(F.size("items"))
    ).collect()[0]

    sentence_pairs = (
        sentences.filter(F.size("items") <= long_list)
        .select(*_SENTENCE_KEY, "items", F.posexplode("items").alias("k", "a"))
        .select(
            *_SENTENCE_KEY,
            "a",
            F.expr("explode(slice(items, k + 2, size(items))) AS b"),
        )
    )
    if n_sentences and max_list_size > long_list:
        long_lists = sentences.filter(F.size("items") > long_list)
        sentence_pairs = sentence_pairs.unionByName(
            _long_list_pairs(long_lists, sentence_pairs, long_list)
        )

    pairs = (
        sentence_pairs.select("article_id", "a.*", "b.*")
        .toDF("article_id", *_PAIR_KEY)
        .groupBy(*_PAIR_KEY)
        .agg(
            F.count("*").alias("n_sentences"),
            F.count_distinct("article_id").alias("n_articles"),
        )
        .filter("n_sentences >= 2")
    )
    name_counts = sentences.select(F.inline("items")).groupBy("entity", "name").count()
    for side in "ab":
        join_keys = [f"entity_{side}", f"name_{side}"]
        pairs = skew_join(pairs, name_counts.toDF(*join_keys, f"n_{side}"), join_keys)
    pmi = F.log(
        F.col("n_sentences")
        * float(n_sentences)
        / (F.col("n_a").cast("double") * F.col("n_b"))
    )
    return pairs.select(*_PAIR_KEY, "n_sentences", "n_articles", pmi.alias("pmi"))


def _long_list_pairs(
    sentences: DataFrame, short_pairs: DataFrame, tile_size: int
) -> DataFrame:
    """Return the pairs in long name lists that could occur in at least two sentences.

    A pair qualifies only if both names appear in multiple long lists, or if it is also in ``short_pairs``.
    """
    occurrences = sentences.select(*_SENTENCE_KEY, F.explode("items").alias("item"))
    recurrence_flags = occurrences.groupBy("item").agg(
        (F.count("*") > 1).alias("recurs")
    )
    occurrences = checkpoint(skew_join(occurrences, recurrence_flags, ["item"]))

    recurring = occurrences.filter("recurs")
    with_counts = skew_join(
        recurring, recurring.groupBy(*_SENTENCE_KEY).count(), _SENTENCE_KEY
    )
    recurring_pairs = salted_pairs(
        with_counts, _SENTENCE_KEY, "count", F.col("item"), tile_size
    )

    # If a name appears in only one long list, only that list needs to be probed for its partners from short_pairs.
    known_pairs = short_pairs.select("a", "b").distinct()
    symmetric_pairs = known_pairs.selectExpr(
        "a", "b", "inline(array((a AS item, b AS partner), (b AS item, a AS partner)))"
    )
    probes = skew_join(
        symmetric_pairs, occurrences.filter("NOT recurs").drop("recurs"), ["item"]
    )
    matched = probes.join(
        occurrences.withColumnRenamed("item", "partner"),
        [*_SENTENCE_KEY, "partner"],
        "left_semi",
    )
    return recurring_pairs.unionByName(
        matched.select(*_SENTENCE_KEY, "a", "b").distinct()
    )
