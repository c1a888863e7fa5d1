"""Reports for dictionary maintainers: unused, overlapping, imprecise and missing entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factmill.annotation.flat import explode_mentions
from factmill.dictionaries.matching import EntryMatcher
from factmill.dictionaries.terms import TERM_KEY, distinct_terms, valid_entries
from factmill.model import ENTITY_TYPES
from factmill.plans.skew import skew_join


def entry_usage(posts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count dictionary rows, matching posts, users and occurrences per term, including terms with no matches."""
    term_counts = (
        valid_entries(dictionary).groupBy(*TERM_KEY).agg(F.count("*").alias("n_listed"))
    )
    occurrences = F.expr(
        "(octet_length(text) - octet_length(replace(text, entry))) DIV octet_length(entry)"
    )
    usage_by_user = (
        EntryMatcher(term_counts.select(*TERM_KEY))
        .match(posts.select("post_id", "username", "posted_at", "text"))
        .select(
            *TERM_KEY,
            "post_id",
            "username",
            "posted_at",
            occurrences.alias("occurrences")
        )
        .distinct()
        .groupBy(*TERM_KEY, "username")
        .agg(
            F.count("*").alias("posts"),
            F.sum("occurrences").alias("occurrences"),
            F.max("posted_at").alias("last"),
        )
    )
    usage_by_term = usage_by_user.groupBy(*TERM_KEY).agg(
        F.sum("posts").alias("n_posts"),
        F.count("username").alias("n_users"),
        F.sum("occurrences").alias("n_occurrences"),
        F.max("last").alias("last_posted_at"),
    )
    return term_counts.join(usage_by_term, TERM_KEY, "left").fillna(0)


def find_nested_entries(dictionary: DataFrame) -> DataFrame:
    """Find same-type term pairs where ``outer_entry`` contains ``inner_entry``; ``begin_char`` is the first match."""
    terms = distinct_terms(dictionary)
    return (
        EntryMatcher(terms.toDF("inner_entity", "inner_entry"), "inner_entry")
        .match(terms.toDF("entity", "outer_entry"), "outer_entry")
        .filter("entity = inner_entity AND inner_entry != outer_entry")
        .select("entity", "inner_entry", "outer_entry", "begin_char")
    )


def find_unlisted_names(
    articles: DataFrame, *dictionaries: DataFrame, min_articles: int = 2
) -> DataFrame:
    """Find names tagged in at least ``min_articles`` articles that no dictionary lists under their entity type."""
    names = (
        explode_mentions(articles, "article_id", "outlet")
        .groupBy("entity", "name", "outlet")
        .agg(
            F.count("*").alias("mentions"),
            F.count_distinct("article_id").alias("articles"),
            F.min("article_id").alias("example"),
        )
        .groupBy("entity", "name")
        .agg(
            F.sum("mentions").alias("n_mentions"),
            F.sum("articles").alias("n_articles"),
            F.count("outlet").alias("n_outlets"),
            F.min("example").alias("example_article_id"),
        )
        .filter(F.col("n_articles") >= min_articles)
    )
    for dictionary in dictionaries:
        known_names = valid_entries(dictionary).select(
            "entity", F.col("entry").alias("name")
        )
        names = names.join(known_names, ["entity", "name"], "left_anti")
    return names


def hit_precision(articles: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count, per term, the articles that contain it and those where the parser tags that exact name and type."""
    terms = distinct_terms(dictionary)
    parsed = articles.dropna(subset=["text", "sentences"])
    hits = EntryMatcher(terms).match(parsed.select("article_id", "text"))
    mentions = explode_mentions(
        parsed, "article_id", types=ENTITY_TYPES
    ).withColumnRenamed("name", "entry")
    confirmed = skew_join(mentions, terms, TERM_KEY).select(
        "article_id", *TERM_KEY, F.lit(True).alias("confirmed")
    )
    counts = (
        hits.join(confirmed.distinct(), ["article_id", *TERM_KEY], "left")
        .groupBy(*TERM_KEY)
        .agg(F.count("*").alias("n_hits"), F.count("confirmed").alias("n_confirmed"))
    )
    precision = F.try_divide("n_confirmed", "n_hits")
    return (
        terms.join(counts, TERM_KEY, "left")
        .fillna(0)
        .withColumn("confirmed_share", precision)
    )
