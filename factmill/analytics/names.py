"""Named entity reports on news articles: daily rankings, a concordance and surname resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factmill.annotation.flat import explode_mentions, explode_per_sentence
from factmill.functions.arrays import each, flat_map, let, scan
from factmill.functions.mentions import join_words, mentions
from factmill.functions.quoting import struct
from factmill.functions.times import utc_date
from factmill.plans.ordering import with_position


def top_names_per_day(articles: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top names by article count per UTC day and entity type, breaking ties by mention count, then name."""
    dated_articles = articles.dropna(subset="published_at").withColumn(
        "published_day", utc_date("published_at")
    )
    # The rank filter lets Spark keep only each task's top rows before the shuffle, so high-volume days cause no skew.
    rank_window = Window.partitionBy("published_day", "entity").orderBy(
        F.desc("n_articles"), F.desc("n_mentions"), "name"
    )
    return (
        explode_mentions(dated_articles, "published_day", "article_id")
        .groupBy("published_day", "entity", "name")
        .agg(
            F.count_distinct("article_id").alias("n_articles"),
            F.count("*").alias("n_mentions"),
        )
        .withColumn("ranking", F.row_number().over(rank_window))
        .filter(F.col("ranking") <= top_n)
        .select(
            "published_day", "entity", "ranking", "name", "n_articles", "n_mentions"
        )
    )


def build_concordance(articles: DataFrame, context_size: int = 5) -> DataFrame:
    """Return every mention with its context, numbered from 1 per name by publication time (nulls last)."""
    line = struct(
        first_token="one.first_token",
        entity="one.entity",
        name="one.name",
        left_context=join_words(
            "tokens", f"one.first_token - {context_size}", "one.first_token - 1"
        ),
        right_context=join_words(
            "tokens", "one.last_token + 1", f"one.last_token + {context_size}"
        ),
    )
    mention_key = ["article_id", "sentence_idx", "first_token"]
    lines = explode_per_sentence(
        articles,
        each(mentions("tokens"), f"one -> {line}"),
        "article_id",
        "published_at",
    )
    numbered = with_position(
        lines,
        ["entity", "name"],
        [F.asc_nulls_last("published_at"), *mention_key],
        "position",
    )
    mention_no = (F.col("position") + 1).alias("mention_no")
    return numbered.select(
        *mention_key, "entity", "name", mention_no, "left_context", "right_context"
    )


def resolve_surnames(articles: DataFrame) -> DataFrame:
    """Resolve each single-token PERSON mention to the nearest preceding full name in its article with that surname.

    ``status`` is 'full', 'resolved' or 'unresolved'. Each article's mentions are sorted by surname and position, so
    only the latest preceding full name in that order needs to be checked and no shuffle is required.
    """
    person = struct(
        surname="lower(s.tokens[one.last_token].word)",
        sentence_idx="s.idx",
        first_token="one.first_token",
        name="one.name",
        is_full="one.last_token > one.first_token",
    )
    persons = flat_map(
        "sentences",
        f"s -> {each(mentions('s.tokens', ['PERSON']), f'one -> {person}')}",
    )
    full_name_indices = "transform(persons, (one, k) -> if(one.is_full, k, -1))"
    resolved = let(
        source="get(persons, latest_full[k + 1])",
        then=struct(
            sentence_idx="one.sentence_idx",
            first_token="one.first_token",
            name="one.name",
            full_name="if(source.surname = one.surname, source.name, NULL)",
            status="CASE WHEN one.is_full THEN 'full' WHEN source.surname = one.surname THEN 'resolved' "
            "ELSE 'unresolved' END",
        ),
    )
    rows = let(
        persons=f"sort_array({persons})",
        latest_full=scan(full_name_indices, "-1", "greatest({state}, item)"),
        then=each("persons", f"(one, k) -> {resolved}"),
    )
    return articles.select("article_id", F.inline(F.expr(rows)))
