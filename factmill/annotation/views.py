"""Publish annotations as flat token and edge tables for SQL users."""

from pyspark.sql import DataFrame, SparkSession

from factmill.annotation.flat import explode_edges, explode_tokens
from factmill.plans.concurrency import run_in_parallel
from factmill.sources.outputs import Table

_VERB_ARGUMENTS_SQL = """
WITH argument AS (
    SELECT e.article_id, g.lemma AS verb_lemma, e.reln, coalesce(d.ner, 'O') AS dependent_type, d.word
    FROM IDENTIFIER(:edges) e
    JOIN IDENTIFIER(:tokens) g
      ON g.article_id = e.article_id AND g.sentence_idx = e.sentence_idx AND g.token_idx = e.gov
    JOIN IDENTIFIER(:tokens) d
      ON d.article_id = e.article_id AND d.sentence_idx = e.sentence_idx AND d.token_idx = e.dep
    WHERE startswith(g.pos, 'VB') AND g.lemma IS NOT NULL
),
counted AS (
    SELECT verb_lemma, reln, dependent_type, word, grouping(word) = 0 AS per_word, count(*) AS n
    FROM argument
    GROUP BY verb_lemma, reln, dependent_type, GROUPING SETS ((word), (article_id))
)
SELECT verb_lemma, reln, dependent_type,
       sum(n) FILTER (WHERE per_word) AS n_edges,
       count_if(NOT per_word) AS n_articles,
       min_by(word, struct(-n, word)) FILTER (WHERE per_word) AS top_word
FROM counted
GROUP BY verb_lemma, reln, dependent_type
"""


def publish_flat_tables(
    articles_df: DataFrame, path: str, prefix: str = "article", load_id: int = 0
) -> list[DataFrame]:
    """Append one batch of articles to the ``<prefix>_tokens`` and ``<prefix>_edges`` tables, and return both tables."""

    def publish_table(name: str, df: DataFrame) -> DataFrame:
        table = Table(articles_df.sparkSession, f"{path}/{name}")
        table.append(df, load_id)
        table.publish(f"{prefix}_{name}")
        return articles_df.sparkSession.table(f"{prefix}_{name}")

    return run_in_parallel(
        articles_df.sparkSession,
        lambda: publish_table("tokens", explode_tokens(articles_df, "article_id")),
        lambda: publish_table("edges", explode_edges(articles_df, "article_id")),
    )


def verb_argument_profile(spark: SparkSession, prefix: str = "article") -> DataFrame:
    """Count each verb's arguments in the published tables by relation and entity type, with the most frequent word."""
    return spark.sql(
        _VERB_ARGUMENTS_SQL,
        args={"tokens": f"{prefix}_tokens", "edges": f"{prefix}_edges"},
    )
