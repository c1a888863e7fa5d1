"""Build and extend the gazetteer and lexicon used by the rule-based annotator."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factmill.annotation.flat import explode_mentions, explode_tokens
from factmill.annotation.lexicon import Lexicon
from factmill.functions.text import tokenize


def derive_gazetteer(
    articles: DataFrame, min_articles: int = 2, min_share: float = 0.8
) -> DataFrame:
    """Build a gazetteer of names that the parser consistently tags with the same entity type across articles.

    ``share`` is the fraction of the name's mentions that have its most frequent type.
    """
    top_entity = F.expr("min_by(struct(entity, n_articles), struct(-n, entity))")
    return (
        explode_mentions(articles, "article_id")
        .groupBy(F.col("name").alias("phrase"), "entity")
        .agg(
            F.count("*").alias("n"), F.count_distinct("article_id").alias("n_articles")
        )
        .groupBy("phrase")
        .agg(top_entity.alias("top"), (F.max("n") / F.sum("n")).alias("share"))
        .select("phrase", "top.*", "share")
        .filter((F.col("n_articles") >= min_articles) & (F.col("share") >= min_share))
    )


def derive_lexicon(articles: DataFrame, min_freq: int = 2) -> DataFrame:
    """Build a lexicon of frequent (form, lemma, POS) triples. Proper nouns and numbers are left to spelling rules."""
    return (
        explode_tokens(articles)
        .filter(F.col("lemma").isNotNull() & ~F.col("pos").isin("NNP", "NNPS", "CD"))
        .groupBy(F.lower("word").alias("form"), F.lower("lemma").alias("lemma"), "pos")
        .agg(F.count("*").alias("freq"))
        .filter(F.col("freq") >= min_freq)
    )


def find_unknown_words(
    texts: DataFrame, lexicon: Lexicon, min_freq: int = 2
) -> DataFrame:
    """Return frequent out-of-vocabulary words that default to a noun tag, using the lexicon's schema."""
    word_counts = (
        texts.selectExpr(f"explode({tokenize('text')}) AS word").groupBy("word").count()
    )
    return (
        lexicon.tag_rows(word_counts)
        .filter("NOT known AND pos IN ('NN', 'NNS')")
        .groupBy(F.lower("word").alias("form"), "lemma", "pos")
        .agg(F.sum("count").alias("freq"))
        .filter(F.col("freq") >= min_freq)
    )
