"""Built-in streaming jobs. Each processes all available input into a new output folder and returns its final output."""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from factmill.annotation.queries import load_rule_annotator
from factmill.errors import BadDictionary
from factmill.model import Layer
from factmill.operators.base import Extractor
from factmill.operators.entities import EntityExtractor
from factmill.operators.graph_pattern import GraphPatternExtractor
from factmill.operators.queries import ACTION_PATTERN
from factmill.operators.relations import RelationPatternExtractor, VerbRelationExtractor
from factmill.operators.token_pattern import TokenPatternExtractor
from factmill.plans.workspace import new_folder_path
from factmill.sources.feed import MESSAGE_FIELDS
from factmill.sources.inputs import (
    article_schema,
    read_stream,
    read_table,
    stream_table,
    table_path,
)
from factmill.streaming import counters, joins
from factmill.streaming.feed import start_feed_ingest
from factmill.streaming.job import StreamJob

_LOG = logging.getLogger(__name__)

MAIN_DICTIONARY = "main.xml"
DEATH_PATTERN = "{lemma:die} >/.*subj|num.*/=reln {}=diedsubject"

# Extractor calls that run continuously on the post stream, keyed by output name.
CONTINUOUS_QUERY_CALLS = {}

# Literal arguments that SQL statements pass to each extractor on the post stream.
_SQL_ARGUMENTS = {
    "entity": "'PERSON', TRUE",
    "dictionary": f"'PERSON', '{MAIN_DICTIONARY}'",
    "relation_verb": "'say'",
    "relation_pattern": f"'{ACTION_PATTERN}'",
    "graph_pattern": f"'{DEATH_PATTERN}'",
}


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw JSON feed into typed messages, quarantine invalid lines and return the status of every line."""
    job = start_feed_ingest(
        stream_table(spark, data_dir, "feed_lines"), new_folder_path(spark, "feed")
    ).wait()
    valid_df = job.read("messages").select(
        "line_id", F.lit("ok").alias("status"), *MESSAGE_FIELDS
    )
    return valid_df.unionByName(
        job.read("quarantine").select("line_id", "status"), allowMissingColumns=True
    )


def _read_posts_and_watchlist(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return stream_table(spark, data_dir, "posts"), read_table(
        spark, data_dir, "watchlist"
    )


def _read_article_stream(
    spark: SparkSession, data_dir: str, layers: Layer
) -> DataFrame:
    return read_stream(
        spark, table_path(data_dir, "parsed_articles"), article_schema(layers)
    )


def stream_hourly_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions of watched entities per event-time hour; late, early and undated posts go to a side table."""
    job = counters.start_hourly_counts(
        *_read_posts_and_watchlist(spark, data_dir), new_folder_path(spark, "hourly")
    )
    return job.wait().read("hourly_counts")


def stream_sliding_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for watched places mentioned by three or more authors within a six-hour sliding window."""
    job = counters.start_place_alerts(
        *_read_posts_and_watchlist(spark, data_dir), new_folder_path(spark, "alerts")
    )
    return job.wait().read("alerts")


def stream_mention_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each author's posts about watched entities, splitting on gaps longer than 30 minutes."""
    job = counters.start_activity(
        *_read_posts_and_watchlist(spark, data_dir), new_folder_path(spark, "sessions")
    )
    return counters.sessionize_activity(job.wait().read("activity"))


def stream_first_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first article to mention each entity, updated when an earlier article arrives late."""
    articles = _read_article_stream(spark, data_dir, Layer.ENTITIES)
    return (
        counters.start_first_mentions(articles, new_folder_path(spark, "register"))
        .wait()
        .read("register")
    )


def stream_post_article_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join articles with the posts that mention the same person within three days after publication."""
    articles = _read_article_stream(spark, data_dir, Layer.WORDS)
    posts = stream_table(spark, data_dir, "posts")
    dictionary = read_table(spark, data_dir, "dictionary_entries")
    return (
        joins.start_article_links(
            articles, posts, dictionary, new_folder_path(spark, "links")
        )
        .wait()
        .read("links")
    )


def stream_live_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match posts against a changing dictionary, using the entries active when each post was received."""
    posts = stream_table(spark, data_dir, "posts")
    dictionary = read_table(spark, data_dir, "dictionary_entries")
    read_edits = partial(read_table, data_dir=data_dir, name="dictionary_edits")
    job = joins.start_live_matching(
        posts, dictionary, read_edits, new_folder_path(spark, "live-matches")
    )
    return job.wait().read("live_matches")
