"""Built-in reports on posts and parsed articles."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factmill.analytics import events, names, phrases, watched
from factmill.analytics.cooccurrence import cooccurring_names
from factmill.analytics.facts import FactTable
from factmill.model import Layer
from factmill.plans.workspace import new_folder_path
from factmill.sources.inputs import read_articles, read_table
from factmill.sources.outputs import overwrite_and_read

_PARSE_LAYERS = Layer.LEMMAS | Layer.ENTITIES | Layer.EDGES
_SECOND_LOAD_START = datetime(2025, 3, 15, tzinfo=UTC)


def daily_top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten persons, locations and organizations per day by article count."""
    return names.top_names_per_day(read_articles(spark, data_dir, Layer.ENTITIES))


def entity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return name pairs that co-occur in multiple sentences, with their pointwise mutual information."""
    return cooccurring_names(read_articles(spark, data_dir, Layer.ENTITIES))


def entity_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every mention with its context, clustered by name so that lookups benefit from data skipping."""
    lines = names.build_concordance(read_articles(spark, data_dir, Layer.ENTITIES))
    return overwrite_and_read(
        lines.sortWithinPartitions("entity", "name", "mention_no"),
        new_folder_path(spark, "concordance"),
    )


def person_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve surname-only mentions to a full name that appears earlier in the same article."""
    return names.resolve_surnames(read_articles(spark, data_dir, Layer.ENTITIES))


def entity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when a watchlist location's post count exceeds three times its trailing seven-day average."""
    return watched.detect_place_bursts(
        read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "watchlist")
    )


def user_entity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each author by the watchlist entities they mention."""
    return watched.build_author_profiles(
        read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "watchlist")
    )


def approx_entity_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches of the authors who mention each watchlist entity, then estimate daily and overall reach."""
    posts = read_table(spark, data_dir, "posts")
    watchlist = read_table(spark, data_dir, "watchlist")
    sketches = overwrite_and_read(
        watched.daily_author_sketches(posts, watchlist),
        new_folder_path(spark, "author-sketches"),
    )
    return watched.estimate_reach(sketches)


def key_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten noun phrases for each outlet."""
    return phrases.top_phrases_per_outlet(read_articles(spark, data_dir, Layer.LEMMAS))


def approx_frequent_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verb-object pairs with a relative frequency of at least 1/500, using approximate counts."""
    return phrases.frequent_verb_objects(
        read_articles(spark, data_dir, Layer.LEMMAS | Layer.EDGES)
    )


def casualty_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the victim, toll and place of reported deaths."""
    return events.extract_casualties(read_articles(spark, data_dir, _PARSE_LAYERS))


def speaker_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract reported statements and their speakers."""
    return events.statements(read_articles(spark, data_dir, _PARSE_LAYERS))


def entity_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact table from articles published before 2025-03-15, then upsert the facts from the remaining ones."""
    articles = read_articles(spark, data_dir, _PARSE_LAYERS)
    in_first_load = F.col("published_at") < F.lit(_SECOND_LOAD_START)
    fact_table = FactTable(spark, new_folder_path(spark, "facts"))
    fact_table.merge(articles.filter(in_first_load), load=0)
    fact_table.merge(
        articles.filter(~in_first_load | F.col("published_at").isNull()), load=1
    )
    return fact_table.read()
