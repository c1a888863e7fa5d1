"""Predefined dictionary maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factmill.dictionaries import reports
from factmill.dictionaries.bootstrap import bootstrap_dictionary
from factmill.dictionaries.edits import DictionaryStore, apply_edits, terms_after_edits
from factmill.dictionaries.match_table import MatchTable
from factmill.dictionaries.publishing import publish_xml
from factmill.dictionaries.similarity import find_similar_entries
from factmill.dictionaries.spelling import find_misspellings
from factmill.dictionaries.terms import distinct_terms
from factmill.model import Layer
from factmill.plans.workspace import new_folder_path
from factmill.sources.inputs import read_articles, read_table
from factmill.sources.outputs import overwrite_and_read


def _dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dictionary_entries")


def dictionary_apply_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the log of additions and removals, store the new dictionary and list each type's entries in order."""
    store = DictionaryStore(
        _dictionary(spark, data_dir), new_folder_path(spark, "dictionary")
    )
    store.apply(read_table(spark, data_dir, "dictionary_edits"))
    return store.entries()


def dictionary_match_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the dictionary's matches, refresh them after the edits and report which were kept, inserted or deleted."""
    posts = read_table(spark, data_dir, "posts")
    dictionary = _dictionary(spark, data_dir)
    matches = MatchTable(spark, new_folder_path(spark, "matches"))
    matches.refresh(posts, distinct_terms(dictionary))
    previous_version = matches.version
    matches.refresh(
        posts,
        terms_after_edits(dictionary, read_table(spark, data_dir, "dictionary_edits")),
    )
    return matches.changes_since(previous_version)


def dictionary_entry_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each entry's usage in posts, including entries with no matches."""
    return reports.entry_usage(
        read_table(spark, data_dir, "posts"), _dictionary(spark, data_dir)
    )


def dictionary_nested_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries that are substrings of other entries of the same type, which makes a mention match twice."""
    return reports.find_nested_entries(_dictionary(spark, data_dir))


def dictionary_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring parser-tagged names that are missing from both the dictionary and the watchlist."""
    articles = read_articles(spark, data_dir, Layer.ENTITIES)
    return reports.find_unlisted_names(
        articles, _dictionary(spark, data_dir), read_table(spark, data_dir, "watchlist")
    )


def dictionary_hit_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each watchlist entry's precision against the parser; low values indicate matches inside other words."""
    articles = read_articles(spark, data_dir, Layer.ENTITIES)
    return reports.hit_precision(articles, read_table(spark, data_dir, "watchlist"))


def misspelled_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unlisted names to dictionary entries at edit distance 1."""
    return find_misspellings(
        read_articles(spark, data_dir, Layer.ENTITIES), _dictionary(spark, data_dir)
    )


def approx_similar_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate entries so that spelling variants can be merged."""
    return find_similar_entries(_dictionary(spark, data_dir))


def dictionary_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a larger dictionary from the contexts of the watchlist's locations, which serve as seeds."""
    seeds = distinct_terms(
        read_table(spark, data_dir, "watchlist"), ["LOCATION"]
    ).select(F.col("entry").alias("name"))
    return bootstrap_dictionary(read_articles(spark, data_dir, Layer.LEMMAS), seeds)
