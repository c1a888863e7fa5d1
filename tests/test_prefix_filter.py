"""Tests for prefix-filter matching of dictionaries too large for an automaton. All entries are synthetic."""

from unittest import mock

import pytest

from factmill.dictionaries.match_table import MatchTable
from factmill.dictionaries.matching import EntryMatcher
from factmill.dictionaries.prefixes import SHORT_TEXT_LENGTH, PrefixFilter
from factmill.plans.sizing import SizeLimit
from factmill.sources.inputs import SCHEMAS
from factmill.streaming.joins import IncrementalMatcher
from factmill.streaming.portable_sql import POST_ARTICLE_LINKS_SQL
from factmill.streaming.queries import stream_post_article_join
from tests.odd_tables import START_TIME
from tests.support import assert_same_rows

_EMPTY_ARRAY_SQL = "CAST(array() AS array<struct<piece:string,offset:int>>)"


def _make_matcher(spark, *entries):
    return EntryMatcher(
        spark.createDataFrame(zip(entries), ["entry"]), limit=SizeLimit(rows=1, bytes=1)
    )


def test_short_texts_are_matched_without_interpreted_expression(spark):
    texts_df = spark.createDataFrame(
        zip(["é Port Elm, Port Elm", "", None]), "text string"
    )
    with mock.patch.object(
        PrefixFilter, "likely_entries", return_value=_EMPTY_ARRAY_SQL
    ):
        matches_df = _make_matcher(spark, "Elm", "Port Elm", "Port Elms", "é").match(
            texts_df
        )
    assert_same_rows(matches_df.drop("text"), [("é", 0), ("Port Elm", 2), ("Elm", 7)])


def test_each_entry_matches_once_at_text_length_boundary(spark):
    entries = ["é", "Elm", "Lower Port Elm Water Board"]
    texts = [
        f"é Elm {'.' * (SHORT_TEXT_LENGTH - 34 + delta)} {entries[2]}"
        for delta in (-1, 0, 1)
    ]
    assert [len(text.encode()) - SHORT_TEXT_LENGTH for text in texts] == [-1, 0, 1]
    matches_df = (
        _make_matcher(spark, *entries)
        .match(spark.createDataFrame(enumerate(texts), ["k", "text"]))
        .drop("text")
    )
    assert_same_rows(
        matches_df,
        [
            (i, entry, text.index(entry))
            for i, text in enumerate(texts)
            for entry in entries
        ],
    )


@pytest.fixture
def always_joined(monkeypatch):
    """Force join-based matching by treating every dictionary as too large for an automaton."""
    monkeypatch.setattr(
        EntryMatcher.__init__, "__defaults__", ("entry", SizeLimit(rows=1, bytes=1))
    )


def test_match_table_refresh_uses_compiled_search(spark, always_joined, tmp_path):
    table = MatchTable(spark, str(tmp_path))
    posts_df = spark.createDataFrame([(1, "Ana met Bo")] * 2, ["post_id", "text"])
    with mock.patch.object(
        PrefixFilter, "likely_entries", return_value=_EMPTY_ARRAY_SQL
    ):
        for name in ("Ana", "Bo"):
            table.refresh(
                posts_df, spark.createDataFrame([("PERSON", name)], ["entity", "entry"])
            )
    assert_same_rows(
        table.changes_since(0),
        [(1, "PERSON", "Ana", "deleted"), (1, "PERSON", "Bo", "inserted")],
    )


def test_incremental_matcher_uses_compiled_search(spark, always_joined):
    dictionary_df = spark.createDataFrame(
        [(1, "PERSON", "Ana")], SCHEMAS["dictionary_entries"]
    )
    edits_df = spark.createDataFrame(
        [(1, START_TIME, "add", "PERSON", "Bo")], SCHEMAS["dictionary_edits"]
    )
    with mock.patch.object(
        PrefixFilter, "likely_entries", return_value=_EMPTY_ARRAY_SQL
    ):
        matches_df = IncrementalMatcher(dictionary_df).match(
            spark.createDataFrame([("Ana met Bo",)], ["text"]), edits_df
        )
    assert_same_rows(matches_df.select("entry", "begin_char"), [("Ana", 0), ("Bo", 8)])
