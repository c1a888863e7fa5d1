"""Tests for dictionary matching above the broadcast limit, stored dictionaries and XML files. Names are fictional."""

import pytest
from pyspark.sql import functions as F

from factmill import ENTITY_TYPES
from factmill.dictionaries.edits import DictionaryStore, apply_edits
from factmill.dictionaries.loading import load_xml_folder
from factmill.dictionaries.match_table import MatchTable
from factmill.dictionaries.matching import AUTOMATON_LIMIT, EntryMatcher
from factmill.dictionaries.portable_sql import SIMILAR_ENTRIES
from factmill.dictionaries.similarity import find_similar_entries
from factmill.dictionaries.terms import distinct_terms
from factmill.plans.sizing import SizeLimit
from tests import brute_force
from tests.odd_tables import START_TIME, XML_FILES
from tests.support import MANY_PARTITIONS_CONF, assert_same_rows, settings

_MATCH_COLUMNS = ["post_id", "entry_id", "entity", "match", "begin_char"]


def test_splitting_oversized_buckets_preserves_all_similar_pairs(spark, data):
    assert_same_rows(
        find_similar_entries(data.frame(spark, "dictionary_entries"), crowded=1),
        data.sql(SIMILAR_ENTRIES),
    )


def _build_expected_entries(entries, edits):
    entries_by_entity, _ = brute_force.apply_dictionary_edits(entries, edits)
    return [
        (entity, position, *row)
        for entity, rows in entries_by_entity.items()
        for position, row in enumerate(rows)
    ]


def test_hot_key_edits_are_replayed_across_blocks(spark, odd):
    skewed_cols = {
        "entity": F.lit("PERSON"),
        "entry": F.when(F.length("entry") > 3, "hot").otherwise(F.col("entry")),
    }
    entries = (
        odd.frame(spark, "dictionary_entries")
        .filter("entry_id > -8")
        .withColumns(skewed_cols)
    )
    edits = odd.frame(spark, "dictionary_edits").withColumns(
        skewed_cols | {"kind": F.lower("kind")}
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        updated_df, outcomes_df = apply_edits(entries, edits)
    entries = entries.toArrow().to_pylist()
    edits = edits.toArrow().to_pylist()
    assert_same_rows(updated_df, _build_expected_entries(entries, edits))
    assert_same_rows(
        outcomes_df.filter("outcome = 'applied'").select("edit_id"),
        zip(brute_force.apply_dictionary_edits(entries, edits)[1]),
    )


def test_dictionary_store_applies_each_edit_exactly_once(spark, odd, tmp_path):
    edits_df = odd.frame(spark, "dictionary_edits")
    for batch_df in (
        edits_df.filter(F.col("edited_at") <= F.lit(START_TIME)),
        edits_df,
        edits_df,
    ):
        store = DictionaryStore(odd.frame(spark, "dictionary_entries"), str(tmp_path))
        store.apply(batch_df)
    assert_same_rows(
        store.entries(),
        _build_expected_entries(odd["dictionary_entries"], odd["dictionary_edits"]),
    )
    _, applied_ids = brute_force.apply_dictionary_edits(
        odd["dictionary_entries"], odd["dictionary_edits"]
    )
    unapplied_ids = {edit["edit_id"] for edit in odd["dictionary_edits"]} - applied_ids
    assert_same_rows(store.set_aside().select("edit_id"), zip(unapplied_ids))


def test_refresh_searches_only_new_terms_and_is_idempotent(spark, odd, tmp_path):
    posts_df = odd.frame(spark, "posts")
    watchlist_df = odd.frame(spark, "watchlist")
    table = MatchTable(spark, str(tmp_path))
    table.refresh(
        posts_df.filter("post_id < 100"),
        distinct_terms(watchlist_df, ["PERSON", "MONEY"]),
    )
    for _ in range(2):
        table.refresh(posts_df, distinct_terms(watchlist_df, ["PERSON", "LOCATION"]))
    assert table.version == 1
    assert_same_rows(
        table.read().groupBy("entity").agg(F.max("post_id") < 100),
        [("PERSON", True), ("LOCATION", False)],
    )


def test_load_xml_folder_returns_entries_and_rejected_files(spark, tmp_path):
    xml_dir = tmp_path / "xml"
    xml_dir.mkdir()
    files = {name: xml for name, (_, xml) in XML_FILES.items() if xml is not None}
    files["_older/main.xml"] = files["main.xml"]
    (xml_dir / "_older").mkdir()
    for name, xml in files.items():
        (xml_dir / name).write_text(
            xml, encoding="latin-1" if "ISO-8859-1" in xml else "utf-8"
        )
    entries_df, rejected_df = load_xml_folder(
        spark, str(xml_dir), str(tmp_path / "out")
    )

    dictionaries = {
        name: brute_force.parse_xml_dictionary(xml) for name, xml in files.items()
    }
    expected = [
        (name, entity, position, entry)
        for name, entries_by_entity in dictionaries.items()
        for entity, entries in (entries_by_entity or {}).items()
        for position, entry in enumerate(entries)
    ]
    assert_same_rows(entries_df, expected)
    assert dictionaries["main.xml"]["LOCATION"] == ["Elm", "Port Elm", "Elm", "Май"]
    assert_same_rows(
        rejected_df.filter("problem != ''").select("file_name"),
        [(name,) for name in dictionaries if not dictionaries[name]],
    )


@pytest.mark.parametrize(
    "limit", [AUTOMATON_LIMIT, SizeLimit(rows=1, bytes=1)], ids=["automaton", "join"]
)
def test_grouped_matches_equal_ungrouped_matches(spark, odd, limit):
    matcher = EntryMatcher(distinct_terms(odd.frame(spark, "watchlist")), limit=limit)
    posts_df = odd.frame(spark, "posts")
    exploded_df = matcher.match_in_groups(posts_df).select(
        "post_id", F.inline_outer("found")
    )
    assert_same_rows(
        exploded_df, matcher.match(posts_df).select("post_id", "entity", "entry")
    )
