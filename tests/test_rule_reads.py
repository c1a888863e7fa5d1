"""Tests for how much data a rule run reads to write its output tables. The texts and dictionary are synthetic."""

from contextlib import contextmanager
from datetime import timedelta
from functools import partial
from unittest import mock

import pytest
from pyspark.sql import functions as F

from factmill import AnnotationStore, RuleAnnotator
from factmill.dictionaries.matching import EntryMatcher
from factmill.plans.sizing import SizeLimit
from factmill.plans.workspace import written
from factmill.rules import rule_set, runner
from factmill.sources.inputs import SCHEMAS, article_schema
from factmill.sources.outputs import Table
from tests.odd_tables import START_TIME
from tests.support import assert_same_rows

_POSTS_SCHEMA = "post_id long, text string, received_at timestamp"
_DICTIONARY_XML = """<dictionary>
    <entity id="PERSON"><entry>Ana</entry><entry>Bo</entry><entry>Bo</entry></entity>
    <entity id="DATE"><entry>any day</entry></entity>
</dictionary>"""
_PLACES, _PERSONS, _LABEL, _EMPTY_LIST = range(4)
_RULE_CALLS = {
    _PLACES: ("entity", ("string", "LOCATION"), ("bool", "false")),
    _PERSONS: ("dictionary", ("string", "PERSON"), ("string", "lists.xml")),
    _LABEL: ("dictionary", ("string", "DATE"), ("string", "lists.xml")),
    _EMPTY_LIST: ("dictionary", ("string", "MONEY"), ("string", "lists.xml")),
}
_EDGE_CASE_TEXTS = [
    (0, "Ana left Elm"),
    (0, "Ana left Elm"),
    (1, "Elm"),
    (None, "Bo"),
    (3, "rain"),
    (4, ""),
    (5, None),
]
_EDGE_CASE_MATCHES = [
    (_PLACES, 0, ["Elm"]),
    (_PLACES, 1, ["Elm"]),
    (_PERSONS, 0, ["Ana"]),
    *[(_PERSONS, None, ["Bo"])] * 2,
    *((_LABEL, post_id, ["any day"]) for post_id in (0, 1, None, 3, 4)),
]


@pytest.fixture(scope="module")
def annotator(spark):
    gazetteer_df = spark.createDataFrame([("Elm", "LOCATION")], SCHEMAS["gazetteer"])
    return RuleAnnotator(
        gazetteer_df,
        spark.createDataFrame([("left", "leave", "VBD", 1)], SCHEMAS["lexicon"]),
    )


@pytest.fixture(scope="module")
def odd_store(spark, annotator, tmp_path_factory):
    store = AnnotationStore(spark, str(tmp_path_factory.mktemp("store")), annotator)
    store.build(
        spark.createDataFrame(
            [
                *((*post, START_TIME) for post in _EDGE_CASE_TEXTS),
                (6, "Ana left Elm", None),
            ],
            _POSTS_SCHEMA,
        )
    )
    return store


def _tables(spark, rule_calls):
    rules = [
        (rule_id, name, [*arguments, ("column", "text")])
        for rule_id, (name, *arguments) in rule_calls.items()
    ]
    uploads_df = spark.createDataFrame(
        [("lists.xml", _DICTIONARY_XML)], SCHEMAS["dictionary_files"]
    )
    return spark.createDataFrame(rules, SCHEMAS["extraction_rules"]), uploads_df


def _run_on_store(spark, rule_calls, store, folder):
    day_filter = F.col("received_day") >= START_TIME.date()
    return runner.run_rules_on_store(
        *_tables(spark, rule_calls), store, day_filter, str(folder)
    ).all_matches("post_id")


@contextmanager
def _track_intermediate_tables():
    """Yield a list that records (scan count, row count) for each intermediate table a run materializes."""
    table_stats = []

    def write_and_track(df):
        materialized_df = written(df)
        table_stats.append(
            (
                df._jdf.queryExecution().optimizedPlan().collectLeaves().size(),
                materialized_df.count(),
            )
        )
        return materialized_df

    with mock.patch.object(runner, "written", write_and_track):
        yield table_stats


def test_annotation_and_list_rules_share_one_scan_and_labels_materialize_nothing(
    spark, odd_store, tmp_path
):
    with _track_intermediate_tables() as table_stats:
        assert_same_rows(
            _run_on_store(spark, _RULE_CALLS, odd_store, tmp_path), _EDGE_CASE_MATCHES
        )
    assert table_stats == [(1, 3)]


@pytest.mark.parametrize(
    ("chosen", "most_entries"),
    [
        (list(_RULE_CALLS), 0),
        ([_PERSONS], 0),
        ([_PERSONS], 9),
        ([_LABEL], 9),
        ([_EMPTY_LIST], 9),
    ],
)
def test_edge_case_matches_are_consistent_across_rule_subsets(
    spark, odd_store, tmp_path, chosen, most_entries
):
    with mock.patch.object(
        rule_set,
        "EntryMatcher",
        partial(EntryMatcher, limit=SizeLimit(most_entries, 2**20)),
    ):
        matches_df = _run_on_store(
            spark,
            {rule_id: _RULE_CALLS[rule_id] for rule_id in chosen},
            odd_store,
            tmp_path,
        )
    assert_same_rows(
        matches_df, [match for match in _EDGE_CASE_MATCHES if match[0] in chosen]
    )


def test_day_partitions_are_listed_without_scanning_posts(spark, annotator, tmp_path):
    store = AnnotationStore(spark, str(tmp_path / "a store"), annotator)
    day_col = F.col("received_day")
    store.build(spark.createDataFrame([], _POSTS_SCHEMA))
    assert store.days(day_col.isNotNull()) == []
    later_time = START_TIME + timedelta(days=2)
    store.build(
        spark.createDataFrame(
            [(0, "rain", later_time), (1, None, START_TIME), (2, "rain", None)],
            _POSTS_SCHEMA,
        )
    )
    # Deliberately corrupt the data files so that any scan fails.
    for file in tmp_path.rglob("*.parquet"):
        file.write_bytes(b"unreadable")
    assert store.days(day_col >= START_TIME.date()) == [
        START_TIME.date(),
        later_time.date(),
    ]
    assert store.days(~(day_col < later_time.date())) == [later_time.date()]
    assert store.days(day_col.isNull()) == [None]


def _run_on_articles(spark, article_specs, entity_types, folder):
    """Run one rule per entity type on one-word (id, text, tag) articles; return the matches and rows read per rule."""
    articles = [
        (
            article_id,
            None,
            None,
            text,
            tag and [(0, [(0, "x", "x", "NN", tag, 0, 1)], [])],
        )
        for article_id, text, tag in article_specs
    ]
    spark.createDataFrame(articles, article_schema()).write.parquet(str(folder / "in"))
    rule_calls = {
        rule_id: ("entity", ("string", name), ("bool", "false"))
        for rule_id, name in enumerate(entity_types)
    }
    original_write, rows_read = Table._write, {}

    def count_and_write(table, df, commit):
        rows_read[table.path] = (
            spark.read.parquet(*df.inputFiles()).count() if df.inputFiles() else 0
        )
        original_write(table, df, commit)

    with mock.patch.object(Table, "_write", count_and_write):
        outputs = runner.run_rules(
            *_tables(spark, rule_calls), str(folder / "in"), str(folder / "out")
        )
    assert all(table.has_commit(0) for table in outputs.tables.values())
    return outputs.all_matches("article_id").drop("result_values"), [
        rows_read[outputs.tables[rule_id].path] for rule_id in rule_calls
    ]


def test_selective_rules_do_not_read_matches_of_broad_rules(spark, tmp_path):
    rare_specs = [
        (100, "x", "MONEY"),
        (100, "x", "MONEY"),
        (None, "x", "DATE"),
        (101, None, "TIME"),
        (102, "x", None),
    ]
    article_specs = [*((i, "x", "PERSON") for i in range(100)), *rare_specs]
    matches_df, rows_read = _run_on_articles(
        spark, article_specs, ["MONEY", "DATE", "TIME", "PERSON"], tmp_path
    )
    assert_same_rows(
        matches_df, [(0, 100), (0, 100), (1, None), *((3, i) for i in range(100))]
    )
    assert rows_read == [3, 3, 0, 103]


@pytest.mark.parametrize("n_articles", [0, 30])
def test_subset_is_not_materialized_when_cost_exceeds_savings(
    spark, tmp_path, n_articles
):
    entity_types = ["MONEY", "DATE", "TIME"]
    with _track_intermediate_tables() as table_stats:
        matches_df, _ = _run_on_articles(
            spark,
            [(i, "x", entity_types[i % 3]) for i in range(n_articles)],
            entity_types,
            tmp_path,
        )
    assert_same_rows(matches_df, [(i % 3, i) for i in range(n_articles)])
    assert table_stats == [(1, n_articles)]


@pytest.mark.parametrize("most_entries", [9, 0], ids=["automaton", "join"])
def test_successive_runs_validate_rules_and_load_lists_once(
    spark, annotator, tmp_path, most_entries
):
    store = AnnotationStore(spark, str(tmp_path / "store"), annotator)
    later_time = START_TIME + timedelta(days=1)
    posts = [
        *((*post, START_TIME) for post in _EDGE_CASE_TEXTS),
        (6, "Ana left Elm", None),
        (7, "Ana", later_time),
    ]
    store.build(spark.createDataFrame(posts, _POSTS_SCHEMA))
    is_first_day = F.col("received_day") < later_time.date()
    with (
        mock.patch.object(
            rule_set,
            "EntryMatcher",
            partial(EntryMatcher, limit=SizeLimit(most_entries, 2**20)),
        ),
        mock.patch.object(
            runner, "validate_rules", wraps=runner.validate_rules
        ) as validate_spy,
        mock.patch.object(runner, "load_lists", wraps=runner.load_lists) as load_spy,
    ):
        outputs = runner.run_rules_on_store(
            *_tables(spark, _RULE_CALLS),
            store,
            [is_first_day, ~is_first_day],
            str(tmp_path / "out"),
        )
    assert (validate_spy.call_count, load_spy.call_count) == (1, 1)
    assert all(len(table.commits()) == 2 for table in outputs.tables.values())
    assert_same_rows(
        outputs.all_matches("post_id"),
        [*_EDGE_CASE_MATCHES, (_PERSONS, 7, ["Ana"]), (_LABEL, 7, ["any day"])],
    )


def test_run_with_no_matching_partitions_commits_empty_tables(
    spark, odd_store, tmp_path
):
    outputs = runner.run_rules_on_store(
        *_tables(spark, _RULE_CALLS), odd_store, F.lit(False), str(tmp_path)
    )
    assert outputs.all_matches().isEmpty() and all(
        table.has_commit(0) for table in outputs.tables.values()
    )
