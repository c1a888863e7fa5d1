"""Tests that the store never shuffles or sorts annotations, which are far larger than texts. The posts are synthetic."""

import re
from datetime import timedelta
from unittest import mock

import pytest

from factmill import RuleAnnotator, SearchableStore, VerbRelationExtractor
from factmill.annotation import store as store_module
from factmill.sources.inputs import SCHEMAS
from factmill.sources.outputs import Table
from tests.odd_tables import START_TIME
from tests.support import assert_same_rows, get_executed_plan, settings

_NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def _make_posts_df(spark):
    rows = [
        (i, "Ana left Elm" if i < 3 else "Rain", START_TIME + timedelta(days=i % 2))
        for i in range(40)
    ]
    return spark.createDataFrame(
        rows, "post_id long, text string, received_at timestamp"
    )


@pytest.fixture(scope="module")
def annotator(spark):
    gazetteer_df = spark.createDataFrame([("Elm", "LOCATION")], SCHEMAS["gazetteer"])
    return RuleAnnotator(
        gazetteer_df,
        spark.createDataFrame([("left", "leave", "VBD", 1)], SCHEMAS["lexicon"]),
    )


@pytest.fixture(scope="module")
def store(spark, annotator, tmp_path_factory):
    searchable_store = SearchableStore(
        spark, str(tmp_path_factory.mktemp("store")), annotator
    )
    searchable_store.build(_make_posts_df(spark))
    revisions = [
        (1, 0, START_TIME, "delete", None),
        (2, 1, START_TIME, "edit", "Bo left town"),
    ]
    searchable_store.merge(spark.createDataFrame(revisions, SCHEMAS["post_revisions"]))
    return searchable_store


def test_search_joins_only_matches_with_revisions(spark, store):
    with settings(spark, _NO_BROADCAST_CONF):
        matches_df = store.search(VerbRelationExtractor("leave")).matches.select(
            "post_id", "subject"
        )
        assert_same_rows(matches_df, [(1, "Bo"), (2, "Ana")])
        plan = get_executed_plan(matches_df)
    assert plan.index("MergeJoin") < plan.index("Generate inline")


@pytest.mark.parametrize(
    ("few", "words"),
    [(2**20, 1), (0, 1), (0, 2**19)],
    ids=["ids", "full filter", "filter"],
)
def test_unchanged_posts_are_read_without_shuffle(spark, store, few, words):
    expected = [
        (1, "Bo left town"),
        (2, "Ana left Elm"),
        *((i, "Rain") for i in range(3, 40)),
    ]
    with settings(spark, _NO_BROADCAST_CONF), mock.patch.multiple(
        store_module, _FEW_CHANGES=few, _FILTER_WORDS=words
    ):
        posts_df = store.read().select("post_id", "text")
        assert_same_rows(posts_df, expected)
        assert "BroadcastHashJoin" in get_executed_plan(posts_df)


def test_posts_are_sorted_by_day_before_annotation(spark, annotator, tmp_path):
    with mock.patch.object(
        annotator, "annotate", side_effect=lambda posts_df: posts_df
    ) as annotate_mock:
        store_module.AnnotationStore(spark, str(tmp_path), annotator).build(
            _make_posts_df(spark)
        )
    assert re.search(
        r"Sort \[received_day", get_executed_plan(annotate_mock.call_args.args[0])
    )


def test_merge_quarantines_invalid_revisions_without_rescanning_store(
    spark, annotator, tmp_path
):
    annotation_store = store_module.AnnotationStore(spark, str(tmp_path), annotator)
    annotation_store.build(_make_posts_df(spark))
    valid_rows = [
        (1, 0, START_TIME, "delete", None),
        *[(2, 1, START_TIME, "edit", None)] * 2,
        (3, 2, None, "edit", "Undated"),
    ]
    invalid_rows = [
        (4, 2, START_TIME, "flag", "x"),
        (5, 3, START_TIME, None, "x"),
        (6, 99, START_TIME, "edit", "x"),
    ]
    revisions_df = spark.createDataFrame(
        [*valid_rows, *invalid_rows, (7, None, START_TIME, "edit", "x")],
        SCHEMAS["post_revisions"],
    )
    with mock.patch.object(
        Table, "_write", autospec=True, side_effect=Table._write
    ) as write_spy:
        annotation_store.merge(revisions_df)
        annotation_store.merge(revisions_df.limit(0))
    assert not [
        path
        for call in write_spy.call_args_list
        for path in call.args[1].inputFiles()
        if "/posts/" in path
    ]

    expected = [
        (1, 2, None),
        (2, 3, "Undated"),
        *((i, None, "Rain") for i in range(3, 40)),
    ]
    assert_same_rows(
        annotation_store.read().select("post_id", "revision_id", "text"), expected
    )
    expected_reasons = [
        (4, "unknown_kind"),
        (5, "unknown_kind"),
        (6, "unknown_post"),
        (7, "unknown_post"),
    ]
    assert_same_rows(
        annotation_store.set_aside.read().select("revision_id", "reason"),
        expected_reasons,
    )
