"""Tests for file skipping in annotation store searches, compared with full scans. The posts are synthetic."""

from datetime import timedelta
from unittest import mock

import pytest

from factmill import (
    AnnotationStore,
    EntityExtractor,
    RuleAnnotator,
    SearchableStore,
    VerbRelationExtractor,
)
from factmill.annotation import queries
from factmill.sources.inputs import SCHEMAS
from tests.odd_tables import START_TIME
from tests.support import assert_same_rows, get_executed_plan

_POSTS_SCHEMA = "post_id long, text string, received_at timestamp"
_RARE_VERB_EXTRACTOR = VerbRelationExtractor("evacuate")


@pytest.fixture(scope="module")
def annotator(spark):
    verbs = [
        ("evacuated", "evacuate", "VBD", 1),
        ("left", "leave", "VBD", 1),
        ("co-led", "co-lead", "VBD", 1),
    ]
    gazetteer_df = spark.createDataFrame([("Elm", "LOCATION")], SCHEMAS["gazetteer"])
    return RuleAnnotator(gazetteer_df, spark.createDataFrame(verbs, SCHEMAS["lexicon"]))


@pytest.fixture
def store(spark, annotator, tmp_path):
    text_overrides = {
        3: "Ana evacuated Elm",
        14: "Bo evacuated camps",
        25: "Cy co-led talks",
        36: None,
    }
    posts = [
        (i, text_overrides.get(i, "Dee left town"), START_TIME + timedelta(days=i % 10))
        for i in range(200)
    ]
    searchable_store = SearchableStore(spark, str(tmp_path / "a store"), annotator)
    searchable_store.build(spark.createDataFrame(posts, _POSTS_SCHEMA))
    return searchable_store


def _make_revisions_df(spark, *rows):
    return spark.createDataFrame(
        [
            (revision_id, post_id, START_TIME, *change)
            for revision_id, post_id, *change in rows
        ],
        SCHEMAS["post_revisions"],
    )


def _assert_search(store, extractor, files_read, rows):
    with mock.patch.object(RuleAnnotator, "annotate", side_effect=AssertionError):
        result = store.search(extractor)
    scanned_files = [path for path in result.matches.inputFiles() if "/posts/" in path]
    assert (
        len(scanned_files)
        == result.files_read
        == (result.files_stored if files_read is None else files_read)
    )
    assert result.files_stored >= 10 and result.matches.count() == rows
    assert_same_rows(
        result.matches, extractor(store.read()).select(result.matches.columns)
    )


def test_revision_in_skipped_file_still_supersedes_older_rows(spark, store):
    store.merge(
        _make_revisions_df(
            spark, (1, 3, "delete", None), (2, 7, "edit", "Eve evacuated farms")
        )
    )
    _assert_search(store, _RARE_VERB_EXTRACTOR, files_read=3, rows=2)
    store.merge(
        _make_revisions_df(spark, (3, 7, "edit", "Eve left"), (4, 14, "edit", None))
    )
    _assert_search(store, _RARE_VERB_EXTRACTOR, files_read=3, rows=0)
    store.compact(changed_share=0)
    _assert_search(store, _RARE_VERB_EXTRACTOR, files_read=0, rows=0)


def test_unindexed_files_are_not_skipped(spark, annotator, store, tmp_path):
    non_indexing_store = AnnotationStore(spark, str(tmp_path / "a store"), annotator)
    non_indexing_store.merge(
        _make_revisions_df(
            spark, (1, 3, "edit", "Ana left"), (2, 8, "edit", "Eve evacuated farms")
        )
    )
    _assert_search(store, _RARE_VERB_EXTRACTOR, files_read=4, rows=2)
    store.update_record()
    _assert_search(store, _RARE_VERB_EXTRACTOR, files_read=3, rows=2)


def test_searches_and_merges_do_not_reread_screened_tags(spark, store, tmp_path):
    extractors = [_RARE_VERB_EXTRACTOR, EntityExtractor("LOCATION", False)]
    screening = store.screen(extractors)
    # Deliberately corrupt the tag index files so that any further scan of them fails.
    bytes_written = [
        file.write_bytes(b"unreadable")
        for file in tmp_path.glob("a store/record/*/part=tags/*.parquet")
    ]
    assert bytes_written and [
        store.search(extractor, screening).files_read for extractor in extractors
    ] == [2, 1]

    edits = [
        (1, 3, "edit", None),
        (2, 7, "edit", "Eve evacuated Elm"),
        (3, 8, "edit", ""),
        (4, None, "edit", "Elm"),
    ]
    store.merge(_make_revisions_df(spark, *edits, *edits))
    for current_screening in (screening, store.screen(extractors, screening)):
        for extractor, files_read in zip(extractors, (3, 2)):
            result = store.search(extractor, current_screening)
            assert result.files_read == files_read
            assert_same_rows(
                result.matches, extractor(store.read()).select(result.matches.columns)
            )


def test_unioned_searches_scan_versions_once_even_if_screened_for_other_extractors(
    spark, store
):
    store.merge(
        _make_revisions_df(
            spark, (1, 14, "edit", "Bo left Elm"), (2, 7, "edit", "Eve evacuated farms")
        )
    )
    screening = store.screen([_RARE_VERB_EXTRACTOR])
    verb_result, location_result = (
        store.search(extractor, screening)
        for extractor in (_RARE_VERB_EXTRACTOR, EntityExtractor("LOCATION", False))
    )
    union_df = verb_result.matches.select("post_id").union(
        location_result.matches.select("post_id")
    )
    assert_same_rows(union_df, [(3,), (7,), (3,), (14,)])
    assert (verb_result.files_read, location_result.files_read) == (
        3,
        2,
    ) and get_executed_plan(union_df).count("FileScan") == 3
