"""Tests for applying an edit log to a dictionary's terms. All names are synthetic."""

from unittest import mock

from factmill.dictionaries import edits
from factmill.sources.inputs import SCHEMAS
from tests.odd_tables import START_TIME
from tests.support import assert_same_rows


def test_edits_are_replayed_only_for_terms_with_removals(spark):
    entries = [
        (i, "person", name)
        for i, name in enumerate(["Ana", "Ana", "Bo", "Cy", "Cy", "", None])
    ]
    edit_log = [
        ("remove", "Ana"),
        ("remove", "Bo"),
        ("add", "Di"),
        ("remove", "Ed"),
        ("add", "Ed"),
        ("rename", "Cy"),
    ]
    edit_log = [
        (i, START_TIME, kind, "PERSON", name) for i, (kind, name) in enumerate(edit_log)
    ]
    dictionary_df = spark.createDataFrame(entries, SCHEMAS["dictionary_entries"])
    with mock.patch.object(edits, "in_blocks", wraps=edits.in_blocks) as sort_spy:
        terms_df = edits.terms_after_edits(
            dictionary_df, spark.createDataFrame(edit_log, SCHEMAS["dictionary_edits"])
        )
    assert_same_rows(terms_df, [("PERSON", name) for name in ("Ana", "Cy", "Di", "Ed")])
    assert_same_rows(
        sort_spy.call_args.args[0].select("entry").distinct(), zip(["Ana", "Bo", "Ed"])
    )
