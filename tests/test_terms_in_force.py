"""Tests for point-in-time filtering of mentions by active dictionary terms. All names are synthetic."""

from datetime import timedelta
from unittest import mock

from factmill.dictionaries import edits
from factmill.sources.inputs import SCHEMAS
from tests.odd_tables import START_TIME
from tests.support import assert_same_rows


def test_mentions_of_unedited_terms_are_not_sorted(spark):
    dictionary_df = spark.createDataFrame(
        [(1, "person", "Ana"), (2, "PERSON", "Bo")], SCHEMAS["dictionary_entries"]
    )
    edit_log = [
        (1, START_TIME, "remove", "PERSON", "Bo"),
        (2, START_TIME, "add", "PERSON", "Cy"),
        (3, START_TIME, "move", "PERSON", "Ana"),
    ]
    post_times = [
        (0, START_TIME - timedelta(seconds=1)),
        (1, START_TIME),
        (1, START_TIME),
        (2, None),
    ]
    mentions = [
        (post_id, "PERSON", name, timestamp)
        for name in ("Ana", "Bo", "Cy", "Di")
        for post_id, timestamp in post_times
    ]
    mentions = spark.createDataFrame(mentions, ["post_id", "entity", "entry", "at"])
    with mock.patch.object(edits, "in_blocks", wraps=edits.in_blocks) as sort_spy:
        active_df = edits.filter_active_terms(
            mentions,
            "at",
            dictionary_df,
            spark.createDataFrame(edit_log, SCHEMAS["dictionary_edits"]),
        )
    expected = [(0, "Ana"), (1, "Ana"), (1, "Ana"), (0, "Bo"), (1, "Cy"), (1, "Cy")]
    assert_same_rows(active_df.select("post_id", "entry"), expected)
    assert_same_rows(
        sort_spy.call_args.args[0].select("entry").distinct(), zip(["Bo", "Cy"])
    )
