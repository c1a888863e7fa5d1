"""Tests for separating lists that label every text from lists that are searched. The dictionaries are synthetic."""

from unittest import mock

import pytest

from factmill.plans.workspace import checkpoint
from factmill.rules import rule_set
from factmill.sources.inputs import SCHEMAS

_DICTIONARY_XML = """<dictionary>
    <entity id="DATE"><entry>any day</entry><entry> </entry></entity>
    <entity id="PERSON"><entry>Bo</entry><entry>Bo</entry></entity>
</dictionary>"""
_RULES = [
    rule_set.Rule(rule_id, "dictionary", [entity, "lists.xml"], ["match"])
    for rule_id, entity in enumerate(["DATE", "PERSON", "MONEY", "date"])
]


@pytest.mark.parametrize(
    ("uploads", "labels"),
    [
        (
            [("lists.xml", _DICTIONARY_XML), (None, _DICTIONARY_XML)],
            {0: "any day", 3: "any day"},
        ),
        ([("lists.xml", _DICTIONARY_XML)] * 2, {}),
        ([("lists.xml", None)], {}),
        ([], {}),
    ],
    ids=["once", "twice", "null", "missing"],
)
def test_labels_are_resolved_without_reading_checkpointed_entries(
    spark, uploads, labels
):
    # The mocked checkpoint returns no rows, so a second scan of the entries would find no labels.
    with mock.patch.object(
        rule_set, "checkpoint", lambda entries_df: checkpoint(entries_df).limit(0)
    ):
        lists = rule_set.load_lists(
            _RULES, spark.createDataFrame(uploads, SCHEMAS["dictionary_files"])
        )
    assert lists.labels == labels
    assert lists.searched == [rule for rule in _RULES if rule.rule_id not in labels]
