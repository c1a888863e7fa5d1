"""Helpers for reading test tables without Spark and for comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cached_property
from unittest import mock

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from factmill.sources.inputs import SCHEMAS, read_table, table_path
from factmill.sources.outputs import Table
from tests import brute_force

# Spark settings that force even a tiny table to be shuffled into many partitions.
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class InputTables:
    """A directory of input tables. ``data["posts"]`` returns a table as a list of dicts."""

    def __init__(self, folder):
        self.folder = folder
        self._tables = {}

    def __getitem__(self, name):
        if name not in self._tables:
            self._tables[name] = pq.read_table(
                table_path(self.folder, name)
            ).to_pylist()
        return self._tables[name]

    def frame(self, spark, name):
        return read_table(spark, self.folder, name)

    def sql(self, statement):
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.read_parquet(table_path(self.folder, name)).create_view(name)
            return connection.sql(statement).to_arrow_table()

    def matches(self, call, text):
        """Return the result values of each match in raw text, where ``call`` is ``(extractor, *constant_args)``."""
        rule = {
            "extractor": call[0],
            "args": [{"val": value} for value in (*call[1:], "text")],
        }
        return brute_force.find_rule_matches(
            rule, text, self.annotator.annotate(text), self.dictionaries
        )

    @cached_property
    def annotator(self):
        return brute_force.Annotator(self["gazetteer"], self["lexicon"])

    @cached_property
    def dictionaries(self):
        return {
            row["file_name"]: brute_force.parse_xml_dictionary(row["xml_text"])
            for row in self["dictionary_files"]
        }

    @cached_property
    def distinct_posts(self):
        return list({post["post_id"]: post for post in self["posts"]}.values())

    @cached_property
    def sentences(self):
        """All ``(article, sentence)`` pairs in the parsed articles."""
        return [
            (article, sentence)
            for article in self["parsed_articles"]
            for sentence in article["sentences"] or []
        ]


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def collect_rows(result):
    """Return the rows of a DataFrame, an Arrow table or an iterable as tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        _normalize_value(row)
        for row in (table.to_pylist() if hasattr(table, "to_pylist") else table)
    ]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows are equal as multisets. A trailing float column may differ by the relative ``tolerance``."""
    if isinstance(actual, DataFrame) and hasattr(expected, "column_names"):
        assert actual.columns == expected.column_names
    actual, expected = collect_rows(actual), collect_rows(expected)
    if all(isinstance(row[-1], float) for row in expected + actual):
        expected_by_key = {row[:-1]: row for row in expected}
        actual = [
            (
                expected_by_key[row[:-1]]
                if row[:-1] in expected_by_key
                and math.isclose(
                    row[-1],
                    expected_by_key[row[:-1]][-1],
                    rel_tol=tolerance,
                    abs_tol=1e-14,
                )
                else row
            )
            for row in actual
        ]
    missing = Counter(expected) - Counter(actual)
    unexpected = Counter(actual) - Counter(expected)
    assert not missing and not unexpected, (
        f"{missing.total()} rows missing, such as {list(missing)[:3]}; "
        f"{unexpected.total()} rows too many, such as {list(unexpected)[:3]}"
    )


@contextmanager
def settings(spark, overrides):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def failing_writes(should_fail, after_write=False):
    """Inject a failure into commits where ``should_fail(table, number)`` is true, and expect the block to raise it."""
    original_commit = Table._commit

    def failing_commit(table, rows, number, kind):
        if not should_fail(table, number):
            return original_commit(table, rows, number, kind)
        if after_write:
            original_commit(table, rows, number, kind)
        raise OSError("simulated failure")

    with mock.patch.object(Table, "_commit", failing_commit), pytest.raises(
        Exception, match="simulated failure"
    ):
        yield


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def find_dictionary_locations(data, text):
    """Return ``(position, entry)`` for each LOCATION entry in the main dictionary that matches the text."""
    locations = data.dictionaries["main.xml"]["LOCATION"]
    return [
        (k, entry)
        for k, entry in enumerate(locations)
        if text is not None and (len(locations) == 1 or entry in text)
    ]


def build_expected_events(data, find_matches):
    """Return one row per match from ``find_matches(data, text)`` for every post, including duplicate deliveries."""
    return [
        (p["post_id"], p["username"], p["text"], *match)
        for p in data["posts"]
        for match in find_matches(data, p["text"])
    ]
