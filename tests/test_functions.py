"""Tests for the row-level helper functions on random and edge-case values."""

import itertools
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from factmill.functions.amounts import parse_amount
from factmill.functions.arrays import (
    pad_empty_with_null,
    spans_to_labels,
    cartesian_product,
    label_runs,
    scan,
    sorted_distinct,
    drop_overlapping_spans,
)
from factmill.functions.quoting import identifier, literal
from tests.support import collect_rows, settings


@pytest.fixture(scope="module")
def arrays():
    """Return arrays with many duplicates, sized around the thresholds where a fold switches strategy."""
    rng = random.Random(2)
    return [
        rng.choices([1, 2, 3, None], k=size)
        for size in (0, 1, 2, 7, 127, 128, 129, 216, 217, 5000)
    ]


def _evaluate(spark, values, value_type, expression):
    df = spark.createDataFrame([(value,) for value in values], f"x {value_type}")
    return [result for (result,) in collect_rows(df.selectExpr(expression))]


def test_scan_returns_all_intermediate_states(spark, arrays):
    expected = [
        tuple(
            itertools.accumulate(
                arr, lambda acc, x: (3 * acc + (x or 0)) % 101, initial=7
            )
        )
        for arr in arrays
    ]
    scan_expr = scan("x", "7", "(3 * {state} + coalesce(item, 0)) % 101")
    assert _evaluate(spark, [*arrays, None], "array<int>", scan_expr) == [
        *expected,
        None,
    ]


def test_label_runs_are_maximal_and_round_trip_through_spans_to_labels(spark, arrays):
    results = _evaluate(
        spark,
        arrays,
        "array<int>",
        f"({label_runs('x')}.label, {spans_to_labels(label_runs('x'))})",
    )
    for arr, (run_labels, restored_labels) in zip(arrays, results):
        assert list(run_labels) == [
            label for label, _ in itertools.groupby(arr) if label
        ]
        assert [*restored_labels, *[None] * (len(arr) - len(restored_labels))] == arr


def test_sorted_distinct(spark, arrays):
    expected = [tuple(sorted(set(arr) - {None})) for arr in arrays]
    assert _evaluate(spark, arrays, "array<int>", sorted_distinct("x")) == expected


def test_span_overlapping_only_a_dropped_span_is_retained(spark):
    spans = [
        (0, 1, "a"),
        (0, 0, "b"),
        (1, 4, "c"),
        (2, 2, "d"),
        (3, 5, "e"),
        (5, 5, "f"),
    ]
    labels = _evaluate(
        spark,
        [spans],
        "array<struct<first:int,last:int,label:string>>",
        drop_overlapping_spans("x") + ".label",
    )
    assert labels == [("a", "d", "e")]


def test_cartesian_product_with_null_padded_array(spark):
    product_expr = cartesian_product(
        a="array(1, 2)", b=pad_empty_with_null("x"), then="array(a, b)"
    )
    padded_pairs = ((1, None), (2, None))
    assert _evaluate(spark, [[5], [], None], "array<int>", product_expr) == [
        ((1, 5), (2, 5)),
        padded_pairs,
        padded_pairs,
    ]


@pytest.mark.parametrize("escaped_literals", ["true", "false"])
def test_quoting_preserves_special_characters(spark, escaped_literals):
    strings = [
        "",
        "it's",
        "a\\b\\",
        '"',
        "${spark.app.name}",
        "`a`.b",
        "line\nbreak",
        "é😀",
        "-- %",
    ]
    with settings(spark, {"spark.sql.parser.escapedStringLiterals": escaped_literals}):
        quoted_df = spark.range(1).selectExpr(
            *map(literal, strings), f"1 AS {identifier('`a`.b')}"
        )
    assert collect_rows(quoted_df.toDF(*map(str, range(len(strings) + 1)))) == [
        (*strings, 1)
    ]
    assert quoted_df.columns[-1] == "`a`.b"


def test_parse_amount_returns_exact_value_or_null(spark):
    valid_amounts = {
        "$2,500.5K": ("$", Decimal(2_500_500)),
        "€999999999999.99billion": ("€", Decimal("999999999999.99e9")),
    }
    expected = valid_amounts | dict.fromkeys(
        ["5", "$", "$1.234", "$1234567890123", "$5m", "$5\n", "$٣", None], (None, None)
    )
    assert collect_rows(
        spark.createDataFrame(zip(expected), "x string").select(
            *parse_amount(F.col("x"))
        )
    ) == [
        *expected.values(),
    ]
