"""Tests for the number of vectors per Arrow batch that the nearest-neighbour search passes to Python."""

from unittest import mock

from factmill.learning.neighbours import _neighbours_within_buckets
from tests.support import assert_same_rows, collect_rows, settings


def test_batches_hold_one_vector_per_row_and_can_split_a_bucket(spark):
    items_df = spark.range(60).selectExpr("id", "string(id) AS item")
    vectors_df = items_df.selectExpr(
        "item", "array(0L, 1 + id % 5) AS dimensions", "array(id + 9, 50L) AS values"
    )
    buckets_df = items_df.selectExpr("id % 3 AS circle", "item")
    original_map_in_pandas = type(items_df).mapInPandas

    def enforce_batch_size(batches):
        for batch in batches:
            if len(batch["item"].explode()) > 7:
                raise MemoryError("More vectors than a batch has rows.")
            yield batch

    def checked_map_in_pandas(df, function, schema):
        return original_map_in_pandas(
            df, lambda batches: function(enforce_batch_size(batches)), schema
        )

    expected = collect_rows(_neighbours_within_buckets(buckets_df, vectors_df, 19))
    assert len(expected) == 60 * 19
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        with mock.patch.object(type(items_df), "mapInPandas", checked_map_in_pandas):
            assert_same_rows(
                _neighbours_within_buckets(buckets_df, vectors_df, 19), expected
            )
