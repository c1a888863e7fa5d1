"""Tests for the scaling utilities: size limits, skew handling, ordering and the shared directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from factmill.plans.concurrency import run_in_parallel
from factmill.plans.ordering import BLOCK_COLUMN, in_blocks, with_position
from factmill.plans.sizing import (
    SizeLimit,
    broadcast_if_small,
    ensure_parallelism,
    deduplicate_by_key,
)
from factmill.plans.skew import salted_pairs, skew_join, salted_join
from factmill.plans.workspace import (
    new_folder_path,
    materialize_and_clean_up,
    scratch_folder,
    get_shared_folder,
    written,
)
from factmill.sources import files
from tests.support import (
    MANY_PARTITIONS_CONF,
    assert_same_rows,
    get_executed_plan,
    settings,
)

_NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which key 0 holds a third of the rows."""
    return spark.range(0, 30_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "hash(id) AS value"
    )


def test_skewed_group_is_numbered_in_balanced_blocks(spark, skewed):
    with settings(spark, MANY_PARTITIONS_CONF):
        block_sizes = [
            size
            for _, size in in_blocks(skewed, ["key"], ["value"])
            .groupBy(BLOCK_COLUMN)
            .count()
            .collect()
        ]
        numbered_df = with_position(skewed, ["key"], ["value"], "k")
    assert max(block_sizes) < 30_000 / 8
    assert_same_rows(
        numbered_df,
        skewed.withColumn(
            "k", F.row_number().over(Window.partitionBy("key").orderBy("value")) - 1
        ),
    )


def test_skew_join_splits_hot_key_between_two_aggregations(spark, skewed):
    small_partitions_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(
        spark, MANY_PARTITIONS_CONF | _NO_BROADCAST_CONF | small_partitions_conf
    ):
        joined_df = skew_join(skewed, skewed.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("key").agg(F.max("value"), F.max("count"))
        )


def test_salted_joins_match_plain_join(spark, skewed):
    left_df = skewed.filter("value % 50 = 0")
    right_df = left_df.toDF("key", "other")
    assert_same_rows(
        salted_join(left_df, right_df, ["key"], tile=16), left_df.join(right_df, "key")
    )
    with_counts_df = left_df.join(left_df.groupBy("key").count(), "key")
    assert_same_rows(
        salted_pairs(with_counts_df, ["key"], "count", F.col("value"), 16),
        left_df.join(right_df, "key").filter("value < other"),
    )


@pytest.mark.parametrize(
    ("limit", "fits"),
    [
        (SizeLimit(100, 1000), True),
        (SizeLimit(99, 1000), False),
        (SizeLimit(100, 99), False),
    ],
)
def test_table_is_collected_or_broadcast_only_within_size_limit(
    spark, skewed, limit, fits
):
    lookup_df = spark.range(100).toDF("key")
    assert (limit.fetch(lookup_df) is not None) == fits
    with settings(spark, _NO_BROADCAST_CONF):
        assert (
            "Broadcast"
            in get_executed_plan(
                skew_join(skewed, broadcast_if_small(lookup_df, limit), ["key"])
            )
        ) == fits


@pytest.mark.parametrize("limit", [SizeLimit(100, 1000), SizeLimit(1, 1000)])
def test_deduplicates_with_and_without_broadcasting_keys(spark, limit):
    df = spark.range(200).selectExpr("id AS key", "string(id) AS text")
    assert_same_rows(
        deduplicate_by_key(df.union(df.filter("key % 9 = 0")), "key", limit), df
    )
    assert_same_rows(deduplicate_by_key(df, "key", limit), df)


def test_ensure_parallelism_repartitions_only_small_inputs(spark, sample):
    posts_df = sample.frame(spark, "posts")
    assert (
        ensure_parallelism(posts_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert ensure_parallelism(posts_df, bytes_per_core=1) is posts_df


def test_intermediate_tables_are_written_to_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert new_folder_path(spark, "x").startswith(str(tmp_path))
            assert all(
                str(tmp_path) in path for path in written(spark.range(3)).inputFiles()
            )


def test_scratch_folder_cleanup_preserves_other_tables(spark):
    with scratch_folder(spark, "x") as folder:
        spark.range(3).write.parquet(folder)
        materialized_df = written(spark.read.parquet(folder))
    assert not files.exists(spark, folder) and materialized_df.count() == 3


def test_cluster_without_shared_folder_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_materialize_and_clean_up_keeps_only_final_result(spark):
    def run_job():
        dfs = run_in_parallel(
            spark,
            lambda: written(spark.range(3)),
            lambda: materialize_and_clean_up(spark, lambda: spark.range(2)),
        )
        return written(dfs[0].union(dfs[1]))

    shared_glob = f"{get_shared_folder(spark)}/factmill/*"
    count_before = len(files.glob(spark, shared_glob))
    assert_same_rows(
        materialize_and_clean_up(spark, run_job), [(0,), (1,), (2,), (0,), (1,)]
    )
    assert len(files.glob(spark, shared_glob)) == count_before + 1
