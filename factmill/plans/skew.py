"""Joins and deduplication for skewed data, where one key may account for a large share of the rows."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join in a way that always lets adaptive query execution (AQE) split the hot keys of ``left``.

    Spark skips skew join optimization if one side comes directly from an aggregation on the join key, or if a
    downstream operator relies on the join's partitioning. Adding a hash of the key to the join keys prevents both.
    A side that is small or has a broadcast hint is still broadcast. The column order of ``left`` is preserved.
    """
    keyed_left = left.withColumn("_route", F.xxhash64(*on))
    return keyed_left.join(
        right.withColumn("_route", F.xxhash64(*on)), ["_route", *on], how
    ).select(
        *(keyed_left[f"`{name}`"] for name in left.columns),
        *(name for name in right.columns if name not in on),
    )


def _hash_salt(member: Column | str, size_col: str, tile: int) -> Column:
    return F.pmod(F.xxhash64(member), F.ceil(F.col(size_col) / tile))


def _explode_salts(size_col: str, tile: int) -> Column:
    return F.explode(
        F.sequence(F.lit(0).cast("long"), F.ceil(F.col(size_col) / tile) - 1)
    )


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile: int = 1024
) -> DataFrame:
    """Run a many-to-many equi-join, salting each key in proportion to its row count to handle skew on both sides.

    Each key is joined in tiles of about ``tile`` by ``tile`` rows. Neither side may contain duplicate rows.
    """
    keys_df = left.select(*on, F.lit(True).alias("is_left")).union(
        right.select(*on, F.lit(False))
    )
    key_counts_df = (
        keys_df.groupBy(*on)
        .agg(
            F.expr("count_if(is_left) AS _left"),
            F.expr("count_if(NOT is_left) AS _right"),
        )
        .filter("_left > 0 AND _right > 0")
    )
    salted_left = skew_join(left, key_counts_df, on).select(
        *left.columns,
        _hash_salt(F.struct(*left.columns), "_left", tile).alias("_row"),
        _explode_salts("_right", tile).alias("_column"),
    )
    salted_right = skew_join(right, key_counts_df, on).select(
        *right.columns,
        _explode_salts("_left", tile).alias("_row"),
        _hash_salt(F.struct(*right.columns), "_right", tile).alias("_column"),
    )
    return salted_left.join(salted_right, [*on, "_row", "_column"]).drop(
        "_row", "_column"
    )


def salted_pairs(
    members_df: DataFrame,
    group_cols: Sequence[str],
    size_col: str,
    member: Column,
    tile: int,
) -> DataFrame:
    """Generate all pairs ``a`` < ``b`` within each group, using a salted self-join in tiles of about ``tile`` by ``tile``.

    ``size_col`` names the column holding the group size. Salting spreads a large group across tasks, but the output is
    quadratic, so use this only on groups already narrowed down to likely candidates.
    """
    salt = _hash_salt(member, size_col, tile)
    all_salts = _explode_salts(size_col, tile)
    left = members_df.select(
        *group_cols, member.alias("a"), salt.alias("_row"), all_salts.alias("_column")
    )
    right = members_df.select(
        *group_cols, member.alias("b"), all_salts.alias("_row"), salt.alias("_column")
    )
    return (
        left.join(right, [*group_cols, "_row", "_column"])
        .filter(F.col("a") < F.col("b"))
        .select(*group_cols, "a", "b")
    )


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Drop duplicate rows from a stream. Pass ``keys`` that uniquely identify a row to keep the state small.

    On a stream, Spark shuffles every duplicate to the task that owns its key, so each task deduplicates locally first.
    """
    keys = list(keys or stream.columns)

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_within_batches, stream.schema).dropDuplicates(
        keys
    )
