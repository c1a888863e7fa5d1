"""Row numbers and prefix sums within groups of any size.

A plain window function sorts each group in a single task. Here the rows are range-partitioned into evenly sized blocks
by the group key *and* the sort order, so a hot key spans many blocks. Window functions run within each block, and the
offset from the group's preceding blocks is computed from one summary row per group and block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from factmill.plans.workspace import checkpoint

BLOCK_COLUMN = "_block"


def in_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows and add ``BLOCK_COLUMN``, which is non-decreasing along ``order`` within a group."""
    # Range bounds are sampled, so checkpoint the result to give all consumers the same blocks.
    return checkpoint(
        df.repartitionByRange(*keys, *order).withColumn(
            BLOCK_COLUMN, F.spark_partition_id()
        )
    )


def within_block_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over the rows of the same group and block, up to and including the current row."""
    return (
        Window.partitionBy(*keys, BLOCK_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def preceding_blocks_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over block summary rows that covers the preceding blocks of the same group."""
    return (
        Window.partitionBy(*keys)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_prefix_sums(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], **sums: Column
) -> DataFrame:
    """Add an exclusive prefix sum for each of ``sums``: the total over the group's preceding rows, 0 in the first row.

    Keys and summed values must not be null, and ``order`` must have no ties. With no keys, all rows form one group.
    """
    return blockwise_prefix_sums(in_blocks(df, keys, order), keys, order, **sums)


def blockwise_prefix_sums(
    blocks_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **sums: Column
) -> DataFrame:
    """Like :func:`with_prefix_sums`, for rows already assigned to bounded-size blocks by ``BLOCK_COLUMN``.

    The input is read twice.
    """
    block_totals_df = blocks_df.groupBy(*keys, BLOCK_COLUMN).agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    block_offsets = {
        name: F.coalesce(F.sum(name).over(preceding_blocks_window(keys)), F.lit(0))
        for name in sums
    }
    prefix_sums = {
        name: F.col(name) + F.sum(value).over(within_block_window(keys, order)) - value
        for name, value in sums.items()
    }
    joined_df = blocks_df.join(
        block_totals_df.withColumns(block_offsets), [*keys, BLOCK_COLUMN]
    )
    return joined_df.withColumns(prefix_sums).select(
        *blocks_df.drop(BLOCK_COLUMN).columns, *sums
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a zero-based row number within each group. Keys must not be null, and ``order`` must have no ties."""
    return with_prefix_sums(df, keys, order, **{name: F.lit(1)})
