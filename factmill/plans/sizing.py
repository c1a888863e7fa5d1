"""Size-based decisions about broadcasting, deduplicating and repartitioning DataFrames."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lower and upper bounds of Spark's file split size.
MIN_SPLIT_BYTES = 4 * 2**20
MAX_SPLIT_BYTES = 128 * 2**20


@dataclass(frozen=True)
class SizeLimit:
    """The maximum row count and byte size of a table that is copied to every executor."""

    rows: int
    bytes: int

    def admits(self, df: DataFrame) -> bool:
        """Check whether a table is within the limit. Byte size is measured on the rows cast to strings."""
        row_count, size_bytes = df.agg(F.count("*"), F.sum(_row_bytes())).collect()[0]
        return row_count <= self.rows and (size_bytes or 0) <= self.bytes

    def fetch(self, df: DataFrame) -> pa.Table | None:
        """Collect the table to the driver if it is within the limit, otherwise return None.

        At most ``rows + 1`` rows are read. They are measured on an executor, which sends only nulls to the driver if
        they exceed the limit.
        """
        partition_id = F.spark_partition_id().alias("part")
        head_df = (
            df.limit(self.rows + 1)
            .coalesce(1)
            .select(
                F.struct("*").alias("row"), _row_bytes().alias("bytes"), partition_id
            )
        )
        window = Window.partitionBy("part")
        within_limit = (F.count("*").over(window) <= self.rows) & (
            F.sum("bytes").over(window) <= self.bytes
        )
        checked_df = head_df.select(
            within_limit.alias("fits"), F.when(within_limit, F.col("row")).alias("row")
        )
        table = checked_df.select("fits", "row.*").toArrow()
        return table.remove_column(0) if not table or table[0][0].as_py() else None


def _row_bytes() -> Column:
    return F.octet_length(F.struct("*").cast("string"))


BROADCAST_LIMIT = SizeLimit(rows=1_000_000, bytes=64 * 2**20)


def broadcast_if_small(df: DataFrame, limit: SizeLimit = BROADCAST_LIMIT) -> DataFrame:
    """Add a broadcast hint if the measured size is within the limit; otherwise the join shuffles."""
    return F.broadcast(df) if limit.admits(df) else df


def deduplicate_by_key(
    df: DataFrame, key: str, limit: SizeLimit = BROADCAST_LIMIT
) -> DataFrame:
    """Drop duplicate rows, assuming that ``key`` is never null and that rows with the same key are identical.

    Duplicate keys are found from the key column alone. If they are within the limit, only their rows are shuffled.
    """
    duplicate_keys = limit.fetch(
        df.groupBy(key).count().filter("count > 1").select(key)
    )
    if duplicate_keys is None:
        return df.distinct()
    duplicate_keys = F.broadcast(df.sparkSession.createDataFrame(duplicate_keys))
    return df.join(duplicate_keys, key, "left_anti").union(
        df.join(duplicate_keys, key, "left_semi").distinct()
    )


def ensure_parallelism(
    df: DataFrame, *cluster_by: str, bytes_per_core: int = MIN_SPLIT_BYTES
) -> DataFrame:
    """Repartition a small input so that expensive per-row work downstream uses every core.

    Spark reads a few small files, such as one micro-batch, in only a few tasks. An input below ``bytes_per_core`` per
    core is repartitioned across all cores; a larger one already has enough tasks and is not shuffled. With
    ``cluster_by``, an input of any size is range-partitioned on those columns into evenly sized partitions.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(df) < cores * bytes_per_core
        and len(df.inputFiles()) < cores
    ):
        return (
            df.repartitionByRange(cores, *cluster_by)
            if cluster_by
            else df.repartition(cores)
        )
    return df.repartitionByRange(*cluster_by) if cluster_by else df


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a plain scan, this is the file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
