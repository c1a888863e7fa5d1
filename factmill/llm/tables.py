"""Helpers for reading, deduplicating and filtering the corpus tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factmill.plans.sizing import SizeLimit, broadcast_if_small
from factmill.sources.inputs import table_path

# Id tables within this limit are broadcast. Larger ones require shuffling the document texts.
SIDE_TABLE_LIMIT = SizeLimit(rows=500_000, bytes=16 * 2**20)

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, name))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set the session's maximum Arrow batch size to 2 MiB, unless already configured, and return ``df`` unchanged.

    Call this before passing text to Python workers. Each task holds several copies of a batch outside the JVM heap,
    which at Spark's default of 64 MiB uses more memory than the operators themselves.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_KEY, 2 * 2**20)
    return df


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action within this context, unless the session is configured otherwise.

    By default Spark keeps shuffle files until the driver runs garbage collection, so they accumulate in loops.
    """
    if was_unset := spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Prepare a narrow table for a join with document texts, broadcasting it only if it fits ``SIDE_TABLE_LIMIT``."""
    return broadcast_if_small(df, SIDE_TABLE_LIMIT)


def semi_join(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows that have a match in ``ids``, using all columns of ``ids`` as the join key."""
    return rows.join(prepare_join_side(ids), ids.columns, "left_semi").select(rows["*"])


def anti_join(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows that have no match in ``ids``, using all columns of ``ids`` as the join key."""
    return rows.join(prepare_join_side(ids), ids.columns, "left_anti").select(rows["*"])


def deduplicate_by_id(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per id.

    Rows with a null id cannot be referenced and are dropped. If rows with the same id differ, one is chosen
    deterministically. Duplicates are detected from the id column alone, and only their rows are aggregated.
    """
    rows = rows.filter(F.col(key).isNotNull())
    duplicate_ids = (
        rows.groupBy(key).agg(F.count("*").alias("rows")).filter("rows > 1").select(key)
    )
    if duplicate_ids.isEmpty():
        return rows
    row = F.struct("*")
    deduplicated = (
        semi_join(rows, duplicate_ids)
        .groupBy(key)
        .agg(F.max_by(row, F.xxhash64(F.to_json(row))).alias("row"))
    )
    return anti_join(rows, duplicate_ids).union(deduplicated.select("row.*"))
