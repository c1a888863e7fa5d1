"""Helpers for starting streaming queries that write to output tables with exactly-once semantics."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from factmill.errors import InvalidCall
from factmill.sources import files
from factmill.sources.outputs import KeyedTable, Table

_PARTITIONS = "spark.sql.shuffle.partitions"
_STORE = "spark.sql.streaming.stateStore"

# Duplicate and late rows can arrive at any time, so state is unbounded: keep it on disk and checkpoint only changes.
_STATE_STORE_DEFAULTS = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    _PARTITIONS: "16",
}


@dataclass(frozen=True)
class StreamJob:
    """Running streaming queries and their output tables, keyed by table name."""

    queries: tuple[StreamingQuery, ...]
    tables: Mapping[str, Table]

    def __or__(self, other: "StreamJob") -> "StreamJob":
        return StreamJob(self.queries + other.queries, {**self.tables, **other.tables})

    def wait(self) -> "StreamJob":
        """Block until the job terminates. A job without an ``interval`` does so after reading all available input."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        """Stop all queries. Restarting the job with the same output folder resumes from its checkpoint."""
        for query in self.queries:
            query.stop()

    def read(self, name: str) -> DataFrame:
        """Return the current contents of an output table and register them as a temporary view of the same name."""
        df = self.tables[name].read()
        df.createOrReplaceTempView(name)
        return df


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A streaming query keeps the settings in effect when it starts."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply the given settings, skipping any that the session has already set."""
    return _override_settings(
        spark,
        {
            key: value
            for key, value in settings.items()
            if spark.conf.get(key, None) is None
        },
    )


def start_job(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    tables: Mapping[str, Table],
    folder: str,
    interval: str | None = None,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> StreamJob:
    """Start a query that passes each micro-batch and its ID to ``process_batch``, which writes to ``tables``.

    A batch is replayed after a failure. The checkpoint is stored under ``folder``. With a trigger ``interval`` such as
    '10 seconds', the query runs until it is stopped. ``state_partitions`` cannot be changed after the first start, so
    size it for the largest expected state. It defaults to the session's shuffle partition count if set, otherwise 16.
    """
    spark = stream_df.sparkSession
    checkpoint_path = f"{folder}/_progress"
    if not files.glob(spark, checkpoint_path) and any(
        table.commits() for table in tables.values()
    ):
        # Without a checkpoint, batch IDs would restart and the tables would mistake new batches for replays.
        raise InvalidCall(
            f"{folder} has output but no saved progress; use another folder."
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    overrides = {_PARTITIONS: str(state_partitions)} if state_partitions else {}
    with _override_settings(spark, overrides), apply_default_settings(
        spark, _STATE_STORE_DEFAULTS
    ):
        return StreamJob((writer.start(checkpointLocation=checkpoint_path),), tables)


def start_append_job(
    stream_df: DataFrame,
    output_folder: str,
    name: str,
    interval: str | None = None,
    partition_by: str | None = None,
) -> StreamJob:
    """Append a stateless stream to the table ``<output_folder>/<name>``."""
    table = Table(
        stream_df.sparkSession,
        f"{output_folder}/{name}",
        stream_df.schema,
        partition_by,
    )
    return start_job(stream_df, table.append, {name: table}, table.path, interval)


def start_upsert_job(
    aggregated_df: DataFrame,
    output_folder: str,
    name: str,
    keys: Sequence[str],
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamJob:
    """Upsert the updated rows of a streaming aggregation into ``<output_folder>/<name>`` after each micro-batch."""
    table = KeyedTable(
        aggregated_df.sparkSession,
        f"{output_folder}/{name}",
        keys,
        aggregated_df.schema,
    )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(updates_df, batch_id):
            # The batch is already committed to the table, but the state store only advances if it is evaluated.
            updates_df.write.format("noop").mode("append").save()

    return start_job(
        aggregated_df,
        upsert_batch,
        {name: table},
        table.path,
        interval,
        "update",
        state_partitions,
    )
