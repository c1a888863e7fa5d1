"""Materialize intermediate results in the cluster's shared folder, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_STEPS_FOLDER: ContextVar[str | None] = ContextVar("steps", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may fall back on a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="factmill-"))
        folder = context.getCheckpointDir()
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/factmill/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a path from :func:`new_folder_path` and delete it on exit. All reads from it must finish before then."""
    folder = new_folder_path(spark, prefix)
    try:
        yield folder
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that it is computed only once for multiple consumers."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame by writing it to Parquet and reading it back.

    Iterative jobs use this instead of :func:`checkpoint`: a checkpoint retains its plan's size estimate, which every
    join multiplies, whereas a Parquet table gives the optimizer the actual size.
    """
    return _write(df, _step_folder(df.sparkSession), partition_by)


@contextmanager
def scratch_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all intermediate results that :func:`written` materialized within this context."""
    with scratch_folder(spark, "steps") as folder:
        reset_token = _STEPS_FOLDER.set(folder)
        try:
            yield
        finally:
            _STEPS_FOLDER.reset(reset_token)


def materialize_and_clean_up(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``job`` like :func:`written`, then delete the job's intermediate results."""
    path = _step_folder(spark)
    with scratch_steps(spark):
        return _write(job(), path)


def _step_folder(spark: SparkSession) -> str:
    return (
        f"{_STEPS_FOLDER.get()}/{uuid.uuid4().hex}"
        if _STEPS_FOLDER.get()
        else new_folder_path(spark, "step")
    )


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
