"""File system helpers that resolve the file system from the path."""

from collections.abc import Iterable

from pyarrow import fs
from pyspark.sql import SparkSession


def _get_hadoop_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folders(
    spark: SparkSession, path: str, subfolders: Iterable[str] = ()
) -> None:
    """Create a folder, its parents and the given ``subfolders`` if they do not exist."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    for folder in (
        hadoop_path,
        *(hadoop_path.suffix(f"/{name}") for name in subfolders),
    ):
        file_system.mkdirs(folder)


def get_arrow_fs_and_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and the path within it for a :func:`qualify_path` result, for use on executors."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)
