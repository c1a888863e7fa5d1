"""Distributed recursive file listing.

Spark's file sources skip empty files and names that begin with ``_`` or ``.``, and list on a single machine. This
module lists folders breadth-first in Spark tasks instead.
"""

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factmill.plans.sizing import MIN_SPLIT_BYTES
from factmill.plans.workspace import written
from factmill.sources.files import get_arrow_fs_and_path, qualify_path

IN_PROGRESS_SUFFIX = "._COPYING_"
"""Suffix that Hadoop tools and this library append to a file name while the file is being written."""

# Hadoop success markers, checksum files and partially written files.
_IGNORED_FILES = re.compile(rf"_SUCCESS|\..*\.crc|.*{re.escape(IN_PROGRESS_SUFFIX)}")
_FILES_PER_TASK = 256
_LISTING_SCHEMA = pa.schema(
    {"name": pa.string(), "is_folder": pa.bool_(), "bytes": pa.int64()}
)


def _list_children(root: str, folders_df: DataFrame) -> DataFrame:
    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = get_arrow_fs_and_path(root)
        for folder in (name for batch in batches for name in batch["name"].to_pylist()):
            children = [
                (
                    f"{folder}/{info.base_name}".lstrip("/"),
                    info.type == fs.FileType.Directory,
                    info.size,
                )
                for info in file_system.get_file_info(
                    fs.FileSelector(f"{base_path}/{folder}")
                )
                if not _IGNORED_FILES.fullmatch(info.base_name)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(children, pa.struct(_LISTING_SCHEMA))
            )

    return written(
        folders_df.mapInArrow(
            list_folders, "name string, is_folder boolean, bytes long"
        )
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files in a folder as ``name`` (the relative path) and ``path`` (the full path).

    The result is repartitioned for reading the files, based on their count and total size.
    """
    root = qualify_path(spark, folder)
    listing_df = level_df = _list_children(
        root, spark.range(1, numPartitions=1).select(F.lit("").alias("name"))
    )
    while not (subfolders_df := level_df.filter("is_folder")).isEmpty():
        level_df = _list_children(
            root, subfolders_df.repartition(spark.sparkContext.defaultParallelism)
        )
        listing_df = listing_df.union(level_df)
    files_df = listing_df.filter("NOT is_folder")
    num_files, total_bytes = files_df.agg(F.count("*"), F.sum("bytes")).first()
    num_partitions = max(
        math.ceil(num_files / _FILES_PER_TASK),
        min(num_files, math.ceil((total_bytes or 0) / MIN_SPLIT_BYTES)),
        1,
    )
    return files_df.select(
        "name", F.concat(F.lit(f"{root}/"), "name").alias("path")
    ).repartition(num_partitions)
