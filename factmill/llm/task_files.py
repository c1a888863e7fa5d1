"""Task-level file I/O for formats that have no Spark writer.

Each task attempt writes to unique file names and reports its files as rows. Spark commits the rows of one attempt per
task to the folder's manifest. Readers use only the files in the manifest, so partial output from a lost executor is
never visible.
"""

import uuid

import pyarrow as pa
from pyspark.sql import SparkSession

from factmill.sources.files import exists, get_arrow_fs_and_path, qualify_path

# Spark's readers skip names that start with an underscore, so the manifest is not mistaken for a data file.
MANIFEST = "_manifest/files"


def resolve_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the absolute path of an output folder. Raises ``FileExistsError`` if it already has a manifest."""
    if exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} has already been written to.")
    return qualify_path(spark, folder)


def attempt_file_name(part_number: int, suffix: str) -> str:
    """Return a file name that sorts by ``part_number`` and is unique to this task attempt."""
    return f"part-{part_number:08d}-{uuid.uuid4().hex}{suffix}"


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent directory if needed."""
    fs, path = get_arrow_fs_and_path(uri)
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path, compression=None, buffer_size=2**20)
