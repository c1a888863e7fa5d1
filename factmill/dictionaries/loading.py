"""Load a folder of XML dictionaries into a single table."""

from pyspark.sql import DataFrame, SparkSession

from factmill.plans.concurrency import run_in_parallel
from factmill.plans.workspace import written
from factmill.sources.outputs import overwrite_and_read
from factmill.sources.xml_dictionaries import (
    listed_entries,
    parse_files,
    read_xml_files,
    rejected_files,
)


def load_xml_folder(
    spark: SparkSession, xml_folder: str, output_folder: str
) -> tuple[DataFrame, DataFrame]:
    """Apply :func:`load_xml_files` to every file under a folder, recursively and regardless of file name."""
    return load_xml_files(read_xml_files(spark, xml_folder), output_folder)


def load_xml_files(
    xml_files: DataFrame, output_folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write and return two tables: ``entries`` from all valid files, and ``rejected_files`` with their errors."""
    parsed = written(parse_files(xml_files))
    entries, rejected = run_in_parallel(
        xml_files.sparkSession,
        lambda: overwrite_and_read(listed_entries(parsed), f"{output_folder}/entries"),
        lambda: overwrite_and_read(
            rejected_files(parsed), f"{output_folder}/rejected_files"
        ),
    )
    return entries, rejected
