"""Export a dictionary table to XML files that round-trip through the loader."""

import itertools
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factmill.model import ENTITY_TYPES
from factmill.plans.workspace import written
from factmill.sources.files import get_arrow_fs_and_path, make_folders, qualify_path
from factmill.sources.folders import IN_PROGRESS_SUFFIX
from factmill.sources.xml_dictionaries import stripped

# Characters not allowed by the XML 1.0 Char production.
_INVALID_XML_CHARS = (
    r"[^\x09\x0A\x0D\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
)
# Escape carriage returns too, since XML parsers normalize them to line feeds.
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_ENTRIES_PER_CHUNK = 1024
_XML_HEADER = (
    '<?xml version="1.0" encoding="UTF-8"?>\n<dictionary>\n  <entity id="{}">\n'
)
_XML_FOOTER = "  </entity>\n</dictionary>\n"


def _entry_xml(entry: Column) -> Column:
    for character, escaped in _XML_ESCAPES.items():
        entry = F.replace(entry, F.lit(character), F.lit(escaped))
    return F.concat(F.lit("    <entry>"), entry, F.lit("</entry>\n"))


def _build_xml_chunks(entries: DataFrame) -> DataFrame:
    """Render entries as ``xml`` chunks numbered by ``piece``, plus an empty chunk per type so each gets a file."""
    lines = F.sort_array(
        F.collect_list(F.struct("entry_pos", _entry_xml(F.col("entry")).alias("line")))
    )["line"]
    chunk_id = F.expr(f"entry_pos DIV {_ENTRIES_PER_CHUNK} AS piece")
    empty_chunks = entries.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(ENTITY_TYPES))), "id", F.lit("")
    )
    return (
        entries.groupBy("entity", chunk_id)
        .agg(F.array_join(lines, "").alias("xml"))
        .union(empty_chunks)
    )


def _write_files(chunks: DataFrame, folder: str) -> None:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = get_arrow_fs_and_path(folder)
        rows = (
            row
            for batch in batches
            for row in zip(batch["entity"].to_pylist(), batch["xml"])
        )
        for entity, entity_rows in itertools.groupby(rows, lambda row: row[0]):
            temp_path = f"{path}/{entity}-{uuid.uuid4().hex}{IN_PROGRESS_SUFFIX}"
            with file_system.open_output_stream(temp_path, compression=None) as file:
                file.write(_XML_HEADER.format(entity).encode())
                for _, xml in entity_rows:
                    file.write(xml.as_buffer())
                file.write(_XML_FOOTER.encode())
            file_system.move(temp_path, f"{path}/{entity}.xml")
            yield pa.record_batch({"entity": [entity]})

    partition_id = F.array_position(F.lit(list(ENTITY_TYPES)), F.col("entity")).cast(
        "int"
    )
    sorted_chunks = chunks.repartitionById(
        len(ENTITY_TYPES), partition_id
    ).sortWithinPartitions("entity", "piece")
    sorted_chunks.mapInArrow(write_partition, "entity string").write.format(
        "noop"
    ).mode("append").save()


def publish_xml(lists: DataFrame, folder: str) -> DataFrame:
    """Write ``lists`` (``entity``, ``entry_pos``, ``entry``) to one file per entity type, such as ``PERSON.xml``.

    Leading and trailing characters up to U+0020 are trimmed, as in the loader, and duplicates are kept. Returns the
    rejected rows with a ``reason``: 'unknown_type', 'empty', or 'not_xml' for a character that is invalid in XML.

    Entries are rendered in parallel chunks, then streamed through a single task per file. An existing file is replaced
    only once the new one is complete, so publishing can be retried or interrupted while others read the folder.
    """
    entity = F.upper("entity")
    entry = F.expr(stripped("entry"))
    reason = (
        F.when(~entity.isin(*ENTITY_TYPES).eqNullSafe(True), "unknown_type")
        .when(F.coalesce(entry, F.lit("")) == "", "empty")
        .when(~F.is_valid_utf8(entry) | entry.rlike(_INVALID_XML_CHARS), "not_xml")
    )
    validated = written(lists.withColumn("reason", reason))
    folder = qualify_path(lists.sparkSession, folder)
    make_folders(lists.sparkSession, folder)
    _write_files(
        _build_xml_chunks(
            validated.filter("reason IS NULL").withColumns(
                {"entity": entity, "entry": entry}
            )
        ),
        folder,
    )
    return validated.dropna(subset="reason")
