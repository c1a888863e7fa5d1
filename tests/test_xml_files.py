"""Tests for loading large XML dictionaries and publishing a table as XML. All entries are synthetic."""

import tracemalloc

import pytest
from pyspark.sql import functions as F

from factmill.dictionaries import publishing
from factmill.dictionaries.loading import load_xml_folder
from tests.support import assert_same_rows

_ENTRIES_SCHEMA = "entity string, entry_pos long, entry string"


def _write_dictionary_xml(path, num_entries, end="</dictionary>"):
    with path.open("w", encoding="utf-8") as file:
        file.write("<dictionary>")
        for batch_start in range(0, num_entries, 100_000):
            entries_xml = "".join(
                f"<entry> Né &amp; {i}</entry>\n"
                for i in range(batch_start, batch_start + 100_000)
            )
            file.write(
                f'<entity id="person">{entries_xml}<entry/></entity><entity id="TIME"><entry>noon</entry></entity>'
            )
        file.write(end)


def test_loads_million_entry_file_and_rejects_truncated_file(spark, tmp_path):
    (tmp_path / "xml").mkdir()
    _write_dictionary_xml(tmp_path / "xml" / "large.xml", 1_000_000)
    _write_dictionary_xml(tmp_path / "xml" / "cut.xml", 100_000, end="</dict")
    entries_df, rejected_df = load_xml_folder(
        spark, str(tmp_path / "xml"), str(tmp_path / "out")
    )
    correct_position_count = F.count_if(
        F.expr("entry IN ('noon', 'Né & ' || entry_pos)")
    )
    summary_df = entries_df.groupBy("file_name", "entity").agg(
        F.count_distinct("entry_pos"), F.max("entry_pos"), correct_position_count
    )
    assert_same_rows(
        summary_df,
        [
            ("large.xml", "PERSON", 10**6, 10**6 - 1, 10**6),
            ("large.xml", "TIME", 10, 9, 10),
        ],
    )
    assert_same_rows(rejected_df.select("file_name"), [("cut.xml",)])
