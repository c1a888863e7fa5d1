"""Tests for the extractors as SQL table functions, compared with the DataFrame API."""

import json

import pytest

from factmill import (
    RuleAnnotator,
)
from factmill.cli import main
from factmill.plans.sizing import SizeLimit
from factmill.sources.outputs import Table
from factmill.streaming import queries
from tests.support import assert_same_rows, failing_writes


@pytest.fixture(scope="module")
def annotator(spark, odd):
    return RuleAnnotator(odd.frame(spark, "gazetteer"), odd.frame(spark, "lexicon"))


def test_cli_sql_command_resumes_after_failure(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    sql_file = tmp_path / "pairs.sql"
    input_dir.mkdir()
    sql_file.write_text(
        "SELECT id, groupNum1 FROM notes, LATERAL token_pattern('[word:to] ([])', body) WHERE id > 0"
    )
    command = [
        "sql",
        str(sql_file),
        "--input",
        str(input_dir),
        "--view",
        "notes",
        "--output",
        str(output_dir),
    ]
    command += ["--format", "json", "--schema", "id int, body string"]

    def write_input_file(note_id):
        (input_dir / f"{note_id}.json").write_text(
            json.dumps({"id": note_id, "body": f"to a{note_id} to b{note_id}"})
        )

    write_input_file(1)
    with failing_writes(lambda table, number: True, after_write=True):
        main(command)
    for note_id in (0, 2):
        write_input_file(note_id)
        main(command)
    assert_same_rows(
        Table(spark, output_dir / "pairs").read(),
        [(1, "a1"), (1, "b1"), (2, "a2"), (2, "b2")],
    )
