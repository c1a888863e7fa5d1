"""Tests for the command-line interface, using synthetic posts."""

import pytest

from factmill.cli import main
from factmill.sources.inputs import table_path
from factmill.sources.outputs import Table
from tests.odd_tables import RULES, XML_FILES
from tests.support import assert_same_rows


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "1.json").write_text(
        '{"user": "a", "text": "Ana Ruiz donated tents to Elm"}\n{"user": "b"}\n'
    )
    return input_dir


def _extract(input_dir, *args):
    input_args = [
        "--input",
        str(input_dir),
        "--format",
        "json",
        "--schema",
        "user string, text string",
    ]
    main(["extract", *args, *input_args, "--output", str(input_dir.parent / "out")])


def _read_matches(spark, input_dir):
    return Table(spark, input_dir.parent / "out" / "matches").read().drop("text")


def test_stream_resumes_from_previous_run(spark, odd, inbox):
    args = [
        "entity",
        "person",
        "true",
        "--stream",
        "--gazetteer",
        table_path(odd.folder, "gazetteer"),
    ]
    _extract(inbox, *args)
    (inbox / "2.json").write_text('{"user": "c", "text": "Thanks, Bo Lind!"}\n')
    _extract(inbox, *args)
    assert_same_rows(_read_matches(spark, inbox), [("a", "Ana Ruiz"), ("c", "Bo Lind")])


def test_batch_run_with_dictionary_file_writes_new_table(spark, inbox, tmp_path):
    (tmp_path / "main.xml").write_text(XML_FILES["main.xml"][1], encoding="utf-8")
    _extract(inbox, "dictionary", "LOCATION", str(tmp_path / "main.xml"))
    assert_same_rows(_read_matches(spark, inbox), [("a", "Elm"), ("a", "Elm")])
    with pytest.raises(SystemExit):
        _extract(inbox, "dictionary", "TIME", str(tmp_path / "main.xml"))


def test_extract_uses_trained_models(spark, sample, inbox, tmp_path):
    main(
        [
            "train",
            "--input",
            table_path(sample.folder, "parsed_articles"),
            "--output",
            str(tmp_path / "models"),
        ]
    )
    _extract(inbox, "relation_verb", "donate", "--models", str(tmp_path / "models"))
    assert_same_rows(_read_matches(spark, inbox), [("a", "Ruiz", "tents", "donated")])


def test_rules_command_runs_valid_rules_and_reports_invalid_ones(
    spark, odd, tmp_path, capsys
):
    (tmp_path / "xml").mkdir()
    (tmp_path / "xml" / "main.xml").write_text(
        XML_FILES["main.xml"][1], encoding="utf-8"
    )
    table_args = [
        "--rules",
        table_path(odd.folder, "extraction_rules"),
        "--input",
        table_path(odd.folder, "parsed_articles"),
    ]
    main(
        [
            "rules",
            *table_args,
            "--dictionaries",
            str(tmp_path / "xml"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    invalid_count = sum(rule[2] != "ok" for rule in RULES)
    missing_file_count = 2
    assert (
        capsys.readouterr().out.count("was skipped")
        == invalid_count + missing_file_count
    )
    assert not Table(spark, tmp_path / "out" / "matches" / "rule_0").read().isEmpty()


def test_user_model_is_loaded_by_module_and_function_name(spark, inbox, tmp_path):
    (tmp_path / "own_tagger.py").write_text(
        "def load():\n    return lambda text: [{'tokens': [{'word': text.split()[-1], 'ner': 'LOCATION'}]}]\n"
    )
    spark.sparkContext.addPyFile(str(tmp_path / "own_tagger.py"))
    with pytest.raises(SystemExit, match="2"):
        _extract(
            inbox, "entity", "location", "false", "--user-model", "own_tagger:missing"
        )
    _extract(inbox, "entity", "location", "false", "--user-model", "own_tagger:load")
    assert_same_rows(_read_matches(spark, inbox), [("a", "Elm")])


@pytest.mark.parametrize(
    "call",
    [
        ["entity", "SHIP", "true"],
        ["entity", "DATE", "yes"],
        ["token_pattern", "(["],
        ["relation_verb", "say"],
    ],
)
def test_invalid_arguments_exit_with_usage_error_and_write_no_output(
    spark, inbox, call
):
    with pytest.raises(SystemExit, match="2"):
        _extract(inbox, *call)
    assert not (inbox.parent / "out").exists()
