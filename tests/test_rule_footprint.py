"""Tests for the storage footprint of a multi-rule run. The texts are synthetic."""

import random
from unittest import mock

import pytest

from factmill.plans.workspace import written
from factmill.rules import runner
from factmill.sources.inputs import SCHEMAS, article_schema

_TOKENS, _RULES = 600, 3


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Run the rules on one text where every token matches; return the folder, outputs and intermediate row counts."""
    folder = tmp_path_factory.mktemp("rules")
    rng = random.Random(0)
    row_counts = []
    words = [f"w{rng.randrange(100)}" for _ in range(_TOKENS)]
    tokens = [
        (i, word, word, "NNP", "PERSON", 4 * i, 4 * i + 3)
        for i, word in enumerate(words)
    ]
    article_df = spark.createDataFrame(
        [(0, None, None, " ".join(words), [(0, tokens, [])])], article_schema()
    )
    article_df.coalesce(1).write.parquet(str(folder / "in"))
    arguments = [("string", "PERSON"), ("bool", "false"), ("column", "text")]
    rules_df = spark.createDataFrame(
        [(rule_id, "entity", arguments) for rule_id in range(_RULES)],
        SCHEMAS["extraction_rules"],
    )

    def write_and_count(df, **options):
        df = written(df, **options)
        row_counts.append(df.count())
        return df

    with mock.patch.object(runner, "written", write_and_count):
        uploads_df = spark.createDataFrame([], SCHEMAS["dictionary_files"])
        return (
            folder,
            runner.run_rules(
                rules_df, uploads_df, str(folder / "in"), str(folder / "out")
            ),
            row_counts,
        )


def test_text_matching_multiple_rules_is_materialized_once(run):
    _, outputs, row_counts = run
    assert outputs.all_matches().count() == _RULES * _TOKENS and row_counts == [1]


def test_input_repeated_in_every_match_is_stored_compactly(run):
    input_bytes, output_bytes = (
        sum(file.stat().st_size for file in (run[0] / subdir).rglob("*.parquet"))
        for subdir in ("in", "out")
    )
    assert output_bytes < _RULES * _TOKENS * input_bytes / 30
