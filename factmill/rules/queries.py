"""Built-in jobs for the registered rules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factmill.annotation.queries import build_store, load_rule_annotator
from factmill.annotation.store import DAY_COLUMN
from factmill.plans.workspace import new_folder_path
from factmill.rules.accuracy import evaluate_rules
from factmill.rules.runner import run_rules, run_rules_on_store
from factmill.rules.validation import validate_rules
from factmill.sources.inputs import read_table, table_path


def _read_rule_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("extraction_rules", "dictionary_files")
    ]


def rule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every registered rule and infer its output columns, without reading any text."""
    return validate_rules(*_read_rule_tables(spark, data_dir)).select(
        "rule_id", "status", "result_columns"
    )


def run_registered_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all valid rules over the parsed articles, store their matches and count them per rule and article."""
    articles_path = table_path(data_dir, "parsed_articles")
    output_dir = new_folder_path(spark, "rule-matches")
    outputs = run_rules(*_read_rule_tables(spark, data_dir), articles_path, output_dir)
    return (
        outputs.all_matches("article_id")
        .groupBy("rule_id", "article_id")
        .agg(F.count("*").alias("n_matches"))
    )


def stored_post_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the annotated posts, then run all valid rules over two date ranges, split at 2025-03-15."""
    store = build_store(spark, data_dir)
    output_dir = new_folder_path(spark, "stored-matches")
    before_cutoff = F.col(DAY_COLUMN) < date(2025, 3, 15)
    outputs = run_rules_on_store(
        *_read_rule_tables(spark, data_dir),
        store,
        [before_cutoff, ~before_cutoff],
        output_dir
    )
    return outputs.all_matches("post_id", DAY_COLUMN)


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid rule's precision and recall on raw posts, against its matches on their gold annotations."""
    labelled_posts = read_table(spark, data_dir, "labelled_posts")
    return evaluate_rules(
        *_read_rule_tables(spark, data_dir),
        labelled_posts,
        load_rule_annotator(spark, data_dir)
    )
