"""Evaluate the precision and recall of registered rules on raw text."""

from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factmill.annotation.annotator import Annotator
from factmill.annotation.imported import filter_fully_annotated
from factmill.plans.sizing import ensure_parallelism
from factmill.rules.rule_set import RULES_PER_SCAN, find_matches, collect_valid_rules
from factmill.rules.validation import TEXT_COLUMN, validate_rules


def evaluate_rules(
    rules: DataFrame,
    xml_files: DataFrame,
    labelled_posts: DataFrame,
    annotator: Annotator,
) -> DataFrame:
    """Compare each valid rule's matches on predicted annotations with its matches on gold (hand-labelled) annotations.

    ``n_found``, ``n_labelled`` and ``n_both`` count distinct (post, exact match values) pairs and are used to compute
    ``rule_precision`` and ``rule_recall``. Partially labelled posts are excluded, as are dictionary rules, which do
    not use annotations.
    """
    evaluated_rules = [
        rule
        for rule in collect_valid_rules(validate_rules(rules, xml_files))
        if rule.extractor != "dictionary"
    ]
    posts_df = ensure_parallelism(
        filter_fully_annotated(labelled_posts).select(
            "post_id", TEXT_COLUMN, "sentences"
        )
    )
    predicted_and_gold_df = annotator.annotate(
        posts_df, TEXT_COLUMN, "predicted"
    ).select(
        "post_id",
        TEXT_COLUMN,
        F.posexplode(F.array("predicted", "sentences")).alias("by_hand", "sentences"),
    )
    rule_batches = list(batched(evaluated_rules, RULES_PER_SCAN)) or [()]
    matches_df = reduce(
        DataFrame.union,
        (
            find_matches(
                predicted_and_gold_df, ["post_id", "by_hand"], batch, xml_files
            )
            for batch in rule_batches
        ),
    )
    match_flags_df = (
        matches_df.select("rule_id", "input.*", F.explode("matches").alias("values"))
        .groupBy("rule_id", "post_id", "values")
        .agg(
            F.expr("min(by_hand) = 0 AS found"), F.expr("max(by_hand) = 1 AS labelled")
        )
    )
    rule_ids = F.lit([rule.rule_id for rule in evaluated_rules]).cast("array<long>")
    rule_ids_df = rules.sparkSession.range(1, numPartitions=1).select(
        F.explode(rule_ids).alias("rule_id")
    )
    count_conditions = {
        "n_found": "found",
        "n_labelled": "labelled",
        "n_both": "found AND labelled",
    }
    return (
        match_flags_df.unionByName(rule_ids_df, allowMissingColumns=True)
        .groupBy("rule_id")
        .agg(
            *(
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .withColumn("rule_precision", F.try_divide("n_both", "n_found"))
        .withColumn("rule_recall", F.try_divide("n_both", "n_labelled"))
    )
