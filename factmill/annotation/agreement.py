"""Agreement metrics comparing rule-based entity tags and dependency edges with those of an external parser."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factmill.annotation.annotator import Annotator
from factmill.annotation.edges import shallow_edges
from factmill.annotation.flat import explode_per_sentence
from factmill.functions.arrays import each, flat_map, let, sorted_distinct
from factmill.functions.dependencies import has_any_relation, valid_edges
from factmill.functions.mentions import entity_runs
from factmill.functions.quoting import Sql, struct
from factmill.model import ARGUMENT_RELATIONS, ENTITY_TYPES, SUBJECT_RELATIONS, Layer


def _compare_annotations(rule_items: Sql, parser_items: Sql) -> Sql:
    """Compare two arrays of structs with a ``kind`` field within each row, so that only counts are shuffled."""
    tagged_arrays = (
        each(items, f"item -> {struct(item='item', by_rule=flag)}")
        for items, flag in ((rule_items, "TRUE"), (parser_items, "FALSE"))
    )
    comparison = struct(
        kind="one.item.kind",
        by_rule="one.by_rule",
        shared="one.item <=> get(found, k - 1).item",
    )
    return let(
        found=sorted_distinct(f"concat({', '.join(tagged_arrays)})"),
        then=each("found", f"(one, k) -> {comparison}"),
    )


def _agreement_metrics(
    comparisons: DataFrame, name: str, kinds: Sequence[str]
) -> DataFrame:
    all_kinds = comparisons.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(kinds))).alias("kind")
    )
    return (
        comparisons.unionByName(all_kinds, allowMissingColumns=True)
        .groupBy(F.col("kind").alias(name))
        .agg(
            F.count_if("by_rule").alias("n_rule"),
            F.count_if(~F.col("by_rule")).alias("n_parser"),
            F.count_if("shared").alias("n_both"),
        )
        .withColumn("rule_precision", F.try_divide("n_both", "n_rule"))
        .withColumn("rule_recall", F.try_divide("n_both", "n_parser"))
    )


def entity_agreement(articles: DataFrame, annotator: Annotator) -> DataFrame:
    """Count the mentions found by the annotator, the parser and both per entity type, with precision and recall.

    Two mentions match if they have the same type, begin offset and end offset.
    """

    def mention_spans(sentences: Sql) -> Sql:
        span = struct(
            kind="run.label",
            begin="s.tokens[run.first].begin_char",
            end="s.tokens[run.last].end_char",
        )
        return flat_map(
            sentences,
            f"s -> {each(entity_runs('s.tokens', ENTITY_TYPES), f'run -> {span}')}",
        )

    parsed = articles.dropna(subset=["text", "sentences"])
    annotated = annotator.annotate(
        parsed, output="own", layers=Layer.ENTITIES | Layer.OFFSETS
    )
    comparisons = annotated.select(
        F.inline(
            F.expr(
                _compare_annotations(mention_spans("own"), mention_spans("sentences"))
            )
        )
    )
    return _agreement_metrics(comparisons, "entity", ENTITY_TYPES)


def edge_agreement(articles: DataFrame) -> DataFrame:
    """Compare rule-based subject and object edges with the parser's, using the parser's tokens and tags.

    Sentences without a dependency graph from the parser are excluded.
    """
    role = struct(
        kind=f"if({has_any_relation(*SUBJECT_RELATIONS)}, 'subject', 'object')",
        gov="edge.gov",
        dep="edge.dep",
    )
    edge_arrays = shallow_edges("tokens"), valid_edges(
        "tokens", "edges", has_any_relation(*ARGUMENT_RELATIONS)
    )
    comparisons = explode_per_sentence(
        articles,
        _compare_annotations(
            *(each(edges, f"edge -> {role}") for edges in edge_arrays)
        ),
    )
    return _agreement_metrics(comparisons, "role", ["subject", "object"])
