"""Extract, aggregate and upsert subject-verb-object facts between named entities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factmill.functions.arrays import (
    each,
    flat_map,
    let,
    cartesian_product,
    sorted_distinct,
)
from factmill.functions.dependencies import (
    group_by_governor,
    has_any_relation,
    valid_edges,
)
from factmill.functions.mentions import names_by_token
from factmill.functions.quoting import Sql, struct
from factmill.model import ARGUMENT_RELATIONS, OBJECT_RELATIONS, SUBJECT_RELATIONS
from factmill.sources.outputs import KeyedTable

FACT_KEY = [
    "subject_entity",
    "subject_name",
    "verb_lemma",
    "object_entity",
    "object_name",
]


def extract_entity_actions(articles: DataFrame, *keep_cols: str) -> DataFrame:
    """Return each article's distinct subject-verb-object triples between named entities.

    The output columns are ``keep_cols``, the ``FACT_KEY`` columns and ``negated``.
    """

    def argument_entities(relations: Sequence[str]) -> Sql:
        entities = each(
            f"filter(leaving, edge -> {has_any_relation(*relations)})",
            "edge -> get(named, edge.dep)",
        )
        return sorted_distinct(f"array_compact({entities})")

    action = struct(
        subject_entity="subject.entity",
        subject_name="subject.name",
        verb_lemma="s.tokens[leaving[0].gov].lemma",
        object_entity="object.entity",
        object_name="object.name",
        negated="negated",
    )
    verb_actions = let(
        negated="array_contains(leaving.reln, 'neg')",
        then=cartesian_product(
            subject=argument_entities(SUBJECT_RELATIONS),
            object=argument_entities(OBJECT_RELATIONS),
            then=action,
        ),
    )
    edges_by_verb = group_by_governor(
        valid_edges("s.tokens", "s.edges", has_any_relation(*ARGUMENT_RELATIONS, "neg"))
    )
    sentence_actions = let(
        named=names_by_token("s.tokens"),
        then=flat_map(edges_by_verb, f"leaving -> {verb_actions}"),
    )
    return articles.select(
        *keep_cols,
        F.inline(
            F.expr(sorted_distinct(flat_map("sentences", f"s -> {sentence_actions}")))
        ),
    )


def aggregate_facts(articles: DataFrame) -> DataFrame:
    """Return each non-negated fact with its article count and its earliest and latest publication times."""
    return (
        extract_entity_actions(articles, "published_at")
        .filter("verb_lemma IS NOT NULL AND NOT negated")
        .groupBy(*FACT_KEY)
        .agg(
            F.count("*").alias("n_articles"),
            F.min("published_at").alias("first_seen"),
            F.max("published_at").alias("last_seen"),
        )
    )


class FactTable:
    """Fact table built from incremental article loads. Load numbers must increase and loads must not share articles."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, FACT_KEY)

    def read(self) -> DataFrame:
        """Return the current table, with one row per fact."""
        return self._table.read()

    def merge(self, articles: DataFrame, load: int) -> None:
        """Upsert the facts from one load. Idempotent: merging the same load again is a no-op."""
        committed_loads = [commit.number for commit in self._table.commits()]
        if load in committed_loads:
            return
        facts = aggregate_facts(articles)
        if committed_loads:
            if load < committed_loads[-1]:
                raise ValueError(
                    f"Load {load} cannot be merged after load {committed_loads[-1]}."
                )
            facts = (
                facts.alias("new")
                .join(self.read().alias("old"), FACT_KEY, "left")
                .selectExpr(
                    *FACT_KEY,
                    "new.n_articles + coalesce(old.n_articles, 0) AS n_articles",
                    "least(new.first_seen, old.first_seen) AS first_seen",
                    "greatest(new.last_seen, old.last_seen) AS last_seen",
                )
            )
        self._table.upsert(facts, load)
