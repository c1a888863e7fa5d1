"""Test per-source target sizes against iterative redistribution, and sampling against inclusion probabilities."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from factmill.llm import queries, stages
from factmill.llm.mixing import apply_mix, plan_mix
from tests.llm.corpus import with_conflicting_columns
from tests.support import MANY_PARTITIONS_CONF, assert_same_rows, settings


def _compute_target_sizes(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while weights:
        size_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            source: 2 * sizes[source]
            for source in weights
            if size_per_weight * weights[source] > 2 * sizes[source]
        }
        targets |= capped_targets or {
            source: size_per_weight * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def _assert_mix(rows, docs):
    sizes = {doc_id: len((text or "").encode().split()) for doc_id, _, text in docs}
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(sizes.items())
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    source_sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in _compute_target_sizes(source_sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row.source_size == source_sizes[source] and math.isclose(row.target, target)
            for row in source_rows
        )
        assert all(
            0 <= row.copies - target // max(source_sizes[source], 1) <= 1
            and row.copies <= 2
            for row in source_rows
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_source_mix_meets_targets_on_sample_data(spark, sample):
    rows = queries.source_mix(spark, sample.folder).collect()
    _assert_mix(
        rows,
        [(doc["doc_id"], doc["source"], doc["text"]) for doc in sample["documents"]],
    )
    assert all(row.taken == row.size * row.copies for row in rows)


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark):
    sources = ["hot", "hot", "hot", "Z", "é", "😀", "～", "", None]
    rows = [(i, sources[i % 9], "a\tb c\n" * (i % 7)) for i in range(600)]
    rows += [
        (700, "blank", None),
        (701, "blank", " "),
        (702, "one", "word " * 200_000),
        (703, "hot", None),
    ]
    docs_df = spark.createDataFrame(
        [*rows, rows[5], (None, "hot", "no id")],
        "doc_id long, source string, text string",
    )
    docs_df = with_conflicting_columns(docs_df)
    plan_df = stages.build_mix_plan(docs_df)
    plan_rows = plan_df.collect()
    _assert_mix(plan_rows, rows)
    with settings(spark, MANY_PARTITIONS_CONF):
        assert_same_rows(stages.build_mix_plan(docs_df.repartition(5)), plan_rows)

    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == +Counter(
        {row.doc_id: row.copies for row in plan_rows}
    )
    assert stages.build_mix_plan(docs_df.limit(0)).isEmpty()


def test_documents_are_sampled_in_proportion_to_their_preference(spark):
    sizes_df = spark.range(12_000).selectExpr(
        "id AS doc_id", "if(id < 8000, 'a', 'unlisted') AS source", "10 AS size"
    )
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("absent", 5.0)], ["source", "weight"]
    )
    plan_df = plan_mix(sizes_df, weights_df, scale=0.2, preference=F.col("doc_id") % 4)
    sampled_counts = Counter(
        row.doc_id % 4 if row.source == "a" else None
        for row in plan_df.filter("copies = 1").collect()
    )
    assert sampled_counts.total() == 2400 and set(sampled_counts) == {1, 2, 3}
    assert all(
        abs(sampled_counts[preference] - 400 * preference) < 60
        for preference in sampled_counts
    )


def test_sample_matches_reference_pareto_sampling(spark):
    sizes_df = spark.range(500).selectExpr(
        "id AS doc_id", "'a' AS source", "1 + id * id % 97 AS size"
    )
    weights_df = spark.createDataFrame([("a", 1.0)], ["source", "weight"])
    docs = sizes_df.selectExpr("doc_id", "size", "xxhash64(doc_id, 7)").collect()
    remaining_budget = 0.4 * sum(doc.size for doc in docs)
    weighted_size = sum(doc.size * math.log1p(doc.size) for doc in docs)

    def compute_odds_ratio(doc):
        uniform = (doc[2] % 2**64 // 2**12 + 0.5) / 2**52
        inclusion_prob = remaining_budget * math.log1p(doc.size) / weighted_size
        return uniform / (1 - uniform) / (inclusion_prob / (1 - inclusion_prob))

    expected, cumulative_size = [], 0
    for doc in sorted(docs, key=compute_odds_ratio):
        expected.append(
            (doc.doc_id, 1 + (cumulative_size + doc.size / 2 <= remaining_budget))
        )
        cumulative_size += doc.size
    assert_same_rows(
        plan_mix(sizes_df, weights_df, scale=1.4, seed=7).select("doc_id", "copies"),
        expected,
    )
