"""Test the toxicity classifier against the published FTRL update rule and on held-out labels."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from factmill.llm import queries
from factmill.llm.toxicity import Features, Ftrl, ToxicityModel, train_toxicity
from tests.llm.corpus import documents, generate_words
from tests.support import InputTables, assert_same_rows


def test_ftrl_updates_match_per_coordinate_reference():
    learner = Ftrl(alpha=0.3, beta=1.0, l1=0.4, l2=0.2)
    rng = np.random.default_rng(0)
    z, n, expected_z, expected_n = np.zeros((4, 6))
    for _ in range(200):
        active_features = np.flatnonzero(rng.random(6) < 0.6).tolist() or [0]
        label = int(2 in active_features)
        learner.learn(
            z,
            n,
            np.array(active_features),
            np.array([len(active_features)]),
            np.array([label]),
            0.0,
        )
        weights = dict.fromkeys(active_features, 0.0)
        for k in active_features:
            if abs(expected_z[k]) > 0.4:
                weights[k] = (math.copysign(0.4, expected_z[k]) - expected_z[k]) / (
                    (1 + expected_n[k] ** 0.5) / 0.3 + 0.2
                )
        error = 1 / (1 + math.exp(-sum(weights.values()))) - label
        for k, weight in weights.items():
            expected_z[k] += (
                error
                - ((expected_n[k] + error**2) ** 0.5 - expected_n[k] ** 0.5)
                / 0.3
                * weight
            )
            expected_n[k] += error**2
    assert np.allclose(z, expected_z) and np.allclose(n, expected_n)


def test_features_do_not_cross_text_boundaries():
    buckets, counts = Features().of(
        pa.array(["One two, THREE", None, "", "one two three", "stemmed"])
    )
    assert (
        counts.tolist() == [7, 1, 1, 7, 3]
        and buckets[:7].tolist() == buckets[9:16].tolist()
    )


def test_held_out_metrics_meet_thresholds(spark, sample):
    data = InputTables(sample.folder.replace("sf0.01", "sf0.1"))
    rows = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data.folder).collect()
    }
    assert len(rows) == len(data["documents"])
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        for row in rows.values()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in rows.values()
    )
    scored = [
        (rows[row["doc_id"]].score, row["toxic"])
        for row in data["labels"]
        if rows[row["doc_id"]].held_out
    ]
    clean, toxic = (
        np.array([score for score, true_label in scored if true_label == label])
        for label in (0, 1)
    )
    assert (toxic[:, None] > clean).mean() > 0.97
    assert (toxic >= 0.5).mean() > 0.75 and (clean >= 0.5).mean() < 0.01


@pytest.fixture(scope="module")
def insults(spark):
    """Return synthetic documents and labels, toxic only when exactly one word separates "utter" and "turnip"."""
    texts = [
        generate_words(k, 8)
        + ["utter", *generate_words(-k, 1 if k % 3 == 0 else 4), "turnip"]
        for k in range(6000)
    ]
    labels = spark.createDataFrame(
        [(k, int(k % 3 == 0)) for k in range(5000)] + [(5001, None)],
        "doc_id long, label int",
    )
    return documents(spark, map(" ".join, texts)), labels


def test_sharded_training_learns_skip_gram_with_sparse_deterministic_model(
    spark, insults, tmp_path
):
    docs, labels = insults
    model = train_toxicity(docs, labels, max_examples=4500, examples_per_shard=1500)
    retrained = train_toxicity(
        docs.repartition(7),
        labels.union(labels),
        max_examples=4500,
        examples_per_shard=1500,
    )
    assert len(model.weights) < 50 and np.array_equal(model.weights, retrained.weights)

    model.save(spark, str(tmp_path / "model"))
    scored = ToxicityModel.load(spark, str(tmp_path / "model")).score(
        docs.filter("doc_id >= 5000")
    )
    assert scored.columns == docs.columns
    assert scored.filter("(score >= 0.5) != (doc_id % 3 = 0)").isEmpty()

    long_text = (
        " ".join(generate_words(1, 300_000, vocabulary=20)) + " UTTER, ripe turnip"
    )
    edge_case_scores = [
        row.score
        for row in model.score(
            documents(spark, [None, "", (None, long_text)])
        ).collect()
    ]
    assert edge_case_scores[0] == edge_case_scores[1] < 0.5 < edge_case_scores[2]


def test_gradients_accumulate_across_shards(spark):
    # The synthetic insult has eight examples, too few in any one of the ten shards to pass the L1 threshold.
    docs = documents(spark, [f"w{k} turnip" if k < 8 else f"w{k}" for k in range(100)])
    labels = docs.selectExpr("doc_id", "int(doc_id < 8) AS label")
    model = train_toxicity(
        docs, labels, Features(bits=16), epochs=1, examples_per_shard=10
    )
    assert np.isin(
        model.features.of(pa.array(["turnip"]))[0][:-1],
        model.buckets[model.weights > 0],
    ).all()


def _reference_fit(shards, learner, prior, epochs):
    """Fit weights in pure Python. Each shard fits in one mini-batch, so all its examples use its initial weights."""
    weights = Counter()
    slope = Counter()
    curvature = Counter()
    for _ in range(epochs):
        for shard in shards:
            gradient = Counter()
            for buckets, label in shard:
                error = (
                    1 / (1 + math.exp(-prior - sum(weights[k] for k in buckets)))
                    - label
                )
                gradient.update(dict.fromkeys(buckets, error))
            for k, g in gradient.items():
                if delta := round(16 * (g - abs(g) / learner.alpha * weights[k])) / 16:
                    slope[k] += delta
                    curvature[k] += round(16 * abs(g)) / 16
        for k, z in slope.items():
            excess = max(abs(z) - learner.l1 - learner.l1_growth * curvature[k], 0)
            weights[k] = -math.copysign(excess, z) / (
                (learner.beta + curvature[k]) / learner.alpha + learner.l2
            )
    return weights


def test_training_and_scoring_match_python_reference(spark):
    # In this synthetic data, "turnip" and "parsnip" are the insults.
    texts = [
        " ".join(
            [*generate_words(k, 5, 40), *{0: ["turnip"], 1: ["parsnip"]}.get(k % 7, [])]
        )
        for k in range(400)
    ]
    docs = documents(spark, texts)
    features = Features(bits=14)
    learner = Ftrl(l1=1.0, l2=0.1)
    labelled = docs.selectExpr("doc_id", "text", "int(doc_id % 7 < 2) AS label")
    model = train_toxicity(
        docs, labelled, features, learner, epochs=3, examples_per_shard=34
    )

    buckets = [features.of(pa.array([text]))[0].tolist() for text in texts]
    assignments = labelled.selectExpr(
        "doc_id", "label", "pmod(xxhash64(xxhash64(text), label), 12)"
    ).collect()
    shards = [
        [
            (buckets[k], label)
            for k, label, doc_shard in assignments
            if doc_shard == shard
        ]
        for shard in range(12)
    ]
    toxic_count = sum(row.label for row in assignments)
    prior = math.log((toxic_count + 1) / (len(texts) - toxic_count + 1))
    weights = _reference_fit(shards, learner, prior, 3)
    expected = [
        (k, 1 / (1 + math.exp(-prior - sum(weights[b] for b in doc_buckets))))
        for k, doc_buckets in enumerate(buckets)
    ]
    assert len({score for _, score in expected}) > 10
    assert_same_rows(
        model.score(docs).select("doc_id", "score"), expected, tolerance=1e-5
    )


def test_empty_training_set_scores_one_half(insults):
    docs, labels = insults
    model = train_toxicity(docs.limit(0), labels, epochs=1)
    assert {row.score for row in model.score(docs.limit(5)).collect()} == {0.5}
    assert model.score(docs.limit(0)).isEmpty()
