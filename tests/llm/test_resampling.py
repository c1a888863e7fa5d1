"""Test importance resampling and its n-gram table against a counting-based reference implementation."""

import hashlib
import math
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from factmill.llm import queries
from factmill.llm.ngram_table import NgramTable, xxhash64
from factmill.llm.resampling import (
    ImportanceModel,
    NgramFeatures,
    sample_by_weight,
    resample,
)
from tests.llm.corpus import documents, generate_words
from tests.support import MANY_PARTITIONS_CONF, assert_same_rows, settings

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER_CASE)
    )


def _compute_gumbel_noise(seed, doc_id):
    hash_value = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 2**32)))


def _reference_resample(
    texts, target_texts, percent, max_ngram_length, n_buckets, min_words, seed
):
    def hash_ngrams(text):
        words = _words(text)
        ngrams = (
            " ".join(words[i : i + n])
            for n in range(1, max_ngram_length + 1)
            for i in range(len(words) - n + 1)
        )
        return [zlib.crc32(ngram.encode()) % n_buckets for ngram in ngrams]

    features = {doc_id: hash_ngrams(text) for doc_id, text in texts.items()}
    raw_counts, target_counts = (
        Counter(b for buckets in corpus for b in buckets)
        for corpus in (features.values(), map(hash_ngrams, target_texts))
    )
    raw_total = raw_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * raw_total
                / ((raw_counts[b] + 1) * target_total)
            )
        )
        for b in raw_counts
    }
    weights = {
        doc_id: sum(log_ratios[b] for b in buckets)
        for doc_id, buckets in features.items()
    }
    scores = {
        doc_id: weights[doc_id] + _compute_gumbel_noise(seed, doc_id)
        for doc_id in texts
    }
    ranked_ids = sorted(
        (doc_id for doc_id, text in texts.items() if len(_words(text)) >= min_words),
        key=lambda doc_id: (-scores[doc_id], doc_id),
    )
    ranks = {
        doc_id: rank
        for rank, doc_id in enumerate(ranked_ids[: percent * len(ranked_ids) // 100], 1)
    }
    return [
        (
            doc_id,
            len(features[doc_id]),
            weights[doc_id],
            scores[doc_id],
            ranks.get(doc_id),
        )
        for doc_id in texts
    ]


def test_xxhash64_matches_xxhash_library_across_input_lengths():
    rng = random.Random(0)
    strings = [
        "".join(rng.choices("abc\0é😀", k=length))
        for length in range(70)
        for _ in range(20)
    ]
    assert xxhash64(pa.array(strings)[3:]).tolist() == [
        xxhash.xxh64_intdigest(text.encode()) for text in strings[3:]
    ]


@pytest.mark.parametrize(
    "key_of", [xxhash64, lambda ngrams: np.full(len(ngrams), 2**64 - 1, np.uint64)]
)
def test_each_distinct_ngram_has_one_slot_even_if_all_keys_collide(key_of):
    ngrams = generate_words(1, 3000, vocabulary=300)
    table = NgramTable(pa.array(ngrams), 97, key_of)
    assert (
        len(set(table.slots)) == len(set(ngrams)) == len(set(zip(ngrams, table.slots)))
    )
    counts = Counter(ngrams)
    buckets = [zlib.crc32(ngram.encode()) % 97 for ngram in ngrams]
    assert table.counts[table.slots].tolist() == [counts[ngram] for ngram in ngrams]
    assert table.gather(np.arange(97)).tolist() == buckets
    assert table.bucket_counts().tolist() == np.bincount(buckets, minlength=97).tolist()


@pytest.mark.parametrize(
    "target",
    [[" ".join(generate_words(0, 500, 50)), None, ""], []],
    ids=["target", "empty_target"],
)
def test_trigram_resampling_matches_reference_on_edge_case_rows(spark, target):
    texts = {
        i - 5: " ".join(generate_words(i, i % 40, 50 if i % 4 else 5000))
        for i in range(200)
    }
    edge_cases = [
        None,
        "",
        " .,",
        "ÉA İ_x\tY\0z 😀",
        "x" * 100_000,
        " ".join(generate_words(7, 300_000)),
        texts[30],
        texts[30],
    ]
    texts |= dict(enumerate(edge_cases, 1000))
    docs_df = documents(spark, [*texts.items(), (7, texts[7]), (None, "no id")])
    with settings(spark, MANY_PARTITIONS_CONF):
        sampled_df = resample(
            docs_df,
            documents(spark, target),
            25,
            NgramFeatures(3, 1009),
            min_words=5,
            seed=1,
        )
        assert_same_rows(
            sampled_df.drop("n_words"),
            _reference_resample(texts, target, 25, 3, 1009, 5, 1),
        )


def test_breaks_ties_by_smallest_id_and_handles_empty_input(spark):
    rows = [(i, 20, -_compute_gumbel_noise(0, i)) for i in range(10)]
    sampled_df = sample_by_weight(
        spark.createDataFrame(rows, "doc_id long, n_words long, weight long"), 39
    )
    assert_same_rows(
        sampled_df.select("doc_id", "score", "rank"),
        [(i, 0, i + 1 if i < 3 else None) for i in range(10)],
    )
    assert resample(documents(spark, []), documents(spark, ["a"]), 10).isEmpty()


def test_batches_weighted_with_saved_model_match_full_resample(spark, tmp_path):
    docs_df = documents(
        spark,
        [None, "", *(" ".join(generate_words(i, 10 + i, 300)) for i in range(80))],
    )
    target_df = documents(spark, [" ".join(generate_words(-1, 500, 60))])
    features = NgramFeatures(longest=3, n_buckets=997)
    ImportanceModel.fit(docs_df, target_df, features).save(
        spark, str(tmp_path / "model")
    )
    model = ImportanceModel.load(spark, str(tmp_path / "model"))
    weighted_df = model.weigh(docs_df.filter("doc_id < 40")).union(
        model.weigh(docs_df.filter("doc_id >= 40"))
    )
    expected = resample(docs_df, target_df, 25, features).collect()
    assert (
        any(row.rank for row in expected) and len({row.weight for row in expected}) > 40
    )
    assert_same_rows(sample_by_weight(weighted_df, 25), expected)
