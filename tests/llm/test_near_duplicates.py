"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import itertools

import pytest

from factmill.llm import queries
from factmill.llm.near_duplicates import NearDuplicateConfig, near_duplicate_groups
from tests.llm.corpus import documents, mutate_words, generate_words
from tests.support import assert_same_rows


def _compute_expected_groups(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            hash(tuple(words[i : i + 5]))
            for i in range(max(len(words) - 4, bool(words)))
        }
    group_ids = {doc_id: doc_id for doc_id in shingles}
    for (id_a, shingles_a), (id_b, shingles_b) in itertools.combinations(
        shingles.items(), 2
    ):
        if (
            shingles_a
            and group_ids[id_a] != group_ids[id_b]
            and 7 * len(shingles_a & shingles_b)
            >= 3 * (len(shingles_a) + len(shingles_b))
        ):
            min_group_id, max_group_id = sorted((group_ids[id_a], group_ids[id_b]))
            group_ids = {
                doc_id: min_group_id if group_id == max_group_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id in shingles
    ]


def _assert_groups(spark, texts, config=NearDuplicateConfig()):
    expected = _compute_expected_groups(dict(enumerate(texts)))
    assert_same_rows(near_duplicate_groups(documents(spark, texts), config), expected)
    return sum(is_canonical for *_, is_canonical in expected)


def test_handles_threshold_boundary_transitive_matches_and_edge_case_texts(spark):
    at_threshold = generate_words(1, 404)
    below_threshold = generate_words(2, 404)
    chain_words = generate_words(3, 400)
    long_doc = generate_words(4, 150_000)
    texts = [
        at_threshold,
        at_threshold[:304],
        below_threshold,
        below_threshold[:303],
        *(chain_words[i : i + 200] for i in range(180, -1, -20)),
    ]
    texts = [
        " ".join(words) for words in [*texts, long_doc, mutate_words(long_doc, 5, 900)]
    ]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "a b",
        "a b",
        "x " * 9,
        "x " * 5,
    ]
    assert _assert_groups(spark, texts) == 5 + 11


@pytest.mark.parametrize("short_list", [1, 8])
def test_finds_all_matches_in_long_candidate_lists(spark, short_list):
    """Cover a large, loose cluster of near-duplicates, variants of its outliers, and texts dominated by one passage."""
    original = generate_words(1, 200)
    shared_passage = generate_words(2, 120)
    near_duplicates = [
        mutate_words(original, seed, 1 + seed % 9) for seed in range(150)
    ]
    outlier_variants = [
        mutate_words(words, 1000 + i, 2)
        for i, words in enumerate(near_duplicates[8::9])
    ]
    overlapping_docs = [
        shared_passage + generate_words(100 + i, 5 + i) for i in range(80)
    ]
    texts = [
        " ".join(words)
        for words in [
            *near_duplicates,
            *outlier_variants,
            *overlapping_docs,
            *[original] * 100,
        ]
    ]
    assert (
        30
        < _assert_groups(spark, texts, NearDuplicateConfig(short_list=short_list))
        < 150
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = documents(spark, [(7, "a b"), (7, "a b"), (None, "a b"), (-3, "A b")])
    assert_same_rows(
        near_duplicate_groups(docs_df), [(7, 1, -3, False), (-3, 1, -3, True)]
    )
    assert near_duplicate_groups(docs_df.limit(0)).isEmpty()


def test_similarity_estimate_margin_shrinks_as_sketch_size_grows():
    assert (
        0.4
        < NearDuplicateConfig().least_agreement / 64
        < NearDuplicateConfig(sketch_size=256).least_agreement / 256
        < 0.75
    )
    with pytest.raises(ValueError):
        NearDuplicateConfig(threshold=0)
