"""Tests for the data shuffled by the near-duplicate entry search. The entries are synthetic."""

from factmill.dictionaries.similarity import _candidate_pairs, _trigram_sets


def test_candidate_pairs_hold_only_integers_and_sketches_lower_bound_trigram_difference(
    spark,
):
    trigram_sets_df = _trigram_sets(
        spark.range(60).selectExpr(
            "'PERSON' AS entity", "'Ana Ruiz ' || id * 37 AS entry"
        )
    )
    trigrams_by_id = {row.id: set(row.grams) for row in trigram_sets_df.collect()}
    pairs = (
        _candidate_pairs(trigram_sets_df, 7, 10, crowded=256).select("a", "b").collect()
    )
    assert pairs and all(isinstance(value, int) for a, b in pairs for value in (*a, *b))
    assert all(
        ((a.sketch ^ b.sketch) % 2**64).bit_count()
        <= len(trigrams_by_id[a.id] ^ trigrams_by_id[b.id])
        for a, b in pairs
    )
