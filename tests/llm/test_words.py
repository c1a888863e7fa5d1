"""Test tokenization and rebatching within a task, and deduplication by ID."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factmill.llm import tables
from factmill.llm.tables import deduplicate_by_id
from factmill.llm.words import (
    WHITESPACE_TRANSLATION,
    ALPHANUMERIC_TRANSLATION,
    Words,
    rebatch_by_text_size,
)
from factmill.plans.sizing import SizeLimit
from tests.llm.corpus import documents

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbZ09 \t\n\x0b\x00.-éÉ 😀", max_size=40)
)


@given(
    TEXTS_STRATEGY,
    st.sampled_from(
        [
            (WHITESPACE_TRANSLATION, r"[^\x20\x09-\x0D]+"),
            (ALPHANUMERIC_TRANSLATION, r"[a-z0-9\x80-\U0010ffff]+"),
        ]
    ),
)
@settings(deadline=None)
def test_tokens_match_regex_and_hashes_do_not_collide(texts, translation_and_regex):
    words = Words(
        pa.array(["cut off", *texts], pa.string())[1:], translation_and_regex[0]
    )
    expected = [
        re.findall(translation_and_regex[1], (text or "").encode().lower().decode())
        for text in texts
    ]
    assert words.counts.tolist() == list(map(len, expected))
    tokens = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert tokens == sum(expected, [])
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


@given(TEXTS_STRATEGY, st.integers(1, 9))
@settings(deadline=None)
def test_rebatching_preserves_rows_and_is_independent_of_input_batch_size(
    texts, rows_per_batch
):
    table = pa.table({"text": pa.array(texts, pa.string())})
    from_small_batches, from_single_batch = (
        [
            batch["text"].to_pylist()
            for batch in rebatch_by_text_size(table.to_batches(n), 70)
        ]
        for n in (rows_per_batch, 999)
    )
    assert (
        from_small_batches == from_single_batch and sum(from_small_batches, []) == texts
    )


@pytest.mark.parametrize(
    "limit",
    [tables.SIDE_TABLE_LIMIT, SizeLimit(rows=0, bytes=0)],
    ids=["broadcast", "shuffle"],
)
def test_deduplicate_by_id_is_independent_of_row_order_and_partitioning(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(tables, "SIDE_TABLE_LIMIT", limit)
    docs = documents(
        spark,
        [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (2, None), (None, "d"), (3, None)],
    )
    first, second = (
        sorted(deduplicate_by_id(df).collect())
        for df in (docs, docs.orderBy("text").coalesce(1))
    )
    assert first == second and [row.doc_id for row in first] == [1, 2, 3]
    assert deduplicate_by_id(docs).columns == docs.columns
