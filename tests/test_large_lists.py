"""Tests for dictionaries and word lists that are too large to broadcast. All entries are synthetic."""

import random
import time
import zlib

import pyarrow as pa
import pytest

from factmill.dictionaries.matching import EntryMatcher
from factmill.plans.key_store import KeyStore
from factmill.plans.sizing import SizeLimit
from factmill.sources.files import qualify_path
from tests.support import assert_same_rows, collect_rows


def test_matches_entries_of_any_length_at_any_offset(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aab é😀", k=length)) for length in range(120)] + [
        None
    ]
    entries = {
        text[i : i + rng.randint(1, 80)]
        for text in texts[1:-1]
        for i in range(0, len(text), 7)
    }
    entries |= {
        "".join(rng.choices("aab é😀", k=length % 14 + 1)) for length in range(2000)
    }
    matcher = EntryMatcher(
        spark.createDataFrame(zip(entries), ["entry"]), limit=SizeLimit(rows=1, bytes=1)
    )
    expected = [
        (text, entry, text.index(entry))
        for text in texts[:-1]
        for entry in entries
        if entry in text
    ]
    assert_same_rows(
        matcher.match(spark.createDataFrame(zip(texts), "text string")), expected
    )


def test_matching_million_entries_scales_linearly_with_text_length(spark):
    def make_entry(entry_id):
        return ["Port ", "Société ", "", "Q"][
            entry_id % 4
        ] + f"{zlib.crc32(b'%d' % entry_id):X}"[: 4 + entry_id % 5]

    entry_expr = "array('Port ', 'Société ', '', 'Q')[id % 4] || left(hex(crc32(string(id))), int(4 + id % 5)) AS entry"
    matcher = EntryMatcher(spark.range(1_000_000).selectExpr("id", entry_expr))
    ids_by_entry, rng = {}, random.Random(1)
    for entry_id in range(1_000_000):
        ids_by_entry.setdefault(make_entry(entry_id), []).append(entry_id)
    text = " said that ".join(
        make_entry(rng.randrange(2_000_000)) for _ in range(50_000)
    )
    assert matcher.joins and len(text) > 1_000_000

    def run_timed_match(text):
        text_df = spark.createDataFrame([(text,)], ["text"])
        start_time = time.perf_counter()
        return (
            collect_rows(matcher.match(text_df).select("id", "begin_char")),
            time.perf_counter() - start_time,
        )

    first_offset_by_id = {}
    for begin in reversed(range(len(text))):
        for end in (
            range(begin + 1, begin + 17)
            if text[begin] <= "Z" and text[begin] != " "
            else ()
        ):
            first_offset_by_id.update(
                dict.fromkeys(ids_by_entry.get(text[begin:end], ()), begin)
            )
    (_, prefix_seconds), (rows, full_text_seconds) = run_timed_match(
        text[: len(text) // 8]
    ), run_timed_match(text)
    assert_same_rows(rows, first_offset_by_id.items())
    assert full_text_seconds < 16 * prefix_seconds


def _make_lookup_df(spark, count):
    return spark.range(count).selectExpr(
        "'word ' || id AS key", "struct(id, string(-id) AS name) AS value"
    )


def test_bytes_read_for_small_batch_grow_sublinearly_with_store_size(spark, tmp_path):
    keys = pa.array(["word 7", None, "word 70000", "unlisted", "word 7"])
    bytes_read = {}
    for count in (100_000, 1_000_000):
        store = KeyStore.write(
            _make_lookup_df(spark, count), str(tmp_path / str(count))
        )
        assert [value and value["id"] for value in store.get(keys).to_pylist()] == [
            7,
            None,
            70_000,
            None,
            7,
        ]
        bytes_read[count] = store.bytes_read
        store.get(keys)
        assert store.bytes_read == bytes_read[count]
    bytes_on_disk = sum(
        file.stat().st_size for file in (tmp_path / "1000000").rglob("*.parquet")
    )
    assert (
        bytes_read[1_000_000] < 2 * bytes_read[100_000]
        and bytes_read[1_000_000] < bytes_on_disk / 20
    )


@pytest.mark.parametrize("count", [0, 40])
def test_lookup_handles_hash_collisions_single_row_blocks_and_full_cache(
    spark, tmp_path, count
):
    # The first two keys have the same CRC-32 hash.
    values_by_key = dict(
        zip(
            ["plumless", "buckeroo", "", "é😀", *map(str, range(36))][:count],
            range(count),
        )
    )
    lookup_df = spark.createDataFrame(
        [*values_by_key.items(), (None, -1)], "key string, value int"
    )
    KeyStore.write(lookup_df, str(tmp_path), rows_per_block=1)
    store = KeyStore(qualify_path(spark, str(tmp_path)), pa.int32(), cache_bytes=100)
    keys = [*values_by_key, "other", None]
    for _ in range(2):
        assert store.get(pa.array(keys)).to_pylist() == [
            values_by_key.get(key) for key in keys
        ]
