"""Tests for the storage and shuffle cost of annotating with a user-supplied model. The texts are synthetic."""

import pyarrow as pa
from factmill.learning import baseline
from factmill.plans.key_store import KeyStore
from factmill.plans.sizing import SizeLimit
from factmill.sources.files import qualify_path
from tests.support import assert_same_rows, get_executed_plan


def test_large_vocabulary_lookup_does_not_shuffle_texts(spark, tmp_path):
    spark.createDataFrame(
        [("Ana", "PERSON"), ("Lima", "LOCATION")], ["word", "ner"]
    ).write.parquet(f"{tmp_path}/words")
    word_tags = baseline.load_word_tags(
        spark, str(tmp_path), SizeLimit(rows=1, bytes=1)
    )
    texts_df = spark.createDataFrame(zip(["Ana saw Lima"]), ["text"])
    tagged_df = baseline.BaselineAnnotator(
        word_tags, baseline.load_entity_tagger
    ).annotate(texts_df)
    assert_same_rows(
        tagged_df.selectExpr("sentences[0].tokens.ner"),
        [(("PERSON", "O", "LOCATION"),)],
    )
    assert "Exchange" not in get_executed_plan(tagged_df)


def test_vocabulary_larger_than_cache_is_not_fully_reread_per_batch(spark, tmp_path):
    KeyStore.write(
        spark.range(1000).selectExpr("string(id) AS key", "id AS value"),
        str(tmp_path),
        rows_per_block=50,
    )
    store = KeyStore(qualify_path(spark, str(tmp_path)), pa.int64(), 18_000)
    keys = pa.array(map(str, range(1000)))
    store.get(keys)
    full_scan_bytes = store.bytes_read
    assert (
        store.get(keys).to_pylist() == list(range(1000))
        and full_scan_bytes < store.bytes_read < 1.5 * full_scan_bytes
    )
