"""Test the annotators, the annotation store and the import of external annotations. All texts are synthetic."""

import pytest
from pyspark.sql import functions as F

from factmill import (
    GraphPatternExtractor,
    InvalidCall,
    RuleAnnotator,
    VerbRelationExtractor,
)
from factmill.annotation.imported import import_annotations
from factmill.annotation.store import DAY_COLUMN, AnnotationStore
from factmill.plans.sizing import SizeLimit
from factmill.sources.inputs import SCHEMAS, stream_table
from tests import brute_force
from tests.odd_tables import START_TIME
from tests.support import assert_same_rows, get_executed_plan, collect_rows


@pytest.fixture(scope="module")
def word_lists(spark, odd):
    return odd.frame(spark, "gazetteer"), odd.frame(spark, "lexicon")


@pytest.fixture(scope="module")
def annotator(word_lists):
    return RuleAnnotator(*word_lists)


def test_joined_and_inlined_word_lists_produce_same_annotations(
    spark, odd, word_lists, annotator
):
    posts = odd.frame(spark, "posts")
    joined = RuleAnnotator(*word_lists, limit=SizeLimit(rows=1, bytes=1)).annotate(
        posts
    )
    assert "Join" in get_executed_plan(joined)
    assert_same_rows(joined, annotator.annotate(posts))


def test_annotates_very_long_single_sentence(spark, odd, annotator):
    text = "Ana Ruiz and Elm Trust donated $ 5 million  to 😀 Port Elm " * 1500
    ((sentences,),) = (
        annotator.annotate(spark.createDataFrame([(text,)], ["text"]))
        .select("sentences")
        .collect()
    )
    (actual,), (expected,) = [
        row.asDict(recursive=True) for row in sentences
    ], odd.annotator.annotate(text)
    assert actual["tokens"] == expected["tokens"]
    assert brute_force.get_valid_edges(actual) == brute_force.get_valid_edges(expected)


def test_streaming_extraction_to_file_sink_matches_batch(
    spark, odd, annotator, tmp_path
):
    extractor = VerbRelationExtractor("say")
    writer = extractor(
        stream_table(spark, odd.folder, "posts"), annotations=annotator
    ).writeStream
    query = writer.trigger(availableNow=True).start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "state")
    )
    query.awaitTermination()
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        extractor(odd.frame(spark, "posts"), annotations=annotator),
    )


def test_word_lists_too_large_to_inline_support_stateless_streaming(
    spark, odd, word_lists, annotator, tmp_path
):
    filler = spark.range(200_000)
    gazetteer = word_lists[0].union(
        filler.selectExpr("'Name' || id || ' Filler'", "'PERSON'")
    )
    large_annotator = RuleAnnotator(
        gazetteer,
        word_lists[1].union(filler.selectExpr("'form' || id", "'lemma'", "'NN'", "id")),
    )
    extractor = GraphPatternExtractor(
        "{lemma:/say|donate/} >/nsubj/ {ner:/PERSON|ORGANIZATION/}=who"
    )
    writer = extractor(
        stream_table(spark, odd.folder, "posts"), annotations=large_annotator
    ).writeStream
    query = writer.trigger(availableNow=True).start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "state")
    )
    query.awaitTermination()
    expected = collect_rows(extractor(odd.frame(spark, "posts"), annotations=annotator))
    assert expected and not query.lastProgress["stateOperators"]
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), expected)


class TestStore:
    @pytest.fixture
    def store(self, spark, odd, annotator, tmp_path):
        annotation_store = AnnotationStore(spark, str(tmp_path / "store"), annotator)
        annotation_store.build(odd.frame(spark, "posts"))
        return annotation_store

    def test_extraction_from_store_matches_extraction_from_raw_text(
        self, spark, odd, annotator, store
    ):
        posts = odd.frame(spark, "posts").distinct()
        extractor = VerbRelationExtractor("donate")
        expected = extractor(posts, annotations=annotator)
        assert_same_rows(extractor(store.read()).select(expected.columns), expected)

    def test_edit_appends_one_row_until_day_partition_is_compacted_or_rebuilt(
        self, spark, odd, store
    ):
        def apply_edit(revision_id):
            store.merge(
                spark.createDataFrame(
                    [(revision_id, 5, START_TIME, "edit", f"Edit {revision_id}")],
                    SCHEMAS["post_revisions"],
                )
            )
            assert collect_rows(store.read().filter("post_id = 5").select("text")) == [
                (f"Edit {revision_id}",)
            ]

        initial_df = store.read()
        for revision_id in (1, 2):
            apply_edit(revision_id)
        assert set(initial_df.inputFiles()) < set(store.read().inputFiles())
        assert store.posts.read().count() == initial_df.count() + 2

        edited_df = store.read()
        store.compact(changed_share=0)
        assert (
            store.posts.read_layers()[1] is None
            and len(store.posts.read(first=3).groupBy(DAY_COLUMN).count().collect())
            == 1
        )
        assert_same_rows(store.read(), edited_df)
        apply_edit(3)
        store.build(odd.frame(spark, "posts"))
        assert_same_rows(store.read(), initial_df)

    def test_revision_merge_is_order_independent_and_idempotent(
        self, spark, odd, annotator, store, tmp_path
    ):
        revisions = odd.frame(spark, "post_revisions")
        store.merge(revisions)
        incremental_store = AnnotationStore(
            spark, str(tmp_path / "piecemeal"), annotator
        )
        incremental_store.build(odd.frame(spark, "posts"))
        for predicate in ("revision_id >= 60", "revision_id < 60"):
            incremental_store.merge(revisions.filter(predicate))
        commits = incremental_store.posts.commits()
        incremental_store.merge(revisions)
        assert incremental_store.posts.commits() == commits
        assert_same_rows(incremental_store.read(), store.read())

        expected_rejected = [
            (
                revision["revision_id"],
                "unknown_kind" if revision["kind"] == "Edit" else "unknown_post",
            )
            for revision in odd["post_revisions"]
            if revision["kind"] == "Edit" or revision["post_id"] >= 300
        ]
        assert_same_rows(
            incremental_store.set_aside.read().select("revision_id", "reason"),
            expected_rejected,
        )


def test_import_quarantines_invalid_articles_and_is_idempotent(spark, odd, tmp_path):
    for _ in range(2):
        accepted, quarantined = import_annotations(
            odd.frame(spark, "parsed_articles"), str(tmp_path)
        )
    assert collect_rows(accepted.select("status").distinct()) == [("ok",)]
    assert_same_rows(
        quarantined.select("status").distinct(), [("faulty",), ("unparsed",)]
    )
    assert_same_rows(
        accepted.union(quarantined).select(*odd["parsed_articles"][0]),
        odd["parsed_articles"],
    )


@pytest.mark.parametrize(
    "sentences", ["text", "transform(sentences, s -> struct(s.idx, s.tokens))"]
)
def test_import_rejects_invalid_annotation_schema(spark, odd, tmp_path, sentences):
    with pytest.raises(InvalidCall, match="sentences"):
        import_annotations(
            odd.frame(spark, "parsed_articles").withColumn(
                "sentences", F.expr(sentences)
            ),
            str(tmp_path),
        )
