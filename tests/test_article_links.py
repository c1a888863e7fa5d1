"""Test the join inputs for each micro-batch of articles. Names and texts are synthetic."""

from datetime import timedelta
from unittest import mock

from factmill.sources.inputs import read_stream
from factmill.streaming import joins
from tests.odd_tables import START_TIME
from tests.support import assert_same_rows

_INPUT_SCHEMAS = {
    "articles": "article_id long, published_at timestamp, text string",
    "posts": "post_id long, posted_at timestamp, text string",
}


def test_article_is_rejoined_only_for_persons_with_earlier_posts(spark, tmp_path):
    persons = spark.createDataFrame(
        [("PERSON", "Ana"), ("PERSON", "Bo")], ["entity", "entry"]
    )

    def run_batch(**rows_by_table):
        for name, schema in _INPUT_SCHEMAS.items():
            spark.createDataFrame(rows_by_table[name], schema).write.parquet(
                str(tmp_path / name), "append"
            )
        streams = (
            read_stream(spark, str(tmp_path / name), schema)
            for name, schema in _INPUT_SCHEMAS.items()
        )
        with mock.patch.object(joins, "_links", wraps=joins._links) as links_spy:
            job = joins.start_article_links(
                *streams, persons, str(tmp_path / "output")
            ).wait()
        return job.read("links"), links_spy.call_args.args[0].filter(
            "NOT post_is_new"
        ).select("id", "person")

    posted_at = START_TIME + timedelta(seconds=5)
    links, rejoined = run_batch(
        articles=[(1, START_TIME, "Ana and Bo")], posts=[(7, posted_at, "Ana")]
    )
    assert_same_rows(links, [(1, 7, "Ana", 5)])
    assert rejoined.isEmpty()
    links, rejoined = run_batch(
        articles=[(2, START_TIME, "Ana and Bo")], posts=[(8, posted_at, "Bo")]
    )
    assert_same_rows(
        links, [(1, 7, "Ana", 5), (2, 7, "Ana", 5), (1, 8, "Bo", 5), (2, 8, "Bo", 5)]
    )
    assert_same_rows(rejoined, [(2, "Ana")])
