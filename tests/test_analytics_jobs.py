"""Test the built-in reports against Python and SQL references, and estimates against exact values."""

import pytest

from factmill.analytics import portable_sql, queries
from factmill.analytics.cooccurrence import cooccurring_names
from factmill.analytics.facts import FactTable
from tests.support import assert_same_rows


def test_cooccurrence_keeps_all_pairs_for_long_name_lists(spark, data):
    pairs = cooccurring_names(data.frame(spark, "parsed_articles"), long_list=3)
    assert_same_rows(pairs, data.sql(portable_sql.ENTITY_COOCCURRENCE))


def test_fact_table_merge_is_idempotent(spark, odd, tmp_path):
    articles = odd.frame(spark, "parsed_articles")
    facts = FactTable(spark, str(tmp_path))
    for load_id in (0, 1, 1, 0, 3):
        facts.merge(
            articles.filter(f"array(0, 1, 3)[pmod(article_id, 3)] = {load_id}"), load_id
        )
    assert_same_rows(facts.read(), odd.sql(portable_sql.ENTITY_FACTS))
    with pytest.raises(ValueError, match="after load 3"):
        facts.merge(articles, 2)
