"""Shared CTEs for the DuckDB reference queries that define the expected output of the built-in jobs.

Each package keeps its reference queries in a module of this name, and the tests compare every job with its query. The
queries read the input tables as views of the same names and favour clarity over speed.
"""

from factmill.model import ENTITY_TYPES, NAME_TYPES

DICTIONARY_PARTS = f"""
watched AS (
    SELECT watch_id, upper(entity) AS entity, entry FROM watchlist WHERE upper(entity) IN {ENTITY_TYPES} AND entry <> ''
),
watched_term AS (SELECT DISTINCT entity, entry FROM watched),
listed AS (
    SELECT entry_id, upper(entity) AS entity, entry FROM dictionary_entries
    WHERE upper(entity) IN {ENTITY_TYPES} AND entry <> ''
),
listed_term AS (SELECT entity, entry, count(*) AS n_listed FROM listed GROUP BY ALL),
post AS (SELECT DISTINCT post_id, username, text, posted_at, received_at FROM posts),
watched_mention AS (SELECT * FROM post JOIN watched_term ON contains(text, entry))
"""

ARTICLE_PARTS = f"""
sentence AS (
    SELECT article_id, s.idx AS sentence_idx, s.tokens, s.edges
    FROM (SELECT article_id, unnest(sentences) AS s FROM parsed_articles)
),
token AS (SELECT article_id, sentence_idx, unnest(tokens, recursive := true) FROM sentence),
listed_edge AS (SELECT article_id, sentence_idx, unnest(edges, recursive := true) FROM sentence),
edge AS (
    SELECT DISTINCT e.*, g.word AS gov_word, g.lemma AS gov_lemma, g.pos AS gov_pos,
           d.word AS dep_word, d.lemma AS dep_lemma, d.ner AS dep_ner
    FROM listed_edge e
    JOIN token g ON g.article_id = e.article_id AND g.sentence_idx = e.sentence_idx AND g.i = e.gov
    JOIN token d ON d.article_id = e.article_id AND d.sentence_idx = e.sentence_idx AND d.i = e.dep
    WHERE e.reln IS NOT NULL
),
run AS (
    SELECT article_id, sentence_idx, ner AS entity, string_agg(word, ' ' ORDER BY i) AS name,
           min(i) AS first_token, max(i) AS last_token, arg_max(word, i) AS last_word
    FROM (
        SELECT *, i - row_number() OVER (PARTITION BY article_id, sentence_idx, ner ORDER BY i) AS island
        FROM token WHERE ner IN {ENTITY_TYPES}
    )
    GROUP BY article_id, sentence_idx, ner, island
),
mention AS (
    SELECT run.*, outlet, published_at FROM run JOIN parsed_articles USING (article_id) WHERE entity IN {NAME_TYPES}
),
named_edge AS (
    SELECT e.*, m.entity, m.name FROM edge e
    LEFT JOIN mention m ON m.article_id = e.article_id AND m.sentence_idx = e.sentence_idx
                       AND e.dep BETWEEN m.first_token AND m.last_token
)
"""
