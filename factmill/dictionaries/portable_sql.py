"""DuckDB SQL equivalents of the built-in dictionary reports."""

from factmill.portable_sql import ARTICLE_PARTS, DICTIONARY_PARTS

DICTIONARY_ENTRY_USAGE = f"""
WITH {DICTIONARY_PARTS}
SELECT entity, entry, n_listed, count(post_id) AS n_posts, count(DISTINCT username) AS n_users,
       coalesce(sum(len(string_split(text, entry)) - 1), 0)::BIGINT AS n_occurrences, max(posted_at) AS last_posted_at
FROM listed_term LEFT JOIN post ON contains(text, entry)
GROUP BY ALL
"""

DICTIONARY_NESTED_ENTRIES = f"""
WITH {DICTIONARY_PARTS}
SELECT entity, i.entry AS inner_entry, o.entry AS outer_entry, (strpos(o.entry, i.entry) - 1)::INT AS begin_char
FROM listed_term i JOIN listed_term o USING (entity)
WHERE i.entry <> o.entry AND contains(o.entry, i.entry)
"""

DICTIONARY_CANDIDATES = f"""
WITH {DICTIONARY_PARTS}, {ARTICLE_PARTS}
SELECT entity, name, count(*) AS n_mentions, count(DISTINCT article_id) AS n_articles,
       count(DISTINCT outlet) AS n_outlets, min(article_id) AS example_article_id
FROM mention
ANTI JOIN (SELECT entity, entry AS name FROM listed UNION FROM watched_term) USING (entity, name)
GROUP BY ALL
HAVING n_articles >= 2
"""

DICTIONARY_HIT_PRECISION = f"""
WITH {DICTIONARY_PARTS}, {ARTICLE_PARTS}
SELECT entity, entry, count(a.article_id) AS n_hits, count(r.article_id) AS n_confirmed,
       count(r.article_id) / nullif(count(a.article_id), 0) AS confirmed_share
FROM watched_term
LEFT JOIN (FROM parsed_articles WHERE sentences IS NOT NULL) a ON contains(text, entry)
LEFT JOIN (SELECT DISTINCT article_id, entity, name AS entry FROM run) r USING (article_id, entity, entry)
GROUP BY ALL
"""

MISSPELLED_NAMES = f"""
WITH {DICTIONARY_PARTS}, {ARTICLE_PARTS},
unlisted AS (
    SELECT entity, name, count(*) AS n_mentions FROM mention
    ANTI JOIN (SELECT entity, entry AS name FROM listed) USING (entity, name)
    WHERE length(name) >= 6 GROUP BY ALL
)
SELECT entity, name, entry, n_mentions, count(*) OVER (PARTITION BY entity, name) AS n_candidates
FROM unlisted JOIN listed_term USING (entity)
WHERE CASE length(name) - length(entry)
    WHEN 1 THEN list_contains([name[:k - 1] || name[k + 1:] FOR k IN range(1, length(name) + 1)], entry)
    WHEN -1 THEN list_contains([entry[:k - 1] || entry[k + 1:] FOR k IN range(1, length(entry) + 1)], name)
    WHEN 0 THEN list_contains([name[:k - 1] || entry[k] || name[k + 1:] FOR k IN range(1, length(name) + 1)], entry)
END
"""

SIMILAR_ENTRIES = f"""
WITH {DICTIONARY_PARTS},
gram_set AS (
    SELECT entity, entry, list_distinct([lower(entry)[k:k + 2] FOR k IN range(1, length(entry) - 1)]) AS grams
    FROM listed_term
),
gram AS (SELECT entity, entry, len(grams) AS size, unnest(grams) AS gram FROM gram_set)
SELECT entity, a.entry AS entry_a, b.entry AS entry_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM gram a JOIN gram b USING (entity, gram)
WHERE a.entry < b.entry
GROUP BY entity, a.entry, b.entry, a.size, b.size
HAVING similarity >= 0.7
"""
