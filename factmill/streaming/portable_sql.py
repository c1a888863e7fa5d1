"""DuckDB SQL equivalents of the final outputs of the built-in streaming jobs."""

from factmill.portable_sql import ARTICLE_PARTS, DICTIONARY_PARTS

_HOUR_START = "to_timestamp(floor(epoch(posted_at) / 3600) * 3600)"

MENTION_TOTALS_SQL = f"""
WITH {DICTIONARY_PARTS}
SELECT entity, entry, count(*) AS n_deliveries, count(DISTINCT post_id) AS n_posts, max(posted_at) AS last_posted_at
FROM posts JOIN watched_term ON contains(text, entry)
GROUP BY ALL
"""

HOURLY_MENTIONS_SQL = f"""
WITH {DICTIONARY_PARTS}
SELECT {_HOUR_START} AS hour_start, entity, entry, count(*) AS n_posts
FROM watched_mention
WHERE posted_at BETWEEN received_at - INTERVAL 1 HOUR AND received_at + INTERVAL 1 HOUR
GROUP BY ALL
"""

SLIDING_ALERTS_SQL = f"""
WITH {DICTIONARY_PARTS}
SELECT entry AS place, {_HOUR_START} - to_hours(back) AS window_start, {_HOUR_START} + to_hours(6 - back) AS window_end,
       count(DISTINCT username) AS n_users, count(*) AS n_posts
FROM (SELECT *, unnest(range(6)) AS back FROM watched_mention WHERE entity = 'LOCATION' AND posted_at IS NOT NULL)
GROUP BY ALL
HAVING n_users >= 3
"""

FIRST_MENTIONS_SQL = f"""
WITH {ARTICLE_PARTS}
SELECT *, count(*) OVER (PARTITION BY entity, name) AS n_articles
FROM (SELECT DISTINCT entity, name, article_id, outlet, published_at FROM mention WHERE published_at IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY entity, name ORDER BY published_at, article_id) = 1
"""

MENTION_SESSIONS_SQL = f"""
WITH {DICTIONARY_PARTS},
paused AS (
    SELECT *, posted_at > lag(posted_at) OVER (PARTITION BY username ORDER BY posted_at) + INTERVAL 30 MINUTE AS opens
    FROM watched_mention WHERE username IS NOT NULL AND posted_at IS NOT NULL
)
SELECT username, min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at,
       count(DISTINCT post_id) AS n_posts, count(DISTINCT (entity, entry)) AS n_terms
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY username ORDER BY posted_at) AS session FROM paused)
GROUP BY username, session
"""

POST_ARTICLE_LINKS_SQL = f"""
WITH {DICTIONARY_PARTS},
persons AS (SELECT entry AS person FROM listed_term WHERE entity = 'PERSON'),
in_article AS MATERIALIZED (
    SELECT article_id, published_at, person FROM parsed_articles JOIN persons ON contains(text, person)
),
in_post AS MATERIALIZED (SELECT post_id, posted_at, person FROM post JOIN persons ON contains(text, person))
SELECT article_id, post_id, person, (epoch_us(posted_at) - epoch_us(published_at)) // 1000000 AS delay_seconds
FROM in_article JOIN in_post USING (person)
WHERE posted_at BETWEEN published_at AND published_at + INTERVAL 72 HOUR
"""
