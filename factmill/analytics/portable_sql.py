"""DuckDB SQL equivalents of the built-in reports."""

from factmill.model import OBJECT_RELATIONS, SUBJECT_RELATIONS
from factmill.portable_sql import ARTICLE_PARTS, DICTIONARY_PARTS

_NEGATION_CTE = "negation AS (SELECT DISTINCT article_id, sentence_idx, gov, TRUE AS negated FROM edge WHERE reln = 'neg')"

DAILY_TOP_ENTITIES = f"""
WITH {ARTICLE_PARTS},
counted AS (
    SELECT make_timestamp(epoch_us(published_at))::DATE AS published_day, entity, name,
           count(DISTINCT article_id) AS n_articles, count(*) AS n_mentions
    FROM mention WHERE published_at IS NOT NULL GROUP BY ALL
)
SELECT published_day, entity,
       row_number() OVER (PARTITION BY published_day, entity ORDER BY n_articles DESC, n_mentions DESC, name)::INT
           AS ranking,
       name, n_articles, n_mentions
FROM counted QUALIFY ranking <= 10
"""

ENTITY_COOCCURRENCE = f"""
WITH {ARTICLE_PARTS},
item AS (
    SELECT *, count(*) OVER (PARTITION BY entity, name) AS n
    FROM (SELECT DISTINCT article_id, sentence_idx, entity, name FROM mention)
)
SELECT a.entity AS entity_a, a.name AS name_a, b.entity AS entity_b, b.name AS name_b,
       count(*) AS n_sentences, count(DISTINCT article_id) AS n_articles,
       ln(count(*) * (SELECT count(DISTINCT (article_id, sentence_idx)) FROM item) / (a.n * b.n)) AS pmi
FROM item a JOIN item b USING (article_id, sentence_idx)
WHERE (a.entity, a.name) < (b.entity, b.name)
GROUP BY a.entity, a.name, a.n, b.entity, b.name, b.n
HAVING n_sentences >= 2
"""

ENTITY_CONCORDANCE = f"""
WITH {ARTICLE_PARTS}
SELECT article_id, sentence_idx, first_token, entity, name,
       row_number() OVER (
           PARTITION BY entity, name ORDER BY published_at NULLS LAST, article_id, sentence_idx, first_token
       ) AS mention_no,
       coalesce(array_to_string([t.word FOR t IN tokens IF first_token - t.i BETWEEN 1 AND 5], ' '), '')
           AS left_context,
       coalesce(array_to_string([t.word FOR t IN tokens IF t.i - last_token BETWEEN 1 AND 5], ' '), '')
           AS right_context
FROM mention JOIN sentence USING (article_id, sentence_idx)
"""

PERSON_NAME_RESOLUTION = f"""
WITH {ARTICLE_PARTS}
SELECT article_id, sentence_idx, first_token, name,
       last_value(if(last_token > first_token, name, NULL) IGNORE NULLS) OVER (
           PARTITION BY article_id, lower(last_word) ORDER BY sentence_idx, first_token
       ) AS full_name,
       CASE WHEN last_token > first_token THEN 'full' WHEN full_name IS NULL THEN 'unresolved' ELSE 'resolved' END
           AS status
FROM mention WHERE entity = 'PERSON'
"""

ENTITY_BURSTS = f"""
WITH {DICTIONARY_PARTS},
daily AS (
    SELECT entry AS place, make_timestamp(epoch_us(posted_at))::DATE AS posted_day, count(*) AS n_posts
    FROM watched_mention WHERE entity = 'LOCATION' AND posted_at IS NOT NULL GROUP BY ALL
)
SELECT d.place, d.posted_day, d.n_posts, coalesce(sum(b.n_posts), 0)::BIGINT AS n_before
FROM daily d LEFT JOIN daily b ON b.place = d.place AND d.posted_day - b.posted_day BETWEEN 1 AND 7
GROUP BY ALL
HAVING d.n_posts >= 5 AND 7 * d.n_posts > 3 * n_before
"""

USER_ENTITY_PROFILES = f"""
WITH {DICTIONARY_PARTS},
favourite AS (
    SELECT username, entity, entry, count(*) AS n, count(*) OVER (PARTITION BY username) AS n_terms
    FROM watched_mention GROUP BY username, entity, entry
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY count(*) DESC, entity, entry) = 1
)
SELECT username, count(*) AS n_posts,
       count(*) FILTER (post_id IN (SELECT post_id FROM watched_mention)) AS n_matching,
       coalesce(n_terms, 0) AS n_terms, entity AS top_entity, entry AS top_entry, coalesce(n, 0) AS top_posts
FROM post LEFT JOIN favourite USING (username)
WHERE username IS NOT NULL
GROUP BY ALL
"""

ENTITY_FACTS = f"""
WITH {ARTICLE_PARTS}, {_NEGATION_CTE}
SELECT s.entity AS subject_entity, s.name AS subject_name, s.gov_lemma AS verb_lemma,
       o.entity AS object_entity, o.name AS object_name,
       count(DISTINCT article_id) AS n_articles, min(published_at) AS first_seen, max(published_at) AS last_seen
FROM named_edge s
JOIN named_edge o USING (article_id, sentence_idx, gov)
JOIN parsed_articles USING (article_id)
ANTI JOIN negation USING (article_id, sentence_idx, gov)
WHERE s.reln IN {SUBJECT_RELATIONS} AND o.reln IN {OBJECT_RELATIONS}
  AND s.name IS NOT NULL AND o.name IS NOT NULL AND s.gov_lemma IS NOT NULL
GROUP BY ALL
"""

CASUALTY_REPORTS = f"""
WITH {ARTICLE_PARTS}, {_NEGATION_CTE},
counted AS (
    SELECT *, try_cast(regexp_extract(replace(dep_word, ',', ''), '^[0-9]{{1,9}}$') AS BIGINT) AS n FROM named_edge
),
number AS (
    SELECT article_id, sentence_idx, gov AS dep, arg_min(n, counted.dep) AS n FROM counted WHERE reln = 'num'
    GROUP BY article_id, sentence_idx, gov
),
site AS (
    SELECT article_id, sentence_idx, gov, arg_min(name, dep) AS place FROM named_edge
    WHERE reln IN ('prep_in', 'prep_near') AND dep_ner = 'LOCATION' GROUP BY ALL
)
SELECT DISTINCT article_id, sentence_idx, gov AS verb_idx, dep AS victim_idx, dep_word AS victim,
       coalesce(counted.n, number.n) AS toll, place, coalesce(negated, FALSE) AS negated
FROM counted
LEFT JOIN number USING (article_id, sentence_idx, dep)
LEFT JOIN site USING (article_id, sentence_idx, gov)
LEFT JOIN negation USING (article_id, sentence_idx, gov)
WHERE gov_lemma = 'die' AND regexp_full_match(reln, '.*subj|num.*')
"""

SPEAKER_STATEMENTS = f"""
WITH {ARTICLE_PARTS}, {_NEGATION_CTE},
said AS (
    SELECT article_id, sentence_idx, coalesce(who.name, who.dep_word) AS speaker,
           what.dep AS gov, what.dep_word AS claim
    FROM named_edge who JOIN edge what USING (article_id, sentence_idx, gov)
    WHERE who.gov_lemma = 'say' AND who.reln = 'nsubj' AND what.reln = 'ccomp'
)
SELECT article_id, sentence_idx, speaker, claim, s.dep_word AS subject, o.dep_word AS object,
       coalesce(negated, FALSE) AS negated
FROM said
LEFT JOIN (FROM edge WHERE reln IN ('nsubj', 'agent')) s USING (article_id, sentence_idx, gov)
LEFT JOIN (FROM edge WHERE reln IN ('dobj', 'nsubjpass')) o USING (article_id, sentence_idx, gov)
LEFT JOIN negation USING (article_id, sentence_idx, gov)
"""
