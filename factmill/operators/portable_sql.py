"""DuckDB SQL equivalents of the built-in extraction queries."""

from factmill.model import ENTITY_TYPES, OBJECT_RELATIONS, SUBJECT_RELATIONS
from factmill.portable_sql import ARTICLE_PARTS, DICTIONARY_PARTS

_ARTICLE_RUNS = f"""
numbered AS (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY sentence_idx, i) AS n FROM token),
article_run AS (
    SELECT article_id, ner AS entity,
           (row_number() OVER (PARTITION BY article_id, ner ORDER BY min(n)) - 1)::INT AS match_pos,
           if(count(*) = 1, min(word), arg_min(word, n) || ' ' || arg_max(word, n)) AS match,
           string_agg(word, ' ' ORDER BY n) AS full_match, count(*)::INT AS n_tokens,
           arg_min(begin_char, n) AS begin_char, arg_max(end_char, n) AS end_char
    FROM (
        SELECT *, n - row_number() OVER (PARTITION BY article_id, ner ORDER BY n) AS island
        FROM numbered WHERE ner IN {ENTITY_TYPES}
    )
    GROUP BY article_id, ner, island
)
"""

ARTICLE_ENTITY_TOKENS = f"""
WITH {ARTICLE_PARTS}
SELECT article_id, sentence_idx, i AS token_idx, outlet, ner AS entity, word AS match,
       (row_number() OVER (PARTITION BY article_id, ner ORDER BY sentence_idx, i) - 1)::INT AS match_pos
FROM token JOIN parsed_articles USING (article_id)
WHERE ner IN {ENTITY_TYPES}
"""

ARTICLE_ENTITY_RUNS = f"WITH {ARTICLE_PARTS}, {_ARTICLE_RUNS} SELECT * FROM article_run"

GRAPH_NAMED_RELATIONS = f"""
WITH {ARTICLE_PARTS}
SELECT article_id, sentence_idx, gov_word AS match, gov_word AS governor, reln, dep_word AS dependent
FROM edge WHERE regexp_full_match(reln, '.*subj|agent')
"""

GRAPH_OPTIONAL_RELATIONS = f"""
WITH {ARTICLE_PARTS}
SELECT article_id, sentence_idx, v.gov_word AS match, v.dep_word AS visitor, p.dep_word AS place,
       m.reln AS link, m.dep_word AS moment
FROM (FROM edge WHERE gov_lemma IN ('visit', 'reach', 'tour') AND reln = 'nsubj' AND dep_ner = 'PERSON') v
LEFT JOIN (FROM edge WHERE reln = 'dobj' AND dep_ner = 'LOCATION') p USING (article_id, sentence_idx, gov)
LEFT JOIN (FROM edge WHERE reln IN ('tmod', 'prep_on', 'prep_at') AND dep_ner IN ('DATE', 'TIME')) m
     USING (article_id, sentence_idx, gov)
"""

PLACES_IN_REPORTED_SPEECH = f"""
WITH RECURSIVE {ARTICLE_PARTS},
below_say AS (
    SELECT article_id, sentence_idx, gov AS say, reln, dep, dep_word, dep_ner FROM edge WHERE gov_lemma = 'say'
    UNION
    SELECT b.article_id, b.sentence_idx, b.say, e.reln, e.dep, e.dep_word, e.dep_ner
    FROM below_say b JOIN edge e ON e.article_id = b.article_id AND e.sentence_idx = b.sentence_idx AND e.gov = b.dep
),
amount AS (
    SELECT DISTINCT article_id, sentence_idx, say, dep, dep_word FROM below_say
    WHERE reln IN ('dobj', 'nsubjpass') AND dep_ner = 'MONEY'
)
SELECT article_id, sentence_idx, p.dep_word AS match, p.reln AS link, p.gov_word AS governor, s.speaker,
       a.dep_word AS amount
FROM (FROM edge WHERE dep_ner = 'LOCATION' AND regexp_full_match(reln, 'dobj|prep_.*')) p
JOIN (SELECT DISTINCT article_id, sentence_idx, say, dep FROM below_say) USING (article_id, sentence_idx, dep)
JOIN (SELECT article_id, sentence_idx, gov AS say, dep_word AS speaker FROM edge WHERE reln = 'nsubj') s
     USING (article_id, sentence_idx, say)
LEFT JOIN amount a USING (article_id, sentence_idx, say)
"""

JOINT_ACTIONS = f"""
WITH {ARTICLE_PARTS},
acting AS (FROM edge WHERE reln IN ('nsubj', 'agent'))
SELECT article_id, sentence_idx, a.gov_word AS match, a.dep_word AS actor, p.dep_word AS partner, o.dep_word AS object
FROM (FROM acting ANTI JOIN (FROM edge WHERE reln = 'neg') USING (article_id, sentence_idx, gov)) a
JOIN acting p USING (article_id, sentence_idx, gov)
LEFT JOIN (FROM edge WHERE reln IN ('dobj', 'nsubjpass')) o USING (article_id, sentence_idx, gov)
WHERE a.dep_ner IN ('PERSON', 'ORGANIZATION') AND EXISTS (
    FROM edge c WHERE c.article_id = a.article_id AND c.sentence_idx = a.sentence_idx
                  AND c.reln = 'conj_and' AND c.gov = a.dep AND c.dep = p.dep
)
"""

RELATIONS_ALL_VERBS = f"""
WITH {ARTICLE_PARTS}
SELECT article_id, sentence_idx, s.dep_word AS subject, o.dep_word AS object, s.gov_word AS verb
FROM edge s JOIN edge o USING (article_id, sentence_idx, gov)
WHERE s.reln IN ('nsubj', 'agent') AND o.reln = 'dobj'
"""

RELATIONS_BY_VERB_LIST = f"""
WITH {ARTICLE_PARTS}
SELECT DISTINCT article_id, gov_lemma AS lemma, s.dep_word AS subject, o.dep_word AS object, gov_word AS verb
FROM (FROM edge WHERE reln IN {SUBJECT_RELATIONS}) s
FULL JOIN (FROM edge WHERE reln IN {OBJECT_RELATIONS}) o USING (article_id, sentence_idx, gov, gov_lemma, gov_word)
WHERE gov_lemma IN ('donate', 'give', 'send', 'say')
"""

CHAINED_EXTRACTORS = f"""
WITH {DICTIONARY_PARTS}, {ARTICLE_PARTS}, {_ARTICLE_RUNS}
SELECT article_id, watch_id, match_pos AS amount_pos, outlet, entry AS organization, full_match AS amount
FROM parsed_articles
JOIN watched w ON w.entity = 'ORGANIZATION' AND contains(text, entry)
JOIN (FROM article_run WHERE entity = 'MONEY') USING (article_id)
"""

WATCHLIST_MATCH = f"""
WITH {DICTIONARY_PARTS}
SELECT posts.*, watch_id, entity, entry AS match FROM posts JOIN watched ON contains(text, entry)
"""

DICTIONARY_LARGE_MATCH = f"""
WITH {DICTIONARY_PARTS}
SELECT post_id, entry_id, entity, entry AS match, (strpos(text, entry) - 1)::INT AS begin_char
FROM posts JOIN listed ON contains(text, entry)
"""
