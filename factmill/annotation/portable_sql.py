"""DuckDB SQL equivalents of the built-in jobs that run on imported annotations."""

from factmill.portable_sql import ARTICLE_PARTS

IMPORTED_ANNOTATION_CHECK = f"""
WITH {ARTICLE_PARTS},
counted AS (
    SELECT a.article_id, a.text IS NULL OR a.sentences IS NULL AS unparsed,
        (SELECT count(*) FROM token t WHERE t.article_id = a.article_id)::INT AS n_tokens,
        (SELECT count(*) FROM token t WHERE t.article_id = a.article_id AND (
            begin_char >= 0 AND begin_char <= end_char AND end_char <= length(a.text)
            AND a.text[begin_char + 1:end_char] = word) IS NOT TRUE)::INT AS bad_offsets,
        (SELECT count(*) FROM token t
         WHERE t.article_id = a.article_id AND (lemma IS NULL OR pos IS NULL OR ner IS NULL))::INT AS missing_tags,
        (SELECT count(*) FROM listed_edge e WHERE e.article_id = a.article_id)::INT AS all_edges,
        (SELECT count(*) FROM listed_edge e SEMI JOIN edge USING (article_id, sentence_idx, gov, reln, dep)
         WHERE e.article_id = a.article_id)::INT AS sound_edges,
        (SELECT count(*) FROM edge e WHERE e.article_id = a.article_id)::INT AS distinct_edges,
        (SELECT count(*) FROM sentence s WHERE s.article_id = a.article_id AND edges IS NULL)::INT AS missing_graphs
    FROM parsed_articles a
)
SELECT article_id, n_tokens, bad_offsets, missing_tags, all_edges - sound_edges AS broken_edges,
       sound_edges - distinct_edges AS repeated_edges, missing_graphs,
       CASE WHEN unparsed THEN 'unparsed'
            WHEN bad_offsets + missing_tags + all_edges - distinct_edges + missing_graphs > 0 THEN 'faulty'
            ELSE 'ok' END AS status
FROM counted
"""

VERB_ARGUMENT_PROFILE = f"""
WITH {ARTICLE_PARTS},
argument AS (
    SELECT article_id, gov_lemma AS verb_lemma, reln, coalesce(dep_ner, 'O') AS dependent_type, dep_word,
           count(*) OVER (PARTITION BY gov_lemma, reln, coalesce(dep_ner, 'O'), dep_word) AS n_word
    FROM edge WHERE starts_with(gov_pos, 'VB') AND gov_lemma IS NOT NULL
)
SELECT verb_lemma, reln, dependent_type, count(*) AS n_edges, count(DISTINCT article_id) AS n_articles,
       first(dep_word ORDER BY n_word DESC, dep_word) AS top_word
FROM argument GROUP BY ALL
"""

DERIVED_GAZETTEER = f"""
WITH {ARTICLE_PARTS}
SELECT name AS phrase, entity, count(DISTINCT article_id) AS n_articles,
       count(*) / sum(count(*)) OVER (PARTITION BY name) AS share
FROM mention GROUP BY name, entity
QUALIFY n_articles >= 2 AND share >= 0.8
"""

DERIVED_LEXICON = f"""
WITH {ARTICLE_PARTS}
SELECT lower(word) AS form, lower(lemma) AS lemma, pos, count(*) AS freq
FROM token WHERE lemma IS NOT NULL AND pos NOT IN ('NNP', 'NNPS', 'CD')
GROUP BY ALL
HAVING freq >= 2
"""
