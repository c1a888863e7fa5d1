"""Event extraction from dependency graphs, following up to two edges from the verb."""

from pyspark.sql import DataFrame

from factmill.annotation.flat import explode_per_sentence
from factmill.functions.arrays import (
    each,
    flat_map,
    let,
    pad_empty_with_null,
    cartesian_product,
)
from factmill.functions.dependencies import index_by_governor, edges_from, valid_edges
from factmill.functions.mentions import names_by_token
from factmill.functions.quoting import Sql, fully_matches, literal, struct


def _records_per_verb(articles: DataFrame, lemma: str, records: Sql) -> DataFrame:
    """Evaluate ``records`` for each token with the given lemma and explode the results into rows.

    ``records`` is an array expression that may reference the token ``verb`` and the indexes ``outgoing`` and ``named``.
    """
    verb_records = let(
        outgoing=index_by_governor(valid_edges("tokens", "edges")),
        named=names_by_token("tokens"),
        then=flat_map("verbs", f"verb -> {records}"),
    )
    verbs = f"filter(tokens, token -> token.lemma = {literal(lemma)})"
    return explode_per_sentence(
        articles,
        let(verbs=verbs, then=f"if(size(verbs) > 0, {verb_records}, NULL)"),
        "article_id",
    )


def _is_negated(token_idx: Sql) -> Sql:
    return f"size({edges_from('outgoing', token_idx, ['neg'])}) > 0"


def _parse_count_at(token_idx: Sql) -> Sql:
    digits = f"replace(tokens[{token_idx}].word, ',')"
    return f"if({fully_matches(digits, '[0-9]{1,9}')}, bigint({digits}), NULL)"


def extract_casualties(articles: DataFrame) -> DataFrame:
    """Extract victim, death toll and place, with one row per subject or numeric dependent of each form of 'die'."""
    victims = f"filter(get(outgoing, verb.i), edge -> {fully_matches('edge.reln', '.*subj|num.*')}).dep"
    counts = each(
        edges_from("outgoing", "victim", ["num"]),
        f"edge -> {_parse_count_at('edge.dep')}",
    )
    location_edges = edges_from("outgoing", "verb.i", ["prep_in", "prep_near"])
    record = struct(
        verb_idx="verb.i",
        victim_idx="victim",
        victim="tokens[victim].word",
        toll=f"coalesce({_parse_count_at('victim')}, get(array_compact({counts}), 0))",
        place="place",
        negated="negated",
    )
    records = let(
        place=f"get(named, array_min(filter({location_edges}.dep, i -> tokens[i].ner = 'LOCATION'))).name",
        negated=_is_negated("verb.i"),
        then=each(f"array_distinct({victims})", f"victim -> {record}"),
    )
    return _records_per_verb(articles, "die", records)


def statements(articles: DataFrame) -> DataFrame:
    """Extract one row per combination of speaker, claim, claim subject and claim object for each form of 'say'."""
    claim_records = cartesian_product(
        speaker=f"{edges_from('outgoing', 'verb.i', ['nsubj'])}.dep",
        subject=pad_empty_with_null(
            f"{edges_from('outgoing', 'claim', ['nsubj', 'agent'])}.dep"
        ),
        object=pad_empty_with_null(
            f"{edges_from('outgoing', 'claim', ['dobj', 'nsubjpass'])}.dep"
        ),
        then=struct(
            speaker="coalesce(get(named, speaker).name, tokens[speaker].word)",
            claim="tokens[claim].word",
            subject="tokens[subject].word",
            object="tokens[object].word",
            negated="negated",
        ),
    )
    claims = f"{edges_from('outgoing', 'verb.i', ['ccomp'])}.dep"
    records = flat_map(
        claims, f"claim -> {let(negated=_is_negated('claim'), then=claim_records)}"
    )
    return _records_per_verb(articles, "say", records)
