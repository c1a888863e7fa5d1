"""Built-in extraction queries over the input tables."""

from pyspark.sql import DataFrame, SparkSession

from factmill.annotation.queries import load_rule_annotator
from factmill.annotation.views import publish_flat_tables
from factmill.model import ENTITY_TYPES, Layer
from factmill.operators.base import AnnotationExtractor
from factmill.operators.entities import EntityExtractor
from factmill.operators.graph_pattern import GraphPatternExtractor
from factmill.operators.graph_tables import match_flat_tables
from factmill.operators.patterns import GraphPattern
from factmill.operators.relations import (
    TRIPLE_COLUMNS,
    RelationPatternExtractor,
    VerbRelationExtractor,
)
from factmill.operators.token_pattern import TokenPatternExtractor
from factmill.plans.workspace import new_folder_path
from factmill.sources.inputs import read_articles, read_documents, read_table
from factmill.sources.outputs import overwrite_and_read

ACTION_PATTERN = "{}=verb >/nsubj|agent/ {}=subject >/dobj/ {}=object"


def _extract_from_articles(
    spark: SparkSession, data_dir: str, extractor: AnnotationExtractor, *columns: str
) -> DataFrame:
    matches_df = extractor(read_articles(spark, data_dir, extractor.layers))
    return matches_df.select(
        "article_id", *(columns or extractor.details + extractor.results)
    )


def article_entity_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every token tagged with one of the seven entity types from the parsed articles."""
    extractor = EntityExtractor(
        ENTITY_TYPES,
        False,
        details=["sentence_idx", "token_idx", "entity", "match_pos"],
    )
    columns = ["sentence_idx", "token_idx", "outlet", "entity", "match", "match_pos"]
    return _extract_from_articles(spark, data_dir, extractor, *columns)


def article_entity_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent entity tokens in the parsed articles into spans such as full names, amounts and dates."""
    span_cols = ["full_match", "n_tokens", "begin_char", "end_char"]
    extractor = EntityExtractor(
        ENTITY_TYPES,
        True,
        join="first_last",
        details=["entity", "match_pos", *span_cols],
    )
    return _extract_from_articles(
        spark, data_dir, extractor, "entity", "match_pos", "match", *span_cols
    )


def graph_named_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every governor-subject pair with its relation label."""
    pattern = "{}=governor >/.*subj|agent/=reln {}=dependent"
    return _extract_from_articles(
        spark, data_dir, GraphPatternExtractor(pattern, details=["sentence_idx"])
    )


def graph_optional_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract people who visited, reached or toured a place, with the location and time if present."""
    pattern = (
        "{lemma:/visit|reach|tour/} >/nsubj/ {ner:PERSON}=visitor ?>/dobj/ {ner:LOCATION}=place "
        "?>/tmod|prep_on|prep_at/=link {ner:/DATE|TIME/}=moment"
    )
    return _extract_from_articles(
        spark, data_dir, GraphPatternExtractor(pattern, details=["sentence_idx"])
    )


def graph_nested_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the donor, gift and optional recipient of intended donations, excluding negated statements."""
    pattern = (
        "{lemma:/plan|hope|want|decide/;pos:/VB|VBG|VBP|VBZ/} !>/neg/ {} >/nsubj/ {}=donor "
        ">/xcomp/ ({lemma:donate} >/dobj/ {}=gift ?>/prep_to/ {}=recipient)"
    )
    return _extract_from_articles(
        spark, data_dir, GraphPatternExtractor(pattern, details=["sentence_idx"])
    )


def graph_ancestor_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract locations at any depth in reported speech, with the speaker and any amounts mentioned."""
    pattern = (
        "{ner:LOCATION} </dobj|prep_.*/=link {}=governor "
        "<< ({lemma:say} >/nsubj/ {}=speaker ?>>/dobj|nsubjpass/ {ner:MONEY}=amount)"
    )
    return _extract_from_articles(
        spark, data_dir, GraphPatternExtractor(pattern, details=["sentence_idx"])
    )


def graph_table_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write flat token and edge tables, then extract the actor, partner and object of joint actions from them."""
    pattern = GraphPattern.parse(
        "{} >/nsubj|agent/ ({ner:/PERSON|ORGANIZATION/}=actor >/conj_and/ {}=partner) >/nsubj|agent/ {}=partner "
        "!>/neg/ {} ?>/dobj|nsubjpass/ {}=object"
    )
    tables = publish_flat_tables(
        read_articles(spark, data_dir, Layer.ALL),
        new_folder_path(spark, "flat-annotations"),
    )
    return match_flat_tables(pattern, *tables)


def relations_all_verbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract triples for every verb with a subject and an object, and register the temp view ``verb_relations``."""
    triples_df = _extract_from_articles(
        spark,
        data_dir,
        RelationPatternExtractor(ACTION_PATTERN, details=["sentence_idx"]),
    )
    triples_df.createOrReplaceTempView("verb_relations")
    return spark.table("verb_relations")


def relations_by_verb_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract distinct triples per article for donate, give, send and say, including passives and indirect objects."""
    return _extract_from_articles(
        spark,
        data_dir,
        VerbRelationExtractor(["donate", "give", "send", "say"], details=["lemma"]),
    )


def token_pattern_optional_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract monetary amounts, with the recipient if present."""
    pattern = "([ner:MONEY]+) (?:[lemma:to] ([ner:/ORGANIZATION|LOCATION/]+))?"
    return _extract_from_articles(
        spark, data_dir, TokenPatternExtractor(pattern, details=["match_pos"])
    )


def token_pattern_repeated_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lists of locations, capturing the first and last item."""
    pattern = "([ner:LOCATION]+) (?:[word:/,|and/] ([ner:LOCATION]+))+"
    return _extract_from_articles(
        spark, data_dir, TokenPatternExtractor(pattern, details=["match_pos"])
    )


def token_pattern_counted_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the donor, quantity and goods of donations, allowing a few intervening tokens."""
    pattern = (
        "([ner:/PERSON|ORGANIZATION/]+) []{0,2} [lemma:/donate|give|send|offer/ & pos:/VBD|VBN|VBP|VBZ/] []{0,3} "
        "([ner:NUMBER]) ([pos:/JJ|NN|NNS/ & ner:/O|MISC/]{1,3})"
    )
    return _extract_from_articles(
        spark, data_dir, TokenPatternExtractor(pattern, details=["match_pos"])
    )


def token_pattern_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the donor and gift in active voice (groups 1 and 2) or passive voice (groups 4 and 3)."""
    donor = "([ner:/PERSON|ORGANIZATION/]+)"
    gift = "([ner:MONEY]+ | [ner:NUMBER] [pos:/JJ|NNS?/]+)"
    pattern = f"(?:{donor} []? [lemma:donate] {gift} | {gift} [lemma:be] [lemma:donate] [lemma:by] {donor})"
    return _extract_from_articles(
        spark, data_dir, TokenPatternExtractor(pattern, details=["match_pos"])
    )


def document_relations_by_verb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate long raw documents, then write and return the triples for the verb 'be'."""
    triples_df = VerbRelationExtractor("be")(
        read_documents(spark, data_dir),
        annotations=load_rule_annotator(spark, data_dir),
    )
    return overwrite_and_read(
        triples_df.select("doc_id", "source", *TRIPLE_COLUMNS),
        new_folder_path(spark, "document-relations"),
    )
