"""Built-in annotation jobs."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factmill.annotation.agreement import edge_agreement, entity_agreement
from factmill.annotation.annotator import RuleAnnotator
from factmill.annotation.flat import explode_per_sentence, explode_tokens
from factmill.annotation.gazetteer import Gazetteer
from factmill.annotation.imported import FAULT_COLUMNS, import_annotations
from factmill.annotation.lexicon import Lexicon
from factmill.annotation.search import FilePruningState, SearchableStore, SearchResult
from factmill.annotation.spans import extract_name_spans, extract_numeric_spans
from factmill.annotation.store import AnnotationStore
from factmill.annotation.views import publish_flat_tables, verb_argument_profile
from factmill.annotation.word_lists import (
    derive_gazetteer,
    derive_lexicon,
    find_unknown_words,
)
from factmill.functions.arrays import each, array_length
from factmill.functions.quoting import struct
from factmill.functions.text import split_sentences
from factmill.model import Layer
from factmill.operators.graph_pattern import GraphPatternExtractor
from factmill.operators.relations import VerbRelationExtractor
from factmill.operators.token_pattern import TokenPatternExtractor
from factmill.plans.concurrency import run_in_parallel
from factmill.plans.sizing import ensure_parallelism
from factmill.plans.workspace import new_folder_path
from factmill.sources.inputs import (
    read_articles,
    read_documents,
    read_post_texts,
    read_table,
    table_path,
)
from factmill.sources.outputs import overwrite_and_read

_LOG = logging.getLogger(__name__)

_N_EDGES = f"{array_length('flatten(sentences.edges)')} AS n_edges"
_TAGGED_TEXT = "concat_ws(' ', transform(flatten(sentences.tokens), t -> concat_ws('/', t.word, t.lemma, t.pos, t.ner))) AS tagged"


def load_rule_annotator(spark: SparkSession, data_dir: str) -> RuleAnnotator:
    """Create a rule-based annotator from the gazetteer and lexicon in ``data_dir``. Both are loaded lazily."""
    return RuleAnnotator(
        read_table(spark, data_dir, "gazetteer"), read_table(spark, data_dir, "lexicon")
    )


def document_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split long documents in any language into sentences with offsets."""
    return read_documents(spark, data_dir).select(
        "doc_id", F.inline(F.expr(split_sentences("text")))
    )


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split posts into sentences and tokens with offsets. URLs, handles and numbers remain single tokens."""
    return explode_tokens(
        RuleAnnotator().annotate(
            read_post_texts(spark, data_dir), layers=Layer.OFFSETS
        ),
        "post_id",
    )


def token_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lemma and POS tag of every token in the posts, and whether it is in the lexicon."""
    tokens_df = explode_tokens(
        RuleAnnotator().annotate(read_post_texts(spark, data_dir), layers=Layer.WORDS),
        "post_id",
    )
    return Lexicon(read_table(spark, data_dir, "lexicon")).tag_rows(tokens_df)


def name_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract person, place and organization names from the posts using the gazetteer."""
    gazetteer = Gazetteer(read_table(spark, data_dir, "gazetteer"))
    return extract_name_spans(read_post_texts(spark, data_dir), gazetteer, "post_id")


def numeric_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract monetary amounts, percentages, dates and times from the posts."""
    return extract_numeric_spans(read_post_texts(spark, data_dir), "post_id")


def shallow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each verb in the posts to the nearest nouns on its left and right."""
    annotated_df = load_rule_annotator(spark, data_dir).annotate(
        read_post_texts(spark, data_dir), layers=Layer.EDGES
    )
    edge_struct = struct(
        gov="e.gov",
        dep="e.dep",
        reln="e.reln",
        gov_word="tokens[e.gov].word",
        dep_word="tokens[e.dep].word",
    )
    return explode_per_sentence(
        annotated_df, each("edges", f"e -> {edge_struct}"), "post_id"
    )


def build_store(spark: SparkSession, data_dir: str) -> AnnotationStore:
    store = AnnotationStore(
        spark,
        new_folder_path(spark, "annotations"),
        load_rule_annotator(spark, data_dir),
    )
    store.build(read_table(spark, data_dir, "posts"))
    return store


def annotation_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate all posts once, store them partitioned by day and return a summary of each stored post."""
    count_exprs = [
        f"{array_length('sentences')} AS n_sentences",
        f"{array_length('flatten(sentences.tokens)')} AS n_tokens",
        _N_EDGES,
    ]
    return (
        build_store(spark, data_dir)
        .read()
        .selectExpr("post_id", "received_day", *count_exprs, _TAGGED_TEXT)
    )


def annotation_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store, merge edits and deletions without re-annotating unchanged posts, and summarize each post."""
    store = build_store(spark, data_dir)
    store.merge(read_table(spark, data_dir, "post_revisions"))
    return store.read().selectExpr(
        "post_id", "revision_id", "text", _N_EDGES, _TAGGED_TEXT
    )


def _find_rarest_verb(annotated_df: DataFrame) -> str | None:
    """Return the verb lemma that occurs in the fewest posts, breaking ties lexicographically."""
    verbs_df = (
        explode_tokens(annotated_df, "post_id")
        .filter("startswith(pos, 'VB')")
        .select("lemma", "post_id")
        .distinct()
    )
    rarest_row = verbs_df.groupBy("lemma").count().orderBy("count", "lemma").first()
    return rarest_row and rarest_row.lemma


def annotation_store_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three selective searches with file pruning, before and after merging revisions into the store.

    The number of files read by each search is logged and written to ``searches``, next to the posts table.
    """
    store_path = new_folder_path(spark, "annotations")
    store = SearchableStore(spark, store_path, load_rule_annotator(spark, data_dir))
    store.build(read_table(spark, data_dir, "posts"))
    extractors = {
        "evacuations": GraphPatternExtractor(
            "{lemma:evacuate} >/dobj/ {}=place ?>/nsubj/ {ner:PERSON}=leader"
        ),
        "rents": TokenPatternExtractor("[lemma:rent] []* [lemma:by] ([ner:PERCENT]+)"),
    }
    if (verb := _find_rarest_verb(store.read())) is not None:
        extractors["rare_verb"] = VerbRelationExtractor.of_any_lemma(verb)

    def run_searches(
        phase: str, pruning_state: FilePruningState
    ) -> dict[tuple[str, str], SearchResult]:
        results = run_in_parallel(
            spark,
            *(
                partial(store.search, extractor, pruning_state)
                for extractor in extractors.values()
            ),
        )
        return {(phase, name): result for name, result in zip(extractors, results)}

    initial_state = store.screen(extractors.values())
    results = run_searches("before", initial_state)
    store.merge(read_table(spark, data_dir, "post_revisions"))
    results |= run_searches("after", store.screen(extractors.values(), initial_state))

    scan_stats = [
        (*search_key, result.files_read, result.files_stored)
        for search_key, result in results.items()
    ]
    stats_schema = (
        "phase string, search_name string, files_read long, files_stored long"
    )
    overwrite_and_read(
        spark.createDataFrame(scan_stats, stats_schema).coalesce(1),
        f"{store_path}/searches",
    )
    _LOG.info("Files read and stored, by phase and search: %s", scan_stats)
    match_dfs = (
        result.matches.select(
            F.lit(phase), F.lit(name), "post_id", F.array(*extractors[name].columns)
        )
        for (phase, name), result in results.items()
    )
    return reduce(DataFrame.union, match_dfs).toDF(
        "phase", "search_name", "post_id", "result_values"
    )


def imported_annotation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate externally parsed articles, store the valid ones, quarantine the rest and return their fault counts."""
    articles_df = ensure_parallelism(
        spark.read.parquet(table_path(data_dir, "parsed_articles"))
    )
    valid_df, quarantined_df = import_annotations(
        articles_df, new_folder_path(spark, "imported")
    )
    return valid_df.unionByName(quarantined_df).select(
        "article_id", "n_tokens", *FAULT_COLUMNS, "status"
    )


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the rule-based tagger and the external parser for each entity type."""
    articles_df = read_articles(spark, data_dir, Layer.ENTITIES | Layer.OFFSETS)
    return entity_agreement(articles_df, load_rule_annotator(spark, data_dir))


def shallow_edge_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the shallow rule's recall of the parser's subjects and objects, to judge whether it is sufficient."""
    return edge_agreement(read_articles(spark, data_dir, Layer.LEMMAS | Layer.EDGES))


def derived_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a gazetteer for the rule-based annotator from the names in the parsed articles."""
    return derive_gazetteer(read_articles(spark, data_dir, Layer.ENTITIES))


def derived_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a lexicon for the rule-based annotator from the tokens in the parsed articles."""
    return derive_lexicon(read_articles(spark, data_dir, Layer.LEMMAS))


def lexicon_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring out-of-vocabulary words in the posts, so they can be reviewed and added to the lexicon."""
    return find_unknown_words(
        read_post_texts(spark, data_dir),
        Lexicon(read_table(spark, data_dir, "lexicon")),
    )


def annotation_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``article_tokens`` and ``article_edges`` tables, and profile each verb's arguments in SQL."""
    publish_flat_tables(
        read_articles(spark, data_dir, Layer.ALL),
        new_folder_path(spark, "flat-annotations"),
    )
    return verb_argument_profile(spark)
