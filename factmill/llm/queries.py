"""Predefined corpus jobs. Each processes a whole table and returns one row per document, page or neighbour."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factmill.llm import stages
from factmill.llm.near_duplicates import near_duplicate_groups
from factmill.llm.personal_data import IDENTIFIER_RULES, sanitize
from factmill.llm.resampling import NgramFeatures, resample
from factmill.llm.secret_ledger import GENERIC_RULES, SecretLedger
from factmill.llm.spans import Rule
from factmill.llm.style_tree import extract_main_text
from factmill.llm.tables import read_corpus_table
from factmill.llm.vector_index import VectorIndex
from factmill.plans.workspace import new_folder_path


def _span_summary_columns(spans_col: str, rules: Sequence[Rule]) -> list[Column]:
    """Build columns for the span count per rule, a digest of those spans, and all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return [
        *(
            F.size(filter_by_kind(rule.kind)).cast("long").alias(f"n_{rule.kind}")
            for rule in rules
        ),
        F.sha2(format_spans(filter_by_kind(*(rule.kind for rule in rules))), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col(spans_col)).alias("spans"),
    ]


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity classifier on 80% of the labels and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = stages.train_toxicity_model(spark, docs, data_dir).score(
        docs.select("doc_id", "text")
    )
    predicted = (F.col("score") >= stages.TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        stages.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, then read them back and summarise each one."""
    return stages.write_tokens(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    ).drop("folder")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the documents for secrets using a new ledger, processing each distinct text once."""
    ledger = SecretLedger(spark, new_folder_path(spark, "secret-ledger"))
    report = ledger.scan(read_corpus_table(spark, data_dir, "documents"), ["doc_id"])
    return report.select("doc_id", *_span_summary_columns("findings", GENERIC_RULES))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the ten nearest neighbours, excluding itself, of each id divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter("vec_id % 100 = 0").selectExpr(
        "vec_id AS query_id", "embedding"
    )
    index = VectorIndex.build(vectors, new_folder_path(spark, "vector-index"))
    return index.search(queries, k=10, exclude_own=True).withColumnRenamed(
        "distance", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans of personal identifiers and of terms that could disclose one."""
    redacted = sanitize(read_corpus_table(spark, data_dir, "documents"))
    return redacted.select("doc_id", *_span_summary_columns("spans", IDENTIFIER_RULES))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the source mix."""
    plan = stages.build_mix_plan(read_corpus_table(spark, data_dir, "documents"))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark passages and summarise the matching items."""
    overlap = stages.compute_benchmark_overlap(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    joined_item_ids = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    n_items = F.size("item_ids").cast("long")
    digest = F.sha2(joined_item_ids, 256)
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items.alias("n_items"),
        digest.alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight every document by unigram similarity to the benchmark, and sample 10% of those with at least 20 words."""
    docs, target = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    resampled = resample(
        docs,
        target,
        percent=10,
        features=NgramFeatures(longest=1),
        min_words=20,
        seed=2024,
    )
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")
