"""Pipeline stages from raw documents to training tokens, with the settings used by the built-in jobs.

Each stage takes ``(spark, docs, data_dir)``. All but the last return rows of ``docs`` with the schema preserved. Extra
columns may have any name, including names a stage uses internally. Empty input produces empty output.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factmill.llm.decontamination import detect_contamination
from factmill.llm.mixing import (
    apply_mix,
    plan_mix,
    assign_round_robin_weights,
    word_counts,
)
from factmill.llm.near_duplicates import drop_near_duplicates
from factmill.llm.phrase_index import PhraseIndex
from factmill.llm.tables import deduplicate_by_id, read_corpus_table, anti_join
from factmill.llm.token_files import TokenFiles
from factmill.llm.toxicity import ToxicityModel, train_toxicity
from factmill.plans.workspace import new_folder_path, scratch_folder, written

TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MAX_COPIES = 2
TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 0


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity classifier on the labelled documents, excluding the holdout split."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity(docs, labels.selectExpr("doc_id", "toxic AS label"))


def compute_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Index the documents and search for benchmark passages. The index is larger than the texts, so it is discarded."""
    with scratch_folder(spark, "phrase-index") as folder:
        return written(
            detect_contamination(
                PhraseIndex.build(docs, folder),
                read_corpus_table(spark, data_dir, "benchmark"),
            )
        )


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Compute the number of copies of each document in the training mix."""
    doc_sizes = word_counts(docs)
    return plan_mix(
        doc_sizes,
        assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS),
        MIX_SCALE,
        MAX_COPIES,
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out toxic rows, regardless of id, using a classifier trained on the labelled ``documents`` table.

    Null or empty text is scored by the intercept alone, so it is kept unless most labelled documents are toxic.
    """
    model = train_toxicity_model(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    scored = model.score(docs.select("text", F.struct("*").alias("row")))
    return scored.filter(F.col("score") < TOXICITY_THRESHOLD).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Documents with no words are all kept.

    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by id and drop documents that contain a benchmark passage. Documents with no words are kept."""
    docs = deduplicate_by_id(docs)
    return anti_join(
        docs,
        compute_benchmark_overlap(spark, docs, data_dir)
        .filter("contaminated")
        .select("doc_id"),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return zero, one or two copies of each document, according to the mix plan.

    Null or empty text has size 0 and gets only the whole copies that every document in its source receives. A null
    source is treated as a regular source. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    docs = deduplicate_by_id(docs)
    return apply_mix(docs, build_mix_plan(docs))


def write_tokens(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write all rows to token files, read them back, and return each row's ``start``, ``n_tokens`` and ``ids_crc32``.

    Files are written to ``folder`` (by default a new directory in the shared folder), whose path is returned in the
    ``folder`` column. ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable. Null or empty text is
    encoded as just the end-of-text token, and duplicate rows are all written.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_files = TokenFiles.write(
        docs, folder or new_folder_path(spark, "tokens"), tokenizer_path, END_ID
    )
    return token_files.documents().select(
        "doc_id",
        "start",
        "n_tokens",
        F.crc32("ids").alias("ids_crc32"),
        F.lit(token_files.folder).alias("folder"),
    )
