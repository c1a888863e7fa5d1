"""Detect benchmark contamination: training documents that contain passages from a benchmark."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factmill.functions.arrays import between
from factmill.llm.phrase_index import PhraseIndex, split_words
from factmill.plans.skew import skew_join


def benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each item's distinct word n-grams as ``phrase``. Items shorter than ``ngram_size`` yield one phrase."""
    ngram = between("words", "first", f"least(first + {ngram_size}, size(words)) - 1")
    ngrams = f"transform(sequence(0, greatest(size(words) - {ngram_size}, 0)), first -> array_join({ngram}, ' '))"
    items = benchmark.select("item_id", split_words("text").alias("words")).filter(
        "size(words) > 0"
    )
    return items.select("item_id", F.explode(F.expr(ngrams)).alias("phrase")).distinct()


def detect_contamination(
    index: PhraseIndex, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, the sorted matching ``item_ids`` and ``contaminated`` for each indexed document.

    ``n_hit`` counts the words covered by a match of any n-gram from ``benchmark`` (``item_id``, ``text``). ``slop`` is
    the number of inserted words a match may contain. Items without words match nothing, and items with a null id count
    as matches but are omitted from ``item_ids``.
    """
    ngrams = benchmark_ngrams(benchmark, ngram_size)
    matches = index.search(ngrams, slop)

    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("first_word")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_covered_word = F.greatest(
        F.max("last_word").over(preceding_rows), F.col("first_word") - 1
    )
    hit_counts = (
        matches.withColumn(
            "newly_hit", F.greatest(F.col("last_word") - last_covered_word, F.lit(0))
        )
        .groupBy("doc_id")
        .agg(F.sum("newly_hit").alias("n_hit"))
    )
    matched_items = (
        skew_join(matches.select("doc_id", "phrase").distinct(), ngrams, ["phrase"])
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return (
        index.documents()
        .join(hit_counts.join(matched_items, "doc_id"), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            "n_hit IS NOT NULL AS contaminated",
        )
    )
