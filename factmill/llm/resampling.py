"""Importance resampling of a raw corpus to match a target distribution.

Implements Xie et al., "Data selection for language models via importance resampling" (2023). Both corpora are
represented as hashed n-gram counts. A document's weight is its log-likelihood ratio under the two distributions.
Adding Gumbel noise and taking the top scores samples without replacement in proportion to the likelihood ratio.

Logarithms are stored as fixed-point integers (thousandths), so sums are order-independent and the sample is
deterministic. The text column is scanned twice and never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factmill.llm.ngram_table import NgramTable
from factmill.llm.tables import deduplicate_by_id, limit_arrow_batch_size
from factmill.llm.words import ALPHANUMERIC_TRANSLATION, Words, rebatch_by_text_size
from factmill.plans.ordering import with_position
from factmill.plans.workspace import written

_FIXED_POINT_SCALE = 1000
_MAX_BUCKETS = 2**22


@dataclass(frozen=True)
class NgramFeatures:
    """Counts of space-joined word n-grams of length 1 to ``longest``, hashed into ``n_buckets`` buckets.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null text has no words.
    """

    longest: int = 2
    n_buckets: int = 10_000

    def __post_init__(self):
        if self.longest < 1 or not 1 <= self.n_buckets <= _MAX_BUCKETS:
            raise ValueError(
                f"longest must be positive, and n_buckets from 1 to {_MAX_BUCKETS}, which bounds a model."
            )

    def of(self, texts: pa.Array) -> tuple[NgramTable, np.ndarray, np.ndarray]:
        """Return the n-gram table, the document index of each n-gram occurrence, and each document's word count."""
        words = Words(texts, ALPHANUMERIC_TRANSLATION)
        unigrams = words.strings()
        doc_indices = np.repeat(np.arange(len(texts)), words.counts)
        candidates = unigrams
        ngrams = [unigrams]
        ngram_doc_indices = [doc_indices]
        for offset in range(1, min(self.longest, len(unigrams))):
            candidates = pc.binary_join_element_wise(
                candidates[:-1], unigrams[offset:], " "
            )
            same_doc = doc_indices[:-offset] == doc_indices[offset:]
            ngrams.append(candidates.filter(same_doc))
            ngram_doc_indices.append(doc_indices[offset:][same_doc])
        return (
            NgramTable(pa.concat_arrays(ngrams), self.n_buckets),
            np.concatenate(ngram_doc_indices),
            words.counts,
        )

    def count(self, docs: DataFrame) -> np.ndarray:
        """Count the features in each bucket over the full ``text`` of every row."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.n_buckets, np.int64)
            for batch in rebatch_by_text_size(batches):
                counts += self.of(batch["text"])[0].bucket_counts()
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        partial = limit_arrow_batch_size(docs.select("text")).mapInArrow(
            count_partition, "bucket long, count long"
        )
        buckets, totals = (
            column.to_numpy()
            for column in partial.groupBy("bucket").sum("count").toArrow().columns
        )
        counts = np.zeros(self.n_buckets, np.int64)
        counts[buckets] = totals
        return counts


@dataclass(frozen=True)
class ImportanceModel:
    """Importance weight model. ``gains`` holds each bucket's target-to-raw log probability ratio, in thousandths."""

    features: NgramFeatures
    gains: np.ndarray

    @classmethod
    def fit(
        cls,
        raw: DataFrame,
        target: DataFrame,
        features: NgramFeatures = NgramFeatures(),
    ) -> "ImportanceModel":
        """Fit the model on all rows of both DataFrames, reading only the ``text`` column.

        Bucket counts use add-one smoothing, so either DataFrame may be empty. Log ratios are rounded down.
        """
        raw_counts, target_counts = (
            (features.count(docs) + 1).tolist() for docs in (raw, target)
        )
        raw_total = float(sum(raw_counts))
        target_total = float(sum(target_counts))
        gains = [
            math.floor(
                _FIXED_POINT_SCALE * math.log(t * raw_total / (r * target_total))
            )
            for r, t in zip(raw_counts, target_counts)
        ]
        return cls(features, np.array(gains, np.int32))

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_words``, ``n_features`` and ``weight`` (the sum of its feature log ratios).

        Only ``doc_id`` and ``text`` are read. Null or empty text has no features and a weight of 0.
        """
        features = self.features
        broadcast_gains = docs.sparkSession.sparkContext.broadcast(self.gains)
        texts = docs.select("doc_id", "text")
        schema = StructType(
            [
                texts.schema["doc_id"],
                *StructType.fromDDL("n_words long, n_features long, weight long"),
            ]
        )

        def compute_partition_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches):
                table, doc_indices, n_words = features.of(batch["text"])
                weights = np.bincount(
                    doc_indices, table.gather(broadcast_gains.value), len(batch)
                ).astype(np.int64)
                n_features = np.bincount(doc_indices, minlength=len(batch))
                yield pa.record_batch(
                    [batch["doc_id"], n_words, n_features, weights], schema.names
                )

        return limit_arrow_batch_size(texts).mapInArrow(
            compute_partition_weights, schema
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row Parquet table, so later documents can be weighted on the same scale."""
        row = asdict(self.features) | {"gains": self.gains}
        spark.createDataFrame(pa.Table.from_pylist([row])).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ImportanceModel":
        """Load a model written by :meth:`save`."""
        row = spark.read.parquet(path).first().asDict()
        gains = np.array(row.pop("gains"), np.int32)
        return cls(NgramFeatures(**row), gains)


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-_FIXED_POINT_SCALE * F.log(-F.log(uniform)))


def sample_by_weight(
    weighted_docs: DataFrame, percent: int, min_words: int = 20, seed: int = 0
) -> DataFrame:
    """Add a ``score`` to each weighted document, and a 1-based ``rank`` that is null unless the document is sampled.

    Samples the top ``percent`` by score (rounded down) of the documents with at least ``min_words`` words. Ties are
    broken by the smaller id. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    scored = deduplicate_by_id(
        written(
            weighted_docs.withColumn("score", F.col("weight") + _gumbel_noise(seed))
        )
    )
    eligible = scored.filter(F.col("n_words") >= min_words).select("doc_id", "score")
    ranked = with_position(eligible, [], [F.desc("score"), "doc_id"], "place")
    sampled = ranked.filter(F.col("place") < eligible.count() * percent // 100)
    return scored.drop("rank").join(
        sampled.selectExpr("doc_id", "place + 1 AS rank"), "doc_id", "left"
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int,
    features: NgramFeatures = NgramFeatures(),
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``target`` (``text``), then weight and sample ``docs``.

    Returns one row per id with ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``; see
    :func:`sample_by_weight`. Before fitting, rows with a null id are dropped and the rest are deduplicated by id. Other
    columns are ignored, regardless of name. Null or empty text has a weight of 0, text is never truncated, and empty
    input returns an empty DataFrame.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    return sample_by_weight(
        ImportanceModel.fit(texts, target, features).weigh(texts),
        percent,
        min_words,
        seed,
    )
