"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

The optimizer follows McMahan et al., "Ad click prediction: a view from the trenches" (2013). It uses per-coordinate
learning rates, and L1 regularization keeps a weight at exactly zero until enough documents support it, so the model
is sparse.

In each epoch, all shards train in parallel from the broadcast weights. Each produces a quadratic approximation of its
loss: a slope and a curvature per coordinate. Spark sums these by bucket, so gradients for a rare feature accumulate
across shards, while shards that correct the same error also sum their curvatures, which prevents overshooting. Only
nonzero weights are collected to the driver.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factmill.llm.tables import (
    freeing_shuffles,
    deduplicate_by_id,
    limit_arrow_batch_size,
)
from factmill.llm.words import (
    GOLDEN_GAMMA,
    ALPHANUMERIC_TRANSLATION,
    Words,
    rebatch_by_text_size,
)
from factmill.plans.workspace import scratch_folder, scratch_steps, written

# Maximum text bytes and examples per training mini-batch, and text bytes per scoring batch.
_MINI_BATCH, _MINI_BATCH_ROWS = 2**14, 64
_SCORING_BATCH_BYTES = 2**17

# Gradient statistics are quantized to integers so that their sums do not depend on aggregation order.
_QUANTIZATION_STEP = 1 / 16
_GRADIENT_STATS_SCHEMA = pa.schema(
    [("bucket", pa.int32()), ("slope", pa.int64()), ("curvature", pa.int64())]
)
_GRADIENT_STATS_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class Features:
    """Hashed binary text features: words, word stems, and word pairs separated by up to ``skip`` words.

    Unigrams and pairs are hashed into separate ranges of ``2 ** bits`` buckets, so the many pairs in a long text cannot
    collide with a predictive word. A stem is the first ``stem_bytes`` of a word. One extra bucket holds the intercept.
    """

    bits: int = 21
    skip: int = 1
    stem_bytes: int = 5

    def __post_init__(self):
        if not 1 <= self.bits <= 24:
            raise ValueError(
                "bits must be from 1 to 24, which bounds the size of a model."
            )

    @property
    def size(self) -> int:
        """The number of buckets."""
        return 2 * 2**self.bits + 1

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct feature buckets, concatenated, and the bucket count per text."""
        words = Words(pc.utf8_lower(texts), ALPHANUMERIC_TRANSLATION)
        text_keys = np.arange(len(texts), dtype=np.uint64) << np.uint64(32)
        word_text_keys = np.repeat(text_keys, words.counts)
        hashes = words.hashes()
        shift = np.uint64(64 - self.bits)
        keys = [
            text_keys + np.uint64(self.size - 1),
            word_text_keys + (hashes >> shift),
        ]
        keys.append(word_text_keys + (words.hashes(self.stem_bytes) >> shift))
        for distance in range(1, self.skip + 2):
            pair_buckets = (
                (hashes[:-distance] + np.uint64(distance)) * GOLDEN_GAMMA
                + hashes[distance:]
            ) >> shift
            same_text = word_text_keys[:-distance] == word_text_keys[distance:]
            keys.append(
                (word_text_keys[distance:] + pair_buckets + np.uint64(2**self.bits))[
                    same_text
                ]
            )
        keys = np.sort(np.concatenate(keys))
        keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
        return keys.view(np.int64) & (2**32 - 1), np.diff(
            np.searchsorted(keys, text_keys), append=len(keys)
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with per-coordinate learning rate ``alpha / (beta + sqrt(n))``, where ``n`` sums squared gradients.

    Gradient noise grows with the number of shards, so when they are merged, each raises a coordinate's L1 threshold
    by ``l1_growth`` times its own ``sqrt(n)``.
    """

    alpha: float = 1.5
    beta: float = 1.5
    l1: float = 3.0
    l2: float = 0.0
    l1_growth: float = 0.5

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights from the optimizer state."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def start_at(self, weights: np.ndarray) -> np.ndarray:
        """Return the initial ``z`` that yields ``weights`` when ``n`` is 0."""
        return (
            -weights * (self.beta / self.alpha + self.l2) - np.sign(weights) * self.l1
        )

    def merged_weight(self, slope: Column, curvature: Column) -> Column:
        """Compute the weight from the ``z`` deltas and ``sqrt(n)`` values summed over shards and epochs."""
        excess = F.greatest(
            F.abs(slope) - self.l1 - self.l1_growth * curvature, F.lit(0.0)
        )
        return (
            -F.signum(slope) * excess / ((self.beta + curvature) / self.alpha + self.l2)
        )

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        buckets: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        prior: float,
    ) -> None:
        """Update ``z`` and ``n`` in place from one mini-batch. ``prior`` is a fixed offset to every text's log odds."""
        unique_buckets, inverse = np.unique(buckets, return_inverse=True)
        old_z = z[unique_buckets]
        old_n = n[unique_buckets]
        weights = self.weights(old_z, old_n)
        errors = _predict_probabilities(weights[inverse], counts, prior) - labels
        gradient = np.bincount(inverse, np.repeat(errors, counts))
        n[unique_buckets] = new_n = old_n + gradient**2
        z[unique_buckets] = (
            old_z + gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )


def _predict_probabilities(
    weights: np.ndarray, counts: np.ndarray, prior: float = 0.0
) -> np.ndarray:
    margins = prior + np.add.reduceat(
        weights, np.cumsum(counts) - counts, dtype=np.float64
    )
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of nonzero weights. It holds at most ``features.size`` of them, so it is safe to broadcast."""

    features: Features
    buckets: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame, output: str = "score") -> DataFrame:
        """Add an ``output`` column with the probability that each row's full ``text`` is toxic.

        Null or empty text is scored using only the intercept.
        """
        features = self.features
        weights_bc = docs.sparkSession.sparkContext.broadcast(
            (self.buckets, self.weights)
        )

        @F.arrow_udf("double")
        def score_toxicity(texts: pa.Array) -> pa.Array:
            dense_weights = np.zeros(features.size, np.float32)
            scores = [np.empty(0)]
            dense_weights.put(*weights_bc.value)
            for batch in rebatch_by_text_size(
                pa.table({"text": texts}).to_batches(), _SCORING_BATCH_BYTES
            ):
                buckets, counts = features.of(batch["text"])
                scores.append(_predict_probabilities(dense_weights[buckets], counts))
            return pa.array(np.concatenate(scores))

        return limit_arrow_batch_size(docs).withColumn(output, score_toxicity("text"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table."""
        row = asdict(self.features) | {"buckets": self.buckets, "weights": self.weights}
        spark.createDataFrame(pa.Table.from_pylist([row])).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by :meth:`save`."""
        row = spark.read.parquet(path).first().asDict()
        buckets = np.array(row.pop("buckets"), np.int64)
        weights = np.array(row.pop("weights"))
        return cls(Features(**row), buckets, weights)


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample distinct (text, ``label``) pairs, each with one ``doc_id`` and a deterministic sampling hash, ``draw``."""
    labelled = texts.select("doc_id", F.xxhash64("text").alias("content")).join(
        labels.select("doc_id", F.col("label").cast("int")).filter("label IN (0, 1)"),
        "doc_id",
    )
    deduplicated = labelled.groupBy(
        F.xxhash64("content", "label").alias("draw"), "label"
    ).agg(F.min("doc_id").alias("doc_id"))
    return written(deduplicated.orderBy("draw").limit(max_examples))


def _train_epoch(
    examples: DataFrame, model: ToxicityModel, learner: Ftrl, prior: float
) -> DataFrame:
    """Train each shard for one pass in ``draw`` order and return its gradient statistics per bucket."""
    features = model.features
    weights_bc = examples.sparkSession.sparkContext.broadcast(
        (model.buckets, model.weights)
    )

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (buckets, weights), (z, n) = weights_bc.value, np.zeros((2, features.size))
        z[buckets] = learner.start_at(weights)
        for batch in rebatch_by_text_size(
            batches, _MINI_BATCH, _MINI_BATCH // _MINI_BATCH_ROWS
        ):
            learner.learn(
                z, n, *features.of(batch["text"]), batch["label"].to_numpy(), prior
            )
        z[buckets] -= learner.start_at(weights)
        for start in range(0, features.size, _GRADIENT_STATS_BATCH_SIZE):
            updated = start + np.flatnonzero(
                np.rint(
                    z[start : start + _GRADIENT_STATS_BATCH_SIZE] / _QUANTIZATION_STEP
                )
            )
            yield pa.record_batch(
                [
                    updated,
                    *np.rint(
                        [
                            z[updated] / _QUANTIZATION_STEP,
                            np.sqrt(n[updated]) / _QUANTIZATION_STEP,
                        ]
                    ),
                ],
                schema=_GRADIENT_STATS_SCHEMA,
            )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.filter(pc.field("shard") == shard_id)
            for batch in batches
            for shard_id in batch["shard"].unique()
        )
        for _, shard_batches in itertools.groupby(
            chunks, lambda chunk: chunk["shard"][0]
        ):
            yield from train_shard(shard_batches)

    return limit_arrow_batch_size(examples).mapInArrow(
        train_partition, "bucket int, slope long, curvature long"
    )


def _write_shards(examples: DataFrame, n_shards: int, folder: str) -> DataFrame:
    """Write the examples by ``shard``, sorted by ``draw``. Each shard is one row group, so readers cannot split it."""
    sharded = examples.withColumn(
        "shard", F.pmod("draw", n_shards).cast("int")
    ).repartitionById(n_shards, "shard")
    sorted_examples = sharded.sortWithinPartitions("draw").select(
        "shard", "text", "label"
    )
    sorted_examples.write.option("parquet.block.size", 2**31 - 1).parquet(folder)
    return examples.sparkSession.read.schema(sorted_examples.schema).parquet(folder)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    features: Features = Features(),
    learner: Ftrl = Ftrl(),
    epochs: int = 4,
    max_examples: int = 200_000,
    examples_per_shard: int = 2_500,
) -> ToxicityModel:
    """Train a model on the ``docs`` (``doc_id``, ``text``) labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Other labels (including null), extra columns and rows with a null id are ignored. Null text is treated as empty,
    and examples are deduplicated by text and label. Larger training sets are downsampled by hash to ``max_examples``.
    If there are no examples, every score is 0.5.
    """
    spark = docs.sparkSession
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    with freeing_shuffles(spark), scratch_steps(spark), scratch_folder(
        spark, "examples"
    ) as folder:
        sampled = _sample_examples(texts, labels, max_examples)
        n_examples, n_toxic = sampled.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        n_shards = max(1, math.ceil(n_examples / examples_per_shard))
        examples = _write_shards(
            texts.join(F.broadcast(sampled), "doc_id"), n_shards, folder
        )
        # Learn the intercept as an offset from the label log odds, so L1 shrinks it toward that prior instead of 0.
        prior = math.log((n_toxic + 1) / (n_examples - n_toxic + 1))

        model, state = ToxicityModel(features, np.empty(0, np.int64), np.empty(0)), None
        weight = learner.merged_weight(
            F.col("slope") * _QUANTIZATION_STEP, F.col("curvature") * _QUANTIZATION_STEP
        )
        for _ in range(epochs):
            gradient_stats = _train_epoch(examples, model, learner, prior)
            gradient_stats = (
                gradient_stats if state is None else gradient_stats.union(state)
            )
            state = written(
                gradient_stats.groupBy("bucket")
                .sum("slope", "curvature")
                .toDF(*gradient_stats.columns)
            )
            nonzero_weights = (
                state.select("bucket", weight.alias("weight"))
                .filter("weight != 0")
                .toArrow()
                .sort_by("bucket")
            )
            model = ToxicityModel(
                features, *(column.to_numpy() for column in nonzero_weights.columns)
            )

    is_intercept = model.buckets == features.size - 1
    buckets = np.append(model.buckets[~is_intercept], features.size - 1)
    weights = np.append(
        model.weights[~is_intercept], prior + model.weights[is_intercept].sum()
    )
    return ToxicityModel(features, buckets, weights)
