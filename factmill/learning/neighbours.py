"""Approximate nearest-neighbour search for items that occur in similar contexts.

Each item is a vector of its contexts, weighted by informativeness and feature-hashed into a fixed number of dimensions.
Neighbours are found by NN-descent (Dong et al., "Efficient k-nearest neighbor graph construction for generic
similarity measures", 2011): the neighbours of an item are likely to be neighbours of each other. Regardless of input
size, items are compared only within small buckets (the ``circle`` column), so the cost grows linearly. The initial
buckets are ranges of items sorted by random-hyperplane LSH signature; in each iteration, every item forms a bucket with
its nearest forward and reverse neighbours.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factmill.plans.ordering import with_position
from factmill.plans.skew import skew_join
from factmill.plans.workspace import written

_DIMENSIONS = 512
_NUM_HYPERPLANES = 32
_NUM_ORDERINGS = 4


def context_vectors(counts: DataFrame) -> DataFrame:
    """Build a sparse vector (``dimensions``, ``values``) per ``item`` from its ``context`` and ``count`` rows."""
    totals = counts.groupBy("context").agg(F.sum("count").alias("total"))
    # The square root dampens repeated contexts, and dividing by a root of the total down-weights common ones.
    weight = F.sqrt("count") / F.pow("total", 0.125)
    sign = F.when(F.hash("context") < 0, -1).otherwise(1)
    return (
        skew_join(counts, totals, ["context"])
        .groupBy(
            "item", F.pmod(F.xxhash64("context"), F.lit(_DIMENSIONS)).alias("dimension")
        )
        .agg(F.sum((sign * weight * 10**6).cast("long")).alias("value"))
        .groupBy("item")
        .agg(F.collect_list(F.struct("dimension", "value")).alias("parts"))
        .selectExpr("item", "parts.dimension AS dimensions", "parts.value AS values")
    )


def _normalized_matrix(
    dimensions: Sequence[np.ndarray], values: Sequence[np.ndarray]
) -> np.ndarray:
    matrix = np.zeros((len(dimensions), _DIMENSIONS))
    row_indices = np.repeat(np.arange(len(dimensions)), list(map(len, dimensions)))
    matrix[row_indices, np.concatenate(list(dimensions))] = np.concatenate(list(values))
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


def _hyperplane_signatures(dimensions: pd.Series, values: pd.Series) -> pd.Series:
    hyperplanes = np.random.default_rng(0).standard_normal(
        (_DIMENSIONS, _NUM_ORDERINGS * _NUM_HYPERPLANES)
    )
    bits = (_normalized_matrix(dimensions, values) @ hyperplanes > 0).reshape(
        -1, _NUM_ORDERINGS, _NUM_HYPERPLANES
    )
    return pd.Series(list(bits @ (1 << np.arange(_NUM_HYPERPLANES))))


def _initial_buckets(vectors: DataFrame, min_size: int) -> DataFrame:
    """Split each signature ordering into buckets of at least ``min_size`` items, or one bucket if there are fewer."""
    count = vectors.count()
    signatures = F.pandas_udf(_hyperplane_signatures, "array<long>")(
        "dimensions", "values"
    )
    exploded = vectors.select("item", F.posexplode(signatures).alias("order", "sides"))
    ordered = with_position(exploded, ["order"], ["sides", "item"], "k")
    return ordered.selectExpr(
        f"(order, k * {max(count // min_size, 1)} DIV {max(count, 1)}) AS circle",
        "item",
    )


def _top_k_pairs(
    pairs: DataFrame, partition_col: str, tiebreak_col: str, k: int
) -> DataFrame:
    ranking = F.row_number().over(
        Window.partitionBy(partition_col).orderBy(F.desc("similarity"), tiebreak_col)
    )
    return pairs.withColumn("ranking", ranking).where(F.col("ranking") <= k)


def _rebatch_by_bucket(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rebatch rows sorted by ``circle`` so that no bucket is split across batches."""
    carryover = None
    for batch in batches:
        rows = (
            batch
            if carryover is None
            else pd.concat([carryover, batch], ignore_index=True)
        )
        in_last_bucket = rows["circle"] == rows["circle"].iloc[-1]
        carryover = rows[in_last_bucket]
        if not in_last_bucket.all():
            yield rows[~in_last_bucket]
    if carryover is not None:
        yield carryover


def _neighbours_within_buckets(
    buckets: DataFrame, vectors: DataFrame, pool_size: int
) -> DataFrame:
    """For each item, find the ``pool_size`` most similar other items that share a bucket with it.

    Python receives one row per bucket member rather than per bucket, so the batch size bounds the number of vectors.
    """

    def score_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _rebatch_by_bucket(batches):
            bucket_ids, *columns = (
                batch[name].to_numpy()
                for name in ("circle", "item", "dimensions", "values")
            )
            results, boundaries = (
                [],
                np.flatnonzero(bucket_ids[1:] != bucket_ids[:-1]) + 1,
            )
            for items, dimensions, values in zip(
                *(np.split(column, boundaries) for column in columns)
            ):
                matrix = _normalized_matrix(dimensions, values)
                cosines = np.clip((matrix @ matrix.T).round(9), -1, 1)
                np.fill_diagonal(cosines, -np.inf)
                top_idx = np.argsort(-cosines, axis=1, kind="stable")[
                    :, : min(pool_size, len(items) - 1)
                ]
                item_idx = np.repeat(np.arange(len(items)), top_idx.shape[1])
                neighbour_idx = top_idx.ravel()
                results.append(
                    (
                        items[item_idx],
                        items[neighbour_idx],
                        cosines[item_idx, neighbour_idx],
                    )
                )
            yield pd.DataFrame(
                dict(
                    zip(
                        ("item", "neighbour", "similarity"),
                        map(np.concatenate, zip(*results)),
                    )
                )
            )

    members = skew_join(
        buckets.withColumn("circle", F.col("circle").cast("string")), vectors, ["item"]
    )
    partitioned = members.repartition("circle").sortWithinPartitions("circle", "item")
    scored = partitioned.mapInPandas(
        score_pairs, "item string, neighbour string, similarity double"
    )
    pairs = scored.groupBy("item", "neighbour").agg(
        F.max("similarity").alias("similarity")
    )
    return written(_top_k_pairs(pairs, "item", "neighbour", pool_size))


def nearest_neighbours(
    vectors: DataFrame, top_k: int, pool_size: int = 20, iterations: int = 3
) -> DataFrame:
    """Return ``top_k`` rows per ``item``, each with a ``neighbour``, 1-based ``ranking`` and cosine ``similarity``.

    The search is approximate. Recall improves with more ``iterations`` and a larger ``pool_size``, the number of
    candidates kept per item.
    """
    vectors = written(vectors.select("item", "dimensions", "values"))
    pool_size = max(pool_size, top_k)
    graph = _neighbours_within_buckets(
        _initial_buckets(vectors, 2 * pool_size), vectors, pool_size
    )
    for _ in range(iterations):
        # Each item belongs to its own bucket, so it keeps its current neighbours unless closer ones are found.
        forward = graph.selectExpr(
            "item AS circle", "explode(array(item, neighbour)) AS item"
        )
        reverse = _top_k_pairs(graph, "neighbour", "item", pool_size).select(
            "neighbour", "item"
        )
        graph = _neighbours_within_buckets(
            forward.union(reverse).distinct(), vectors, pool_size
        )
    return graph.where(F.col("ranking") <= top_k).select(
        "item", "ranking", "neighbour", "similarity"
    )
