"""Partition the vector space into cells around centroids, so that a search can prune distant cells.

Centroids are fitted with a few k-means iterations on a sample of about 64 vectors per cell. Their total size is capped
at ``MAX_CENTROID_VALUES`` values, which bounds the sample and the broadcast; past that limit, cells get larger instead.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factmill.llm.words import as_lists, counts_to_offsets
from factmill.plans.workspace import written

MAX_CENTROID_VALUES = 2**22

_SAMPLES_PER_CELL = 64
_KMEANS_ITERATIONS = 3
_DISTANCE_BATCH_SIZE = 2**20


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a matrix with one row per vector."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, np.ndarray]]:
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        yield int(dim), np.flatnonzero(dims == dim)


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    origin = np.median(centroids[:_SAMPLES_PER_CELL], axis=0)
    centroids, batch_size, results = (
        centroids - origin,
        max(_DISTANCE_BATCH_SIZE // len(centroids), 1),
        [],
    )
    squared_norms = np.square(centroids).sum(axis=1)
    for start in range(0, len(points), batch_size):
        distances = (
            squared_norms
            - 2 * (points[start : start + batch_size] - origin) @ centroids.T
        )
        top_k = np.argpartition(distances, min(count, len(centroids)) - 1)[:, :count]
        order = np.lexsort((top_k, np.take_along_axis(distances, top_k, axis=1)))
        results.append(np.take_along_axis(top_k, order, axis=1))
    return np.concatenate(results)


def nearest_cells(
    spark: SparkSession, centroids: pa.Table, count: int = 1, enough: int = 0
) -> Column:
    """Return the ``count`` cells nearest to each row's ``vector``, sorted by distance.

    More cells are added as needed until they contain at least ``enough`` vectors in total. ``centroids`` has one row
    per ``cell``, with its ``centroid`` and a ``size`` of at least 1. Vectors whose dimension matches no centroid are
    assigned to a fallback cell whose id is the negated dimension.
    """
    cells = centroids["cell"].to_numpy()
    sizes = centroids["size"].to_numpy()
    centroid_vectors = centroids["centroid"]
    centroids_bc = spark.sparkContext.broadcast(
        {
            dim: (
                cells[indices],
                sizes[indices],
                as_matrix(centroid_vectors.take(indices)),
            )
            for dim, indices in _group_by_dimension(centroid_vectors)
        }
    )

    @F.arrow_udf("array<int>")
    def find_nearest_cells(vectors: pa.Array) -> pa.Array:
        row_indices = [np.empty(0, np.int64)]
        cell_lists = [pa.array([], pa.list_(pa.int32()))]
        for dim, indices in _group_by_dimension(vectors):
            cells, sizes, centroid_matrix = centroids_bc.value.get(
                dim, (np.array([-dim]), np.ones(1), np.zeros((1, dim)))
            )
            nearest = _nearest_centroids(
                as_matrix(vectors.take(indices)), centroid_matrix, max(count, enough)
            )
            is_needed = (np.arange(nearest.shape[1]) < count) | (
                sizes[nearest].cumsum(axis=1) - sizes[nearest] < enough
            )
            cell_lists.append(
                as_lists(
                    cells[nearest[is_needed]].astype(np.int32),
                    counts_to_offsets(is_needed.sum(axis=1)),
                )
            )
            row_indices.append(indices)
        return pa.concat_arrays(cell_lists).take(
            np.argsort(np.concatenate(row_indices))
        )

    return find_nearest_cells("vector")


def _compute_centroids(sample: DataFrame) -> pa.Table:
    values = sample.select("cell", F.posexplode("vector").alias("axis", "value"))
    means = values.groupBy("cell", "axis").agg(
        F.avg("value").alias("mean"), F.count("*").alias("size")
    )
    rows = means.toArrow().sort_by([("cell", "ascending"), ("axis", "ascending")])
    starts = np.flatnonzero(rows["axis"].to_numpy() == 0)
    centroid_vectors = as_lists(rows["mean"].to_numpy(), np.append(starts, len(rows)))
    return (
        rows.select(["cell", "size"])
        .take(starts)
        .append_column("centroid", centroid_vectors)
    )


def fit_centroids(vectors: DataFrame, cell_size: int) -> pa.Table:
    """Cluster ``vectors`` (``vec_id``, ``vector``) into cells of about ``cell_size`` vectors each.

    Returns one row per ``cell`` with its ``centroid`` and its ``size``, the vector count estimated from the sample.
    The result is empty if all vectors fit in a single cell.
    """
    n_vectors, max_dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_cells = min(
        math.ceil(n_vectors / cell_size), MAX_CENTROID_VALUES // (max_dim or 1)
    )
    if n_cells < 2:
        return pa.schema(
            {"cell": pa.int32(), "size": pa.int64(), "centroid": pa.list_(pa.float64())}
        ).empty_table()

    sample_fraction = min(n_cells * _SAMPLES_PER_CELL / n_vectors, 1)
    sample_key = F.pmod(F.xxhash64(F.lit("centroids"), "vec_id"), 2**53) / 2**53
    sample = written(
        vectors.select(sample_key.alias("lot"), "vector").filter(
            F.col("lot") < sample_fraction
        )
    )
    seeds = sample.orderBy("lot").limit(n_cells).toArrow()["vector"]
    centroids = pa.table(
        {"cell": np.arange(len(seeds)), "size": np.ones(len(seeds)), "centroid": seeds}
    )
    for _ in range(_KMEANS_ITERATIONS):
        centroids = _compute_centroids(
            sample.withColumn("cell", nearest_cells(vectors.sparkSession, centroids)[0])
        )
    return centroids.set_column(
        1,
        "size",
        pa.array((centroids["size"].to_numpy() / sample_fraction).astype(np.int64)),
    )
