"""Test the sharded graph index against brute-force nearest neighbor search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from factmill.llm import queries, vector_cells
from factmill.llm.vector_index import VectorIndex
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows


def _table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    )


def _select_query_vectors(vectors):
    return vectors.filter("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id")


def _find_exact_neighbors(vectors):
    for query_id, query in vectors.items():
        if query_id % 100 == 0:
            candidates = [
                (math.dist(query, vec), k)
                for k, vec in vectors.items()
                if k != query_id and len(vec) == len(query)
            ]
            yield from (
                (query_id, rank, k, distance)
                for rank, (distance, k) in enumerate(sorted(candidates)[:10], 1)
            )


def test_recall_across_shards_with_noise_clusters_and_duplicates(spark, tmp_path):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(9000, 48))
    points[1::3] = points[rng.integers(20, size=3000)] + rng.normal(
        scale=0.01, size=(3000, 48)
    )
    points[2::3] = points[2]
    vectors = _table(spark, enumerate(points.tolist()))
    index = VectorIndex.build(vectors, str(tmp_path / "index"), shard_size=3000)
    stats = index.nodes.selectExpr(
        "count(*)", "count(DISTINCT cell)", "max(level)", "min(size(links))"
    ).first()
    assert stats[:2] == (6001, 3) and stats[2] >= 2 and stats[3] == 32
    assert_same_rows(index.copies, ((2, copy_id) for copy_id in range(5, 9000, 3)))

    results = index.search(
        _select_query_vectors(vectors), exclude_own=True, block_size=40
    ).collect()
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in _find_exact_neighbors(
            dict(enumerate(points.tolist()))
        )
    }
    recall = len(expected & {(row.query_id, row.vec_id) for row in results}) / len(
        expected
    )
    assert len(results) == len(expected) and recall >= 0.97
    assert all(
        math.isclose(row.distance, math.dist(points[row.query_id], points[row.vec_id]))
        for row in results
    )
    assert index.recall(
        _select_query_vectors(vectors), exclude_own=True
    ) == pytest.approx(recall)


def _compute_recall(results_df, points):
    expected = set()
    for query_id in range(0, len(points), 100):
        expected |= {
            (query_id, k)
            for k in np.argsort(np.linalg.norm(points - points[query_id], axis=1))[1:11]
        }
    return len(
        expected & {(row.query_id, row.vec_id) for row in results_df.collect()}
    ) / len(expected)


def test_probe_count_stays_bounded_as_clustered_table_grows_tenfold(spark, tmp_path):
    for num_rows in (2000, 20_000):
        rng = np.random.default_rng(num_rows)
        centers = rng.normal(size=(num_rows // 50, 16))
        points = centers[rng.integers(len(centers), size=num_rows)] + rng.normal(
            scale=0.1, size=(num_rows, 16)
        )
        vectors = _table(spark, enumerate(points.tolist()))
        index = VectorIndex.build(
            vectors, str(tmp_path / f"index-{num_rows}"), shard_size=250
        )
        probes = index.probes_needed(_select_query_vectors(vectors))
        assert probes <= 3 and index.cells.count() >= 0.9 * num_rows / 250
        assert (
            _compute_recall(
                index.search(
                    _select_query_vectors(vectors), exclude_own=True, probes=probes
                ),
                points,
            )
            >= 0.97
        )


def test_cells_are_split_into_shards_when_centroid_limit_is_reached(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(vector_cells, "MAX_CENTROID_VALUES", 2 * 8)
    points = np.random.default_rng(1).normal(size=(2000, 8))
    vectors = _table(spark, enumerate(points.tolist()))
    index = VectorIndex.build(vectors, str(tmp_path / "index"), shard_size=200)
    sizes = [
        size for *_, size in index.nodes.groupBy("cell", "shard").count().collect()
    ]
    assert index.cells.count() == 2 and sum(sizes) == 2000 and max(sizes) <= 300
    assert (
        _compute_recall(
            index.search(_select_query_vectors(vectors), exclude_own=True), points
        )
        >= 0.97
    )


def test_nearest_cells_adds_cells_until_min_vector_count_is_reached(spark):
    centroids = pa.table(
        {"cell": [7, 8, 9], "size": [50, 2, 3], "centroid": [[9.0], [1.0], [4.0]]}
    )
    vectors = spark.createDataFrame(
        [(1, [0.0]), (2, [1.0, 1.0]), (3, [8.0])], "k int, vector array<double>"
    )
    cell_cols = (
        vector_cells.nearest_cells(spark, centroids, count, min_vectors)
        for count, min_vectors in ((2, 0), (1, 6))
    )
    results = vectors.coalesce(1).select("k", *cell_cols).collect()
    assert sorted(map(tuple, results)) == [
        (1, [8, 9], [8, 9, 7]),
        (2, [-2], [-2]),
        (3, [7, 9], [7]),
    ]


def test_handles_invalid_vectors_ties_mixed_dimensions_and_empty_input(spark, tmp_path):
    valid = {
        0: [1.0, 0.0],
        5: [1.0, 1.0],
        3: [1.0, -1.0],
        4: [1.0, 0.0],
        6: [3e38, 0.0],
    }
    valid |= {-100: [2.0], 7: [5.0], 100: [1.0] * 3}
    invalid = {
        200: None,
        300: [],
        400: [0.0, -0.0],
        500: [1.0, None],
        600: [1.0, math.nan],
        700: [-math.inf, 1.0],
    }
    vectors = _table(
        spark, [*valid.items(), *invalid.items(), (5, [1.0, 1.0]), (None, [1.0, 0.0])]
    )
    index = VectorIndex.build(vectors, str(tmp_path / "index"))
    assert_same_rows(
        index.search(_select_query_vectors(vectors), exclude_own=True),
        _find_exact_neighbors(valid),
    )
    assert index.search(_select_query_vectors(vectors.limit(0))).isEmpty()
    assert (
        VectorIndex.build(vectors.limit(0), str(tmp_path / "empty"))
        .search(_select_query_vectors(vectors))
        .isEmpty()
    )
