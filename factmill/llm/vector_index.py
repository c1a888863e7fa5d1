"""Approximate nearest neighbour search by Euclidean distance, using one HNSW graph per shard.

Each distinct vector is assigned to the cell of its nearest centroid (see :mod:`factmill.llm.vector_cells`), and large
cells are hash-partitioned into shards of bounded size. A query probes the shards of its nearest cells, and the results
are merged by exact distance. The number of cells to probe is measured because it depends on the data: clustered vectors
need only a few regardless of index size, while uniformly distributed vectors need most of them.

An index consists of three Parquet tables. ``nodes`` has one row per distinct vector, with its smallest id and its links
for all layers in one flat array. ``copies`` holds the ids of duplicate vectors, and ``cells`` holds the centroids.

Vectors that are null, empty or zero, or that have a null or non-finite component, are ignored. Vectors are compared
only with vectors of the same dimension.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factmill.llm.hnsw import Graph
from factmill.llm.tables import (
    freeing_shuffles,
    deduplicate_by_id,
    prepare_join_side,
    anti_join,
)
from factmill.llm.vector_cells import as_matrix, fit_centroids, nearest_cells
from factmill.llm.words import as_lists, counts_to_offsets
from factmill.plans.skew import skew_join
from factmill.plans.workspace import scratch_steps, written

_NODE_SCHEMA = "cell int, shard int, vec_id long, vector array<double>, node int, level int, links array<int>"
_DUPLICATE_SCHEMA = "vec_id long, copy_id long"
_CELL_SCHEMA = "cell int, size long, shards int, centroid array<double>"
_RESULT_SCHEMA = "query_id long, probe int, vec_id long, distance double"
_TRIAL_QUERIES = 100
_QUERIES_PER_BLOCK = 8192


def _filter_valid_vectors(vectors: DataFrame, id_col: str) -> DataFrame:
    deduplicated = deduplicate_by_id(
        vectors.selectExpr(
            f"bigint({id_col}) AS {id_col}",
            "CAST(embedding AS array<double>) AS vector",
        ),
        id_col,
    )
    # NaN sorts above every number, and array_contains returns null for a missing value if the array contains a null.
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    return deduplicated.filter(
        (max_abs > 0) & (max_abs < np.inf) & ~F.array_contains("vector", np.inf)
    )


def _find_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Map each duplicate's ``copy_id`` to the smallest ``vec_id`` with the same vector, compared by 128-bit hash."""
    hashes = F.xxhash64("vector").alias("high"), F.xxhash64(
        F.size("vector"), F.reverse("vector")
    ).alias("low")
    hashed = written(vectors.select(F.col("vec_id").alias("copy_id"), *hashes))
    groups = hashed.groupBy("high", "low").agg(
        F.min("copy_id").alias("vec_id"), F.count("*").alias("rows")
    )
    members = skew_join(hashed, groups.filter("rows > 1"), ["high", "low"])
    return members.filter("copy_id != vec_id").select("vec_id", "copy_id")


def _link_indices(levels: np.ndarray, links: int) -> list[np.ndarray]:
    """Return the indices of each layer's links within the concatenated link arrays of all nodes."""
    starts = counts_to_offsets((levels + 2) * links)[:-1, None]
    upper_layers = (
        starts[levels >= k] + (k + 1) * links + np.arange(links)
        for k in range(1, levels[0] + 1)
    )
    return [starts + np.arange(2 * links), *upper_layers]


def _build_shard(rows: pa.Table, links: int, beam: int) -> pa.Table:
    rng = np.random.default_rng(len(rows))
    rows = rows.sort_by("vec_id").take(rng.permutation(len(rows)))
    levels = -np.sort(-rng.exponential(1 / np.log(links), len(rows)).astype(np.int32))
    graph = Graph.build(as_matrix(rows["vector"]), levels, links, beam)

    link_offsets = counts_to_offsets((levels + 2) * links)
    flat_links = np.empty(link_offsets[-1], np.int32)
    for indices, layer in zip(_link_indices(levels, links), graph.layers):
        flat_links[indices] = layer
    graph_columns = {
        "node": np.arange(len(rows), dtype=np.int32),
        "level": levels,
        "links": as_lists(flat_links, link_offsets),
    }
    return pa.table(dict(zip(rows.column_names, rows.columns)) | graph_columns)


def _search_shard(
    nodes: pa.Table, shard_queries: pa.Table, k: int, beam: int | None
) -> pa.Table:
    """Return the top ``k`` nodes of one shard for each query, by graph search or by brute force if ``beam`` is None."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(nodes) and len(shard_queries):
        nodes = nodes.sort_by("node")
        query_vectors = as_matrix(shard_queries["vector"])
        vectors = as_matrix(nodes["vector"])
        levels = nodes["level"].to_numpy()
        vec_ids = nodes["vec_id"].to_numpy()
        if beam:
            flat_links = pc.list_flatten(nodes["links"]).to_numpy()
            layers = [
                flat_links[indices]
                for indices in _link_indices(
                    levels, len(flat_links) // np.sum(levels + 2)
                )
            ]
            candidates_per_query = (
                candidates[candidates >= 0]
                for candidates in Graph(vectors, layers).search(
                    query_vectors, max(beam, k)
                )
            )
        else:
            candidates_per_query = [slice(None)] * len(query_vectors)
        for query_idx, (query, candidates) in enumerate(
            zip(query_vectors, candidates_per_query)
        ):
            diffs = vectors[candidates] - query
            ids = vec_ids[candidates]
            distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
            shortlist = np.flatnonzero(
                distances <= np.partition(distances, min(k, len(ids)) - 1)[:k].max()
            )
            top_k = shortlist[np.lexsort((ids[shortlist], distances[shortlist]))[:k]]
            results.append(
                (np.full(len(top_k), query_idx), ids[top_k], distances[top_k])
            )
    query_idx, ids, distances = map(np.concatenate, zip(*results))
    query_keys = shard_queries.select(["query_id", "probe"]).take(query_idx)
    return pa.table(
        [*query_keys.columns, ids, distances],
        ["query_id", "probe", "vec_id", "distance"],
    )


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col).cast("int") - 1))


def _best(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


class VectorIndex:
    """A sharded HNSW index, loaded from the ``path`` that :meth:`build` wrote it to."""

    def __init__(self, spark: SparkSession, path: str):
        self.nodes = spark.read.schema(_NODE_SCHEMA).parquet(f"{path}/nodes")
        self.copies = spark.read.schema(_DUPLICATE_SCHEMA).parquet(f"{path}/copies")
        self.cells = spark.read.schema(_CELL_SCHEMA).parquet(f"{path}/cells")
        self._centroids = (
            self.cells.filter("centroid IS NOT NULL").toArrow().sort_by("cell")
        )

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        path: str,
        shard_size: int = 4096,
        links: int = 16,
        beam: int = 64,
    ) -> "VectorIndex":
        """Index ``vectors`` (``vec_id``, ``embedding``) in shards of about ``shard_size`` distinct vectors.

        ``beam`` is the beam width used to insert a node (HNSW ``efConstruction``), and ``links`` is the number of links
        it creates per layer (``M``). Rows with a null id are dropped, rows are deduplicated by id, and other columns
        are not read. Empty input produces an index that returns no results.
        """
        if not 2 <= links <= beam:
            raise ValueError("links must be at least 2 and at most beam.")

        def build_shard(rows: pa.Table) -> pa.Table:
            return _build_shard(rows, links, beam)

        spark = vectors.sparkSession
        valid_vectors = _filter_valid_vectors(vectors, "vec_id")
        with freeing_shuffles(spark), scratch_steps(spark):
            _find_duplicate_vectors(valid_vectors).write.parquet(f"{path}/copies")
            duplicates = spark.read.schema(_DUPLICATE_SCHEMA).parquet(f"{path}/copies")
            distinct = anti_join(
                valid_vectors, duplicates.selectExpr("copy_id AS vec_id")
            )
            centroids = fit_centroids(distinct, shard_size)
            assigned = distinct.withColumn("cell", nearest_cells(spark, centroids)[0])
            num_shards = F.greatest(F.round(F.count("*") / shard_size), F.lit(1)).cast(
                "int"
            )
            cells = written(
                assigned.groupBy("cell").agg(
                    F.count("*").alias("size"), num_shards.alias("shards")
                )
            )
            shard = F.pmod(F.xxhash64("vec_id"), "shards").cast("int").alias("shard")
            sharded = skew_join(assigned, prepare_join_side(cells), ["cell"]).select(
                "cell", shard, "vec_id", "vector"
            )
            sharded.groupBy("cell", "shard").applyInArrow(
                build_shard, _NODE_SCHEMA
            ).write.parquet(f"{path}/nodes")
            centroids_df = spark.createDataFrame(centroids.select(["cell", "centroid"]))
            cells.join(centroids_df, "cell", "left").write.parquet(f"{path}/cells")
        return cls(spark, path)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        beam: int | None = 128,
        exclude_own: bool = False,
        probes: int | None = None,
        block_size: int = _QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return up to ``k`` approximate nearest neighbours for each of ``queries`` (``query_id``, ``embedding``).

        The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``distance``; ties go to the smaller
        id. Each query searches its ``probes`` nearest cells, which defaults to the result of :meth:`probes_needed`. A
        wider ``beam`` improves recall within each shard, and None scans the shard by brute force. ``exclude_own`` drops
        results whose id equals the query's id.
        """
        probes = probes or self.probes_needed(queries, k + exclude_own)
        nodes = self._nearest_nodes(
            _filter_valid_vectors(queries, "query_id"),
            k + exclude_own,
            beam,
            probes,
            block_size,
        )
        duplicate_rank = F.row_number().over(
            Window.partitionBy("vec_id").orderBy("copy_id")
        )
        top_duplicates = self.copies.withColumn("place", duplicate_rank).filter(
            F.col("place") <= k
        )
        duplicate_ids = top_duplicates.groupBy("vec_id").agg(
            F.collect_list("copy_id").alias("copy_ids")
        )
        candidates = skew_join(nodes, duplicate_ids, ["vec_id"], "left").selectExpr(
            "query_id",
            "explode(array_prepend(coalesce(copy_ids, array()), vec_id)) AS vec_id",
            "distance",
        )
        filtered = (
            candidates.filter("vec_id != query_id") if exclude_own else candidates
        )
        return _best(filtered, k).select("query_id", "rank", "vec_id", "distance")

    def probes_needed(
        self, queries: DataFrame, k: int = 10, target_recall: float = 0.99
    ) -> int:
        """Estimate the minimum number of cells to probe to cover ``target_recall`` of the true ``k`` nearest vectors.

        The estimate comes from a brute-force search for up to 100 of the ``queries``, sampled by the hash of their id.
        """
        if len(self._centroids) < 2:
            return 1
        sample = (
            _filter_valid_vectors(queries, "query_id")
            .orderBy(F.xxhash64("query_id"), "query_id")
            .limit(_TRIAL_QUERIES)
        )
        with freeing_shuffles(queries.sparkSession), scratch_steps(
            queries.sparkSession
        ):
            ground_truth = self._nearest_nodes(
                sample, k, None, len(self._centroids), _QUERIES_PER_BLOCK
            )
            last_probe = ground_truth.agg(
                F.expr(
                    f"percentile_disc({target_recall}) WITHIN GROUP (ORDER BY probe)"
                )
            ).first()[0]
        return int(last_probe or 0) + 1

    def recall(
        self,
        queries: DataFrame,
        k: int = 10,
        beam: int = 128,
        exclude_own: bool = False,
        probes: int | None = None,
    ) -> float | None:
        """Return recall@k measured against a brute-force search, or None if there are no true neighbours."""
        results = self.search(queries, k, beam, exclude_own, probes).select(
            "query_id", "vec_id", F.lit(1).alias("hit")
        )
        ground_truth = self.search(
            queries, k, None, exclude_own, len(self._centroids) or 1
        )
        return (
            ground_truth.join(results, ["query_id", "vec_id"], "left")
            .agg(F.avg(F.coalesce("hit", F.lit(0))))
            .first()[0]
        )

    def _nearest_nodes(
        self, queries: DataFrame, k: int, beam: int | None, probes: int, block_size: int
    ) -> DataFrame:
        """Return the ``k`` nearest distinct vectors found per query. ``probe`` is the 0-based rank of a result's cell.

        The queries routed to a cell are hash-partitioned into blocks, and each block is cogrouped with each shard of
        that cell.
        """
        route = nearest_cells(queries.sparkSession, self._centroids, probes, enough=k)
        routed = written(queries.select("query_id", "vector", route.alias("route")))
        query_cells = routed.select(
            "query_id", "vector", F.posexplode("route").alias("probe", "cell")
        )
        block_counts = query_cells.groupBy("cell").agg(
            F.ceil(F.count("*") / block_size).alias("blocks")
        )
        probed_cells = prepare_join_side(
            written(block_counts.join(self.cells.select("cell", "shards"), "cell"))
        )
        block = F.pmod(F.xxhash64("query_id"), "blocks").cast("int")
        query_side = skew_join(query_cells, probed_cells, ["cell"]).withColumns(
            {"block": block, "shard": _explode_range("shards")}
        )
        node_side = skew_join(
            self.nodes if beam else self.nodes.drop("links"), probed_cells, ["cell"]
        )
        node_side = node_side.withColumn("block", _explode_range("blocks"))

        def search_shard(nodes: pa.Table, shard_queries: pa.Table) -> pa.Table:
            return _search_shard(nodes, shard_queries, k, beam)

        group_keys = "cell", "shard", "block"
        node_side, query_side = (
            side.drop("blocks", "shards").groupBy(*group_keys)
            for side in (node_side, query_side)
        )
        return _best(
            node_side.cogroup(query_side).applyInArrow(search_shard, _RESULT_SCHEMA), k
        )
