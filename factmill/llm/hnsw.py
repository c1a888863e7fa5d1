"""Hierarchical navigable small world (HNSW) graph for a single shard of vectors.

See Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using hierarchical navigable small
world graphs" (2016). Nodes are numbered by descending level, so each layer holds a prefix of the nodes and node 0 is
the entry point. A layer's adjacency lists are stored in one fixed-width array, padded with -1. Search is vectorized
across queries, and nodes are inserted in batches that are small relative to the current graph.

Each batch finds its candidate neighbors with one matrix product against the nodes already in the layer. For a shard of
a few thousand nodes this is exact and several times cheaper than graph traversal, so keep shards around that size.
"""

import numpy as np

from factmill.llm.words import concat_ranges

_SEARCH_BATCH_SIZE = 128
_NODE_BATCH_SIZE = 512
_BACK_LINK_BATCH_SIZE = 4


def _take_per_row(values: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return values.take(columns + np.arange(len(values))[:, None] * values.shape[1])


class Graph:
    """An HNSW graph over distinct ``vectors``. ``layers`` holds one adjacency array per layer, bottom layer first."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(
        cls, vectors: np.ndarray, levels: np.ndarray, max_links: int, beam_width: int
    ) -> "Graph":
        """Build a graph from vectors sorted by descending ``levels``. The bottom layer allows ``2 * max_links`` per node."""
        widths = [2 * max_links] + [max_links] * levels[0]
        graph = cls(
            vectors,
            [
                np.full((np.sum(levels >= k), width), -1, np.int32)
                for k, width in enumerate(widths)
            ],
        )
        centered = vectors - np.median(vectors, axis=0)
        half_squared_norms = np.square(centered).sum(axis=1) / 2
        for layer in graph.layers:
            n_inserted = 1
            while n_inserted < len(layer):
                new_nodes = np.arange(
                    n_inserted,
                    min(
                        n_inserted + min(n_inserted // 8 + 1, _NODE_BATCH_SIZE),
                        len(layer),
                    ),
                )
                distance_scores = (
                    half_squared_norms[:n_inserted]
                    - centered[new_nodes] @ centered[:n_inserted].T
                )
                candidates = np.full((len(new_nodes), beam_width), -1, np.int32)
                candidates[:, :n_inserted] = np.argpartition(
                    distance_scores, min(beam_width, n_inserted) - 1
                )[:, :beam_width]
                graph._connect(layer, new_nodes, candidates, max_links)
                n_inserted += len(new_nodes)
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return ``beam_width`` approximate nearest neighbors per query, nearest first and padded with -1."""
        results = []
        for batch in np.split(
            queries, range(_SEARCH_BATCH_SIZE, len(queries), _SEARCH_BATCH_SIZE)
        ):
            entry_points = np.zeros((len(batch), 1), np.int32)
            for layer in self.layers[:0:-1]:
                entry_points = self._walk(layer, batch, entry_points, 1)
            results.append(self._walk(self.layers[0], batch, entry_points, beam_width))
        return np.concatenate(results)

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run best-first search on one layer, expanding the nearest unexpanded node until none remain in the beam."""
        results = np.empty((len(queries), beam_width), np.int32)
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, -1] = True
        active_queries = np.arange(len(queries))
        candidates = entry_points
        nodes = np.full_like(results, -1)
        distances = np.full(results.shape, np.inf)
        is_open = np.zeros(results.shape, bool)
        while len(active_queries):
            is_new = ~visited[active_queries[:, None], candidates]
            query_ids = active_queries[np.nonzero(is_new)[0]]
            node_ids = candidates[is_new]
            visited[query_ids, node_ids] = True
            deltas = self.vectors.take(node_ids, 0)
            new_distances = np.full(candidates.shape, np.inf)
            deltas -= queries.take(query_ids, 0)
            new_distances[is_new] = np.minimum(
                np.einsum("ij,ij->i", deltas, deltas), np.finfo(float).max
            )

            distances = np.hstack((distances, new_distances))
            best = np.argsort(distances, kind="stable")[:, :beam_width]
            nodes = _take_per_row(np.hstack((nodes, candidates)), best)
            is_open = _take_per_row(np.hstack((is_open, is_new)), best)
            is_active = is_open.any(axis=1)
            results[active_queries[~is_active]] = nodes[~is_active]
            active_queries = active_queries[is_active]
            nodes = nodes[is_active]
            distances = _take_per_row(distances, best)[is_active]
            is_open = is_open[is_active]
            nearest_open = np.arange(len(active_queries)), is_open.argmax(axis=1)
            is_open[nearest_open] = False
            candidates = layer[nodes[nearest_open]]
        return results

    def _connect(
        self,
        layer: np.ndarray,
        new_nodes: np.ndarray,
        candidates: np.ndarray,
        max_links: int,
    ) -> None:
        layer[new_nodes, :max_links] = neighbors = self._diverse(
            new_nodes, candidates, max_links
        )
        targets = neighbors[neighbors >= 0]
        sources = new_nodes[np.nonzero(neighbors >= 0)[0]]
        order = np.argsort(targets, kind="stable")
        width = layer.shape[1]
        batch_ids, slots = np.divmod(
            concat_ranges(0, np.unique(targets, return_counts=True)[1]),
            _BACK_LINK_BATCH_SIZE,
        )
        for batch_id in range(batch_ids.max() + 1):
            batch_edges = order[batch_ids == batch_id]
            nodes, rows = np.unique(targets[batch_edges], return_inverse=True)
            merged_links = np.pad(
                layer[nodes], ((0, 0), (0, _BACK_LINK_BATCH_SIZE)), constant_values=-1
            )
            merged_links[rows, width + slots[batch_ids == batch_id]] = sources[
                batch_edges
            ]
            merged_links = -np.sort(-merged_links)
            needs_pruning = merged_links[:, width] >= 0
            layer[nodes] = merged_links[:, :width]
            layer[nodes[needs_pruning]] = self._diverse(
                nodes[needs_pruning], merged_links[needs_pruning], width
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select neighbors, preferring candidates closer to the node than to any nearer, already selected candidate."""
        deltas = self.vectors[candidates] - self.vectors[nodes, None]
        distances = np.where(
            candidates >= 0, np.einsum("ijk,ijk->ij", deltas, deltas), np.nan
        )
        order = np.argsort(distances, kind="stable")
        rows = np.arange(len(nodes))
        occludes = 2 * (deltas @ deltas.transpose(0, 2, 1)) > distances[:, :, None]
        is_occluded = candidates < 0
        is_pruned = np.empty(candidates.shape, bool)
        for rank, column in enumerate(order.T):
            is_pruned[:, rank] = is_occluded[rows, column]
            is_occluded |= occludes[rows, column] & ~is_pruned[:, rank, None]
        return _take_per_row(
            _take_per_row(candidates, order),
            np.argsort(is_pruned, kind="stable")[:, :count],
        )
