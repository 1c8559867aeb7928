"""Build and search a flat proximity graph over the unit vectors of a single task.

See Subramanya et al., "DiskANN" (2019) for the pruning, and Manohar, Kim and Blelloch, "Range
retrieval with graph-based indices" (2025) for the search.
"""

from collections.abc import Callable

import numpy as np

from delaylab.llm.arrays import change_mask, segment_positions
from delaylab.llm.vectors import paired_dots

# Each node also links to the unrelated nodes at these index offsets. These edges keep the graph
# connected when a cluster of near-duplicates would otherwise have only internal edges.
_SHORTCUT_OFFSETS = (1, 7, 61)
_KMEANS_ITERATIONS = 8


def fit_cluster_centres(
    vectors: np.ndarray, n_centres: int, dedup_threshold: float
) -> np.ndarray:
    """Fit spherical k-means centres to unit vectors, initialised from the first rows.

    Centres with a cosine similarity of at least ``dedup_threshold`` are deduplicated, so that no
    cluster boundary splits a group of mutually similar vectors.
    """
    centres = vectors[:n_centres]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest_centres(vectors, centres, 1)[:, 0], vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.divide(sums, norms, out=centres.copy(), where=norms > 0)
    return centres[~np.tril(centres @ centres.T >= dedup_threshold, -1).any(axis=1)]


def nearest_centres(vectors: np.ndarray, centres: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of up to ``k`` nearest centres for each unit vector, nearest first."""

    def rank_centres(batch: np.ndarray) -> np.ndarray:
        cosines = batch @ centres.T
        return (
            cosines.argmax(axis=1)[:, None] if k == 1 else np.argsort(-cosines)[:, :k]
        )

    return np.vstack(
        [
            rank_centres(batch)
            for batch in np.array_split(vectors, -(-len(vectors) // 1024))
        ]
    )


def build_pruned_edges(
    vectors: np.ndarray, degree: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Build a graph with robust pruning and return its edge sources (ascending) and targets.

    Each node selects its nearest remaining candidate as a neighbour and prunes candidates that are
    ``alpha`` times closer to that neighbour than to the node, until it has ``degree`` neighbours.
    """
    nodes = np.arange(len(vectors))
    vectors_f32 = vectors.astype(np.float32)
    sq_dists = np.maximum(2 - 2 * vectors_f32 @ vectors_f32.T, 0)
    candidates = np.argsort(sq_dists)[:, : 3 * degree + 1]
    node_sq_dists = np.take_along_axis(sq_dists, candidates, axis=1)
    is_eligible = candidates != nodes[:, None]
    is_edge = np.zeros(sq_dists.shape, bool)
    for _ in range(degree):
        active_nodes = np.flatnonzero(is_eligible.any(axis=1))
        positions = is_eligible[active_nodes].argmax(axis=1)
        neighbours = candidates[active_nodes, positions]
        is_edge[active_nodes, neighbours], is_eligible[active_nodes, positions] = (
            True,
            False,
        )
        neighbour_sq_dists = sq_dists[neighbours[:, None], candidates[active_nodes]]
        is_eligible[active_nodes] &= (
            alpha**2 * neighbour_sq_dists >= node_sq_dists[active_nodes]
        )
    for offset in _SHORTCUT_OFFSETS:
        is_edge[nodes, (nodes + offset) % len(nodes)] = True
    return np.nonzero(is_edge)


class ProximityGraph:
    """A graph index for finding unit vectors with a cosine similarity of at least ``min_cosine``."""

    def __init__(
        self,
        vectors: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        min_cosine: float,
    ):
        self._units = vectors.astype(np.float32)
        self._min_cosine = min_cosine
        self._medoid = int((vectors @ vectors.sum(axis=0)).argmax())
        is_edge = np.zeros((len(vectors), len(vectors)), bool)
        is_edge[sources, targets] = True
        self._both_ways = np.packbits(is_edge | is_edge.T, axis=1)

        # Pad adjacency lists to the maximum degree with reverse edges, then with the medoid, which
        # is always already visited.
        max_degree = max(1, is_edge.sum(axis=1).max())
        is_reverse = is_edge.T & ~is_edge
        is_edge |= is_reverse & (
            is_reverse.cumsum(axis=1) + is_edge.sum(axis=1)[:, None] <= max_degree
        )
        sources, targets = np.nonzero(is_edge)
        edge_slots = sources, segment_positions(is_edge.sum(axis=1))
        self._neighbours = np.full((len(vectors), max_degree), self._medoid)
        self._neighbours[edge_slots] = targets
        self._is_long = np.ones(self._neighbours.shape, bool)
        self._is_long[edge_slots] = (
            paired_dots(self._units, sources, self._units, targets) < min_cosine
        )

    def within_range(
        self, queries: np.ndarray, query_nodes: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, node) index pairs found in range, compared in single precision.

        Each query runs a greedy beam search from the medoid, keeping its ``beam_width`` best nodes.
        It also visits its own node, given in ``query_nodes`` (-1 if it has none). The search then
        expands from the in-range nodes, with no beam limit, until it finds no more matches.
        """
        queries_f32 = queries.astype(np.float32)
        visited = np.zeros((len(queries), len(self._units)), bool)
        in_range = np.zeros_like(visited)

        def visit(query_ids: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            cosines = paired_dots(queries_f32, query_ids, self._units, nodes)
            visited[query_ids, nodes], in_range[query_ids, nodes] = (
                True,
                cosines >= self._min_cosine,
            )
            return cosines

        self._walk(visit, visited, beam_width)
        indexed_query_ids = np.flatnonzero(query_nodes >= 0)
        visit(indexed_query_ids, query_nodes[indexed_query_ids])
        query_ids, nodes = np.nonzero(in_range)
        while len(query_ids):
            query_ids, nodes = self._unseen_neighbours(query_ids, nodes, visited)
            is_match = visit(query_ids, nodes) >= self._min_cosine
            query_ids, nodes = query_ids[is_match], nodes[is_match]
        return np.nonzero(in_range)

    def _walk(self, visit: Callable, visited: np.ndarray, beam_width: int) -> None:
        # If a node is more than twice the threshold angle from the query, none of its
        # near-duplicates can be in range. Skipping them stops a dense cluster from filling the beam.
        prune_threshold = np.cos(min(np.pi, 2 * np.arccos(max(-1, self._min_cosine))))
        query_ids = np.arange(len(visited))
        nodes = np.full((len(query_ids), beam_width), self._medoid)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        cosines[:, 0] = visit(query_ids, nodes[:, 0])
        in_frontier = np.isfinite(cosines)
        while len(query_ids):
            best = np.arange(len(query_ids)), np.where(
                in_frontier, cosines, -np.inf
            ).argmax(axis=1)
            in_frontier[best] = False
            neighbours = self._neighbours[nodes[best]]
            should_visit = (
                self._is_long[nodes[best]] | (cosines[best] >= prune_threshold)[:, None]
            )
            should_visit &= ~visited[query_ids[:, None], neighbours]
            new_cosines = np.full(neighbours.shape, -np.inf, np.float32)
            new_cosines[should_visit] = visit(
                np.repeat(query_ids, should_visit.sum(axis=1)), neighbours[should_visit]
            )

            state_pairs = (
                (cosines, new_cosines),
                (nodes, neighbours),
                (in_frontier, should_visit),
            )
            merged = [np.hstack(pair) for pair in state_pairs]
            top_k = np.argpartition(-merged[0], beam_width - 1, axis=1)[:, :beam_width]
            cosines, nodes, in_frontier = (
                np.take_along_axis(m, top_k, axis=1) for m in merged
            )
            is_active = in_frontier.any(axis=1)
            query_ids, cosines, nodes, in_frontier = (
                state[is_active] for state in (query_ids, cosines, nodes, in_frontier)
            )

    def _unseen_neighbours(
        self, query_ids: np.ndarray, nodes: np.ndarray, visited: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(change_mask(query_ids))
        bitmaps = [
            np.bitwise_or.reduce(self._both_ways[frontier])
            for frontier in np.split(nodes, starts[1:])
        ]
        adjacent = np.unpackbits(
            np.array(bitmaps), axis=1, count=visited.shape[1]
        ).astype(bool)
        rows, neighbours = np.nonzero(adjacent & ~visited[query_ids[starts]])
        return query_ids[starts][rows], neighbours
