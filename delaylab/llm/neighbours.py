"""Approximate maximum inner product search using a kd-tree over random projections.

Adding one dimension maps all vectors onto a sphere, where maximizing inner product is equivalent to
minimizing distance. Gaussian projections are 2-stable: the ratio of projected to original squared
distance is chi-square distributed. Each query therefore verifies candidates from the nearest leaf
outwards, and stops once a closer vector is sufficiently unlikely to remain. See Sun et
al., "SRS: solving c-approximate nearest neighbor queries with a tiny index" (2014).

The top-level tree partitions the vectors into cells, and each task builds the subtree for its cell.
A query probes its own cell first, then only the cells that the stopping test does not prune.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import product
from math import ceil, erf, exp, gamma, inf, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    hypot,
    lit,
    row_number,
    size,
    xxhash64,
)

from delaylab.llm.arrays import matrix_to_list_array, segment_positions
from delaylab.llm.blocks import Parts, block_join
from delaylab.llm.kd_tree import KdTree
from delaylab.llm.staging import keep, staging
from delaylab.llm.vectors import (
    is_valid_vector,
    to_padded_matrices,
    paired_dots,
    normalize_rows,
)
from delaylab.workspace import collect_aggregates

_LEAF_VECTORS = 256
_QUERIES_PER_BLOCK = 1024
_ASSIGNMENTS_PER_BATCH = 16_384
# Floating-point tolerance for squared distances on the unit sphere.
_TOLERANCE = 1e-12

_MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class ProjectedSearchConfig:
    """Configuration for building and searching the index.

    Vectors are projected to ``dimensions`` using ``seed``. Each true neighbour is found with
    probability at least ``confidence``; a value of 1 makes the search exhaustive. Each task holds
    about ``cell_vectors`` vectors. The top-level tree has at most ``top_levels`` levels and is
    fitted on ``samples_per_cell`` projections per cell. Oversized cells are split by hash.
    """

    dimensions: int = 12
    confidence: float = 0.97
    cell_vectors: int = 8192
    top_levels: int = 12
    samples_per_cell: int = 64
    seed: int = 0


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    config: ProjectedSearchConfig = ProjectedSearchConfig(),
) -> DataFrame:
    """Find each query's approximate top ``k`` vectors by inner product, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and a double-precision ``score``. Ties are broken by the smaller id.

    Rows with a null id, or a null, zero or non-finite vector, are skipped. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the vector that sorts first. Other columns are
    ignored, and empty input returns an empty result.
    """
    if k < 1 or not 0 < config.confidence <= 1:
        raise ValueError("k is at least 1, and the confidence lies above 0 and up to 1")
    with staging(embeddings.sparkSession, "neighbours") as stage:
        vectors = stage(_limit_duplicates(_clean_embeddings(embeddings), k + 1))
        valid_queries = stage(_clean_embeddings(queries))
        index = _Index.fit(vectors, valid_queries, k, config)
        assigned_vectors = stage(_with_cell(vectors, index.vector_cells))
        cells = Parts.cut(
            assigned_vectors, "cell", lit(1 / config.cell_vectors), "vec_id", stage
        )

        def search_cells(probes: DataFrame) -> DataFrame:
            blocks = Parts.cut(
                probes, "cell", lit(1 / _QUERIES_PER_BLOCK), "vec_id", stage
            )
            return block_join(cells, blocks, index.search_cell, _MATCH_SCHEMA)

        assigned_queries = stage(_with_cell(valid_queries, index.home_cells))
        local_top_k = stage(
            _top_k_matches(
                search_cells(assigned_queries.withColumn("floor", lit(-inf))), k
            )
        )
        kth_scores = (
            local_top_k.filter(col("rank") == k)
            .select("query_id", "score")
            .toDF("vec_id", "floor")
        )
        bounded_queries = assigned_queries.join(kth_scores, "vec_id", "left").fillna(
            -inf, "floor"
        )
        probes = stage(
            bounded_queries.mapInArrow(index.other_cells, bounded_queries.schema)
        )
        return keep(
            _top_k_matches(
                local_top_k.drop("rank").unionByName(search_cells(probes)), k
            ),
            "neighbours",
        )


def neighbour_recall(
    embeddings: DataFrame,
    queries: DataFrame,
    retrieved: DataFrame,
    k: int,
    max_queries: int = 1000,
) -> float:
    """Compute recall@k of ``retrieved`` on a sample of up to ``max_queries`` queries.

    The ground truth comes from an exhaustive search over all vectors.
    """
    sample = _clean_embeddings(queries).orderBy(xxhash64("vec_id")).limit(max_queries)
    ground_truth = nearest_neighbours(
        embeddings, sample, k, ProjectedSearchConfig(confidence=1.0)
    )
    n_true = ground_truth.count()
    n_found = ground_truth.join(retrieved, ["query_id", "vec_id"], "left_semi").count()
    return n_found / n_true if n_true else 1.0


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square inverse CDF for ``dof`` degrees of freedom by bisection."""
    if probability >= 1:
        return inf

    def cdf(value: float) -> float:
        half = value / 2
        orders = np.arange(dof % 2 / 2, dof / 2)
        series_sum = sum(half**order / gamma(order + 1) for order in orders)
        return (erf(sqrt(half)) if dof % 2 else 1) - exp(-half) * series_sum

    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    df = embeddings.select(col("vec_id").cast("long"), "embedding")
    valid = df.filter(col("vec_id").isNotNull() & is_valid_vector("embedding"))
    return _top_n_per_group(
        valid, Window.partitionBy("vec_id").orderBy("embedding"), 1
    ).drop("rank")


def _with_cell(df: DataFrame, assign_cells: Callable) -> DataFrame:
    return df.mapInArrow(assign_cells, f"cell long, {df.schema.toDDL()}")


def _limit_duplicates(vectors: DataFrame, n: int) -> DataFrame:
    """Keep the ``n`` lowest ids per vector; later duplicates lose ties and never make the top k."""
    return _top_n_per_group(
        vectors, Window.partitionBy("embedding").orderBy("vec_id"), n
    ).drop("rank")


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    score_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return _top_n_per_group(matches, score_window, k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _top_n_per_group(df: DataFrame, window, n: int) -> DataFrame:
    """Return the first ``n`` rows of each window partition, with their ``rank``.

    Spark also applies the limit before the shuffle, so skewed groups are safe.
    """
    return df.withColumn("rank", row_number().over(window)).filter(col("rank") <= n)


@dataclass(frozen=True)
class _Index:
    k: int
    longest: float
    directions: np.ndarray
    quantile: float
    top: KdTree | None = None

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        queries: DataFrame,
        k: int,
        config: ProjectedSearchConfig,
    ) -> "_Index":
        norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
        width = coalesce(F.max(size("embedding")), lit(1))
        stats = collect_aggregates(
            vectors, n=count("*"), longest=F.max(norm), width=width
        )
        shape = (
            max(stats.width, collect_aggregates(queries, width=width).width) + 1,
            config.dimensions,
        )
        directions = np.random.default_rng(config.seed).standard_normal(shape)
        quantile = chi_square_quantile(config.confidence, config.dimensions)
        index = cls(k, stats.longest or 1.0, directions, quantile)

        depth = min(
            config.top_levels, ceil(log2(max(1, stats.n / config.cell_vectors)))
        )
        projected = vectors.mapInArrow(
            index._projections, "vec_id long, point array<double>"
        )
        sample = projected.orderBy(xxhash64("vec_id")).limit(
            config.samples_per_cell << depth
        )
        (points,) = to_padded_matrices(
            sample.toArrow()["point"], width=config.dimensions
        )
        return replace(index, top=KdTree.fit(points, depth))

    def vector_cells(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = self.top.leaves_of(self._project_vectors(self._matrix(batch)))
            yield batch.add_column(0, "cell", pa.array(cells))

    def home_cells(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = self.top.leaves_of(self._project_queries(self._matrix(batch)))
            yield batch.add_column(0, "cell", pa.array(cells))

    def other_cells(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replicate each query to every other cell that may hold a score above its ``floor``."""
        chunk_size = max(1, _ASSIGNMENTS_PER_BATCH // self.top.n_leaves)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                queries = self._matrix(chunk)
                points = self._project_queries(queries)
                sq_radius = self._reach(
                    chunk["floor"].to_numpy(), np.linalg.norm(queries, axis=1)
                )
                should_probe = self.top.squared_gaps(points) <= sq_radius[:, None]
                should_probe[np.arange(len(chunk)), chunk["cell"].to_numpy()] = False
                query_idx, cells = np.nonzero(should_probe)
                column_idx = chunk.schema.get_field_index("cell")
                yield chunk.take(query_idx).set_column(
                    column_idx, "cell", pa.array(cells)
                )

    def search_cell(self, vector_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        vector_rows = vector_rows.sort_by("vec_id")
        ids = vector_rows["vec_id"].to_numpy()
        query_ids = query_rows["vec_id"].to_numpy()
        vectors = self._matrix(vector_rows)
        queries = self._matrix(query_rows)
        points = self._project_vectors(vectors)
        query_points = self._project_queries(queries)
        tree = KdTree.fit(points, ceil(log2(max(1, len(ids) / _LEAF_VECTORS))))
        leaves = tree.leaves_of(points)
        leaf_sq_dists = tree.squared_gaps(query_points)
        norms = np.linalg.norm(queries, axis=1)
        top_k = _TopKTracker(query_rows["floor"].to_numpy(), self.k)

        # Probe leaves nearest first, in rounds of doubling size: 1, 2, 4, ... leaves per query.
        rounds = np.log2(
            np.argsort(np.argsort(leaf_sq_dists, kind="stable")) + 1
        ).astype(np.int64)
        for round_idx, leaf in product(range(rounds.max() + 1), range(tree.n_leaves)):
            sq_radius = self._reach(top_k.floors, norms)
            probe_idx = np.flatnonzero(
                (rounds[:, leaf] == round_idx) & (leaf_sq_dists[:, leaf] <= sq_radius)
            )
            candidate_idx = np.flatnonzero(leaves == leaf)
            sq_dists = _squared_distances(
                query_points[probe_idx], points[candidate_idx]
            )
            rows, columns = np.nonzero(sq_dists <= sq_radius[probe_idx, None])
            query_idx = probe_idx[rows]
            vector_idx = candidate_idx[columns]
            scores = paired_dots(queries, query_idx, vectors, vector_idx)
            is_eligible = (scores >= top_k.floors[query_idx]) & (
                ids[vector_idx] != query_ids[query_idx]
            )
            top_k.offer(
                query_idx[is_eligible], vector_idx[is_eligible], scores[is_eligible]
            )

        query_idx, ranks = np.nonzero(top_k.found >= 0)
        return pa.table(
            {
                "query_id": query_ids[query_idx],
                "vec_id": ids[top_k.found[query_idx, ranks]],
                "score": top_k.scores[query_idx, ranks],
            }
        )

    def _reach(self, min_scores: np.ndarray, query_norms: np.ndarray) -> np.ndarray:
        """Return the squared search radius in projected space, used as the stopping test."""
        sq_dists = np.maximum(2 - 2 * min_scores / (query_norms * self.longest), 0)
        return self.quantile * (sq_dists + _TOLERANCE)

    def _matrix(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return to_padded_matrices(rows["embedding"], width=len(self.directions) - 1)[0]

    def _project_vectors(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        extra_component = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return np.column_stack((scaled, extra_component)) @ self.directions

    def _project_queries(self, queries: np.ndarray) -> np.ndarray:
        return normalize_rows(queries) @ self.directions[:-1]

    def _projections(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix_to_list_array(self._project_vectors(self._matrix(batch)))
            yield pa.record_batch({"vec_id": batch["vec_id"], "point": points})


class _TopKTracker:
    """Track each query's top k vectors and the minimum score needed to enter the top k."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floors = min_scores.copy()
        self.scores = np.full((len(min_scores), k), -inf)
        self.found = np.full((len(min_scores), k), -1)

    def offer(
        self, query_idx: np.ndarray, vector_idx: np.ndarray, scores: np.ndarray
    ) -> None:
        k = self.found.shape[1]
        updated, n_candidates = np.unique(query_idx, return_counts=True)
        query_idx = np.concatenate((query_idx, np.repeat(updated, k)))
        vector_idx = np.concatenate((vector_idx, self.found[updated].ravel()))
        scores = np.concatenate((scores, self.scores[updated].ravel()))
        top_idx = np.lexsort((vector_idx, -scores, query_idx))[
            segment_positions(n_candidates + k) < k
        ].reshape(-1, k)
        self.found[updated], self.scores[updated] = vector_idx[top_idx], scores[top_idx]
        self.floors[updated] = np.maximum(
            self.floors[updated], self.scores[updated, -1]
        )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
