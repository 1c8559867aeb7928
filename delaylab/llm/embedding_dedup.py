"""Near-duplicate embedding detection using range search on a robustly pruned proximity graph.

1. Deduplicate identical vectors into a single node.
2. Cluster large labels hierarchically. Each node is a member of its two nearest clusters (shards)
   and probes additional ones as a query. Clusters that remain oversized are hash-partitioned, and
   their queries probe every part.
3. Build a graph over each shard's members, then merge each node's adjacency lists.
4. Search the merged graph from the medoid of each probed shard. Candidates are verified in double
   precision, and tasks emit only edge counts and spanning stars.
5. Measure recall against a brute-force search on sampled nodes, and widen the search if it is low.
"""

from dataclasses import dataclass, replace
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    isnotnull,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from delaylab.llm.arrays import to_list_array, matrix_to_list_array
from delaylab.llm.blocks import Parts, block_join
from delaylab.llm.components import (
    connected_components,
    shared_id_edges,
    spanning_stars,
)
from delaylab.llm.proximity_graph import (
    ProximityGraph,
    fit_cluster_centres,
    nearest_centres,
    build_pruned_edges,
)
from delaylab.llm.staging import Stage, keep, staging
from delaylab.llm.vectors import (
    is_valid_vector,
    to_padded_matrices,
    paired_cosines,
    normalize_rows,
)
from delaylab.operators.running_totals import running_totals
from delaylab.workspace import collect_aggregates

# Number of nearest shards that a node is a member of. It only queries any further shards.
_SHARD_OVERLAP = 2
_ROWS_PER_BLOCK = 4096
# Keep expanding nodes this far below the threshold, so matches beyond them stay reachable.
_SEARCH_MARGIN = 0.02
# The recall audit ignores edges whose cosine is within rounding error of the threshold.
_AUDIT_MARGIN = 1e-12
_MAX_SEARCH_EXPANSIONS = 4

_SEARCH_RESULT_SCHEMA = "node long, n_links long, parent long"


class RecallError(RuntimeError):
    """Raised when audited recall is still too low after the last search expansion."""


@dataclass(frozen=True)
class GraphSearchConfig:
    """Parameters for graph construction, search and the recall audit.

    A shard has about ``shard_nodes`` members with ``degree`` neighbours each, pruned by ``alpha``.
    A query searches ``probes`` shards per level with beam width ``beam``. Clustering fits at most
    ``max_centres`` centres on about ``samples_per_centre`` nodes each. The audit compares
    ``audit_nodes`` nodes with all others and requires a recall of at least ``min_recall``.
    """

    shard_nodes: int = 1024
    degree: int = 24
    alpha: float = 1.2
    probes: int = 3
    beam: int = 24
    max_centres: int = 1024
    samples_per_centre: int = 32
    audit_nodes: int = 1000
    min_recall: float = 0.95


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.93,
    config: GraphSearchConfig = GraphSearchConfig(),
) -> DataFrame:
    """Group vectors with the same ``label`` whose cosine similarity is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (number of direct matches),
    ``component_id`` (smallest reachable id), ``kept`` (whether the two ids are equal) and the run's
    ``audited_recall``. The threshold is inclusive, and pairs below it never match.

    A row has no matches if its id or label is null, or its ``embedding`` is null, zero or contains
    non-finite values. Shorter vectors are zero-padded. Duplicate rows match each other. Different
    vectors with the same id have separate match counts but share a component. Other columns are
    ignored, and empty input produces an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("The threshold is a cosine")
    vec_id = col("vec_id").cast("long")
    is_valid = is_valid_vector("embedding") & vec_id.isNotNull()
    label = when(is_valid, col("label").cast("string")).alias("label")
    df = embeddings.select(vec_id, label, "embedding")
    valid_df = df.dropna(subset="label")
    grouped = valid_df.groupBy("label", "embedding")
    # Use a 128-bit digest as the join key back to nodes, to avoid shuffling the vectors twice.
    hashes = array(*[xxhash64(lit(seed), "label", "embedding") for seed in range(2)])
    digest = when(isnotnull("label"), hashes).otherwise(array("vec_id")).alias("digest")

    with staging(embeddings.sparkSession, "embedding-graph") as stage:
        nodes = stage(
            grouped.agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        )
        content_hashes = valid_df.select("vec_id", hashes)
        same_id_edges = shared_id_edges(
            content_hashes, nodes.select(hashes, "first_id"), stage
        )
        if same_id_edges.isEmpty():
            nodes = nodes.withColumn("node", col("first_id"))
        else:
            nodes = stage(_assign_node_ids(nodes, hashes))
        search_results, recall = _search_with_recall_check(
            nodes, threshold, config, stage
        )
        edges = _map_edges_to_ids(search_results, nodes).union(same_id_edges)
        components = connected_components(edges).withColumnRenamed("node", "first_id")
        with_counts = nodes.join(_count_edges_per_node(search_results), "node", "left")
        with_components = with_counts.join(components, "first_id", "left").select(
            hashes.alias("digest"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("component_id", "first_id").alias("component_id"),
        )
        groups = keep(with_components, "embedding-groups")

    component = coalesce("component_id", "vec_id")
    with_groups = df.select("vec_id", digest).join(groups, "digest", "left")
    return with_groups.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
        lit(recall).alias("audited_recall"),
    )


def _assign_node_ids(nodes: DataFrame, digest: Column) -> DataFrame:
    """Assign unique sequential node ids in ``first_id`` order, breaking ties by ``digest``."""
    ranked = running_totals(
        nodes.withColumn("one", lit(1)), [], ["first_id", digest], ["one"]
    )
    return ranked.select(*nodes.columns, col("one_so_far").alias("node"))


def _map_edges_to_ids(search_results: DataFrame, nodes: DataFrame) -> DataFrame:
    ids = nodes.select("node", "first_id")
    with_ids = search_results.join(ids, "node").join(
        ids.toDF("parent", "parent_id"), "parent"
    )
    return with_ids.select("first_id", "parent_id")


def _search_with_recall_check(
    nodes: DataFrame, threshold: float, config: GraphSearchConfig, stage: Stage
) -> tuple[DataFrame, float]:
    by_label = _assign_shards_by_label(nodes)
    expected_counts = stage(_EdgeFinder(threshold, config).audit(by_label, stage))
    for _ in range(_MAX_SEARCH_EXPANSIONS + 1):
        search_results = stage(_EdgeFinder(threshold, config).findings(by_label, stage))
        counts = expected_counts.join(
            _count_edges_per_node(search_results), "node", "left"
        )
        node_recall = least(coalesce("n_links", lit(0)) / col("n_expected"), lit(1.0))
        recall = collect_aggregates(
            counts, recall=coalesce(avg(node_recall), lit(1.0))
        ).recall
        if recall >= config.min_recall:
            return search_results, recall
        config = replace(config, probes=2 * config.probes, beam=2 * config.beam)
    raise RecallError(f"The search found {recall:.1%} of the audited links")


def _assign_shards_by_label(nodes: DataFrame) -> DataFrame:
    """Assign each node an initial ``shard`` by label. Each level later appends a cluster index.

    ``choice`` is the node's worst rank for any cluster on that path. ``visited`` lists all clusters
    probed along the path, and ``preferred`` holds a nearer cluster per level, or -1 if none exists.
    """
    empty_array = array().cast("array<long>")
    initial_columns = {
        "choice": lit(0),
        "visited": empty_array,
        "preferred": empty_array,
    }
    shard = F.hex("label").alias("shard")
    return nodes.select(shard, "node", "copies", "embedding").withColumns(
        initial_columns
    )


def _count_edges_per_node(search_results: DataFrame) -> DataFrame:
    return search_results.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def _is_shard_member() -> Column:
    return col("choice") < _SHARD_OVERLAP


def _split_shards(df: DataFrame, rows_per_part: int, stage: Stage) -> Parts:
    return Parts.cut(df, "shard", lit(1 / rows_per_part), "node", stage)


def _units(*tables: pa.Table) -> list[np.ndarray]:
    return [
        normalize_rows(matrix)
        for matrix in to_padded_matrices(*[table["embedding"] for table in tables])
    ]


def _cluster_matrix(table: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(table[column]).to_numpy().reshape(len(table), -1)


@dataclass(frozen=True)
class _EdgeFinder:
    threshold: float
    search: GraphSearchConfig

    def findings(self, by_label: DataFrame, stage: Stage) -> DataFrame:
        """Return partial edge counts per node, and ``parent`` edges that span all matches."""
        assignments = self._clustered(by_label, stage)
        members = _split_shards(
            assignments.filter(_is_shard_member()), self.search.shard_nodes, stage
        )
        shards = members.rows.repartition("shard", "part").groupBy("shard", "part")
        adjacency = shards.applyInArrow(
            lambda rows: self._build(rows), "node long, edges array<long>"
        )
        merged_edges = array_distinct(flatten(collect_list("edges"))).alias("edges")
        graph = replace(
            members,
            rows=members.rows.join(adjacency.groupBy("node").agg(merged_edges), "node"),
        )
        # The graph is replicated per query block, so size blocks to fit non-member queries too.
        queries = _split_shards(assignments, 2 * self.search.shard_nodes, stage)
        return block_join(graph, queries, self._search, _SEARCH_RESULT_SCHEMA)

    def audit(self, by_label: DataFrame, stage: Stage) -> DataFrame:
        """Return ground-truth edge counts for the sampled nodes that have at least one edge."""
        sample = stage(
            by_label.orderBy(xxhash64("node", "shard")).limit(self.search.audit_nodes)
        )
        all_nodes = _split_shards(by_label, _ROWS_PER_BLOCK, stage)
        sampled_nodes = _split_shards(sample, self.search.shard_nodes, stage)
        counts = block_join(
            all_nodes, sampled_nodes, self._count_all, "node long, n_links long"
        )
        return (
            _count_edges_per_node(counts)
            .filter(col("n_links") > 0)
            .toDF("node", "n_expected")
        )

    def _clustered(self, assignments: DataFrame, stage: Stage) -> DataFrame:
        """Hierarchically split shards that would need more parts than a query has probes."""
        max_size = self.search.probes * self.search.shard_nodes

        def find_oversized_shards(df: DataFrame) -> DataFrame:
            sizes = df.filter(_is_shard_member()).groupBy("shard").count()
            return stage(sizes.filter(col("count") > max_size))

        oversized = find_oversized_shards(assignments)
        largest = collect_aggregates(oversized, size=F.max("count")).size or max_size
        for level in range(
            ceil(log(largest / max_size, self.search.max_centres / _SHARD_OVERLAP))
        ):
            oversized = find_oversized_shards(assignments) if level else oversized
            unsplit = assignments.join(oversized, "shard", "left_anti")
            split = self._split(assignments.join(oversized, "shard"), stage)
            assignments = stage(unsplit.unionByName(split))
        return assignments

    def _split(self, df: DataFrame, stage: Stage) -> DataFrame:
        # Target 75% of shard capacity so that few clusters overflow.
        n_centres = F.ceil(
            col("count") * _SHARD_OVERLAP / (0.75 * self.search.shard_nodes)
        )
        sized_df = df.withColumn(
            "n_centres", least(n_centres, lit(self.search.max_centres))
        )
        bucket = pmod(xxhash64("shard", "node"), col("count"))
        is_sampled = _is_shard_member() & (
            bucket < col("n_centres") * self.search.samples_per_centre
        )
        samples = sized_df.withColumn("lot", bucket).filter(is_sampled).groupBy("shard")
        schema = "shard string, node long, embedding array<double>"
        centres = stage(
            samples.applyInArrow(lambda sample: self._fit_centres(sample), schema)
        )
        unsplit_centres = Parts.cut(centres, "shard", lit(0), "node", stage)
        blocks = _split_shards(df, _ROWS_PER_BLOCK, stage)
        return block_join(
            unsplit_centres, blocks, self._assign, df.drop("count").schema
        )

    def _fit_centres(self, sample: pa.Table) -> pa.Table:
        (unit_vectors,) = _units(
            sample.sort_by([("lot", "ascending"), ("node", "ascending")])
        )
        centres = fit_cluster_centres(
            unit_vectors, sample["n_centres"][0].as_py(), self.threshold
        )
        shard = pa.repeat(sample["shard"][0], len(centres))
        return pa.table(
            {
                "shard": shard,
                "node": np.arange(len(centres)),
                "embedding": matrix_to_list_array(centres),
            }
        )

    def _assign(self, centres: pa.Table, rows: pa.Table) -> pa.Table:
        unit_vectors, unit_centres = _units(rows, centres.sort_by("node"))
        nearest = nearest_centres(
            unit_vectors, unit_centres, max(self.search.probes, _SHARD_OVERLAP)
        )
        row_idx, ranks = np.indices(nearest.shape, np.int32).reshape(2, -1)
        replicas = rows.take(row_idx)
        shard_suffixes = pa.array(nearest.ravel()).cast(pa.string())
        visited = _cluster_matrix(replicas, "visited")
        preferred = _cluster_matrix(replicas, "preferred")
        clusters = nearest[row_idx] + preferred.shape[1] * self.search.max_centres
        nearer_cluster = np.where(ranks > 0, clusters[:, 0], -1)
        return pa.table(
            {
                "shard": pc.binary_join_element_wise(
                    replicas["shard"], shard_suffixes, "/"
                ),
                **{name: replicas[name] for name in ("node", "copies", "embedding")},
                "choice": np.maximum(replicas["choice"].to_numpy(), ranks),
                "visited": matrix_to_list_array(np.column_stack((visited, clusters))),
                "preferred": matrix_to_list_array(
                    np.column_stack((preferred, nearer_cluster))
                ),
            }
        )

    def _build(self, members: pa.Table) -> pa.Table:
        members = members.sort_by("node")
        ids = members["node"].combine_chunks()
        sources, targets = build_pruned_edges(
            *_units(members), self.search.degree, self.search.alpha
        )
        offsets = np.searchsorted(sources, np.arange(len(ids) + 1))
        return pa.table(
            {"node": ids, "edges": to_list_array(ids.take(targets), offsets)}
        )

    def _search(self, members: pa.Table, queries: pa.Table) -> pa.Table:
        members = members.sort_by("node")
        ids = members["node"].to_numpy()
        query_ids = queries["node"].to_numpy()
        vectors, query_vectors = to_padded_matrices(
            members["embedding"], queries["embedding"]
        )
        unit_vectors = normalize_rows(vectors)
        unit_queries = normalize_rows(query_vectors)

        def to_local_idx(nodes: pa.ChunkedArray) -> np.ndarray:
            return pc.index_in(nodes, members["node"]).fill_null(-1).to_numpy()

        # Skip cross-shard edges here; they are traversed in a shard that holds both endpoints.
        targets = to_local_idx(pc.list_flatten(members["edges"]))
        sources = np.repeat(
            np.arange(len(ids)), pc.list_value_length(members["edges"]).to_numpy()
        )
        is_local = targets >= 0
        search_threshold = self.threshold - _SEARCH_MARGIN
        graph = ProximityGraph(
            unit_vectors, sources[is_local], targets[is_local], search_threshold
        )
        query_idx, member_idx = graph.within_range(
            unit_queries, to_local_idx(queries["node"]), self.search.beam
        )

        # Count each pair once, in the lower-id node's nearest shard among those the other probes.
        visited = _cluster_matrix(queries, "visited")
        preferred = _cluster_matrix(members, "preferred")
        has_nearer_shard = (
            visited[query_idx, :, None] == preferred[member_idx, None, :]
        ).any(axis=(1, 2))
        is_canonical = (ids[member_idx] < query_ids[query_idx]) & ~has_nearer_shard
        query_idx = query_idx[is_canonical]
        member_idx = member_idx[is_canonical]
        is_match = (
            paired_cosines(query_vectors, query_idx, vectors, member_idx)
            >= self.threshold
        )
        query_idx = query_idx[is_match]
        member_idx = member_idx[is_match]

        member_counts = np.bincount(
            member_idx, queries["copies"].to_numpy()[query_idx], len(ids)
        )
        query_counts = np.bincount(
            query_idx, members["copies"].to_numpy()[member_idx], len(query_ids)
        )
        n_links = np.concatenate((member_counts, query_counts)).astype(np.int64)
        counts = pa.table(
            {"node": np.concatenate((ids, query_ids)), "n_links": n_links}
        )
        stars = pa.table(
            list(spanning_stars(ids[member_idx], query_ids[query_idx])),
            ["node", "parent"],
        )
        return pa.concat_tables(
            [counts.filter(n_links > 0), stars], promote_options="default"
        )

    def _count_all(self, candidates: pa.Table, sample: pa.Table) -> pa.Table:
        unit_candidates, unit_samples = _units(candidates, sample)
        is_not_self = (
            sample["node"].to_numpy()[:, None] != candidates["node"].to_numpy()
        )
        is_match = is_not_self & (
            unit_samples @ unit_candidates.T >= self.threshold + _AUDIT_MARGIN
        )
        return pa.table(
            {
                "node": sample["node"],
                "n_links": is_match @ candidates["copies"].to_numpy(),
            }
        )
