"""Distributed connected components for graphs too large to fit in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, coalesce, inline, lit, struct

from delaylab.llm.staging import Stage, keep, staging

EDGE_SCHEMA = "node long, parent long"

_EDGES_PER_BATCH = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``component_id``, its smallest reachable node.

    The smallest node of each component is omitted. Each task contracts its edges into stars rooted
    at the smallest nodes it sees, reducing a clique to one edge per member before any shuffle.
    Pointer jumping and contraction by node then repeat until only disjoint stars remain. The root
    of a large star is only used as a key in partial aggregations and in joins whose skew Spark can
    split.
    """
    with staging(edges.sparkSession, "components") as stage:
        forest = stage(_contract_edges(edges))
        while not (non_star_nodes := stage(_find_non_star_nodes(forest))).isEmpty():
            with_grandparents = forest.join(
                non_star_nodes.toDF("parent", "above"), "parent", "left"
            )
            reparented = with_grandparents.select("node", coalesce("above", "parent"))
            forest = stage(_contract_edges(reparented.repartition("node")))
        return keep(forest.toDF("node", "component_id"), "components")


def shared_id_edges(df: DataFrame, nodes: DataFrame, stage: Stage) -> DataFrame:
    """Return edges that connect rows with the same id but different contents.

    ``df`` holds (id, content) pairs, and ``nodes`` maps each content to its representative id.
    """
    df = df.toDF("id", "content")
    has_conflict = (F.min("content") < F.max("content")).alias("differ")
    shared_ids = stage(
        df.dropna().groupBy("id").agg(has_conflict).filter("differ").select("id")
    )
    if shared_ids.isEmpty():
        return shared_ids.select("id", F.col("id").alias("node"))
    versions = df.join(shared_ids, "id", "left_semi")
    return versions.join(nodes.toDF("content", "node"), "content").select("id", "node")


def spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate((left, right)), return_inverse=True)
    src = endpoints[: len(left)]
    dst = endpoints[len(left) :]
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    is_child = nodes[root] != nodes
    return nodes[is_child], nodes[root[is_child]]


def _contract_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "parent").mapInArrow(_contract_batches, EDGE_SCHEMA)


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_edges += len(batch)
        if n_buffered_edges >= _EDGES_PER_BATCH:
            yield _build_star_batch(buffer)
            buffer, n_buffered_edges = [], 0
    if buffer:
        yield _build_star_batch(buffer)


def _build_star_batch(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = [
        col.cast(pa.int64()).to_numpy()
        for col in pa.Table.from_batches(batches).columns
    ]
    return pa.record_batch(list(spanning_stars(*endpoints)), names=["node", "parent"])


def _find_non_star_nodes(forest: DataFrame) -> DataFrame:
    """Return nodes with multiple parents, or a parent and a child, with their smallest parent."""
    as_child = struct("node", "parent")
    as_parent = struct(
        F.col("parent").alias("node"), lit(None).cast("long").alias("parent")
    )
    roles = forest.select(inline(array(as_child, as_parent)))
    nodes = roles.groupBy("node").agg(
        F.min("parent").alias("smallest"),
        F.max("parent").alias("largest"),
        bool_or(F.col("parent").isNull()).alias("has_child"),
    )
    is_inner = F.col("has_child") & F.col("smallest").isNotNull()
    return nodes.filter(is_inner | (F.col("smallest") < F.col("largest"))).select(
        "node", "smallest"
    )
