"""Inspect fitted tree models and tune their maximum depth."""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from math import inf, nextafter
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, inline, lit, struct

from delaylab.models.learners import regression_tree
from delaylab.models.preparation import MODEL_INPUTS, prepared_for_fitting, scaled
from delaylab.operators.features import LABEL, TARGET
from delaylab.operators.metrics import rmse
from delaylab.parallel import run_concurrently
from delaylab.sources.tables import create_local_table
from delaylab.workspace import create_scratch_dir

CANDIDATE_DEPTHS = (2, 4, 6, 8, 10)


class Node(NamedTuple):
    """A tree node. Node i routes rows at or below its threshold to 2i, and the rest to 2i + 1."""

    node_id: int
    feature: str | None
    threshold: float | None
    n_rows: int
    mean: float


def tree_nodes(
    spark: SparkSession,
    tree: DecisionTreeRegressionModel,
    inputs: Sequence[str] = MODEL_INPUTS,
) -> list[Node]:
    """Collect a tree's nodes in pre-order. The node count is bounded by the tree's depth.

    PySpark exposes node statistics only through a saved model's Parquet data.
    """
    path = f"{create_scratch_dir(spark, 'tree')}/model"
    tree.save(path)
    rows_by_id = {row.id: row for row in spark.read.parquet(f"{path}/data").collect()}

    def traverse(saved_id: int, node_id: int) -> list[Node]:
        row = rows_by_id[saved_id]
        if row.leftChild < 0:
            return [Node(node_id, None, None, row.rawCount, row.prediction)]
        feature, (threshold,) = (
            inputs[row.split.featureIndex],
            row.split.leftCategoriesOrThreshold,
        )
        return [
            Node(node_id, feature, threshold, row.rawCount, row.prediction),
            *traverse(row.leftChild, 2 * node_id),
            *traverse(row.rightChild, 2 * node_id + 1),
        ]

    return traverse(saved_id=0, node_id=1)


def extract_tree_rules(
    train: DataFrame, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Fit the regression tree and return its :class:`Node` rows, with scaled thresholds."""
    spark = train.sparkSession
    keep = [TARGET, LABEL, *map(scaled, inputs)]
    with prepared_for_fitting(train, keep, inputs) as (_, prepared):
        nodes = _centre_thresholds(
            tree_nodes(spark, regression_tree().fit(prepared), inputs), prepared
        )
    schema = "node_id int, feature string, threshold double, n_rows bigint, mean_minutes double"
    return create_local_table(spark, nodes, schema)


def compute_feature_importance(
    spark: SparkSession,
    forest: RandomForestClassificationModel,
    inputs: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Rank features by normalised mean decrease in impurity, breaking ties by the lower slot."""
    importances = forest.featureImportances.toArray().tolist()
    slots = sorted(range(len(inputs)), key=lambda i: -importances[i])
    rows = [
        (i, inputs[i], importances[i], rank) for rank, i in enumerate(slots, start=1)
    ]
    schema = "slot int, feature string, importance double, importance_rank int"
    return create_local_table(spark, rows, schema)


def cross_validate_depth(
    train: DataFrame,
    bucket: Column,
    folds: int = 3,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
) -> DataFrame:
    """Cross-validate the regression tree's maximum depth, assigning folds by ``bucket % folds``.

    Trees grow greedily from the root, so truncating the deepest tree at a given depth is equivalent
    to fitting with that limit. One fit per fold therefore evaluates all depths. The depth with the
    lowest mean RMSE is marked ``chosen``; ties go to the smaller depth.
    """
    spark = train.sparkSession
    train_with_folds = train.withColumn("fold", bucket % folds)
    with prepared_for_fitting(train_with_folds, [TARGET, "fold"]) as (_, prepared):
        sizes = dict.fromkeys(range(folds), 0) | dict(
            prepared.groupBy("fold").count().collect()
        )
        total = sum(sizes.values())
        usable_folds = [fold for fold, size in sizes.items() if 0 < size < total]
        tasks = [
            partial(_compute_rmse_by_depth, prepared, fold, depths)
            for fold in usable_folds
        ]
        errors = dict(zip(usable_folds, run_concurrently(spark, tasks), strict=True))

    best_depth = min(
        sorted(depths), key=lambda d: sum(error[d] for error in errors.values())
    )
    rows = [
        (
            depth,
            fold,
            total - size,
            size,
            errors.get(fold, {}).get(depth),
            depth == best_depth,
        )
        for depth in depths
        for fold, size in sizes.items()
    ]
    schema = "max_depth int, fold int, fit_rows long, check_rows long, rmse double, chosen boolean"
    return create_local_table(spark, rows, schema)


def _centre_thresholds(nodes: list[Node], prepared: DataFrame) -> list[Node]:
    """Move each split threshold to the midpoint between the adjacent training values.

    MLlib derives thresholds from a sample, so one can coincide with an unsampled value. Rounding
    errors would then decide which branch those rows take wherever the rules are applied.
    """
    if len(nodes) == 1:
        return nodes
    bin_bounds = _get_bin_bounds(nodes, prepared)

    def midpoint(node: Node) -> float:
        values = bin_bounds[node.feature]
        index = bisect_right(values, node.threshold)
        return min(
            (values[index - 1] + values[index]) / 2, nextafter(values[index], -inf)
        )

    return [
        node._replace(threshold=midpoint(node)) if node.feature else node
        for node in nodes
    ]


def _get_bin_bounds(nodes: list[Node], prepared: DataFrame) -> dict[str, list[float]]:
    """Bin each split feature by its thresholds and return the sorted per-bin min and max values."""
    edges = defaultdict(lambda: {-inf, inf})
    for node in nodes:
        if node.feature:
            edges[node.feature].add(nextafter(node.threshold, inf))
    binned = Bucketizer(
        splitsArray=[sorted(splits) for splits in edges.values()],
        inputCols=[scaled(name) for name in edges],
        outputCols=list(edges),
    ).transform(prepared)
    structs = [
        struct(lit(n), col(n).alias("bin"), col(scaled(n)).alias("x")) for n in edges
    ]
    bin_bounds = (
        binned.select(inline(array(*structs)).alias("feature", "bin", "x"))
        .groupBy("feature", "bin")
        .agg(array(F.min("x"), F.max("x")).alias("ends"))
        .collect()
    )
    return {
        n: sorted(x for row in bin_bounds if row.feature == n for x in row.ends)
        for n in edges
    }


def _compute_rmse_by_depth(
    prepared: DataFrame, fold: int, depths: Sequence[int]
) -> dict[int, float]:
    spark = prepared.sparkSession
    in_fold = col("fold") == fold
    tree = (
        regression_tree(max_depth=max(depths))
        .setLeafCol("leaf")
        .fit(prepared.filter(~in_fold))
    )

    nodes = tree_nodes(spark, tree)
    node_means = {node.node_id: node.mean for node in nodes}
    leaf_ids = [node.node_id for node in nodes if node.feature is None]
    rows = [
        (float(leaf_index), depth, node_means[_get_ancestor_id(leaf_id, depth)])
        for leaf_index, leaf_id in enumerate(leaf_ids)
        for depth in depths
    ]
    # Safe to broadcast: at most 2^max(depths) rows per candidate depth, regardless of data size.
    lookup = broadcast(
        create_local_table(spark, rows, "leaf double, depth int, prediction double")
    )
    predictions = tree.transform(prepared.filter(in_fold)).join(lookup, "leaf", "left")
    return dict(
        rmse(predictions, TARGET, by=["depth"]).select("depth", "value").collect()
    )


def _get_ancestor_id(node_id: int, depth: int) -> int:
    """Return the ID of the node's ancestor at ``depth``, or ``node_id`` if it is no deeper."""
    return node_id >> max(node_id.bit_length() - 1 - depth, 0)
