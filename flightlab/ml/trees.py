"""Access to an MLlib forest's tree nodes, which are only exposed through its saved model format."""

import json
import time
import uuid
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession

from flightlab.sources.folders import Location
from flightlab.sources.scratch import new_scratch_path
from flightlab.sources.tables import create_local_df

_NODE_SCHEMA = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
    gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


class Split(NamedTuple):
    """A split rule. Rows go left if ``<= values[0]`` (continuous) or in ``values`` (categorical)."""

    feature: int = -1
    values: Sequence[float] = ()
    n_categories: int = -1


class Node(NamedTuple):
    """A leaf or internal node. Children come after their parent in the tree's node list.

    ``sums`` holds the total training weight and the weighted sums of label and squared label.
    """

    prediction: float
    impurity: float
    sums: Sequence[float]
    n_rows: int
    gain: float = -1.0
    left: int = -1
    right: int = -1
    split: Split = Split()


def make_leaf(weight: float, label_sum: float, label_sq_sum: float) -> Node:
    """Create a leaf from the total weight and weighted label sums of its training points."""
    mean, mean_sq = (
        (label_sum / weight, label_sq_sum / weight) if weight else (0.0, 0.0)
    )
    return Node(
        mean,
        max(mean_sq - mean**2, 0.0),
        [weight, label_sum, label_sq_sum],
        round(weight),
    )


def leaves_reached(
    trees: Sequence[Sequence[Node]], features: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each tree's leaf index per row, given ``features`` of shape ``(n_features, n_rows)``."""

    @lru_cache(maxsize=1024)
    def goes_left(feature: int, is_categorical: bool, *values: float) -> np.ndarray:
        column = features[feature]
        return (
            np.isin(column, values) if is_categorical else column <= values[0]
        ).view(np.uint8)

    for nodes in trees:
        leaf_ids = dict(
            enumerate(np.arange(len(nodes), dtype=np.min_scalar_type(len(nodes))))
        )
        for node_id in reversed(range(len(nodes))):
            node = nodes[node_id]
            if node.left >= 0:
                feature, values, n_categories = node.split
                left = leaf_ids.pop(node.left)
                right = leaf_ids.pop(node.right)
                # A branchless XOR select avoids ``np.where``'s per-row branch mispredictions.
                xor_mask = goes_left(feature, n_categories >= 0, *values) * (
                    left ^ right
                )
                leaf_ids[node_id] = right ^ xor_mask
        yield np.broadcast_to(leaf_ids[0], features.shape[1])


def extract_trees(
    spark: SparkSession, forest: RandomForestRegressionModel
) -> list[list[Node]]:
    """Return the nodes of each tree in ``forest``, root first."""
    model_dir = Location(spark, new_scratch_path(spark, "forest")).claim()
    forest.save(model_dir.path)
    nodes = (
        spark.read.parquet((model_dir / "data").path)
        .select("treeID", "nodeData.*")
        .collect()
    )
    model_dir.remove()
    trees = [[] for _ in range(forest.getNumTrees)]
    for tree_id, _, *fields, split in sorted(nodes):
        trees[tree_id].append(Node(*fields, Split(*split)))
    return trees


def build_forest_model(
    spark: SparkSession, trees: Sequence[Sequence[Node]], n_features: int, **params
) -> RandomForestRegressionModel:
    """Build an MLlib model from ``trees``, recording the ``params`` they were trained with."""

    def build_metadata(class_name: str, param_map: dict, **extra) -> str:
        fields = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": round(time.time() * 1000),
            "sparkVersion": version,
            "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
            "paramMap": {"impurity": "variance", **param_map},
            "defaultParamMap": {},
        }
        return json.dumps(fields | extra)

    version = spark.version
    size = {"numTrees": len(trees)}
    metadata = build_metadata(
        "RandomForestRegressionModel", params | size, numFeatures=n_features, **size
    )
    tree_rows = [
        (n, build_metadata("DecisionTreeRegressionModel", params), 1.0)
        for n in range(len(trees))
    ]
    node_rows = [
        (n, (i, *node)) for n, tree in enumerate(trees) for i, node in enumerate(tree)
    ]
    tables = {
        "treesMetadata": create_local_df(
            spark, tree_rows, "treeID int, metadata string, weights double"
        ),
        "data": create_local_df(spark, node_rows, _NODE_SCHEMA),
    }
    model_dir = Location(spark, new_scratch_path(spark, "forest")).claim()
    (model_dir / "metadata" / "part-00000").create_text(metadata)
    for name, df in tables.items():
        df.coalesce(1).write.parquet((model_dir / name).path)
    forest = RandomForestRegressionModel.load(model_dir.path)
    model_dir.remove()
    return forest
