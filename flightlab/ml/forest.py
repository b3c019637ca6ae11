"""MLlib random forest training, prediction and evaluation of nested sub-forests.

Trees are trained independently and top-down, so the first 100 trees of a forest, truncated at
depth 2, are themselves a random forest of 100 trees and depth 2. A single fit with the largest
hyperparameters therefore covers a whole grid, and one pass over a fold evaluates all of it.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from flightlab.ml.bags import grow_trees
from flightlab.ml.cells import MAX_BINS, BinnedDataset
from flightlab.ml.packed_bins import decode_bin_matrix, to_word_array
from flightlab.ml.trees import Node, build_forest_model, leaves_reached, extract_trees

# MLlib squares maxBins as a 32-bit integer, so larger values would overflow.
_MAX_SUPPORTED_BINS = math.isqrt(2**31 - 1)

_BATCHES_PER_PREDICTION = 4


class ForestLearner(NamedTuple):
    """Random forest learner with the final model's defaults. Simpler forests sort first."""

    num_trees: int = 250
    max_depth: int = 4

    def fit(self, dataset: BinnedDataset, without: int | None = None) -> PipelineModel:
        """Fit a forest to ``dataset``, optionally holding out the fold ``without``."""
        if bags := dataset.bags:
            trees = grow_trees(bags, dataset.in_training(without), *self, dataset.seed)
            params = {"maxDepth": self.max_depth, "seed": dataset.seed}
            forest = build_forest_model(
                bags.table.sparkSession, trees, bags.n_features, **params
            )
            return PipelineModel([*dataset.encoder, forest])
        # MLlib samples maxBins^2 points to find split thresholds; size it to cover all points.
        # It caps a feature's bins at its distinct value count, so training costs no more.
        required_bins = max(math.isqrt(sum(dataset.sizes.values())) + 1, MAX_BINS)
        regressor = RandomForestRegressor(
            numTrees=self.num_trees,
            maxDepth=self.max_depth,
            maxBins=min(required_bins, _MAX_SUPPORTED_BINS),
            featureSubsetStrategy="onethird",
            weightCol="weight",
            cacheNodeIds=dataset.are_few,
            seed=dataset.seed,
        )
        return PipelineModel(
            [*dataset.encoder, regressor.fit(dataset.training_points(without))]
        )


def get_forest_stage(model: PipelineModel) -> RandomForestRegressionModel:
    """Return the random forest stage of a fitted pipeline."""
    return next(
        stage
        for stage in model.stages
        if isinstance(stage, RandomForestRegressionModel)
    )


def forest_prediction(
    spark: SparkSession,
    forest: RandomForestRegressionModel,
    feature_cols: Sequence[str],
) -> Column:
    """Return the forest's prediction from ``feature_cols`` as a vectorised Arrow UDF column."""
    predict_fn = _make_predict_fn(spark, forest)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Combine batches: on a single batch, per-node overhead outweighs the work on its rows.
        for chunk in batched(batches, _BATCHES_PER_PREDICTION):
            flat = pa.concat_arrays([batch.flatten() for batch in chunk])
            features = (
                flat.to_numpy(zero_copy_only=False)
                .reshape(-1, len(feature_cols))
                .T.copy()
            )
            yield pa.array(predict_fn(features))

    return F.arrow_udf(predict, "double")(F.array(*feature_cols))


def predict_from_bins(
    df: DataFrame,
    forest: RandomForestRegressionModel,
    bin_cols: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Return the ``keep`` columns and the ``prediction`` of a forest trained on binned features.

    The prediction is null if any bin is missing. With ``forest_prediction``, Spark buffers each row
    until it reads the UDF result, possibly until the end of the partition. Passing the ``keep``
    columns through ``mapInArrow`` avoids that buffering.
    """
    predict_fn = _make_predict_fn(df.sparkSession, forest)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_PREDICTION):
            table = pa.Table.from_batches(chunk)
            features = decode_bin_matrix(table["_bins"], len(bin_cols))
            predictions = pa.array(predict_fn(features), mask=~features.all(axis=0))
            passthrough = table.drop_columns("_bins")
            yield from passthrough.append_column("prediction", predictions).to_batches()

    packed_df = df.select(*keep, to_word_array(bin_cols).alias("_bins"))
    schema = StructType(
        [*packed_df.schema[:-1], StructField("prediction", DoubleType())]
    )
    return packed_df.mapInArrow(predict, schema)


def forest_rmse(model: PipelineModel, test_df: DataFrame) -> float | None:
    """Return the RMSE on the rows aggregated in ``BinnedDataset.test_points``, or None if empty."""
    sse = (
        F.col("scatter") + F.col("weight") * (F.col("prediction") - F.col("label")) ** 2
    )
    scored_df = get_forest_stage(model).transform(test_df)
    return scored_df.agg(F.sqrt(F.sum(sse) / F.sum("weight"))).first()[0]


def nested_forest_rmses(
    model: PipelineModel, test_df: DataFrame, grid: Sequence[ForestLearner]
) -> dict[ForestLearner, float]:
    """Return the ``forest_rmse`` of each sub-forest in ``grid``.

    No entry may have more trees or a greater depth than the fitted model.
    """
    forest = get_forest_stage(model)
    trees = extract_trees(test_df.sparkSession, forest)
    n_features = forest.numFeatures
    tree_counts, depths = (sorted(set(values)) for values in zip(*grid))
    outputs = [_predictions_by_depth(nodes, depths) for nodes in trees]

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = (
                batch["features"].flatten().to_numpy().reshape(-1, n_features).T.copy()
            )
            totals, means = np.zeros((len(batch), len(depths))), {}
            for n, (leaves, output) in enumerate(
                zip(leaves_reached(trees, features), outputs), 1
            ):
                totals += output.take(leaves, axis=0)
                if n in tree_counts:
                    means[n] = dict(zip(depths, totals.T / n))
            predictions = np.array([means[n][depth] for n, depth in grid])
            label, weight, scatter = (
                batch[c].to_numpy() for c in ("label", "weight", "scatter")
            )
            yield pa.record_batch(
                {
                    "size": range(len(grid)),
                    "squares": scatter.sum()
                    + ((predictions - label) ** 2 * weight).sum(axis=1),
                    "weight": np.full(len(grid), weight.sum()),
                }
            )

    rmse_df = (
        test_df.select(
            vector_to_array("features").alias("features"), "label", "weight", "scatter"
        )
        .mapInArrow(sum_squared_errors, "size bigint, squares double, weight bigint")
        .groupBy("size")
        .agg(F.sqrt(F.sum("squares") / F.sum("weight")))
    )
    return {grid[index]: rmse for index, rmse in rmse_df.collect()}


def _make_predict_fn(
    spark: SparkSession, forest: RandomForestRegressionModel
) -> Callable[[np.ndarray], np.ndarray]:
    """Build an executor-side function that averages tree predictions.

    The function takes a matrix of shape ``(n_features, n_rows)``.
    """
    trees = extract_trees(spark, forest)
    outputs = [np.array([node.prediction for node in nodes]) for nodes in trees]

    def predict_mean(features: np.ndarray) -> np.ndarray:
        totals = np.zeros(features.shape[1])
        for leaves, output in zip(leaves_reached(trees, features), outputs):
            totals += output.take(leaves)
        return totals / len(trees)

    return predict_mean


def _predictions_by_depth(nodes: Sequence[Node], depths: Sequence[int]) -> np.ndarray:
    """Return the prediction for each node's rows when the tree is truncated at each depth."""
    paths = {0: [nodes[0].prediction]}
    for node_id, node in enumerate(nodes):
        if node.left >= 0:
            for child in (node.left, node.right):
                paths[child] = [*paths[node_id], nodes[child].prediction]
    return np.array(
        [[paths[n][: depth + 1][-1] for depth in depths] for n in range(len(nodes))]
    )
