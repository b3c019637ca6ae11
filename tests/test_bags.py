"""Tests that forests trained on shared per-bag aggregates are consistent with the underlying rows."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import functions as F

from flightlab.ml import cells as cells_module
from flightlab.ml.bags import bootstrap_bag_counts
from flightlab.ml.cells import BinnedDataset
from flightlab.ml.forest import (
    ForestLearner,
    forest_rmse,
    get_forest_stage,
    nested_forest_rmses,
)
from flightlab.ml.learners import fit_regressor
from flightlab.ml.trees import extract_trees
from flightlab.ml.validation import Folds, compare_learners

FEATURES = ["x", "z", "w", "flag", "constant"]


@pytest.fixture(scope="module")
def table(spark):
    """Synthetic regression data in which a third of the rows have identical features."""
    ids_df = spark.range(6_000).selectExpr(
        "id AS flight_id", "if(id % 3 = 0, 0, id) AS n"
    )
    return ids_df.selectExpr(
        "flight_id",
        "50 * sin(n) AS x",
        "n % 101 AS z",
        "n % 7 AS w",
        "int(n % 10 = 1) AS flag",
        "4 AS constant",
        "round(x + z / 5 + 60 * flag + 3 * cos(flight_id * 7)) AS y",
    )


def build_bagged_cells(df) -> BinnedDataset:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cells_module, "MAX_UNBAGGED_CELLS", 0)
        return Folds(df, "y", FEATURES, k=2).cells


@pytest.fixture(scope="module")
def cells(table) -> BinnedDataset:
    return build_bagged_cells(table)


def test_training_on_many_cells_bypasses_mllib_fit(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        RandomForestRegressor, "fit", lambda *_: pytest.fail("fitted by point")
    )
    df = spark.range(70_000).selectExpr(
        *(f"hash(id, {n}) % 50 AS x{n}" for n in range(4))
    )
    labelled_df = df.withColumn("y", F.expr("if(x2 > 0, 10, 0)"))
    fit_regressor(labelled_df, "y", df.columns, ForestLearner(20, 4)).save(
        str(tmp_path / "model")
    )
    model = PipelineModel.load(str(tmp_path / "model"))
    means = dict(model.transform(labelled_df).groupBy("y").avg("prediction").collect())
    assert means[0] < 2 and means[10] > 8
    assert (
        get_forest_stage(model).getNumTrees == 20
        and get_forest_stage(model).featureImportances[2] > 0.8
    )


def test_nodes_have_mean_and_best_split_of_bootstrap_sample(spark, table, cells):
    bag_ids, bins, sums = zip(*cells.bags.table.collect())
    bins = [
        np.frombuffer(chunk, np.uint8).reshape(len(FEATURES), -1) + 1 for chunk in bins
    ]
    cell_bag_ids, bins = np.repeat(
        bag_ids, [chunk.shape[1] for chunk in bins]
    ), np.hstack(bins)
    counts, label_sums = np.hstack(
        [np.frombuffer(chunk).reshape(2, 2, -1).sum(0) for chunk in sums]
    )
    assert [counts.sum(), label_sums.sum()] == pytest.approx(
        table.agg(F.count("*"), F.sum("y")).first()
    )

    def check_subtree(nodes, node, weights) -> None:
        def split_score(*groups) -> float:
            return sum(
                (group @ label_sums) ** 2 / (group @ counts)
                for group in groups
                if group.any()
            )

        assert node.prediction == pytest.approx(
            weights @ label_sums / (weights @ counts)
        )
        if node.left >= 0:
            values = bins[node.split.feature]
            splits = [
                (weights * (values <= t), weights * (values > t)) for t in range(33)
            ]
            left, right = splits[int(node.split.values[0])]
            best_score = max(split_score(*split) for split in splits)
            assert split_score(left, right) == pytest.approx(best_score, rel=1e-12)
            assert node.gain == pytest.approx(
                (best_score - split_score(weights)) / (weights @ counts)
            )
            check_subtree(nodes, nodes[node.left], left)
            check_subtree(nodes, nodes[node.right], right)

    trees = extract_trees(spark, get_forest_stage(ForestLearner(30, 5).fit(cells)))
    for nodes, bag_counts in zip(
        trees, bootstrap_bag_counts(cells.bags.n_bags, 30, cells.seed), strict=True
    ):
        check_subtree(nodes, nodes[0], bag_counts[cell_bag_ids])


def test_bagged_and_unbagged_cells_give_similar_rmse(table, cells):
    rmses = [
        forest_rmse(
            ForestLearner(200, 4).fit(dataset, without=1), dataset.test_points(1)
        )
        for dataset in (cells, Folds(table, "y", FEATURES, k=2).cells)
    ]
    assert rmses[0] == pytest.approx(rmses[1], rel=0.1)


def test_trees_are_independent_of_held_out_labels_and_row_order(spark, table, cells):
    corrupted_df = Folds(table, "y", k=2).rows.withColumn(
        "y", F.expr("if(fold = 2, 999, y)")
    )
    expected, actual = (
        extract_trees(
            spark, get_forest_stage(ForestLearner(5, 2).fit(dataset, without=2))
        )
        for dataset in (cells, build_bagged_cells(corrupted_df.repartition(3)))
    )
    assert expected == actual


def test_nested_forests_are_scored_without_mllib_transform(cells, monkeypatch):
    points = cells.test_points(1)
    learners = [ForestLearner(3, 2), ForestLearner(6, 1)]
    expected = {
        learner: forest_rmse(learner.fit(cells, without=1), points)
        for learner in learners
    }
    monkeypatch.setattr(
        RandomForestRegressionModel, "transform", lambda *_: pytest.fail("by row")
    )
    actual = nested_forest_rmses(
        ForestLearner(6, 3).fit(cells, without=1), points, learners
    )
    assert actual == pytest.approx(expected)


def test_compare_learners_scores_forest_in_batches(table, monkeypatch):
    folds = Folds(table, "y", FEATURES, k=2)
    with monkeypatch.context() as patch:
        patch.setattr(
            RandomForestRegressionModel, "transform", lambda *_: pytest.fail("by row")
        )
        result = compare_learners(folds, {"forest": ForestLearner(4, 2)})["forest"]
    for fold, model in result.models.items():
        expected = forest_rmse(model, folds.cells.test_points(fold))
        assert result.errors.rmse[fold] == pytest.approx(expected, rel=1e-12)
