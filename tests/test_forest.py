"""Tests for training forests on aggregated cells and scoring the smaller forests nested in them."""

import re

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from flightlab.ml.arrival import predict
from flightlab.ml.cells import MAX_BINS, BinnedDataset, partial_value_counts
from flightlab.ml.forest import (
    ForestLearner,
    forest_rmse,
    get_forest_stage,
    nested_forest_rmses,
)
from flightlab.ml.learners import fit_regressor, root_mean_square
from flightlab.ml.trees import leaves_reached
from flightlab.ml.tuning import search_forest_grid
from flightlab.ml.validation import Folds, cross_validate_on_folds
from flightlab.session import temporary_settings
from tests.support import assert_same_rows, collect_sorted_rows

FEATURES = ["x", "z", "flag", "code"]


@pytest.fixture(scope="module")
def table(spark):
    """Synthetic regression data. A third of the rows have identical features, and some have nulls."""
    ids_df = spark.range(3_000).selectExpr(
        "id AS flight_id", "if(id % 3 = 0, 0, id) AS n"
    )
    return ids_df.selectExpr(
        "flight_id",
        "50 * sin(n) AS x",
        "nullif(n % 101, 100) AS z",
        "n % 50 = 1 AS flag",
        "array('a', '', 'c')[int(n % 7 % 3)] AS code",
        "x + z / 5 + if(flag, 60, 0) + if(code = '', 20, 0) + 3 * cos(flight_id * 7) AS y",
    )


def test_tree_trained_on_cells_matches_tree_trained_on_binned_rows(table):
    df = table.dropna()
    cells = BinnedDataset(df, "y", FEATURES)
    binned_df = PipelineModel(cells.encoder).transform(df)
    cell_model = DecisionTreeRegressor(maxDepth=3, weightCol="weight").fit(
        cells.training_points()
    )
    row_model = DecisionTreeRegressor(maxDepth=3, labelCol="y").fit(binned_df)
    assert_same_rows(
        collect_sorted_rows(cell_model.transform(binned_df), "flight_id", "prediction"),
        collect_sorted_rows(row_model.transform(binned_df), "flight_id", "prediction"),
    )
    assert list(cell_model.featureImportances) == pytest.approx(
        list(row_model.featureImportances)
    )


def test_training_points_are_bounded_and_preserve_totals(spark):
    df = spark.range(600_000).selectExpr(
        "id AS flight_id", "if(id % 3 = 0, 0, id) AS z", "sin(z) AS x", "id AS y"
    )
    points = BinnedDataset(df, "y", ["x", "z"]).training_points().toPandas()
    assert len(points) <= MAX_BINS**2 + 10_000
    assert points.weight.max() <= 60
    assert points.weight.sum() == pytest.approx(600_000)
    assert points.weight @ points.label == pytest.approx(sum(range(600_000)))


def test_forest_learns_rare_binary_feature(spark):
    df = spark.range(400_000).selectExpr(
        "int(id % 20000 = 7) AS flag",
        *(f"hash(id, {n}) % 50 AS x{n}" for n in range(3)),
    )
    model = fit_regressor(
        df.withColumn("y", 1_000 * df.flag), "y", df.columns, ForestLearner(8, 4)
    )
    means = dict(model.transform(df).groupBy("flag").avg("prediction").collect())
    assert means[1] > 500 and means[0] < 1


def test_forest_splits_on_rare_value_among_many_cells(spark):
    df = spark.range(200_000).selectExpr(
        "if(id < 8, id + 1, 0) AS level",
        *(f"hash(id, {n}) % 50 AS x{n}" for n in range(4)),
    )
    labelled_df = df.withColumn("y", F.expr("if(level > 4, 1000, 0)"))
    model = fit_regressor(labelled_df, "y", df.columns, ForestLearner(24, 4))
    predictions = dict(
        collect_sorted_rows(
            model.transform(df.where("level > 0")), "level", "prediction"
        )
    )
    # Only trees whose bootstrap sample includes level 4 can distinguish it from level 5.
    assert min(predictions[level] for level in range(5, 9)) > predictions[4] + 200


def test_rare_values_are_binned_separately_from_dominant_value(spark):
    df = spark.range(50_000).selectExpr("if(id < 100, id - 50, 0) AS x", "0 AS y")
    binned_df = PipelineModel(BinnedDataset(df, "y", ["x"]).encoder).transform(df)
    sign_counts_df = binned_df.groupBy("x_bin").agg(
        F.count_distinct(F.sign("x")).alias("n")
    )
    assert sign_counts_df.where("n > 1").isEmpty()


@pytest.mark.parametrize("bootstrap_share", [0, 0.01])
def test_forests_trained_on_cells_and_rows_have_similar_rmse(table, bootstrap_share):
    train_df, test_df = (
        table.dropna().where(f"flight_id % 2 = {parity}") for parity in (0, 1)
    )
    mllib_forest = RandomForestRegressor(numTrees=200, maxDepth=4, seed=1)

    def holdout_rmse(learner) -> float:
        model = fit_regressor(train_df, "y", FEATURES, learner, 1, bootstrap_share)
        residuals = F.col("prediction") - F.col("y")
        return model.transform(test_df).agg(root_mean_square(residuals)).first()[0]

    assert holdout_rmse(ForestLearner(200, 4)) == pytest.approx(
        holdout_rmse(mllib_forest), rel=0.1
    )


def test_forest_is_independent_of_partitioning_and_row_order(table):
    def fit_predict(df, seed: int) -> list[tuple]:
        model = fit_regressor(
            df.withColumn("y", F.round("y")), "y", FEATURES, ForestLearner(5, 3), seed
        )
        return collect_sorted_rows(
            model.transform(table.dropna()), "flight_id", "prediction"
        )

    shuffled_df = table.repartition(3).sortWithinPartitions("x")
    assert fit_predict(shuffled_df, 1) == fit_predict(table, 1) != fit_predict(table, 2)


def test_fold_rmse_from_cells_matches_row_level_rmse(table):
    result = cross_validate_on_folds(Folds(table, "y", k=2), ForestLearner(5, 3))
    rmse = root_mean_square(F.col("prediction") - F.col("y"))
    row_level_rmses = dict(result.predictions().groupBy("fold").agg(rmse).collect())
    assert row_level_rmses == pytest.approx(result.errors.rmse)
    assert result.errors.n_rows == table.dropna().count()


def test_held_out_labels_do_not_leak_into_training(table):
    def fit_predict(df) -> list[tuple]:
        folds = Folds(df, "y", FEATURES)
        model = ForestLearner(5, 3).fit(folds.cells, without=2)
        return collect_sorted_rows(
            model.transform(folds.rows), "flight_id", "prediction"
        )

    df = Folds(table, "y").rows.withColumn("y", F.round("y"))
    assert fit_predict(df) == fit_predict(
        df.withColumn("y", F.expr("if(fold = 2, 999, y)"))
    )


def test_nested_forest_rmse_uses_mean_prediction_of_first_trees(table):
    cells = Folds(table, "y").cells
    model = ForestLearner(4, 3).fit(cells, without=1)
    points = cells.test_points(1)
    rmses = nested_forest_rmses(
        model, points, [ForestLearner(2, 3), ForestLearner(4, 3)]
    )
    assert rmses[ForestLearner(4, 3)] == pytest.approx(forest_rmse(model, points))
    first_two_trees = get_forest_stage(model).trees[:2]
    predictions = [
        tree.transform(points).drop("features").toPandas() for tree in first_two_trees
    ]
    residuals = (
        predictions[0].prediction + predictions[1].prediction
    ) / 2 - predictions[0].label
    sse = predictions[0].scatter.sum() + predictions[0].weight @ residuals**2
    assert rmses[ForestLearner(2, 3)] == pytest.approx(
        np.sqrt(sse / predictions[0].weight.sum())
    )


def test_truncated_trees_match_rmse_of_shallower_forests(table):
    cells = Folds(table, "y").cells
    points = cells.test_points(1)
    learners = [ForestLearner(6, 1), ForestLearner(6, 2)]
    actual = nested_forest_rmses(
        ForestLearner(6, 4).fit(cells, without=1), points, learners
    )
    expected = {
        learner: forest_rmse(learner.fit(cells, without=1), points)
        for learner in learners
    }
    assert actual == pytest.approx(expected)


def test_grid_search_accepts_custom_formula_and_grid_and_refits_best_model(table):
    search = search_forest_grid(
        table, "y ~ x + code", [ForestLearner(8, 1), ForestLearner(5, 4)], k=2
    )
    results = collect_sorted_rows(search.metrics, "num_trees", "max_depth", "is_best")
    assert results == [(5, 4, True), (8, 1, False)]
    assert get_forest_stage(search.best_model).getNumTrees == 5


def test_grid_search_breaks_ties_by_simplest_forest(table):
    grid = [ForestLearner(3, 1), ForestLearner(2, 2), ForestLearner(2, 1)]
    search = search_forest_grid(table.withColumn("y", F.lit(0)), "y ~ x", grid, k=2)
    assert collect_sorted_rows(
        search.metrics.where("is_best"), "num_trees", "max_depth"
    ) == [(2, 1)]


def test_fit_raises_without_complete_rows(table):
    with pytest.raises(ValueError, match="no rows to fit"):
        fit_regressor(table.where("z IS NULL"), "y", FEATURES, ForestLearner())


def test_partial_value_counts_aggregates_within_partitions(spark):
    df = spark.range(0, 60_000, 1, 2).selectExpr(
        "id % 2 AS flag", "nullif(id % 3, 2) AS level"
    )
    counts_df = partial_value_counts(df, ["flag", "level"])
    assert counts_df.count() == 10
    expected = [
        (0, 0, 30_000),
        (0, 1, 30_000),
        (1, 0, 20_000),
        (1, 1, 20_000),
        (1, None, 20_000),
    ]
    assert (
        collect_sorted_rows(counts_df.groupBy("feature", "value").sum("count"))
        == expected
    )


def test_partial_value_counts_passes_single_column_to_python(spark, capsys):
    df = spark.range(0, 3, 1, 1).selectExpr(
        "nullif(id, 1) AS a", "double('inf') AS b", "7 AS c"
    )
    counts_df = partial_value_counts(df, df.columns)
    assert collect_sorted_rows(counts_df) == [
        (0, 0, 1),
        (0, 2, 1),
        (0, None, 1),
        (1, np.inf, 3),
        (2, 7, 3),
    ]
    counts_df.explain()
    assert re.search(r"MapInArrow count\([^,()]+\)", capsys.readouterr().out)


def test_predict_scores_multiple_arrow_batches_per_tree_traversal(
    spark, table, monkeypatch
):
    model = fit_regressor(table, "y", ["x", "z"], ForestLearner(5, 3))
    traversal_count = spark.sparkContext.accumulator(0)

    def leaves_reached_spy(trees, features):
        traversal_count.add(1)
        return leaves_reached(trees, features)

    monkeypatch.setattr("flightlab.ml.forest.leaves_reached", leaves_reached_spy)
    df = spark.range(0, 950, 1, 1).selectExpr(
        "id", "50 * sin(id) AS x", "id % 101 AS z"
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        actual = collect_sorted_rows(predict(model, df), "id", "prediction")
    assert actual == collect_sorted_rows(model.transform(df), "id", "prediction")
    assert traversal_count.value == 3
