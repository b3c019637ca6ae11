"""Test backtests, model comparison and lasso with categorical features against NumPy fits."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression

from flightlab.ml.backtest import backtest_by_year
from flightlab.ml.inputs import (
    CANDIDATE_CATEGORIES,
    CANDIDATE_FEATURES,
    select_complete_rows,
)
from flightlab.ml.linear import MEAN_ONLY, LeastSquares
from flightlab.ml.tuning import search_param_grid
from flightlab.ml.validation import Folds, compare_learners
from flightlab.operators.features import cast_schedule_to_double
from flightlab.queries import models
from tests.support import (
    assert_same_rows,
    create_flights_df,
    make_date_columns,
    collect_sorted_rows,
)


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(errors**2)))


def compute_min_lasso_objective(
    features: np.ndarray, label: np.ndarray, penalty: float
) -> float:
    standardised = (features - features.mean(0)) / features.std(0)
    centred = label - label.mean()
    gram = standardised.T @ standardised / len(label)
    xty = standardised.T @ centred / len(label)
    weights = np.zeros(len(xty))
    for j in list(range(len(weights))) * 150:
        unpenalised = weights[j] + xty[j] - gram[j] @ weights
        weights[j] = max(unpenalised - penalty, 0) + min(unpenalised + penalty, 0)
    return (
        rmse(centred - standardised @ weights) ** 2 / 2
        + penalty * np.abs(weights).sum()
    )


def test_backtest_scores_each_year_with_model_trained_on_prior_years(
    spark, small_dir, flights
):
    features = [*CANDIDATE_FEATURES, "one"]
    rows = cast_schedule_to_double(flights).selectExpr(
        "year(fl_date) AS year", "arr_delay", *features[:-1]
    )
    rows = rows.toPandas().dropna().assign(one=1.0)
    expected = []
    for year, test in rows.groupby("year"):
        train = rows[(rows.year < year) & (rows.arr_delay < 39)]
        is_inlier = test.arr_delay < 39
        errors = [None] * 3
        if len(train):
            coefs = np.linalg.lstsq(train[features], train.arr_delay)[0]
            residuals = test[features] @ coefs - test.arr_delay
            errors = map(
                rmse,
                (
                    residuals[is_inlier],
                    residuals,
                    test.arr_delay[is_inlier] - train.arr_delay.mean(),
                ),
            )
        expected.append((year, len(train), len(test), sum(~is_inlier), *errors))
    assert_same_rows(models.yearly_model_backtest(spark, small_dir).collect(), expected)


def test_backtest_handles_rank_deficient_fit_and_no_rows_to_score(spark):
    delays_by_year = {
        2000: [(0, 39)],
        2001: [(1, 2), (1, 4)],
        2002: [(3, 7)],
        2003: [(20, 45)],
    }
    overrides = [
        {**make_date_columns(y, 1), "dep_delay": dep, "arr_delay": arr}
        for y in delays_by_year
        for dep, arr in delays_by_year[y]
    ]
    expected = [
        (2000, 0, 1, 1, None, None, None),
        (2001, 0, 2, 0, None, None, None),
        (2002, 2, 1, 0, None, None, 4.0),
        (2003, 3, 1, 1, None, 4.0, None),
    ]
    flights = create_flights_df(spark, overrides)
    assert_same_rows(backtest_by_year(flights, ["dep_delay"]).collect(), expected)
    mllib_result = backtest_by_year(flights, ["dep_delay"], LinearRegression())
    assert_same_rows(mllib_result.where("year = 2003").collect(), expected[-1:])


def test_compare_learners_returns_rmse_per_model_and_fold(flights):
    folds = Folds(select_complete_rows(flights, ["dep_delay"]), "arr_delay")
    results = compare_learners(folds, {"mean": MEAN_ONLY, "line": LeastSquares()})
    rows = folds.rows.toPandas()
    for degree, result in enumerate(results.values()):
        for fold, fold_rmse in collect_sorted_rows(result.metrics(), "fold", "rmse"):
            train = rows[rows.fold != fold]
            test = rows[rows.fold == fold]
            coefs = np.polyfit(train.dep_delay, train.arr_delay, degree)
            assert fold_rmse == pytest.approx(
                rmse(np.polyval(coefs, test.dep_delay) - test.arr_delay)
            )


def test_lasso_with_categorical_features_minimises_objective(spark, small_dir, flights):
    rows = select_complete_rows(
        flights, CANDIDATE_FEATURES + CANDIDATE_CATEGORIES
    ).toPandas()
    feature_blocks = [rows[list(CANDIDATE_FEATURES)]]
    for name in CANDIDATE_CATEGORIES:
        rarest_level = max(
            (-count, level) for level, count in rows[name].value_counts().items()
        )[1]
        feature_blocks.append(pd.get_dummies(rows[name]).drop(columns=rarest_level))
    features = pd.concat(feature_blocks, axis=1).to_numpy(float)
    label = rows.arr_delay.to_numpy(float)

    actual = models.candidate_lasso_search(spark, small_dir).toPandas()
    minima = [
        compute_min_lasso_objective(features, label, penalty)
        for penalty in actual.penalty
    ]
    assert list(actual.objective) == pytest.approx(minima, rel=2e-4)
    assert set(actual.n_rows) == {len(rows)}
    baseline_predictions = np.polyval(
        np.polyfit(rows.dep_delay, label, 1), rows.dep_delay
    )
    assert actual.mean_rmse[actual.is_best].item() == actual.mean_rmse.min()
    assert actual.mean_rmse.min() <= 1.1 * rmse(baseline_predictions - label)


def test_grid_search_returns_fold_errors_and_feature_names(spark):
    df = spark.range(90).selectExpr(
        "id AS flight_id",
        "if(id % 3 = 0, 'b', 'a') AS code",
        "if(code = 'a', 5, 0) + id % 2 AS y",
    )
    search = search_param_grid(
        df, "y ~ code", LinearRegression(), {"regParam": [0.1]}, k=2
    )
    errors = [
        error for _, error in collect_sorted_rows(search.fold_errors, "fold", "rmse")
    ]
    assert len(errors) == 2 and np.mean(errors) == pytest.approx(
        search.metrics.first().mean_rmse
    )
    assert search.encoding.levels == {"code": ["a", "b"]}
    assert search.encoding.slot_names == ["code=a"]
    with pytest.raises(ValueError, match="more than 1 levels"):
        Folds(df, "y", max_levels=1).encoding()


def test_lasso_search_on_empty_input_yields_null_metrics(spark, empty_dir):
    actual = collect_sorted_rows(models.candidate_lasso_search(spark, empty_dir))
    assert actual == [
        (penalty, 0, None, None, penalty == 1) for penalty in (0.001, 0.01, 0.1, 1)
    ]


def test_lasso_on_rows_aggregated_by_category_matches_row_level_fit(spark):
    df = spark.range(5_000).selectExpr(
        "id AS flight_id",
        "if(id = 7, '', string(id % 7 % 4)) AS code",
        "string(id % 3) AS kind",
        "2000 + 30 * sin(id) + id % 3 AS x",
        "4 AS constant",
        "x / 2 + if(code = '1', 5, 0) + 3 * cos(id * 7) AS y",
    )
    lasso = LinearRegression(elasticNetParam=1.0, regParam=0.1, tol=1e-12, labelCol="y")
    search = search_param_grid(
        df, "y ~ x + code + constant + kind", lasso, {"regParam": [0.1]}, 2
    )
    assert search.best_model.stages[-1].summary.numInstances < 50
    assert search.metrics.first().n_rows == 5_000
    assert search.encoding.levels == {
        "code": ["1", "0", "2", "3", ""],
        "kind": ["0", "1", "2"],
    }

    rows = search.encoding.model.transform(search.folds.rows)
    actual = search.best_model.stages[-1].coefficients
    expected = lasso.fit(rows).coefficients
    assert list(actual) == pytest.approx(list(expected), abs=1e-5)
    for fold, fold_rmse in collect_sorted_rows(search.fold_errors, "fold", "rmse"):
        rows = search.folds.encoding(without=fold).model.transform(search.folds.rows)
        model = lasso.fit(rows.where(rows.fold != fold))
        test_summary = model.evaluate(rows.where(rows.fold == fold))
        assert fold_rmse == pytest.approx(test_summary.rootMeanSquaredError)
