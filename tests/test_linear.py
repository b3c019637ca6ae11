"""Test least squares, lasso and cross-validation against row-level NumPy and MLlib fits."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator

from flightlab.ml.inputs import (
    CANDIDATE_FEATURES,
    LABEL,
    TUNING_FEATURES,
    TUNING_FORMULA,
    select_tuning_rows,
    select_complete_rows,
)
from flightlab.ml.learners import linear_coefficients
from flightlab.ml.linear import LeastSquares
from flightlab.ml.tuning import PENALTIES, search_lasso_penalty, search_param_grid
from flightlab.ml.validation import Folds, cross_validate, cross_validate_on_folds
from flightlab.operators.moments import Moments
from flightlab.queries import models
from flightlab.sources.tables import read_flights, create_local_df
from tests.support import collect_sorted_rows


def build_design_matrix(rows, features=CANDIDATE_FEATURES) -> np.ndarray:
    return np.column_stack([rows[list(features)].to_numpy(float), np.ones(len(rows))])


def fit_least_squares(rows) -> np.ndarray:
    scale = np.abs(build_design_matrix(rows)).max(axis=0)
    return (
        np.linalg.lstsq(build_design_matrix(rows) / scale, rows[LABEL].to_numpy(float))[
            0
        ]
        / scale
    )


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


@pytest.fixture(params=["small_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_coefficients_match_least_squares_solution(spark, folder):
    rows = select_complete_rows(
        read_flights(spark, folder), CANDIDATE_FEATURES
    ).toPandas()
    actual = models.linear_regression_fit(spark, folder).toPandas()
    assert list(actual.term) == [*CANDIDATE_FEATURES, "intercept"]
    assert list(actual.coefficient) == pytest.approx(fit_least_squares(rows), rel=1e-6)
    assert set(actual.n_rows) == {len(rows)}
    assert actual.rmse[0] == pytest.approx(
        rmse(build_design_matrix(rows) @ fit_least_squares(rows) - rows[LABEL])
    )


def test_kfold_predictions_are_out_of_fold(spark, folder):
    complete_rows = select_complete_rows(
        read_flights(spark, folder), CANDIDATE_FEATURES
    ).toPandas()
    rows = complete_rows.merge(
        models.kfold_predictions(spark, folder).toPandas(), validate="one_to_one"
    )
    assert len(rows) == len(complete_rows)
    for fold, *metrics in collect_sorted_rows(
        models.kfold_cross_validate(spark, folder)
    ):
        test = rows[rows.fold == fold]
        train = rows[rows.fold != fold]
        expected = build_design_matrix(test) @ fit_least_squares(train)
        fold_rmse = rmse(expected - test[LABEL])
        assert list(test.prediction) == pytest.approx(expected, abs=1e-7 * fold_rmse)
        assert metrics == pytest.approx([len(rows), len(train), len(test), fold_rmse])
        assert list(test.fold_rmse.unique()) == pytest.approx([fold_rmse])


def test_lasso_path_satisfies_kkt_conditions(spark, folder):
    rows = select_tuning_rows(read_flights(spark, folder)).toPandas()
    x = build_design_matrix(rows, TUNING_FEATURES)
    y = rows[LABEL].to_numpy(float)
    stddevs = x.std(axis=0)
    has_variance = stddevs > 0
    path = models.lasso_path(spark, folder).toPandas().groupby("penalty")
    assert tuple(path.groups) == PENALTIES
    for penalty, fit in path:
        coefs = fit.coefficient.to_numpy()
        residuals = y - x @ coefs
        neg_gradient = (
            (x - x.mean(axis=0))[:, has_variance].T
            @ residuals
            / len(y)
            / stddevs[has_variance]
        )
        tol = 1e-8 * y.std()
        assert abs(residuals.mean()) < tol and not coefs[:-1][~has_variance[:-1]].any()
        assert (np.abs(neg_gradient) <= penalty + tol).all()
        assert (
            np.abs(neg_gradient - penalty * np.sign(coefs[has_variance]))[
                coefs[has_variance] != 0
            ]
            < tol
        ).all()
        objective = rmse(residuals) ** 2 / 2 + penalty * np.abs(coefs) @ stddevs
        assert list(fit.objective.unique()) == pytest.approx([objective])


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    rows=arrays(
        float,
        st.tuples(st.integers(1, 25), st.just(5)),
        elements=st.integers(-20, 1_900),
    ),
    penalty=st.sampled_from(PENALTIES),
)
def test_lasso_closes_duality_gap_with_few_rows_and_collinear_features(rows, penalty):
    y, delay, *others = rows.T
    x = np.column_stack(
        [delay, delay, delay**2, delay**3, *others, *(delay * o for o in others)]
    )
    origin = np.append(x[0], y[0])
    terms = np.column_stack([np.ones(len(y)), np.column_stack([x, y]) - origin])
    fit = LeastSquares(penalty).solve(
        Moments(origin, terms.T @ terms), range(x.shape[1])
    )
    coefs = np.array(list(fit.coefficients.values()))
    residuals = y - x @ coefs - fit.intercept
    objective = rmse(residuals) ** 2 / 2 + penalty * np.abs(coefs) @ x.std(axis=0)

    standardised = (x - x.mean(axis=0)) / np.where(x.std(axis=0), x.std(axis=0), 1)
    dual = (
        residuals
        * penalty
        / max(np.abs(standardised.T @ residuals).max() / len(y), penalty)
    )
    lower_bound = np.mean(dual * (y - y.mean() - dual / 2))
    assert objective <= lower_bound * (1 + 1e-6) + 1e-12


def test_penalty_search_metrics_match_row_level_predictions(spark, folder):
    rows = select_tuning_rows(read_flights(spark, folder))
    actual = models.lasso_penalty_search(spark, folder).toPandas().set_index("penalty")
    assert list(actual.mean_rmse[actual.is_best]) == [actual.mean_rmse.min()]
    folds = Folds(rows, LABEL, TUNING_FEATURES)
    for penalty in PENALTIES:
        scored = (
            cross_validate_on_folds(folds, LeastSquares(penalty))
            .predictions()
            .toPandas()
        )
        errors = (scored.prediction - scored[LABEL]).groupby(scored.fold).agg(rmse)
        expected = [len(scored), errors.mean(), errors.std(ddof=0)]
        assert list(actual.loc[penalty].drop("is_best")) == pytest.approx(expected)


def test_penalty_search_breaks_ties_by_largest_penalty(spark):
    df = spark.range(50).selectExpr("id AS flight_id", "id % 7 AS x", "4 AS y")
    search = search_lasso_penalty(df, "y ~ x")
    assert collect_sorted_rows(search.metrics.where("is_best"), "penalty") == [(1.0,)]
    assert search.best_model.terms == {"x": 0, "intercept": 4}


def test_best_lasso_objective_is_no_worse_than_mllib(flights):
    rows = select_tuning_rows(flights)
    actual_terms = search_lasso_penalty(
        rows, TUNING_FORMULA, penalties=[0.1]
    ).best_model.terms
    lasso = LinearRegression(regParam=0.1, elasticNetParam=1.0, maxIter=500)
    fit = linear_coefficients(rows, LABEL, TUNING_FEATURES, lasso)
    mllib_terms = dict(collect_sorted_rows(fit, "term", "coefficient"))
    pdf = rows.toPandas()
    x = build_design_matrix(pdf, TUNING_FEATURES)

    def objective(terms: dict) -> float:
        coefs = np.array([terms[name] for name in (*TUNING_FEATURES, "intercept")])
        return rmse(x @ coefs - pdf[LABEL]) ** 2 / 2 + 0.1 * np.abs(coefs) @ x.std(
            axis=0
        )

    assert (
        objective(mllib_terms) * 0.999
        < objective(actual_terms)
        <= objective(mllib_terms) + 1e-9
    )


def test_cross_validation_matches_mllib_learner_without_key_column(spark):
    df = spark.range(300).selectExpr(
        "id % 17 a", "nullif(id % 5, 0) b", "a + sin(id) y"
    )
    ols_cv = cross_validate(df, "y", LeastSquares(), k=3)
    mllib_cv = cross_validate(df, "y", LinearRegression(), k=3)
    assert ols_cv.folds.features == ("a", "b") and ols_cv.errors.n_rows == 240
    assert list(mllib_cv.models) == [1, 2, 3]
    assert mllib_cv.errors.rmse == pytest.approx(ols_cv.errors.rmse)
    np.testing.assert_allclose(
        collect_sorted_rows(mllib_cv.predictions(2)),
        collect_sorted_rows(ols_cv.predictions(2)),
    )


def test_cross_validation_accepts_assembled_feature_vector(spark):
    df = spark.range(99).selectExpr(
        "id flight_id", "id % 17 a", "id % 5 b", "a + sin(id) y"
    )
    assembled_df = VectorAssembler(
        inputCols=["a", "b"], outputCol="features"
    ).transform(df)
    actual = cross_validate(
        assembled_df.drop("a", "b"), "y", LinearRegression(), k=2
    ).errors.rmse
    assert actual == pytest.approx(
        cross_validate(df, "y", LeastSquares(), k=2).errors.rmse
    )


@pytest.mark.parametrize(
    ("column", "message"),
    [
        ("id fold", "rename fold"),
        ("id `a.b`", "rename a.b"),
        ("'7' code", "code is not numeric"),
    ],
)
def test_invalid_column_raises_error_with_column_name(spark, column, message):
    df = spark.range(9).selectExpr("id flight_id", "id y", column)
    with pytest.raises(ValueError, match=message):
        cross_validate(df, "y", LeastSquares())


@pytest.mark.parametrize("penalty", [0, 1e-6])
def test_solver_handles_collinear_and_constant_features(spark, penalty):
    df = spark.range(20).selectExpr(
        "id AS a", "2 * id AS b", "7 AS c", "3 * id + 1 AS y"
    )
    fit = linear_coefficients(df, "y", ["a", "b", "c"], LeastSquares(penalty))
    terms = dict(collect_sorted_rows(fit, "term", "coefficient"))
    actual = [terms["a"] + 2 * terms["b"], terms["c"], terms["intercept"]]
    assert actual == pytest.approx([3, 0, 1], abs=1e-4)


@pytest.mark.parametrize("learner", [LeastSquares, LinearRegression])
def test_single_row_yields_null_prediction_and_rmse(spark, learner):
    df = create_local_df(spark, [(1, 2, 3)], "flight_id int, x int, y int")
    result = cross_validate(df, "y", learner())
    assert collect_sorted_rows(
        result.metrics().select("n_rows", "rmse").distinct()
    ) == [(1, None)]
    assert collect_sorted_rows(result.predictions(), "flight_id", "prediction") == [
        (1, None)
    ]


def test_empty_input_yields_terms_and_folds_with_null_values(spark, empty_dir):
    fit = collect_sorted_rows(
        models.linear_regression_fit(spark, empty_dir).drop("term")
    )
    assert fit == [(None, 0, None)] * 6
    folds = collect_sorted_rows(models.kfold_cross_validate(spark, empty_dir))
    assert folds == [(fold, 0, 0, 0, None) for fold in range(1, 6)]
    assert models.kfold_predictions(spark, empty_dir).isEmpty()


def test_grid_search_matches_mllib_cross_validator_on_same_folds(spark):
    df = spark.range(300).selectExpr(
        "id AS flight_id",
        "nullif(if(id % 3 = 0, 1, id % 17), 16) AS x",
        "9 + x + sin(id) AS y",
    )
    estimator = LinearRegression(labelCol="y")
    grid = {"fitIntercept": [False, True], "regParam": [0]}
    search = search_param_grid(df, "y ~ x", estimator, grid, k=2)

    rows = Folds(df, "y", k=2).rows.selectExpr("x", "y", "fold - 1 AS fold")
    expected = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=[
            {estimator.fitIntercept: value} for value in grid["fitIntercept"]
        ],
        evaluator=RegressionEvaluator(labelCol="y"),
        numFolds=2,
        foldCol="fold",
    ).fit(VectorAssembler(inputCols=["x"], outputCol="features").transform(rows))
    actual = search.metrics.toPandas()
    assert list(actual.mean_rmse) == pytest.approx(expected.avgMetrics)
    assert list(actual.sd_rmse) == pytest.approx(expected.stdMetrics)
    assert collect_sorted_rows(search.metrics.where("is_best"), *grid) == [(True, 0.0)]
    assert search.best_model.stages[-1].intercept == pytest.approx(
        expected.bestModel.intercept
    )


@pytest.mark.parametrize("grid", [{}, {"regParam": []}])
def test_grid_search_rejects_empty_grid(flights, grid):
    with pytest.raises(ValueError, match="the grid must name a parameter"):
        search_param_grid(flights, "arr_delay ~ dep_delay", LinearRegression(), grid)
