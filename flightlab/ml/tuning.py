"""Cross-validated hyperparameter tuning for random forests, the lasso and any MLlib regressor."""

from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from flightlab.ml.errors import EmptyTrainingSetError
from flightlab.ml.forest import ForestLearner, nested_forest_rmses
from flightlab.ml.formula import FeatureEncoding, Formula
from flightlab.ml.learners import Regressor, fit_with_encoding, root_mean_square
from flightlab.ml.linear import LeastSquares
from flightlab.ml.validation import (
    FOLD_PARALLELISM,
    FoldErrors,
    Folds,
    TrainingData,
    sort_by_error,
    cross_validate_on_folds,
)
from flightlab.operators.moments import moments
from flightlab.operators.sampling import DEFAULT_SEED, FOLD_COUNT
from flightlab.session import map_concurrently
from flightlab.sources.tables import create_local_df

# Default hyperparameter search space.
TREE_COUNTS = (100, 250, 500)
DEPTHS = (2, 3, 4)
PENALTIES = (0.001, 0.01, 0.1, 1.0)

FOREST_GRID = tuple(ForestLearner(*params) for params in product(TREE_COUNTS, DEPTHS))

_PARAM_SQL_TYPES = {bool: "boolean", int: "bigint", float: "double", str: "string"}


class SearchResult(NamedTuple):
    """Cross-validation metrics per candidate, and the ``is_best`` candidate refit on all rows."""

    metrics: DataFrame
    best_model: Regressor


class ParamSearchResult(NamedTuple):
    """Like ``SearchResult``, plus each candidate's ``fold_errors`` and the ``folds`` used.

    ``encoding`` holds the categorical levels and feature names of the best model.
    """

    metrics: DataFrame
    best_model: PipelineModel
    fold_errors: DataFrame
    encoding: FeatureEncoding
    folds: Folds


def cross_validate_forest_grid(
    folds: Folds, grid: Sequence[ForestLearner] = FOREST_GRID
) -> DataFrame:
    """Cross-validate every candidate in the grid, fitting only one forest per fold.

    ``is_best`` marks the lowest mean RMSE; ties go to fewer trees, then to lower depth.
    """
    candidates = sorted({ForestLearner(*params) for params in grid})
    largest = ForestLearner(*map(max, zip(*candidates)))
    dataset = folds.cells

    def score_fold(fold: int) -> dict[ForestLearner, float]:
        model = largest.fit(dataset, without=fold)
        return nested_forest_rmses(model, dataset.test_points(fold), candidates)

    scores = folds.each(score_fold, dataset.sizes, dataset.fit_side_by_side)
    errors = {
        params: FoldErrors(
            dataset.sizes, {fold: rmse[params] for fold, rmse in scores.items() if rmse}
        )
        for params in candidates
    }
    return _build_metrics_df(folds, errors, "num_trees int, max_depth int")


def get_best_forest(metrics_df: DataFrame) -> ForestLearner:
    """Return the learner that ``cross_validate_forest_grid`` marked as best."""
    return ForestLearner(
        *metrics_df.filter("is_best").select(*ForestLearner._fields).first()
    )


def search_forest_grid(
    df: DataFrame,
    formula: str,
    grid: Sequence[ForestLearner] = FOREST_GRID,
    k: int = FOLD_COUNT,
    seed: int = DEFAULT_SEED,
) -> SearchResult:
    """Tune a random forest for the formula, then refit the best candidate on all complete rows."""
    folds = _build_formula_folds(df, formula, k, seed)
    metrics_df = cross_validate_forest_grid(folds, grid)
    return SearchResult(metrics_df, get_best_forest(metrics_df).fit(folds.cells))


def search_lasso_penalty(
    df: DataFrame,
    formula: str,
    penalties: Sequence[float] = PENALTIES,
    k: int = FOLD_COUNT,
    seed: int = DEFAULT_SEED,
) -> SearchResult:
    """Tune the lasso penalty and refit on all rows in one scan. Ties go to the larger penalty."""
    folds = _build_formula_folds(df, formula, k, seed)
    errors = {
        (float(penalty),): cross_validate_on_folds(folds, LeastSquares(penalty)).errors
        for penalty in sorted(penalties, reverse=True)
    }
    best_learner = LeastSquares(*sort_by_error(errors, errors)[0])
    metrics_df = _build_metrics_df(folds, errors, "penalty double")
    return SearchResult(
        metrics_df, best_learner.solve(folds.pooled_moments(), folds.features)
    )


def search_param_grid(
    df: DataFrame,
    formula: str,
    regressor: Estimator,
    grid: Mapping[str, Sequence[bool | int | float | str]],
    k: int = FOLD_COUNT,
    seed: int = DEFAULT_SEED,
) -> ParamSearchResult:
    """Tune any MLlib regressor over all combinations in a grid such as ``{"maxDepth": [2, 4]}``.

    The metrics have one column per parameter. Ties go to the combination listed first.
    """
    folds = _build_formula_folds(df, formula, k, seed)
    grid_params = [regressor.getParam(name) for name in grid]
    grid_values = [map(param.typeConverter, grid[param.name]) for param in grid_params]
    learners = {
        params: regressor.copy(dict(zip(grid_params, params)))
        for params in product(*grid_values)
    }
    if not (grid and learners):
        raise ValueError(
            "the grid must name a parameter, and give each at least one value"
        )
    errors = {
        params: cross_validate_on_folds(folds, learner).errors
        for params, learner in learners.items()
    }
    best = sort_by_error(errors, errors)[0]
    param_schema = ", ".join(
        f"{name} {_PARAM_SQL_TYPES[type(value)]}" for name, value in zip(grid, best)
    )
    if not errors[best].n_rows:
        raise EmptyTrainingSetError
    train = folds.points_for(learners[best])
    encoding = folds.encoding(points=train)
    model = fit_with_encoding(
        train.table, folds.response, encoding, learners[best], train.weight
    )
    rows = [
        (*params, *fold)
        for params, error in errors.items()
        for fold in error.rmse.items()
    ]
    fold_errors_df = create_local_df(
        df.sparkSession, rows, f"{param_schema}, fold int, rmse double"
    )
    return ParamSearchResult(
        _build_metrics_df(folds, errors, param_schema),
        model,
        fold_errors_df,
        encoding,
        folds,
    )


def search_categorical_lasso(
    df: DataFrame, formula: str, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Tune MLlib's lasso for a formula that may have categorical terms.

    Returns each penalty's cross-validated RMSE and its ``objective`` on all complete rows. Both
    are null if there are no complete rows. Ties go to the larger penalty.
    """
    lasso = LinearRegression(elasticNetParam=1.0, maxIter=500, tol=1e-8)
    penalties = sorted(map(float, penalties), reverse=True)
    schema = "penalty double, n_rows bigint, objective double, mean_rmse double, is_best boolean"
    try:
        result = search_param_grid(df, formula, lasso, {"regParam": penalties})
    except EmptyTrainingSetError:
        rows = [
            (penalty, 0, None, None, penalty == penalties[0]) for penalty in penalties
        ]
        return create_local_df(df.sparkSession, rows, schema)
    train = result.folds.points_for(lasso)
    response = result.folds.response

    def evaluate_penalty(row: Row) -> tuple:
        model = result.best_model
        learner = lasso.copy({lasso.regParam: row.regParam})
        if not row.is_best:
            model = fit_with_encoding(
                train.table, response, result.encoding, learner, train.weight
            )
        objective = _lasso_objective(model, train, response, row.regParam)
        return row.regParam, row.n_rows, objective, row.mean_rmse, row.is_best

    rows = map_concurrently(
        df.sparkSession, evaluate_penalty, result.metrics.collect(), FOLD_PARALLELISM
    )
    return create_local_df(df.sparkSession, rows, schema)


def compute_lasso_path(
    df: DataFrame, formula: str, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Compute each term's coefficient and the objective value at each penalty, in one scan."""
    parsed_formula = Formula.from_text(formula)
    stats = moments(df, (*parsed_formula.terms, parsed_formula.response))
    rows = []
    for learner in map(LeastSquares, map(float, penalties)):
        fit = learner.solve(stats, parsed_formula.terms)
        objective = learner.objective(fit, stats)
        rows += [
            (learner.penalty, term, coef, objective) for term, coef in fit.terms.items()
        ]
    schema = "penalty double, term string, coefficient double, objective double"
    return create_local_df(df.sparkSession, rows, schema)


def _lasso_objective(
    model: PipelineModel, train: TrainingData, response: str, penalty: float
) -> float:
    """Compute half the mean squared error plus the L1 penalty on the standardised coefficients."""
    rmse_expr = root_mean_square(F.col("prediction") - F.col(response), train.weight)
    weight = F.col(train.weight) if train.weight else F.lit(1.0)
    variance_expr = Summarizer.variance(F.col("features"), weight)
    factor_expr = 1 - F.sum(weight * weight) / F.sum(weight) ** 2
    rmse, variances, population_factor = (
        model.transform(train.table).agg(rmse_expr, variance_expr, factor_expr).first()
    )
    stddevs = np.sqrt(variances.toArray() * population_factor)
    l1_norm = float(np.abs(model.stages[-1].coefficients.toArray()) @ stddevs)
    return rmse**2 / 2 + penalty * l1_norm


def _build_formula_folds(df: DataFrame, formula: str, k: int, seed: int) -> Folds:
    parsed_formula = Formula.from_text(formula)
    return Folds(df, parsed_formula.response, parsed_formula.terms, k, seed)


def _build_metrics_df(
    folds: Folds, errors: Mapping[tuple, FoldErrors], param_schema: str
) -> DataFrame:
    """Build one metrics row per candidate. On a tie, the first candidate is marked best."""
    best = sort_by_error(errors, errors)[0]
    rows = [
        (*params, error.n_rows, error.mean_rmse, error.sd_rmse, params == best)
        for params, error in errors.items()
    ]
    schema = f"{param_schema}, n_rows bigint, mean_rmse double, sd_rmse double, is_best boolean"
    return create_local_df(folds.rows.sparkSession, rows, schema)
