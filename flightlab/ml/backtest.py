"""Expanding-window backtest of an arrival-delay model: train on prior years, test on the next."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab.ml.inputs import CANDIDATE_FEATURES, LABEL
from flightlab.ml.learners import Learner, fit_regressor, root_mean_square
from flightlab.ml.linear import MEAN_ONLY, LeastSquares, LinearFit
from flightlab.operators.cleaning import ARRIVAL_CUTOFF, drop_incomplete_rows
from flightlab.operators.features import derive_features
from flightlab.operators.moments import Moments, moments_by_group
from flightlab.sources.tables import create_local_df

_SCHEMA = (
    "year int, n_train bigint, n_test bigint, n_outliers bigint, "
    "rmse double, rmse_all double, baseline_rmse double"
)


def backtest_by_year(
    flights: DataFrame,
    features: Sequence[str] = CANDIDATE_FEATURES,
    learner: Learner = LeastSquares(),
    cutoff: int = ARRIVAL_CUTOFF,
) -> DataFrame:
    """Return metrics for each ``fl_date`` year that has flights with the label and all features.

    Outliers are flights that arrived ``cutoff`` or more minutes late. They are excluded from
    training, ``rmse`` and ``baseline_rmse`` (the error of predicting the training mean), but
    included in ``rmse_all``. A metric is null if there are no training or test rows, or if least
    squares has no unique solution.

    ``LeastSquares`` needs one scan for all years. Any other learner is fitted once per year.
    """
    complete_df = drop_incomplete_rows(
        derive_features(flights, features), (*features, LABEL, "fl_date")
    )
    year = F.year("fl_date")
    is_outlier = F.col(LABEL) >= cutoff
    moment_features = features if isinstance(learner, LeastSquares) else ()
    group_stats = moments_by_group(
        complete_df, (*moment_features, LABEL), 2 * year + is_outlier.cast("int")
    )
    results, train_stats = [], None
    for test_year in sorted({key // 2 for key in group_stats}):
        inliers = group_stats[2 * test_year]
        outliers = group_stats[2 * test_year + 1]
        rmses = (None, None)
        if train_stats and isinstance(learner, LeastSquares):
            if learner.is_determined_by(train_stats):
                fit = learner.solve(train_stats, features)
                rmses = (
                    _rmse_or_none(fit, inliers),
                    _rmse_or_none(fit, inliers + outliers),
                )
        elif train_stats:
            train_df = complete_df.filter((year < test_year) & ~is_outlier)
            model = fit_regressor(train_df, LABEL, features, learner)
            rmses = _compute_test_rmse(
                model.transform(complete_df.filter(year == test_year)), is_outlier
            )
        baseline_rmse = (
            _rmse_or_none(MEAN_ONLY.solve(train_stats, moment_features), inliers)
            if train_stats
            else None
        )
        row_counts = (
            train_stats.n if train_stats else 0,
            inliers.n + outliers.n,
            outliers.n,
        )
        results.append((test_year, *row_counts, *rmses, baseline_rmse))
        if inliers.n:
            train_stats = train_stats + inliers if train_stats else inliers
    return create_local_df(flights.sparkSession, results, _SCHEMA)


def _rmse_or_none(fit: LinearFit, stats: Moments) -> float | None:
    return fit.rmse(stats) if stats.n else None


def _compute_test_rmse(predictions: DataFrame, is_outlier: Column) -> tuple:
    error = F.col("prediction") - F.col(LABEL)
    return predictions.agg(
        root_mean_square(F.when(~is_outlier, error)), root_mean_square(error)
    ).first()
