"""Queries that train, validate, tune and apply arrival delay models."""

from pyspark.sql import DataFrame, SparkSession

from flightlab.ml import tuning
from flightlab.ml.arrival import (
    feature_importances,
    fit_arrival_forest,
    validation_errors,
)
from flightlab.ml.backtest import backtest_by_year
from flightlab.ml.forest import ForestLearner
from flightlab.ml.inputs import (
    CANDIDATE_CATEGORIES,
    CANDIDATE_FEATURES,
    CANDIDATE_FORMULA,
    FINAL_FEATURES,
    LABEL,
    TUNING_FORMULA,
    select_tuning_rows,
    select_complete_rows,
)
from flightlab.ml.learners import linear_coefficients
from flightlab.ml.linear import MEAN_ONLY, LeastSquares
from flightlab.ml.validation import (
    CrossValidationResult,
    Folds,
    compare_learners,
    cross_validate,
    build_leaderboard,
)
from flightlab.operators.sampling import assign_split, get_split
from flightlab.plans import clean, modelling
from flightlab.queries.sql_parts import DEPARTURE_TIME_SQL, LATEST_REPORTS_CTE
from flightlab.sources.scratch import new_scratch_path
from flightlab.sources.tables import read_flights, read_reports, table_path


def linear_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress arrival delay on the numeric candidate features and return the OLS coefficients."""
    complete_df = select_complete_rows(
        read_flights(spark, data_dir), CANDIDATE_FEATURES
    )
    return linear_coefficients(complete_df, LABEL, CANDIDATE_FEATURES, LeastSquares())


def kfold_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's per-fold error from five-fold cross-validation."""
    return _cross_validate_linear(spark, data_dir).metrics()


def kfold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's out-of-fold arrival delay prediction for each eligible flight."""
    return _cross_validate_linear(spark, data_dir).predictions()


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lasso regularization path for the terms of the tuning formula."""
    return tuning.compute_lasso_path(
        select_tuning_rows(read_flights(spark, data_dir)), TUNING_FORMULA
    )


def lasso_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate each lasso penalty, flag and refit the best, and return the metrics."""
    tuning_df = select_tuning_rows(read_flights(spark, data_dir))
    return tuning.search_lasso_penalty(tuning_df, TUNING_FORMULA).metrics


def candidate_lasso_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated error and objective for each lasso penalty.

    The model includes airports and carrier as categorical features.
    """
    complete_df = select_complete_rows(
        read_flights(spark, data_dir), CANDIDATE_FEATURES + CANDIDATE_CATEGORIES
    )
    return tuning.search_categorical_lasso(complete_df, CANDIDATE_FORMULA)


def yearly_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's error for a linear model trained on the preceding years."""
    return backtest_by_year(
        read_flights(spark, data_dir), CANDIDATE_FEATURES, LeastSquares()
    )


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated errors for nine random forest sizes; flag, refit and save the best."""
    search_result = tuning.search_forest_grid(
        select_tuning_rows(read_flights(spark, data_dir)), TUNING_FORMULA
    )
    search_result.best_model.save(new_scratch_path(spark, "tuned-forest"))
    return search_result.metrics


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the mean baseline, linear, lasso and random forest models by error on the same folds."""
    folds = Folds(
        select_complete_rows(read_flights(spark, data_dir), FINAL_FEATURES), LABEL
    )
    learners = {
        "mean": MEAN_ONLY,
        "linear": LeastSquares(),
        "lasso": LeastSquares(penalty=0.1),
        "forest": ForestLearner(),
    }
    return build_leaderboard(compare_learners(folds, learners))


def forest_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score eligible flights with the final random forest, saving the model and error metrics."""
    holdout = modelling.holdout_forest(read_flights(spark, data_dir))
    return modelling.save_holdout(holdout, new_scratch_path(spark, "holdout-forest"))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of the final random forest."""
    split_df = assign_split(
        select_complete_rows(read_flights(spark, data_dir), FINAL_FEATURES)
    )
    return feature_importances(
        spark, fit_arrival_forest(get_split(split_df, "training"))
    )


def holdout_error_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final random forest's validation error per carrier."""
    holdout = modelling.holdout_forest(
        read_flights(spark, data_dir), keep=["unique_carrier"]
    )
    return validation_errors(holdout.predictions, "unique_carrier")


def candidate_predictor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the candidate model and return its predictions.

    The model uses airport and carrier features and imputes missing values.
    """
    holdout = modelling.holdout_candidate_model(read_flights(spark, data_dir))
    return modelling.save_holdout(holdout, new_scratch_path(spark, "candidate-model"))


def arrival_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the arrival delay model end to end and return its one-row summary."""
    flights = read_flights(spark, data_dir)
    return modelling.build_arrival_model(
        flights, new_scratch_path(spark, "arrival-model")
    )


def model_from_stored_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned splits of the bucket data, train a random forest and return its predictions."""
    output_dir = new_scratch_path(spark, "stored-sets")
    clean.clean_and_split(
        spark, table_path(data_dir, "bucket_objects"), f"{output_dir}/cleaned"
    )
    predictions = modelling.train_on_splits(
        spark, f"{output_dir}/cleaned/sets", f"{output_dir}/forest"
    )
    return predictions.drop("file_name")


def score_new_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model, then score the reported flights not yet in the history."""
    history = read_flights(spark, data_dir)
    output_dir = new_scratch_path(spark, "scoring")
    model = modelling.load_or_train_model(history, output_dir)
    reports = read_reports(spark, data_dir)
    return modelling.score_new_flights(
        model, history, reports, f"{output_dir}/predictions"
    )


# The flights to score, with the actual delays used to evaluate their predictions.
NEW_FLIGHTS_SQL = f"""
WITH {LATEST_REPORTS_CTE}
SELECT flight_id, report_id, dep_delay, arr_delay,
       dep_delay::DOUBLE + distance + crs_elapsed_time + diverted + dep_del15 + {DEPARTURE_TIME_SQL}
           IS NOT NULL AS scored
FROM latest ANTI JOIN flights USING (flight_id)
"""


def _cross_validate_linear(spark: SparkSession, data_dir: str) -> CrossValidationResult:
    complete_df = select_complete_rows(
        read_flights(spark, data_dir), CANDIDATE_FEATURES
    )
    return cross_validate(complete_df, LABEL, LeastSquares())
