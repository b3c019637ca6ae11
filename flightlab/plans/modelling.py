"""Jobs that train, validate, save and apply the arrival-delay models.

The random forest jobs also accept the stored model table in place of raw flights. The candidate
model, which uses airport and carrier features, does not, because it needs ``distance_group``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.ml.arrival import (
    feature_importances,
    fit_arrival_forest,
    fit_candidate_model,
    predict,
    predict_prepared,
    validation_errors,
)
from flightlab.ml.errors import EmptyTrainingSetError
from flightlab.ml.forest import ForestLearner
from flightlab.ml.inputs import (
    CANDIDATE_FEATURES,
    FINAL_FEATURES,
    LABEL,
    TUNING_FEATURES,
    select_complete_rows,
)
from flightlab.ml.learners import root_mean_square
from flightlab.ml.tuning import FOREST_GRID, get_best_forest, cross_validate_forest_grid
from flightlab.ml.validation import Folds
from flightlab.operators.cleaning import drop_arrival_outliers, drop_incomplete_rows
from flightlab.operators.features import build_model_table
from flightlab.operators.reports import get_new_flight_reports
from flightlab.operators.sampling import DEFAULT_SEED, ROW_KEY, assign_split, get_split
from flightlab.schema import require_columns
from flightlab.sources.csv_records import source_columns
from flightlab.sources.folders import Location
from flightlab.sources.outputs import (
    JobOutput,
    read_parquet_table,
    store,
    table_fingerprint,
)


class HoldoutResult(NamedTuple):
    """A model fitted on the training split, and its predictions for both splits.

    If the training split is empty, ``model`` is ``None`` and all predictions are null.
    """

    model: PipelineModel | None
    predictions: DataFrame


def build_arrival_model(
    flights: DataFrame,
    output_dir: str,
    grid: Sequence[ForestLearner] = FOREST_GRID,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Clean, split, tune, refit, compute feature importances and validate; return a summary row.

    Writes ``sets`` (partitioned by ``split``), ``tuning``, ``model``, ``importances``,
    ``validation_predictions`` and ``summary`` to ``output_dir``. Validation rows are excluded from
    tuning and fitting.
    """
    spark = flights.sparkSession
    output = JobOutput(
        spark, output_dir, source=table_fingerprint(flights), grid=grid, seed=seed
    )
    splits = output.table(
        "sets",
        lambda: assign_split(
            drop_incomplete_rows(build_model_table(flights), FINAL_FEATURES), seed=seed
        ),
        partition_by=["split"],
    )
    training = get_split(splits, "training")
    validation = get_split(splits, "validation")
    cv_results = output.table(
        "tuning",
        lambda: cross_validate_forest_grid(
            Folds(training, LABEL, TUNING_FEATURES, seed=seed), grid
        ),
    )
    model = output.model(
        "model", lambda: fit_arrival_forest(training, get_best_forest(cv_results), seed)
    )
    importances = output.table("importances", lambda: feature_importances(spark, model))
    predictions = output.table(
        "validation_predictions",
        lambda: predict_prepared(model, validation, ("flight_id", LABEL, "prediction")),
    )
    return output.table(
        "summary",
        lambda: _build_summary(training, cv_results, importances, predictions),
    )


def train_on_splits(
    spark: SparkSession,
    splits_dir: str,
    output_dir: str,
    size: ForestLearner = ForestLearner(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a random forest using precomputed features and splits, and return its predictions.

    ``splits_dir`` is the ``sets`` directory of the cleaning job. Writes the ``save_holdout`` outputs
    and ``importances`` to the new ``output_dir``.
    """
    splits = read_parquet_table(Location(spark, splits_dir))
    require_columns(splits, (LABEL, "split", *FINAL_FEATURES))
    key_cols = source_columns(splits) or ROW_KEY
    holdout = _fit_forest_holdout(
        drop_incomplete_rows(splits, (LABEL, *FINAL_FEATURES)), key_cols, size, seed
    )
    if holdout.model:
        store(feature_importances(spark, holdout.model), f"{output_dir}/importances")
    return save_holdout(holdout, output_dir)


def holdout_forest(
    flights: DataFrame,
    size: ForestLearner = ForestLearner(),
    seed: int = DEFAULT_SEED,
    keep: Sequence[str] = (),
) -> HoldoutResult:
    """Fit a random forest with fixed hyperparameters on the training split; score all usable rows."""
    splits = assign_split(
        select_complete_rows(flights, FINAL_FEATURES, keep), seed=seed
    )
    return _fit_forest_holdout(splits, (*ROW_KEY, *keep), size, seed)


def holdout_candidate_model(
    flights: DataFrame, seed: int = DEFAULT_SEED
) -> HoldoutResult:
    """Fit the model with airport and carrier features on the training split; score both splits."""
    splits = assign_split(drop_arrival_outliers(flights), seed=seed)
    try:
        model = fit_candidate_model(get_split(splits, "training"))
    except EmptyTrainingSetError:
        return _holdout_without_model(
            splits.select("flight_id", LABEL, F.lit(False).alias("imputed"), "split")
        )
    imputed = F.greatest(*(f"{name}_missing" for name in CANDIDATE_FEATURES)).alias(
        "imputed"
    )
    columns = ("flight_id", LABEL, imputed, "split", "prediction")
    return HoldoutResult(model, model.transform(splits).select(*columns))


def save_holdout(holdout: HoldoutResult, output_dir: str) -> DataFrame:
    """Write ``model`` (if any), ``predictions`` and ``validation_errors`` to a new directory.

    Returns the stored predictions.
    """
    if holdout.model:
        holdout.model.save(f"{output_dir}/model")
    predictions = store(holdout.predictions, f"{output_dir}/predictions")
    store(validation_errors(predictions), f"{output_dir}/validation_errors")
    return predictions


def load_or_train_model(
    history: DataFrame, output_dir: str, size: ForestLearner = ForestLearner()
) -> PipelineModel:
    """Load the random forest from ``output_dir``, first training it on all usable history if absent."""
    return JobOutput(history.sparkSession, output_dir, size=size).model(
        "model",
        lambda: fit_arrival_forest(select_complete_rows(history, FINAL_FEATURES), size),
    )


def score_new_flights(
    model: PipelineModel, history: DataFrame, reports: DataFrame, predictions_dir: str
) -> DataFrame:
    """Score the latest report of each flight that is not in ``history`` and write the predictions."""
    columns = ("flight_id", "report_id", "scored", "prediction")
    return store(
        predict(model, get_new_flight_reports(reports, history), columns),
        predictions_dir,
    )


def _fit_forest_holdout(
    splits: DataFrame, keep: Sequence[str], size: ForestLearner, seed: int
) -> HoldoutResult:
    columns = (*keep, LABEL, "split")
    try:
        model = fit_arrival_forest(get_split(splits, "training"), size, seed)
    except EmptyTrainingSetError:
        return _holdout_without_model(splits.select(*columns))
    return HoldoutResult(
        model, predict_prepared(model, splits, (*columns, "prediction"))
    )


def _holdout_without_model(df: DataFrame) -> HoldoutResult:
    return HoldoutResult(None, df.withColumn("prediction", F.lit(None).cast("double")))


def _build_summary(
    training: DataFrame,
    cv_results: DataFrame,
    importances: DataFrame,
    predictions: DataFrame,
) -> DataFrame:
    best = cv_results.filter("is_best").first()
    n_training, training_mean = training.agg(F.count("*"), F.avg(LABEL)).first()
    top_feature = importances.orderBy(F.desc("importance"), "feature").first().feature
    return predictions.agg(
        F.lit(best.num_trees).alias("num_trees"),
        F.lit(best.max_depth).alias("max_depth"),
        (F.count("*") + n_training).alias("n_rows"),
        F.lit(n_training).cast("bigint").alias("n_training"),
        F.count("*").alias("n_validation"),
        F.lit(best.mean_rmse).cast("double").alias("cv_rmse"),
        root_mean_square(F.col("prediction") - F.col(LABEL)).alias("validation_rmse"),
        root_mean_square(F.col(LABEL) - training_mean).alias("baseline_rmse"),
        F.lit(top_feature).alias("top_feature"),
    )
