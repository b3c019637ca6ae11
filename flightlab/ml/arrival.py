"""Arrival-delay models that score raw flight records.

Each model is a ``PipelineModel`` of built-in stages that includes its own feature preparation, so
any batch or streaming Spark job can load and apply it without depending on this package.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.ml.cells import BIN_SUFFIX
from flightlab.ml.forest import (
    ForestLearner,
    get_forest_stage,
    forest_prediction,
    predict_from_bins,
)
from flightlab.ml.formula import fit_encoding
from flightlab.ml.imputation import fit_median_imputer
from flightlab.ml.inputs import (
    CANDIDATE_CATEGORIES,
    CANDIDATE_FEATURES,
    FINAL_FEATURES,
    LABEL,
    preparation_sql,
)
from flightlab.ml.learners import error_metrics, fit_regressor
from flightlab.ml.linear import LeastSquares
from flightlab.operators.moments import moments
from flightlab.operators.placement import spread
from flightlab.operators.sampling import DEFAULT_SEED
from flightlab.sources.scratch import materialize
from flightlab.sources.tables import create_local_df

# The lasso keeps a category level if its effect is at least about this many standard errors from 0.
_LEVEL_PENALTY_FACTOR = 2.0


def fit_arrival_forest(
    train_df: DataFrame,
    learner: ForestLearner = ForestLearner(),
    seed: int = DEFAULT_SEED,
    features: Sequence[str] = FINAL_FEATURES,
) -> PipelineModel:
    """Fit a random forest on rows whose features are already derived.

    The returned model takes raw flights and adds ``scored``, which is true if no feature is null,
    and ``prediction``, which is null for unscored rows.
    """
    *binning_stages, assembler, forest = fit_regressor(
        train_df, LABEL, features, learner, seed
    ).stages
    return PipelineModel(
        [
            SQLTransformer(statement=preparation_sql(features)),
            *binning_stages,
            assembler.setHandleInvalid("keep"),
            forest,
            SQLTransformer(statement=_scoring_sql(features, assembler.getInputCols())),
        ]
    )


def predict(
    model: PipelineModel, df: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the equivalent of ``model.transform(df)``, optionally selecting only ``columns``.

    Supports batch and streaming DataFrames. A forest on binned numeric features is evaluated in
    vectorized batches, because MLlib would traverse it row by row. With ``columns``, an arrival
    forest keeps only a few batches in memory at a time, regardless of partition size.
    """
    if columns and (bin_cols := _arrival_bin_columns(model)):
        *binning_stages, _, forest, _ = model.stages
        passthrough_cols = [
            name
            for name in dict.fromkeys(columns)
            if name not in ("scored", "prediction")
        ]
        predictions = predict_from_bins(
            PipelineModel(binning_stages).transform(df),
            forest,
            bin_cols,
            passthrough_cols,
        )
        return predictions.withColumn("scored", F.isnotnull("prediction")).select(
            *columns
        )
    for previous_stage, stage in pairwise([None, *model.stages]):
        if input_cols := _assembled_bin_columns(previous_stage, stage):
            prediction = forest_prediction(df.sparkSession, stage, input_cols)
            df = df.withColumn(stage.getPredictionCol(), prediction)
        else:
            df = stage.transform(df)
    return df.select(*columns) if columns else df


def predict_prepared(
    model: PipelineModel, df: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Apply an arrival model to rows whose features are already derived."""
    return predict(PipelineModel(model.stages[1:]), spread(df), columns)


def feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return each feature's share of the forest's squared error reduction, in descending order."""
    assembler = next(
        stage for stage in model.stages if isinstance(stage, VectorAssembler)
    )
    importances = get_forest_stage(model).featureImportances.toArray().tolist()
    names = [name.removesuffix(BIN_SUFFIX) for name in assembler.getInputCols()]
    rows = sorted(zip(names, importances, strict=True), key=lambda row: -row[1])
    return create_local_df(spark, rows, "feature string, importance double")


def validation_errors(predictions: DataFrame, *keys: str) -> DataFrame:
    """Return the row count, validation row count and validation error metrics for each group."""
    is_validation = F.col("split") == "validation"
    error = F.when(is_validation, F.col("prediction") - F.col(LABEL)).alias("error")
    return (
        predictions.select(*keys, is_validation.alias("held_out"), error)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("held_out").alias("n_validation"),
            *error_metrics(F.col("error")),
        )
    )


def fit_candidate_model(
    train_df: DataFrame,
    numeric_cols: Sequence[str] = CANDIDATE_FEATURES,
    categorical_cols: Sequence[str] = CANDIDATE_CATEGORIES,
) -> PipelineModel:
    """Fit a linear model with airport and carrier effects on raw, labelled flights, dropping none.

    Missing numeric values are imputed with the training median and flagged in ``<column>_missing``.
    Least squares on the numeric features gives a ``baseline``, and the categorical features are
    fitted to its residuals. Hundreds of small airports would overfit, so a lasso keeps only the
    levels with a significant effect. Its penalty is proportional to the standard error of a
    coefficient, so it shrinks as the data grows.
    """
    preparation_stage = SQLTransformer(statement=preparation_sql(numeric_cols))
    prepared_df = preparation_stage.transform(train_df)
    imputer = fit_median_imputer(prepared_df, numeric_cols, fallback=0.0)
    imputed_df = imputer.transform(prepared_df)

    stats = moments(imputed_df, (*numeric_cols, LABEL))
    linear_fit = LeastSquares().solve(stats, numeric_cols)
    baseline_stage = _add_column_stage("baseline", linear_fit.prediction_sql())
    penalty = _LEVEL_PENALTY_FACTOR * linear_fit.rmse(stats) / math.sqrt(stats.n)
    effect_stages = _fit_level_effects(
        baseline_stage.transform(imputed_df), categorical_cols, penalty
    )
    prediction_stage = _add_column_stage("prediction", "baseline + level_effect")
    return PipelineModel(
        [preparation_stage, imputer, baseline_stage, *effect_stages, prediction_stage]
    )


def _scoring_sql(features: Sequence[str], input_cols: Sequence[str]) -> str:
    temp_cols = ["features", *(name for name in input_cols if name not in features)]
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in features)
    return (
        f"SELECT * EXCEPT (prediction, {', '.join(temp_cols)}), {all_not_null} AS scored,"
        " if(scored, prediction, NULL) AS prediction FROM __THIS__"
    )


def _arrival_bin_columns(model: PipelineModel) -> list[str]:
    """Return the bin columns if the last stages match an all-numeric ``fit_arrival_forest``."""
    *_, assembler, forest, scoring_stage = None, None, None, *model.stages
    bin_cols = _assembled_bin_columns(assembler, forest)
    expected_sql = _scoring_sql(
        [name.removesuffix(BIN_SUFFIX) for name in bin_cols], bin_cols
    )
    return (
        bin_cols
        if isinstance(scoring_stage, SQLTransformer)
        and scoring_stage.getStatement() == expected_sql
        else []
    )


def _assembled_bin_columns(
    previous_stage: Transformer | None, stage: Transformer
) -> list[str]:
    """Return the assembler's input columns if all are binned and feed the forest in ``stage``."""
    if isinstance(previous_stage, VectorAssembler) and isinstance(
        stage, RandomForestRegressionModel
    ):
        input_cols = previous_stage.getInputCols()
        output_col = previous_stage.getOutputCol()
        if output_col == stage.getFeaturesCol() and all(
            name.endswith(BIN_SUFFIX) for name in input_cols
        ):
            return input_cols
    return []


def _fit_level_effects(
    df: DataFrame, categorical_cols: Sequence[str], penalty: float
) -> list[Transformer]:
    """Fit stages that add ``level_effect``, a lasso estimate of the ``baseline`` residual.

    Flights with the same category levels have the same one-hot encoding. Fitting each group's mean
    residual, weighted by row count, is therefore equivalent to fitting the individual flights, so
    MLlib only has to process the aggregates.
    """
    residual = F.avg(F.col(LABEL) - F.col("baseline")).alias("label")
    grouped_df = materialize(
        df.groupBy(*categorical_cols).agg(residual, F.count("*").alias("weight"))
    )
    encoding = fit_encoding(grouped_df, categorical_cols)
    if not encoding.slot_names:
        return [_add_column_stage("level_effect", "0D")]
    lasso = LinearRegression(
        regParam=penalty,
        elasticNetParam=1.0,
        weightCol="weight",
        predictionCol="level_effect",
    )
    return [*encoding.model.stages, lasso.fit(encoding.model.transform(grouped_df))]


def _add_column_stage(name: str, expression: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {expression} AS {name} FROM __THIS__")
