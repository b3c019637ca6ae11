"""A common interface for fitting regression learners and computing error metrics.

A learner is ``LeastSquares``, ``ForestLearner`` or any configured MLlib regressor. The first two
train on summary statistics from a single aggregation; the others train on the individual rows.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab.ml.cells import BOOTSTRAP_SHARE, BinnedDataset
from flightlab.ml.errors import EmptyTrainingSetError
from flightlab.ml.forest import ForestLearner
from flightlab.ml.formula import FeatureEncoding, fit_encoding
from flightlab.ml.linear import LeastSquares, LinearFit
from flightlab.operators.cleaning import drop_incomplete_rows
from flightlab.operators.moments import moments
from flightlab.operators.sampling import DEFAULT_SEED
from flightlab.schema import require_columns
from flightlab.sources.tables import create_local_df

Learner = LeastSquares | ForestLearner | Estimator
Regressor = LinearFit | PipelineModel


def fit_regressor(
    df: DataFrame,
    response: str,
    features: Sequence[str],
    learner: Learner,
    seed: int = DEFAULT_SEED,
    bootstrap_share: float = BOOTSTRAP_SHARE,
) -> Regressor:
    """Fit ``learner`` to the complete rows. The model's ``transform`` adds ``prediction``.

    All learners except ``LeastSquares`` also accept vector features and treat strings as unordered
    categories. ``seed`` makes a ``ForestLearner`` reproducible; see ``BinnedDataset`` for
    ``bootstrap_share``.
    """
    require_columns(df, (response, *features))
    if isinstance(learner, LeastSquares):
        return learner.solve(moments(df, (*features, response)), features)
    complete_df = drop_incomplete_rows(df, (response, *features))
    if isinstance(learner, ForestLearner):
        return learner.fit(
            BinnedDataset(complete_df, response, features, (), seed, bootstrap_share)
        )
    if complete_df.isEmpty():
        raise EmptyTrainingSetError
    return fit_with_encoding(
        complete_df, response, fit_encoding(complete_df, features), learner
    )


def fit_with_encoding(
    df: DataFrame,
    response: str,
    encoding: FeatureEncoding,
    learner: Estimator,
    weight_col: str | None = None,
) -> PipelineModel:
    """Fit an MLlib regressor to complete rows using a pre-fitted, reusable feature encoding."""
    columns = {
        "featuresCol": "features",
        "labelCol": response,
        "predictionCol": "prediction",
    }
    if weight_col:
        columns["weightCol"] = weight_col
    param_map = {learner.getParam(name): column for name, column in columns.items()}
    model = learner.fit(encoding.model.transform(df), param_map)
    return PipelineModel([*encoding.model.stages, model])


def linear_coefficients(
    df: DataFrame,
    response: str,
    features: Sequence[str],
    learner: Learner = LeastSquares(),
) -> DataFrame:
    """Fit a linear model and return each term's coefficient, the row count and the training RMSE.

    Coefficients and RMSE are null if there are no complete rows.
    """
    stats = moments(df, (*features, response))
    terms, rmse = dict.fromkeys((*features, "intercept")), None
    if stats.n:
        if isinstance(learner, LeastSquares):
            fit = learner.solve(stats, features)
        else:
            model = fit_regressor(df, response, features, learner).stages[-1]
            coefficients = model.coefficients.toArray().tolist()
            fit = LinearFit(
                dict(zip(features, coefficients, strict=True)), model.intercept
            )
        terms, rmse = fit.terms, fit.rmse(stats)
    rows = [(term, coefficient, stats.n, rmse) for term, coefficient in terms.items()]
    schema = "term string, coefficient double, n_rows bigint, rmse double"
    return create_local_df(df.sparkSession, rows, schema)


def root_mean_square(error: Column, weight_col: str | None = None) -> Column:
    """Return an aggregate expression for the RMSE, optionally weighted by ``weight_col``."""
    if weight_col:
        return F.sqrt(F.sum(F.col(weight_col) * error * error) / F.sum(weight_col))
    return F.sqrt(F.avg(error * error))


def error_metrics(error: Column) -> list[Column]:
    """Return the ``rmse``, ``mae`` and ``bias`` aggregates of ``error`` (predicted - actual)."""
    return [
        root_mean_square(error).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error).alias("bias"),
    ]
