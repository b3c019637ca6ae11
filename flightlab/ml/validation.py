"""K-fold cross-validation for arbitrary regression learners and DataFrames."""

import statistics
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import add
from typing import NamedTuple, TypeVar

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from flightlab.ml.cells import BOOTSTRAP_SHARE, BinnedDataset
from flightlab.ml.condensed import (
    MAX_SLOTS,
    WEIGHT_COLUMN,
    compress_to_weighted_points,
    supports_sufficient_stats,
)
from flightlab.ml.forest import ForestLearner, nested_forest_rmses
from flightlab.ml.formula import MAX_LEVELS, FeatureEncoding, fit_encoding
from flightlab.ml.layout import repartition_deterministically
from flightlab.ml.learners import (
    Learner,
    Regressor,
    fit_with_encoding,
    root_mean_square,
)
from flightlab.ml.linear import LeastSquares, LinearFit
from flightlab.operators.cleaning import drop_incomplete_rows, select_unique_columns
from flightlab.operators.moments import Moments, moments_by_group
from flightlab.operators.sampling import (
    DEFAULT_SEED,
    FOLD_COUNT,
    assign_folds,
    get_held_out_set,
    get_training_set,
    ensure_row_key,
)
from flightlab.schema import require_columns
from flightlab.session import map_concurrently
from flightlab.sources.tables import create_local_df

# Maximum number of folds fitted concurrently.
FOLD_PARALLELISM = 3

Outcome = TypeVar("Outcome")


class TrainingData(NamedTuple):
    """Input for an MLlib regressor: raw rows, or compressed points with a ``weight`` column."""

    table: DataFrame
    weight: str | None = None


class Folds:
    """A DataFrame's complete rows, split into ``k`` folds that can be reused across learners.

    ``features`` defaults to all columns except the response and the key. See ``ensure_row_key``
    for ``key``, ``BinnedDataset`` for ``bootstrap_share`` and ``fit_encoding`` for ``max_levels``.
    """

    def __init__(
        self,
        df: DataFrame,
        response: str,
        features: Sequence[str] | None = None,
        k: int = FOLD_COUNT,
        seed: int = DEFAULT_SEED,
        key: Sequence[str] | None = None,
        bootstrap_share: float = BOOTSTRAP_SHARE,
        max_levels: int = MAX_LEVELS,
    ):
        df, self.key = ensure_row_key(df, key)
        self.response = response
        self.features = tuple(features or df.drop(response, *self.key).columns)
        self.numbers = range(1, k + 1)
        self.seed = seed
        self._bootstrap_share = bootstrap_share
        self._max_levels = max_levels
        self._encodings: dict[int | None, FeatureEncoding] = {}
        model_cols = (response, *self.features)
        require_columns(df, (*self.key, *model_cols))
        for name in (*self.key, *model_cols):
            if name.lower() in ("fold", "prediction") or "." in name:
                raise ValueError(
                    f"rename {name}: no column may be fold, prediction or hold a dot"
                )
        complete_df = drop_incomplete_rows(
            select_unique_columns(df, (*self.key, *model_cols)), model_cols
        )
        self.rows = assign_folds(complete_df, k, seed, self.key)

    @cached_property
    def moments(self) -> dict[int, Moments]:
        """Per-fold moments of the features and the response, used by linear learners."""
        columns = (*self.features, self.response)
        return moments_by_group(self.rows, columns, F.col("fold"), self.numbers)

    @cached_property
    def cells(self) -> BinnedDataset:
        """Binned row counts per fold, used by forest learners."""
        return BinnedDataset(
            self.rows,
            self.response,
            self.features,
            self.numbers,
            self.seed,
            self._bootstrap_share,
        )

    @cached_property
    def pinned(self) -> DataFrame:
        """The rows materialized with deterministic partitioning, used by other learners."""
        return repartition_deterministically(self.rows, self.key)

    @cached_property
    def condensed(self) -> DataFrame | None:
        """Weighted points per fold and level combination, or ``None`` if not applicable.

        Used by MLlib least squares with categorical features.
        """
        schema = select_unique_columns(
            self.rows, (*self.features, self.response)
        ).schema
        string_cols = [field.name for field in schema if field.dataType == StringType()]
        numeric_cols = [
            field.name for field in schema if isinstance(field.dataType, NumericType)
        ]
        if (
            not string_cols
            or self.response not in numeric_cols
            or len(string_cols + numeric_cols) < len(schema)
        ):
            return None
        points = compress_to_weighted_points(self.rows, numeric_cols, string_cols)
        n_levels = sum(points.agg(*map(F.count_distinct, string_cols)).first())
        return points if n_levels + len(numeric_cols) <= MAX_SLOTS else None

    def points_for(self, learner: Estimator) -> TrainingData:
        """Return weighted points if they give the learner the same fit and error, else all rows."""
        if supports_sufficient_stats(learner) and self.condensed is not None:
            return TrainingData(self.condensed, WEIGHT_COLUMN)
        return TrainingData(self.pinned)

    def encoding(
        self, without: int | None = None, points: TrainingData | None = None
    ) -> FeatureEncoding:
        """Return the categorical feature encoding, optionally excluding fold ``without``.

        Passing ``points`` gives the same encoding and avoids a scan of the raw rows.
        """
        if without not in self._encodings:
            df, weight_col = points or TrainingData(self.pinned)
            train_df = df if without is None else get_training_set(df, without)
            self._encodings[without] = fit_encoding(
                train_df, self.features, self._max_levels, weight_col
            )
        return self._encodings[without]

    def pooled_moments(self, without: int | None = None) -> Moments:
        """Sum the moments across folds, optionally excluding fold ``without``."""
        return reduce(
            add, (self.moments[fold] for fold in self.numbers if fold != without)
        )

    def each(
        self,
        func: Callable[[int], Outcome],
        sizes: Mapping[int, int],
        parallel: bool = True,
    ) -> dict[int, Outcome]:
        """Run ``func`` for every fold with a non-empty training set."""
        trainable_folds = [
            fold for fold in self.numbers if sizes[fold] < sum(sizes.values())
        ]
        parallelism = FOLD_PARALLELISM if parallel else 1
        results = map_concurrently(
            self.rows.sparkSession, func, trainable_folds, parallelism
        )
        return dict(zip(trainable_folds, results))


@dataclass(frozen=True)
class FoldErrors:
    """Row counts for all folds, and the RMSE of each fold that could be fitted and scored."""

    sizes: Mapping[int, int]
    rmse: Mapping[int, float]

    @property
    def n_rows(self) -> int:
        """Total row count across folds."""
        return sum(self.sizes.values())

    @property
    def mean_rmse(self) -> float | None:
        """Mean RMSE across folds."""
        return statistics.fmean(self.rmse.values()) if self.rmse else None

    @property
    def sd_rmse(self) -> float | None:
        """Population standard deviation of the RMSE across folds."""
        return statistics.pstdev(self.rmse.values()) if self.rmse else None


@dataclass(frozen=True)
class CrossValidationResult:
    """Results for one learner. ``models`` maps each fold to the model fitted on the other folds."""

    folds: Folds
    models: Mapping[int, Regressor]
    errors: FoldErrors

    def predictions(self, fold: int | None = None) -> DataFrame:
        """Return out-of-fold predictions with a ``fold_rmse`` column, for one fold or all folds."""
        scored_df = _predict_out_of_fold(self.folds, self.models)
        rmse_by_fold = F.lit(
            [self.errors.rmse.get(fold_id) for fold_id in self.folds.numbers]
        )
        scored_df = scored_df.withColumn(
            "fold_rmse", F.element_at(rmse_by_fold, F.col("fold")).cast("double")
        )
        return scored_df if fold is None else get_held_out_set(scored_df, fold)

    def metrics(self) -> DataFrame:
        """Return the total, training and test row counts and the RMSE for each fold."""
        n_rows = self.errors.n_rows
        rows = [
            (fold, n_rows, n_rows - n_test, n_test, self.errors.rmse.get(fold))
            for fold, n_test in self.errors.sizes.items()
        ]
        schema = "fold int, n_rows bigint, n_train bigint, n_test bigint, rmse double"
        return create_local_df(self.folds.rows.sparkSession, rows, schema)


def cross_validate(
    df: DataFrame,
    response: str,
    learner: Learner,
    k: int = FOLD_COUNT,
    features: Sequence[str] | None = None,
    seed: int = DEFAULT_SEED,
    key: Sequence[str] | None = None,
) -> CrossValidationResult:
    """Fit ``learner`` ``k`` times, each time holding out one of the ``Folds`` and scoring it."""
    return cross_validate_on_folds(Folds(df, response, features, k, seed, key), learner)


def cross_validate_on_folds(folds: Folds, learner: Learner) -> CrossValidationResult:
    """Cross-validate a learner on existing folds, reusing their cached intermediate results."""
    if isinstance(learner, LeastSquares):
        sizes, evaluate_fold = {
            fold: stats.n for fold, stats in folds.moments.items()
        }, _evaluate_linear_fold
    elif isinstance(learner, ForestLearner):
        sizes, evaluate_fold = folds.cells.sizes, _evaluate_forest_fold
    else:
        df, weight_col = folds.points_for(learner)
        counts = dict(
            df.groupBy("fold")
            .agg(F.sum(weight_col or F.lit(1)).cast("bigint"))
            .collect()
        )
        sizes, evaluate_fold = (
            dict.fromkeys(folds.numbers, 0) | counts,
            _evaluate_estimator_fold,
        )
    parallel = not isinstance(learner, ForestLearner) or folds.cells.fit_side_by_side
    results = folds.each(
        lambda fold: evaluate_fold(folds, learner, fold), sizes, parallel
    )
    models = {fold: model for fold, (model, _) in results.items()}
    rmse = {fold: error for fold, (_, error) in results.items() if sizes[fold]}
    return CrossValidationResult(folds, models, FoldErrors(sizes, rmse))


def compare_learners(
    folds: Folds, learners: Mapping[str, Learner]
) -> dict[str, CrossValidationResult]:
    """Cross-validate each named learner on the same folds."""
    return {
        name: cross_validate_on_folds(folds, learner)
        for name, learner in learners.items()
    }


def build_leaderboard(results: Mapping[str, CrossValidationResult]) -> DataFrame:
    """Rank learners by ascending mean RMSE, breaking ties by name."""
    errors = {name: result.errors for name, result in results.items()}
    rows = [
        (
            name,
            errors[name].n_rows,
            errors[name].mean_rmse,
            errors[name].sd_rmse,
            position,
        )
        for position, name in enumerate(sort_by_error(errors, sorted(errors)), 1)
    ]
    spark = next(iter(results.values())).folds.rows.sparkSession
    schema = (
        "model string, n_rows bigint, mean_rmse double, sd_rmse double, position int"
    )
    return create_local_df(spark, rows, schema)


def sort_by_error(errors: Mapping[object, FoldErrors], candidates: Iterable) -> list:
    """Sort ``candidates`` by ascending mean RMSE. Ties keep their input order."""
    return sorted(candidates, key=lambda candidate: errors[candidate].mean_rmse or 0.0)


def _evaluate_linear_fold(
    folds: Folds, learner: LeastSquares, fold: int
) -> tuple[Regressor, float]:
    model = learner.solve(folds.pooled_moments(without=fold), folds.features)
    return model, model.rmse(folds.moments[fold])


def _evaluate_forest_fold(
    folds: Folds, learner: ForestLearner, fold: int
) -> tuple[Regressor, float | None]:
    model = learner.fit(folds.cells, without=fold)
    return model, nested_forest_rmses(
        model, folds.cells.test_points(fold), [learner]
    ).get(learner)


def _evaluate_estimator_fold(
    folds: Folds, learner: Learner, fold: int
) -> tuple[Regressor, float | None]:
    points = folds.points_for(learner)
    train_df = get_training_set(points.table, fold)
    encoding = folds.encoding(fold, points)
    model = fit_with_encoding(
        train_df, folds.response, encoding, learner, points.weight
    )
    rmse = root_mean_square(F.col("prediction") - F.col(folds.response), points.weight)
    return (
        model,
        model.transform(get_held_out_set(points.table, fold)).agg(rmse).first()[0],
    )


def _predict_out_of_fold(folds: Folds, models: Mapping[int, Regressor]) -> DataFrame:
    columns = (*folds.key, folds.response, "fold", "prediction")
    null_prediction = F.lit(None).cast("double")
    if all(isinstance(model, LinearFit) for model in models.values()):
        cases = [
            F.when(F.col("fold") == fold, model.prediction())
            for fold, model in models.items()
        ]
        return folds.rows.withColumn(
            "prediction", F.coalesce(*cases, null_prediction)
        ).select(*columns)

    def predict_fold(fold: int) -> DataFrame:
        test_df = get_held_out_set(folds.rows, fold)
        if fold in models:
            return models[fold].transform(test_df).select(*columns)
        return test_df.withColumn("prediction", null_prediction).select(*columns)

    return reduce(DataFrame.unionByName, map(predict_fold, folds.numbers))
