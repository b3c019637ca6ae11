"""Ordinary least squares and lasso regression, solved from a DataFrame's moments.

Spark scans the data once. Fitting and evaluating each fold and penalty then only needs a
feature-by-feature matrix. MLlib would take about sixty scans for five folds and four penalties.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab.ml.errors import EmptyTrainingSetError
from flightlab.operators.moments import Moments
from flightlab.schema import quoted

# Relative differences below the tolerance are floating-point noise.
_TOLERANCE = 1e-13
_RIDGE = 1e-11
_MAX_SWEEPS = 10_000


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model, with coefficients on the original feature scale."""

    coefficients: Mapping[str, float]
    intercept: float

    @property
    def terms(self) -> dict[str, float]:
        """The coefficients followed by ``intercept``."""
        return {**self.coefficients, "intercept": self.intercept}

    def prediction_sql(self) -> str:
        """Return the prediction as a SQL expression that can be saved in a pipeline."""
        terms = [
            f"double({quoted(name)}) * {coef!r}D"
            for name, coef in self.coefficients.items()
        ]
        return " + ".join([f"{self.intercept!r}D", *terms])

    def prediction(self) -> Column:
        """Return the prediction as a column expression over the features."""
        return F.expr(self.prediction_sql())

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, like an MLlib model."""
        return df.withColumn("prediction", self.prediction())

    def rmse(self, stats: Moments) -> float:
        """Compute the RMSE from the moments of the features and response."""
        residual_coefs = np.array([*self.coefficients.values(), -1.0])
        bias = residual_coefs @ stats.means + self.intercept
        return math.sqrt(
            max(residual_coefs @ stats.covariance @ residual_coefs, 0.0) + bias**2
        )


@dataclass(frozen=True)
class LeastSquares:
    """A learner that minimises half the mean squared error plus a lasso (L1) penalty.

    The penalty applies to the coefficients of the standardised features, not to the intercept.
    A penalty of zero gives ordinary least squares; infinity gives an intercept-only model.
    """

    penalty: float = 0.0

    def __post_init__(self):
        if not self.penalty >= 0:
            raise ValueError(f"the penalty must not be negative, but is {self.penalty}")

    def solve(self, stats: Moments, features: Sequence[str]) -> LinearFit:
        """Fit a model from the moments of ``features`` followed by the response.

        Constant features get a coefficient of 0.
        """
        if stats.n == 0:
            raise EmptyTrainingSetError
        stddevs = stats.deviations
        non_constant = np.flatnonzero(stddevs[:-1])
        correlations = stats.correlation[np.ix_(non_constant, non_constant)]
        response_cov = stats.covariance[non_constant, -1] / stddevs[non_constant]
        if self.penalty == 0:
            standardised_coefs = np.linalg.lstsq(
                correlations, response_cov, rcond=_TOLERANCE
            )[0]
        else:
            standardised_coefs = _solve_lasso(correlations, response_cov, self.penalty)
        coefficients = np.zeros(len(features))
        coefficients[non_constant] = standardised_coefs / stddevs[non_constant]
        intercept = stats.means[-1] - coefficients @ stats.means[:-1]
        return LinearFit(dict(zip(features, coefficients.tolist())), float(intercept))

    def is_determined_by(self, stats: Moments) -> bool:
        """Return whether the fit is unique. Without a penalty, features must have full rank."""
        correlations = np.nan_to_num(stats.correlation[:-1, :-1])
        rank = np.linalg.matrix_rank(correlations, rtol=_TOLERANCE, hermitian=True)
        return self.penalty > 0 or stats.n > rank == len(correlations)

    def objective(self, fit: LinearFit, stats: Moments) -> float:
        """Evaluate this learner's objective function for ``fit`` on the given moments."""
        l1_norm = float(np.abs(list(fit.coefficients.values())) @ stats.deviations[:-1])
        return fit.rmse(stats) ** 2 / 2 + (self.penalty * l1_norm if l1_norm else 0.0)


MEAN_ONLY = LeastSquares(penalty=math.inf)


def _solve_lasso(
    correlations: np.ndarray, response_cov: np.ndarray, penalty: float
) -> np.ndarray:
    """Run coordinate descent (Friedman, Hastie and Tibshirani, 2010) until convergence."""
    coefs = np.zeros(len(response_cov))
    if penalty >= np.abs(response_cov).max(initial=0.0):
        return coefs
    best_objective = 0.0
    for _ in range(_MAX_SWEEPS):
        for j in range(len(coefs)):
            unpenalised = coefs[j] + response_cov[j] - correlations[j] @ coefs
            coefs[j] = unpenalised - np.clip(unpenalised, -penalty, penalty)
        _refine_active_set(coefs, correlations, response_cov, penalty)
        objective = coefs @ (
            correlations @ coefs / 2 - response_cov + penalty * np.sign(coefs)
        )
        if objective >= best_objective - _TOLERANCE * abs(best_objective):
            return coefs
        best_objective = objective
    raise ArithmeticError(f"the lasso did not converge at penalty {penalty}")


def _refine_active_set(
    coefs: np.ndarray,
    correlations: np.ndarray,
    response_cov: np.ndarray,
    penalty: float,
) -> None:
    """Optimise the nonzero coefficients in place with fixed signs, dropping any that reach 0.

    Polynomial and interaction terms of the same delay are nearly collinear, so coordinate descent
    alone converges slowly. The small ridge term turns a flat direction of the fit into a long
    Newton step that stops at the next zero crossing.
    """
    while (active := np.flatnonzero(coefs)).size:
        current = coefs[active]
        neg_gradient = (response_cov - correlations @ coefs)[
            active
        ] - penalty * np.sign(current)
        hessian = correlations[np.ix_(active, active)] + _RIDGE * np.eye(active.size)
        step = np.linalg.solve(hessian, neg_gradient)
        bounds = np.divide(
            -current, step, out=np.full(active.size, np.inf), where=step * current < 0
        )
        coefs[active] += step * min(bounds.min(), 1)
        if bounds.min() >= 1:
            return
        coefs[active[bounds.argmin()]] = 0
