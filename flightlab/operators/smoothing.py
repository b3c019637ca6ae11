"""LOESS and spline smoothing of a measure by hour of day.

Rows are first aggregated to one point per group and hour. A count-weighted least-squares fit to
those points equals the fit to the raw rows, and each group has at most 25 points.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from flightlab.functions.clock import clock_hour, clock_time

LOESS_SPAN = 0.75
ZERO_THRESHOLD = 1e-9

_POINT_COLUMNS = ("hour", "n", "mean", "variance")
_SPLINE_COLUMNS = ("smoothed", "standard_error", "effective_df")
_PENALTY_CANDIDATES = 400


def aggregate_by_hour(
    df: DataFrame, keys: Sequence[str], time_col: str, measure_col: str
) -> DataFrame:
    """Compute the measure's ``n``, ``mean`` and ``variance`` per group and ``hour`` of ``time_col``.

    Rows with an invalid time or a null measure are excluded.
    """
    return (
        df.where(F.col(measure_col).isNotNull())
        .groupBy(*keys, clock_hour(clock_time(time_col)).alias("hour"))
        .agg(
            F.count("*").alias("n"),
            F.avg(measure_col).alias("mean"),
            F.var_pop(measure_col).alias("variance"),
        )
        .where(F.col("hour").isNotNull())
    )


def loess(
    points: DataFrame, keys: Sequence[str], span: float = LOESS_SPAN
) -> DataFrame:
    """Add ``smoothed``, a local quadratic fit (Cleveland, 1979), to ``aggregate_by_hour`` output.

    Each hour uses the smallest neighbourhood that covers the fraction ``span`` of the group's rows,
    with tricube weights. The fit is null where fewer than three hours have non-zero weight.
    """
    window = Window.partitionBy(*keys)
    curve = F.sort_array(F.collect_list(F.struct("hour", "n", "mean")).over(window))

    def distance(point: Column) -> Column:
        return F.abs(point.hour - F.col("hour"))

    def covers_span(radius: Column) -> Column:
        within_radius = F.filter("curve", lambda point: distance(point) <= radius)
        return _array_sum(within_radius, lambda point: point.n) >= F.col("span_rows")

    def to_weighted_point(point: Column) -> Column:
        weight = point.n * (1 - (distance(point) / F.col("radius")) ** 3) ** 3
        offset = point.hour - F.col("hour")
        return F.struct(
            offset.alias("x"), point.mean.alias("y"), weight.alias("weight")
        )

    neighbours = F.filter("curve", lambda point: distance(point) < F.col("radius"))
    neighbourhoods = (
        points.withColumns(
            {"curve": curve, "span_rows": F.floor(F.sum("n").over(window) * span)}
        )
        .withColumn(
            "radius", F.array_min(F.filter(F.transform("curve", distance), covers_span))
        )
        .withColumn(
            "near",
            F.when(F.size(neighbours) >= 3, F.transform(neighbours, to_weighted_point)),
        )
    )
    fit = F.col("fit")
    smoothed = F.when(F.abs(fit) < ZERO_THRESHOLD, 0.0).otherwise(fit).alias("smoothed")
    return _fit_local_quadratic(neighbourhoods).select(*points.columns, smoothed)


def smoothing_spline(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a natural cubic smoothing spline to each group of ``aggregate_by_hour`` output.

    The smoothing parameter is selected by REML. Adds ``smoothed``, its ``standard_error`` and the
    curve's ``effective_df``, which ranges from 2 for a straight line to the number of hours for a
    curve that interpolates every mean.
    """

    def fit_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("hour")
        inputs = (group[name].to_numpy().astype(float) for name in _POINT_COLUMNS)
        for name, values in zip(_SPLINE_COLUMNS, _fit_spline(*inputs)):
            group = group.append_column(
                name, pa.array(values, pa.float64(), from_pandas=True)
            )
        return group

    spline_fields = [StructField(name, DoubleType()) for name in _SPLINE_COLUMNS]
    return points.groupBy(*keys).applyInArrow(
        fit_group, StructType([*points.schema, *spline_fields])
    )


def _array_sum(array_col: Column | str, term: Callable[[Column], Column]) -> Column:
    return F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + term(x))


def _fit_local_quadratic(neighbourhoods: DataFrame) -> DataFrame:
    """Add ``fit``, the weighted least-squares quadratic fit to ``near`` evaluated at ``x = 0``.

    Uses a polynomial basis that is orthogonal under the weights, which stays numerically stable
    when very uneven weights would make the normal equations ill-conditioned.
    """

    def weighted_sum(term: Callable[[Column], Column]) -> Column:
        return _array_sum("near", lambda point: point.weight * term(point))

    def linear_basis(x: Column) -> Column:
        return x - F.col("centre")

    def quadratic_basis(x: Column) -> Column:
        return linear_basis(x) * (linear_basis(x) - F.col("lean")) - F.col("spread")

    def projection(basis: Callable[[Column], Column]) -> Column:
        inner_product = weighted_sum(lambda p: basis(p.x) * (p.y - F.col("level")))
        return inner_product / weighted_sum(lambda p: basis(p.x) ** 2) * basis(F.lit(0))

    total_weight = weighted_sum(lambda p: F.lit(1))
    sum_squares = weighted_sum(lambda p: linear_basis(p.x) ** 2)
    sum_cubes = weighted_sum(lambda p: linear_basis(p.x) ** 3)
    return (
        neighbourhoods.withColumns(
            {
                "centre": weighted_sum(lambda p: p.x) / total_weight,
                "level": weighted_sum(lambda p: p.y) / total_weight,
            }
        )
        .withColumns(
            {"spread": sum_squares / total_weight, "lean": sum_cubes / sum_squares}
        )
        .withColumn(
            "fit",
            F.col("level") + projection(linear_basis) + projection(quadratic_basis),
        )
    )


def _roughness_penalty_matrix(knots: np.ndarray) -> np.ndarray:
    """Return ``K`` such that ``f.T @ K @ f`` is the integrated squared curvature of the spline ``f``.

    See Green and Silverman (1994), section 2.1.
    """
    spacings = np.diff(knots)
    second_diffs = np.diff(
        np.diff(np.eye(len(knots)), axis=0) / spacings[:, None], axis=0
    )
    off_diagonal = np.diag(spacings[1:-1] / 6, 1)
    gram_matrix = (
        np.diag((spacings[:-1] + spacings[1:]) / 3) + off_diagonal + off_diagonal.T
    )
    return second_diffs.T @ np.linalg.solve(gram_matrix, second_diffs)


def _fit_spline(
    hours: np.ndarray, counts: np.ndarray, means: np.ndarray, variances: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute ``_SPLINE_COLUMNS`` for one group. With under three hours, the fit equals the means."""
    n_rows = counts.sum()
    within_ss = counts @ variances
    sqrt_counts = np.sqrt(counts)
    basis = np.eye(len(hours))
    shrinkage = np.ones(len(hours))
    if len(hours) >= 3:
        # In this eigenbasis the smoother shrinks each coefficient independently. The first two
        # eigenvectors span the linear functions, which are not penalized.
        eigvals, basis = np.linalg.eigh(
            _roughness_penalty_matrix(hours) / np.outer(sqrt_counts, sqrt_counts)
        )
        penalized_eigvals = eigvals[2:]
        penalized_coefs = (basis.T @ (sqrt_counts * means))[2:]
        penalties = np.geomspace(
            1e6 / penalized_eigvals[0],
            1e-6 / penalized_eigvals[-1],
            _PENALTY_CANDIDATES,
        )
        residual_factors = 1 - 1 / (1 + np.outer(penalties, penalized_eigvals))
        penalized_rss = np.maximum(
            within_ss + residual_factors @ penalized_coefs**2, ZERO_THRESHOLD**2
        )
        reml = (n_rows - 2) * np.log(penalized_rss) - np.log(residual_factors).sum(
            axis=1
        )
        shrinkage[2:] = 1 - residual_factors[np.argmin(reml)]
    smoothed = basis @ (shrinkage * (basis.T @ (sqrt_counts * means))) / sqrt_counts
    residual_dof = n_rows - shrinkage.sum()
    residual_var = (
        (within_ss + counts @ (means - smoothed) ** 2) / residual_dof
        if residual_dof
        else np.nan
    )
    return (
        smoothed,
        np.sqrt(residual_var * (basis**2 @ shrinkage) / counts),
        np.full(len(hours), shrinkage.sum()),
    )
