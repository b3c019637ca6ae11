"""Cross-product sums of numeric columns: sufficient statistics for correlations and linear fits.

A single scan reduces the input to one small matrix per group. Matrices of disjoint groups are
additive, so the same scan serves every cross-validation fold.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import median_low

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from flightlab.operators.cleaning import drop_incomplete_rows, select_unique_columns
from flightlab.schema import quoted

# A variance this small relative to the mean square it was computed from is floating-point noise.
_NOISE_TOLERANCE = 1e-13


@dataclass(frozen=True, eq=False)
class Moments:
    """Gram matrix: ``products`` sums ``v v^T`` over all rows, with ``v = [1, *(row - origin)]``."""

    origin: np.ndarray
    products: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two groups from the same scan."""
        return Moments(self.origin, self.products + other.products)

    @property
    def n(self) -> int:
        """The number of rows."""
        return int(self.products[0, 0])

    @property
    def means(self) -> np.ndarray:
        """The mean of each column."""
        return self.origin + self.products[0, 1:] / max(self.n, 1)

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix, exactly zero for a constant column."""
        mean_products = self.products / max(self.n, 1)
        second_moments = mean_products[1:, 1:]
        mean_offsets = mean_products[0, 1:]
        covariance = second_moments - np.outer(mean_offsets, mean_offsets)
        has_variance = np.diag(covariance) > _NOISE_TOLERANCE * np.diag(second_moments)
        return covariance * np.outer(has_variance, has_variance)

    @property
    def deviations(self) -> np.ndarray:
        """The population standard deviation of each column."""
        return np.sqrt(np.abs(np.diag(self.covariance)))

    @property
    def correlation(self) -> np.ndarray:
        """The Pearson correlation matrix, NaN wherever a column is constant."""
        variances = np.diag(self.covariance)
        with np.errstate(invalid="ignore"):
            return np.clip(
                self.covariance / np.sqrt(np.outer(variances, variances)), -1, 1
            )


def moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of ``columns`` over the rows where none of them is missing."""
    return moments_by_group(df, columns, F.lit(0), [0])[0]


def moments_by_group(
    df: DataFrame, columns: Sequence[str], group_col: Column, levels: Sequence[int] = ()
) -> dict[int, Moments]:
    """Compute the moments of ``columns`` over complete rows, for each value of ``group_col``.

    The result always includes ``levels``. Looking up a group with no rows returns empty moments.
    """
    for field in select_unique_columns(df, columns).schema:
        if not isinstance(field.dataType, (NumericType, BooleanType)):
            raise ValueError(f"{field.name} is not numeric")
    complete_df = drop_incomplete_rows(df, columns)
    value_exprs = [f"double({quoted(name)})" for name in columns]

    # Any typical value works as the origin: the shift only prevents large offsets, such as years,
    # from causing precision loss in the sums.
    sample_rows = complete_df.selectExpr(*value_exprs).head(9) or [[0.0] * len(columns)]
    origin = [median_low(column) for column in zip(*sample_rows)]

    # Nulls are already dropped; ifnull makes the terms non-nullable so products skip null checks.
    offset_exprs = [
        f"ifnull({v} - double('{centre!r}'), 0D)"
        for v, centre in zip(value_exprs, origin)
    ]
    terms = {f"v{i}": F.expr(term) for i, term in enumerate(["1D", *offset_exprs])}
    sums_sql = ", ".join(f"sum(term * {name})" for name in terms)
    matrix_df = (
        complete_df.select(
            group_col.alias("level"),
            *(term.alias(name) for name, term in terms.items()),
        )
        .select("*", F.posexplode(F.array(*terms)).alias("position", "term"))
        .groupBy("level", "position")
        .agg(F.expr(f"array({sums_sql})"))
    )

    def create_empty_moments() -> Moments:
        return Moments(np.array(origin), np.zeros((len(terms), len(terms))))

    group_moments = defaultdict(
        create_empty_moments, {level: create_empty_moments() for level in levels}
    )
    for level, position, matrix_row in matrix_df.collect():
        group_moments[level].products[position] = matrix_row
    return group_moments
