"""Gaussian kernel density estimation per group, evaluated exactly at every grid point."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab.operators.quantiles import (
    value_bucket,
    describe_value_counts,
    join_buckets,
)

GRID_POINTS = 512
ZERO_THRESHOLD = 1e-12

# Beyond this many bandwidths the kernel is below 1e-31 of its peak, which is negligible.
_KERNEL_RADIUS = 12


def kernel_density(
    counts_df: DataFrame,
    keys: Sequence[str],
    lo: Column | float | None = None,
    hi: Column | float | None = None,
    grid_points: int = GRID_POINTS,
) -> DataFrame:
    """Estimate a density curve per ``value_counts`` group on a uniform grid from ``lo`` to ``hi``.

    Values outside the bounds are excluded, so narrowing the range also changes the bandwidth. The
    bounds default to the group's minimum and maximum. Groups with fewer than two distinct values
    are omitted.

    Returns the keys and ``lo``, ``hi``, ``grid_index``, ``x``, ``density``, ``bandwidth`` and
    ``n``. The cost scales with the number of distinct values rather than the row count.
    """
    last_index = grid_points - 1
    value = F.col("value")
    bandwidth = F.col("bandwidth")
    index = F.col("grid_index")

    def nearest_index(x: Column) -> Column:
        position = (x - F.col("lo")) / (F.col("hi") - F.col("lo")) * last_index
        return F.rint(F.least(F.greatest(position, F.lit(0)), F.lit(last_index))).cast(
            "int"
        )

    # Each value contributes to the grid points within the kernel radius. The minimum value uses an
    # infinite radius so that grid points far from any value still appear in the output.
    radius = F.when(value == F.col("min"), float("inf")).otherwise(
        _KERNEL_RADIUS * bandwidth
    )
    grid_indices = F.sequence(
        nearest_index(value - radius), nearest_index(value + radius)
    )
    x = (F.col("lo") * (last_index - index) + F.col("hi") * index) / last_index
    z = (x - value) / bandwidth
    density = F.col("mass") / (F.col("n") * bandwidth * F.sqrt(2 * F.pi()))
    return (
        _with_bandwidth(
            counts_df, keys, F.lit(lo).cast("double"), F.lit(hi).cast("double")
        )
        .withColumn("grid_index", F.explode(grid_indices))
        .groupBy(*keys, "lo", "hi", "bandwidth", "n", "grid_index")
        .agg(F.sum(F.col("frequency") * F.exp(-z * z / 2)).alias("mass"))
        .select(
            *keys,
            "lo",
            "hi",
            "grid_index",
            x.alias("x"),
            F.when(density < ZERO_THRESHOLD, 0.0).otherwise(density).alias("density"),
            "bandwidth",
            "n",
        )
    )


def _with_bandwidth(
    counts_df: DataFrame, keys: Sequence[str], lo: Column, hi: Column
) -> DataFrame:
    """Filter to values within the bounds and add the bandwidth using Silverman's rule of thumb."""
    value = F.col("value")
    in_range_df = counts_df.filter(
        value.between(F.coalesce(lo, value), F.coalesce(hi, value))
    )
    iqr = F.col("q3") - F.col("q1")
    spread = F.least("sd", F.when(iqr > 0, iqr / 1.34))
    kde_params_df = (
        describe_value_counts(in_range_df, keys)
        .filter(F.col("min") < F.col("max"))
        .select(
            *keys,
            F.explode(F.sequence(value_bucket("min"), value_bucket("max"))).alias(
                "band"
            ),
            "min",
            F.coalesce(lo, "min").alias("lo"),
            F.coalesce(hi, "max").alias("hi"),
            (0.9 * spread * F.col("n_values") ** -0.2).alias("bandwidth"),
            F.col("n_values").alias("n"),
        )
    )
    return join_buckets(in_range_df, kde_params_df, keys)
