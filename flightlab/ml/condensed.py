"""Compress rows into a few weighted points that preserve a linear model's sufficient statistics.

The fit and its squared error depend only on the cross-product sums of the numeric features, one-hot
indicators and label. Rows with the same category levels have the same indicators, so one point at
their mean, weighted by row count, preserves everything except the within-group scatter of the
numeric columns. A symmetric pair of points along each principal axis of that scatter restores it.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from flightlab.ml.layout import repartition_deterministically
from flightlab.operators.moments import Moments, moments_by_group
from flightlab.sources.scratch import materialize
from flightlab.sources.tables import create_local_df

WEIGHT_COLUMN = "_weight"

# Above this many features, MLlib uses an iterative solver that scales weighted rows differently.
MAX_SLOTS = 4096


def supports_sufficient_stats(learner: Estimator) -> bool:
    """Check if the learner fits unweighted least squares, with any penalty, from cross-products."""
    return (
        type(learner) is LinearRegression
        and learner.getLoss() == "squaredError"
        and learner.getSolver() != "l-bfgs"
        and not learner.isSet(learner.weightCol)
    )


def compress_to_weighted_points(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Return materialized points that reproduce the cross-product sums of each ``fold``.

    Input rows must have no missing values. Point weights are stored in ``WEIGHT_COLUMN``.
    """
    fold_stats = moments_by_group(df, numeric_cols, F.col("fold"))
    keys = ("fold", *categorical_cols)
    means = [F.avg(F.col(name).cast("double")).alias(name) for name in numeric_cols]
    grouped_df = materialize(
        df.groupBy(*keys).agg(*means, F.count("*").cast("double").alias(WEIGHT_COLUMN))
    )
    if not fold_stats:
        return grouped_df

    fold_means = F.create_map(
        *(
            F.lit(item)
            for fold, stats in fold_stats.items()
            for item in (fold, stats.means.tolist())
        )
    )
    offsets = F.array(
        *(
            F.col(name) - fold_means[F.col("fold")][i]
            for i, name in enumerate(numeric_cols)
        )
    )
    weighted_offset = F.col(WEIGHT_COLUMN) * F.col("offset")
    between_group_scatter = (
        grouped_df.select("fold", WEIGHT_COLUMN, offsets.alias("offsets"))
        .select("*", F.posexplode("offsets").alias("position", "offset"))
        .groupBy("fold", "position")
        .agg(
            F.array(
                *(
                    F.sum(weighted_offset * F.col("offsets")[i])
                    for i in range(len(numeric_cols))
                )
            )
        )
    )
    scatter = {fold: stats.n * stats.covariance for fold, stats in fold_stats.items()}
    for fold, position, cross_products in between_group_scatter.collect():
        scatter[fold][position] -= cross_products

    # In each fold, move one row's weight from an anchor group to the points that restore the scatter.
    anchors = [
        anchor
        for _, anchor in grouped_df.groupBy("fold").agg(F.min(F.struct("*"))).collect()
    ]
    scatter_points = [
        point
        for anchor in anchors
        for point in _moment_matching_points(
            anchor, keys, numeric_cols, scatter[anchor.fold], fold_stats[anchor.fold]
        )
    ]
    spark = df.sparkSession
    anchors_df = create_local_df(spark, anchors, grouped_df.schema).select(
        *keys, F.lit(1).alias("_lent")
    )
    adjusted_weight = (F.col(WEIGHT_COLUMN) - F.zeroifnull("_lent")).alias(
        WEIGHT_COLUMN
    )
    points = grouped_df.join(F.broadcast(anchors_df), list(keys), "left").select(
        *keys, *numeric_cols, adjusted_weight
    )
    points = points.filter(F.col(WEIGHT_COLUMN) > 0).union(
        create_local_df(spark, scatter_points, grouped_df.schema)
    )
    return repartition_deterministically(points, (*keys, *numeric_cols))


def _moment_matching_points(
    anchor: Row,
    keys: Sequence[str],
    numeric_cols: Sequence[str],
    scatter: np.ndarray,
    stats: Moments,
) -> list[tuple]:
    """Return points of total weight 1 with the anchor's keys and mean and the given scatter."""
    scales = np.outer(stats.deviations, stats.deviations)
    scaled_scatter = np.divide(
        scatter, scales, out=np.zeros_like(scatter), where=scales > 0
    )
    eigenvalues, eigenvectors = np.linalg.eigh(scaled_scatter)
    # Power-of-two weights sum to the row count without floating-point rounding error.
    n_pairs = 2 ** (len(numeric_cols) - 1).bit_length()
    offsets = np.zeros((n_pairs, len(numeric_cols)))
    offsets[: len(numeric_cols)] = (
        eigenvectors * np.sqrt(eigenvalues.clip(0) * n_pairs)
    ).T * stats.deviations
    points = np.array([anchor[name] for name in numeric_cols]) + np.vstack(
        [offsets, -offsets]
    )
    return [
        (*(anchor[key] for key in keys), *point, 1 / len(points))
        for point in points.tolist()
    ]
