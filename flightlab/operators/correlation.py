"""Pearson correlations. The result is null for a constant column or fewer than two rows."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlab.functions.numbers import has_multiple_values
from flightlab.operators.cleaning import drop_incomplete_rows, select_unique_columns
from flightlab.operators.moments import moments
from flightlab.operators.reshape import append_null_row
from flightlab.sources.tables import create_local_df

# Correlations that are equal to this many decimal places are treated as ties when sorting.
_TIE_DECIMALS = 9


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlate every ordered pair of ``columns``, using only rows where none of them is missing."""
    stats = moments(df, columns)
    rows = [
        (columns[a], columns[b], stats.n, _nan_to_none(r))
        for (a, b), r in np.ndenumerate(stats.correlation)
    ]
    schema = "col_a string, col_b string, n_rows bigint, correlation double"
    return create_local_df(df.sparkSession, rows, schema)


def rank_correlations(matrix_df: DataFrame) -> DataFrame:
    """For each column in a ``correlation_matrix``, rank the others from strongest to weakest."""
    abs_corr = F.round(F.abs("correlation"), _TIE_DECIMALS)
    window = Window.partitionBy("col_a").orderBy(abs_corr.desc_nulls_last(), "col_b")
    return matrix_df.filter(F.col("col_a") != F.col("col_b")).select(
        F.col("col_a").alias("column_name"),
        F.col("col_b").alias("partner"),
        "correlation",
        F.row_number().over(window).alias("position"),
    )


def ordered_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the correlation matrix ordered for a heat map, with correlated columns adjacent.

    Start with the column that has the largest sum of squared correlations, then repeatedly append
    the remaining column most strongly correlated with the previous one (Hunter, 1973). Ties keep
    the input order.
    """
    matrix = moments(df, columns).correlation
    abs_corr = np.abs(np.nan_to_num(matrix)).round(_TIE_DECIMALS)
    order = [int(np.argmax((abs_corr**2).sum(axis=1)))]
    while remaining := [i for i in range(len(columns)) if i not in order]:
        order.append(max(remaining, key=lambda i: abs_corr[order[-1], i]))
    rows = [
        (position_a, position_b, columns[a], columns[b], _nan_to_none(matrix[a, b]))
        for position_a, a in enumerate(order, 1)
        for position_b, b in enumerate(order, 1)
    ]
    schema = (
        "position_a int, position_b int, col_a string, col_b string, correlation double"
    )
    return create_local_df(df.sparkSession, rows, schema)


def label_correlations(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Correlate each feature with the label, using the rows where both are present."""
    values = F.array(*(F.col(name).cast("double") for name in features))
    labelled_df = append_null_row(
        drop_incomplete_rows(select_unique_columns(df, (label, *features)), [label])
    )
    pairs_df = (
        labelled_df.select(
            F.posexplode(values).alias("slot", "x"), F.col(label).alias("y")
        )
        .withColumn("x", F.nanvl("x", F.lit(None)))
        .withColumn("y", F.when(F.col("x").isNotNull(), F.col("y")))
    )
    pearson_r = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    correlation = F.when(has_multiple_values("x") & has_multiple_values("y"), pearson_r)
    return (
        pairs_df.groupBy("slot")
        .agg(F.count("x").alias("n_rows"), correlation.alias("correlation"))
        .select(
            F.get(F.lit(list(features)), "slot").alias("feature"),
            "n_rows",
            "correlation",
        )
    )


def _nan_to_none(correlation: float) -> float | None:
    return None if math.isnan(correlation) else float(correlation)
