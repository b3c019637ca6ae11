"""Exact order statistics for integer measures, computed from value counts.

Minutes and miles typically have a few thousand distinct values regardless of the number of
flights. Counting them pre-aggregates each task's output before the shuffle, so a hub with a third
of all flights causes no skew, and downstream windows process distinct values instead of raw rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlab.operators.reshape import stack_aggregates
from flightlab.sources.scratch import materialize

QUARTILES = (0.25, 0.5, 0.75)

# 2**16 buckets of this width cover all 32-bit integers.
_BUCKET_WIDTH = 2**16


def value_counts(df: DataFrame, measure: str, keys: Sequence[str] = ()) -> DataFrame:
    """Count the ``frequency`` of each distinct ``value`` of the measure per group, including null.

    The result is materialized so that reusing it does not rescan the input.
    """
    grouped = df.groupBy(*keys, F.col(measure).alias("value"))
    return materialize(grouped.agg(F.count("*").alias("frequency")))


def value_bucket(col_name: str) -> Column:
    """Return the index of the fixed-width bucket that contains the column's value."""
    return F.floor(F.col(col_name) / _BUCKET_WIDTH)


def join_buckets(
    counts_df: DataFrame, buckets_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join ``value_counts`` to per-bucket rows on ``piece``, a struct of the keys and ``band``."""
    join_key = F.struct(*keys, "band")
    left_df = (
        counts_df.withColumn("band", value_bucket("value"))
        .withColumn("piece", join_key)
        .drop("band")
    )
    right_df = buckets_df.withColumn("piece", join_key).drop(*keys, "band")
    return left_df.join(right_df.hint("shuffle_merge"), "piece")


def add_cumulative_counts(counts_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Extend ``value_counts`` with the columns required by the quantile aggregates.

    ``n_values`` and ``mean`` describe the group's non-null values, and ``n_up_to`` counts those at
    or below the current value. Multi-partition inputs are summed within value buckets and then
    across buckets, so even a high-cardinality column puts at most 65,536 rows in a window.
    """
    non_null_count = F.when(F.col("value").isNotNull(), F.col("frequency")).otherwise(0)
    total = F.col("value").cast("double") * F.col("frequency")
    if counts_df.rdd.getNumPartitions() <= 1:
        return _add_running_totals(
            counts_df.coalesce(1), keys, "value", non_null_count, total
        )
    grouped = counts_df.groupBy(*keys, value_bucket("value").alias("band"))
    bucket_sums_df = grouped.agg(
        F.sum(non_null_count).alias("n"), F.sum(total).alias("total")
    )
    buckets_df = _add_running_totals(
        bucket_sums_df, keys, "band", F.col("n"), F.col("total")
    )
    bucket_running_count = F.sum(non_null_count).over(
        Window.partitionBy("piece").orderBy("value")
    )
    cumulative_count = F.col("n_up_to") - F.col("n") + bucket_running_count
    return join_buckets(counts_df, buckets_df, keys).withColumn(
        "n_up_to", cumulative_count
    )


def lower_quantile(p: float) -> Column:
    """Return an aggregate for the smallest value whose cumulative share is at least ``p``.

    Apply it to the output of ``add_cumulative_counts``.
    """
    return F.min(F.when(F.col("n_up_to") >= F.col("n_values") * p, F.col("value")))


def interpolated_quantile(p: float) -> Column:
    """Return an aggregate for the linearly interpolated value at position ``(n - 1) * p``.

    Apply it to the output of ``add_cumulative_counts``.
    """

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("n_up_to") > index, F.col("value").cast("double")))

    position = (F.col("n_values") - 1) * p
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.min(position - F.floor(position))


def describe_measure(
    df: DataFrame, measure: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute row and non-null counts, mean, sample stddev, min, max and quartiles per group."""
    return describe_value_counts(value_counts(df, measure, keys), keys)


def describe_value_counts(counts_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the ``describe_measure`` statistics from precomputed ``value_counts``."""
    q1, median, q3 = map(interpolated_quantile, QUARTILES)
    squared_deviations = F.col("frequency") * (F.col("value") - F.col("mean")) ** 2
    return (
        add_cumulative_counts(counts_df, keys)
        .groupBy(*keys)
        .agg(
            F.zeroifnull(F.sum("frequency")).alias("n_rows"),
            F.zeroifnull(F.max("n_values")).alias("n_values"),
            F.max("mean").alias("mean"),
            F.sqrt(
                F.sum(F.try_divide(squared_deviations, F.col("n_values") - 1))
            ).alias("sd"),
            F.min("value").alias("min"),
            q1.alias("q1"),
            median.alias("median"),
            q3.alias("q3"),
            F.max("value").alias("max"),
        )
    )


def percentile_table(
    df: DataFrame, measure: str, percentiles: Sequence[int] = (0, 25, 50, 75, 100)
) -> DataFrame:
    """Return one row per ``pct`` with the non-null count ``n`` and the measure's percentile value.

    The value column is named after the measure. Counting distinct values is exact, and cheaper
    than a sketch accurate enough to set a cutoff.
    """
    n = F.coalesce(F.max("n_values"), F.lit(0))
    aggregates = {
        pct: {"n": n, measure: lower_quantile(pct / 100)} for pct in percentiles
    }
    return stack_aggregates(
        add_cumulative_counts(value_counts(df, measure)), "pct", aggregates
    )


def compute_medians(df: DataFrame, measures: Sequence[str]) -> dict[str, float | None]:
    """Compute each measure's exact median in one scan; ``None`` if the measure has no values."""
    values_df = df.select(*(F.col(name).cast("double") for name in measures))
    unpivoted_df = values_df.unpivot([], list(measures), "measure", "value")
    medians = dict(
        describe_measure(unpivoted_df, "value", ["measure"])
        .select("measure", "median")
        .collect()
    )
    return {name: medians.get(name) for name in measures}


def approx_quartiles(measure: str, rank_error: float) -> Column:
    """Return an aggregate over raw rows for observed values within ``rank_error`` of each quartile.

    The sketch has a fixed size, so it also suits high-cardinality measures.
    """
    if not 0 < rank_error < 1:
        raise ValueError(f"the rank error must lie between 0 and 1, not {rank_error}")
    # Reserve half of the error budget for merging sketches across tasks.
    return F.percentile_approx(measure, list(QUARTILES), int(2 / rank_error) + 1)


def _add_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: str, n: Column, total: Column
) -> DataFrame:
    running_window = Window.partitionBy(*keys).orderBy(order_by)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "n_up_to": F.sum(n).over(running_window),
            "n_values": F.sum(n).over(group_window),
            "mean": F.try_divide(
                F.sum(total).over(group_window), F.sum(n).over(group_window)
            ),
        }
    )
