"""Top-k queries and row numbering that avoid moving all rows into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlab.sources.scratch import materialize

_MAX_BROADCAST_KEYS = 100_000


def top_k_rows(
    df: DataFrame, k: int, order_by: Sequence[Column | str], name: str = "position"
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, numbered from 1. Each task emits at most ``k``."""
    position = F.row_number().over(Window.orderBy(*order_by)).alias(name)
    return df.orderBy(*order_by).limit(k).select(position, "*")


def top_k_with_ties(
    df: DataFrame, k: int, measure: str, name: str = "rank"
) -> DataFrame:
    """Rank rows by descending ``measure`` and keep those with rank at most ``k``, including ties.

    Rows with a null measure are excluded. Spark applies the rank limit in each task before merging.
    """
    rank = F.rank().over(Window.orderBy(F.desc(measure)))
    return (
        df.filter(F.col(measure).isNotNull())
        .withColumn(name, rank)
        .filter(F.col(name) <= k)
    )


def add_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number, ordered by ``order_by`` within each ``partition_by`` group."""
    numbered_df = add_running_sum(df, F.lit(1), order_by, partition_by, name)
    return numbered_df.withColumn(name, F.col(name).cast("int"))


def add_running_sum(
    df: DataFrame,
    amount: Column,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    name: str = "total",
) -> DataFrame:
    """Add a running sum of ``amount``, ordered by ``order_by`` within each ``partition_by`` group.

    The ``partition_by`` columns must be non-null. Rows are summed within range partitions and
    offset by the totals of preceding partitions, so only those totals are shuffled to one task.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*partition_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*partition_by, "_range"]
    amount_sum = F.sum(amount)
    preceding_sum = (
        F.sum(amount_sum).over(Window.partitionBy(*partition_by).orderBy("_range"))
        - amount_sum
    )
    offsets_df = partitioned_df.groupBy(*range_keys).agg(preceding_sum.alias("_offset"))
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sum = F.col("_offset") + amount_sum.over(running_window)
    return partitioned_df.join(offsets_df, range_keys).select(
        *df.columns, running_sum.alias(name)
    )


def paginate_by_key(
    df: DataFrame,
    key: str,
    first: int,
    last: int,
    order_by: str,
    name: str = "position",
) -> DataFrame:
    """Return rows whose key ranks from ``first`` to ``last`` inclusive, with the key's position.

    Keys are ranked by their minimum ``order_by`` value. Null is treated as a regular key.
    """
    if not 1 <= first <= last:
        raise ValueError(
            f"positions must satisfy 1 <= first <= last, not {first} and {last}"
        )
    keys_df = df.groupBy(F.col(key).alias("_key")).agg(F.min(order_by).alias("_seen"))
    page_keys_df = top_k_rows(keys_df, last, ["_seen", "_key"], name).filter(
        F.col(name) >= first
    )
    if last - first < _MAX_BROADCAST_KEYS:
        page_keys_df = F.broadcast(page_keys_df)
    page_df = df.join(page_keys_df, F.col(key).eqNullSafe(F.col("_key")))
    return page_df.select(name, *df.columns)
