"""Broadcast and repartitioning decisions based on measured data sizes."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 2**20


def fit_broadcast_threshold(*dfs: DataFrame) -> bool:
    """Return whether the materialized DataFrames' total JSON size is small enough to broadcast."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))).alias("bytes")
    sizes_df = reduce(DataFrame.union, (df.select(row_bytes) for df in dfs))
    return (sizes_df.agg(F.sum("bytes")).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size allows.

    Measuring up front avoids shuffling the large side of the join. Adaptive query execution would
    only detect that this side is small after that shuffle had been written.
    """
    return F.broadcast(df) if fit_broadcast_threshold(df) else df


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join ``df`` on ``key`` to the materialized, usually much smaller, ``keys_df``.

    The key range is pushed down to the scan so that row groups outside it are skipped.
    """
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    in_range_df = df.filter(F.col(key).between(min_key, max_key))
    return in_range_df.join(broadcast_if_small(keys_df.select(key)), key, "left_semi")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, ahead of expensive per-row work.

    Larger inputs are not shuffled. Their coalesce merges no partitions, but stops whole-stage
    codegen from fusing the scan and the downstream work into one method too large for the JIT.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    return (
        df.repartition(n_cores) if n_partitions < n_cores else df.coalesce(n_partitions)
    )
