"""Skew-resistant DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightlab.llm.arrays import SLICE_BYTES
from flightlab.sources.scratch import new_scratch_path

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_NUM_SALTS = 1024
_MAX_TASKS = 1_000_000


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch as compressed Parquet and read it back, truncating lineage."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Call ``mapInArrow``, first setting a small Arrow batch size if the session has none set.

    With Spark's 64 MB default, every task would hold several times that amount off-heap.
    """
    conf = df.sparkSession.conf
    conf.set(_ARROW_BATCH_BYTES_KEY, conf.get(_ARROW_BATCH_BYTES_KEY, str(SLICE_BYTES)))
    return df.mapInArrow(func, schema)


def estimate_task_count(df: DataFrame, total_work: float, work_per_task: float) -> int:
    """Return a task count that uses every core and limits each task to about ``work_per_task``."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return min(max(math.ceil(total_work / work_per_task), n_cores), _MAX_TASKS)


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and keep the greatest row per id, comparing columns in order.

    The ids are checked for duplicates first, to avoid shuffling the other columns if there are none.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    if non_null_df.groupBy(key).count().filter("count > 1").isEmpty():
        return non_null_df
    return (
        non_null_df.groupBy(key).agg(F.max(F.struct("*")).alias("row")).select("row.*")
    )


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], salt_col: str
) -> DataFrame:
    """Left join ``df``, which may be skewed, to a lookup table with one row per join key.

    Rows are salted by hashing ``salt_col``. Each lookup row is replicated only for the salts that
    occur with its key.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(F.lit("salt"), salt_col), F.lit(_NUM_SALTS))
    )
    replicated = (
        salted.select(*join_keys, "_salt").distinct().join(lookup_df, list(join_keys))
    )
    return salted.join(replicated, [*join_keys, "_salt"], "left").drop("_salt")


class RangePartitionedOrder:
    """An ordering of rows within groups, range-partitioned so that no task needs a whole group.

    ``rows`` is the materialized input with each row's partition id in ``_range``. The ``within``
    columns must be non-null and, together with the ``order_by`` columns, uniquely identify a row.
    """

    def __init__(self, df: DataFrame, within: Sequence[str], order_by: Sequence[str]):
        self._within = list(within)
        self._order = list(order_by)
        partitioned = df.repartitionByRange(*within, *order_by)
        self.rows = materialize(
            partitioned.withColumn("_range", F.spark_partition_id()), "ranges"
        )

    def running_sums(self, df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Add an inclusive cumulative sum for each of ``values``.

        ``df`` must be ``self.rows``, optionally with extra columns.
        """
        range_keys = [*self._within, "_range"]
        across_ranges = Window.partitionBy(*self._within).orderBy("_range")
        within_range = Window.partitionBy(*range_keys).orderBy(*self._order)
        prefix_sums = [
            (F.sum(F.sum(v)).over(across_ranges) - F.sum(v)).alias(k)
            for k, v in values.items()
        ]
        range_offsets = df.groupBy(*range_keys).agg(
            F.struct(*prefix_sums).alias("_earlier")
        )
        sums = {
            k: F.col("_earlier")[k] + F.sum(v).over(within_range)
            for k, v in values.items()
        }
        return df.join(range_offsets, range_keys).withColumns(sums).drop("_earlier")
