"""Split groups into bounded shards, index each shard and search shard pairs within a group."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightlab.llm.tables import (
    salted_left_join,
    map_batches,
    materialize,
    estimate_task_count,
)

Arrays = Mapping[str, np.ndarray]

_SHARD_KEYS = ["group", "part"]
_SHARD_COLUMNS = [*_SHARD_KEYS, "n_parts"]
_SHARD_PAIR_KEYS = [*_SHARD_KEYS, "query_part"]


def assign_shards(df: DataFrame, shard_size: Column) -> DataFrame:
    """Split each ``group`` into ``n_parts`` shards of about ``shard_size`` rows.

    A row's shard number, ``part``, comes from the hash of its ``id``, which is unique in a group.
    """
    shard_counts = df.groupBy("group").agg(
        F.ceil(F.count("*") / shard_size).alias("n_parts")
    )
    joined = salted_left_join(df, shard_counts, ["group"], "id")
    return joined.withColumn("part", F.pmod(F.xxhash64("id"), "n_parts"))


def build_indexes(
    sharded_df: DataFrame,
    build_fn: Callable[[pa.Table], Arrays],
    schema: str,
    n_tasks: int,
) -> DataFrame:
    """Materialize one row per shard with the arrays from ``build_fn``, typed by ``schema``."""

    def build_shard_index(shard: pa.Table) -> pa.Table:
        arrays = {name: [values] for name, values in build_fn(shard).items()}
        return pa.table(
            {**{name: shard[name][:1] for name in _SHARD_COLUMNS}, **arrays}
        )

    output_schema = StructType(
        [*sharded_df.select(*_SHARD_COLUMNS).schema, *StructType.fromDDL(schema)]
    )
    shards = sharded_df.repartition(n_tasks, *_SHARD_KEYS).groupBy(*_SHARD_KEYS)
    return materialize(shards.applyInArrow(build_shard_index, output_schema), "indexes")


def search_indexes(
    indexes: DataFrame,
    query_cols: Sequence[str],
    search_fn: Callable[[Arrays, Arrays, bool], Arrays],
    schema: str,
    meetings_per_task: float,
    broadcast: bool = False,
) -> DataFrame:
    """Return the rows of ``search_fn(index, queries, is_own_shard)`` for each shard pair in a group.

    Each shard queries its own index and every lower-numbered shard's index as one batch, so each
    pair of rows in a group is covered once. ``meetings_per_task`` is the target number of shard
    pairs per task. Set ``broadcast`` if the indexes are small enough to broadcast. Otherwise each
    shard searches itself locally and is shuffled only for cross-shard searches.
    """

    def search_shard_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, queries, is_own_shard in zip(*batch.columns):
                yield pa.record_batch(
                    search_fn(
                        _row_to_arrays(index),
                        _row_to_arrays(queries),
                        is_own_shard.as_py(),
                    )
                )

    index = F.struct(*indexes.drop(*_SHARD_COLUMNS).columns).alias("index")
    queries = F.struct(*query_cols).alias("queries")
    n_targets = F.col("part") + 1 if broadcast else F.col("part")
    n_tasks = estimate_task_count(
        indexes, indexes.agg(F.sum(n_targets)).first()[0] or 0, meetings_per_task
    )
    target_part = F.explode(F.sequence(F.lit(0), n_targets - 1)).alias("part")
    query_side = (
        indexes.filter(n_targets > 0)
        .select("group", target_part, F.col("part").alias("query_part"), queries)
        .repartition(n_tasks, *_SHARD_PAIR_KEYS)
    )
    if broadcast:
        joined = query_side.join(
            F.broadcast(indexes.select(*_SHARD_KEYS, index)), _SHARD_KEYS
        )
        return map_batches(
            joined.selectExpr("index", "queries", "part = query_part"),
            search_shard_pairs,
            schema,
        )

    query_part = F.explode(F.expr("sequence(part + 1, n_parts - 1)")).alias(
        "query_part"
    )
    index_side = indexes.filter("part + 1 < n_parts").select(
        *_SHARD_KEYS, query_part, index
    )
    joined = query_side.join(
        index_side.repartition(n_tasks, *_SHARD_PAIR_KEYS).hint("merge"),
        _SHARD_PAIR_KEYS,
    )
    self_pairs = indexes.select(index, queries, F.lit(True))
    return map_batches(
        self_pairs.union(joined.select("index", "queries", F.lit(False))),
        search_shard_pairs,
        schema,
    )


def _row_to_arrays(row: pa.StructScalar) -> Arrays:
    return {name: values.values.to_numpy() for name, values in row.items()}
