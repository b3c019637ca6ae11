"""Shared streaming helpers for triggers, file sources, state stores and snapshot sinks."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from flightlab.session import temporary_settings
from flightlab.sources.outputs import SnapshotStore

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SMALL_STATE_PARTITIONS = 8

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """The maximum number of files per micro-batch and the trigger interval, such as ``"1 minute"``.

    Without an ``interval``, the stream processes all available files and then stops.
    """

    files_per_batch: int = 1_000
    interval: str | None = None


def file_stream_reader(
    spark: SparkSession, schema: StructType | str, trigger: TriggerConfig
) -> DataStreamReader:
    """Create a file stream reader that picks up every new file, regardless of modification time."""
    return spark.readStream.schema(schema).options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=trigger.files_per_batch,
        maxFileAge="36500d",
    )


def start(
    writer: DataStreamWriter, output_dir: str, trigger: TriggerConfig
) -> StreamingQuery:
    """Start the streaming query with its checkpoint under ``output_dir``."""
    trigger_kwargs = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger_kwargs)
        .start()
    )


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Use the RocksDB state store for streams started in this context, unless the session overrides it.

    State with one entry per flight or report would outgrow the executor heap.
    """
    settings = {
        key: spark.conf.get(key, default) for key, default in _ROCKSDB_SETTINGS.items()
    }
    return temporary_settings(spark, settings)


def limit_state_partitions(spark: SparkSession) -> AbstractContextManager:
    """Cap the number of state partitions for streams started in this context.

    Each partition costs a commit and an output file per micro-batch, however little data it holds.
    """
    n_partitions = min(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), _SMALL_STATE_PARTITIONS
    )
    return temporary_settings(spark, {_SHUFFLE_PARTITIONS_KEY: str(n_partitions)})


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on the integer column ``key``, keeping the first row for each value.

    Stateful operators have no map-side combine, so each Arrow batch is deduplicated before the
    shuffle. This cuts the rows of a hot key by a factor of 10,000 before they reach a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def make_batch_publisher(
    snapshot_store: SnapshotStore,
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that publishes each micro-batch as a snapshot exactly once."""

    def publish(batch_df: DataFrame, batch_id: int) -> None:
        if snapshot_store.latest_version() == batch_id:
            # Replay after a restart: the snapshot exists, but the batch must run to update state.
            batch_df.write.format("noop").mode("append").save()
        else:
            snapshot_store.publish(batch_id, batch_df)

    return publish
