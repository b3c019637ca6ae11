"""Maintain the hourly arrival delay time series from a stream of flight records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flightlab.analysis.trends import hourly_arrivals
from flightlab.schema import HISTORY_SCHEMA
from flightlab.sources.folders import Location
from flightlab.sources.outputs import SnapshotStore
from flightlab.streaming.common import (
    TriggerConfig,
    make_batch_publisher,
    limit_state_partitions,
    start,
    file_stream_reader,
)

_SERIES_SCHEMA = "fl_date date, arr_hour int, n_flights bigint, n_values bigint, mean_arr_delay double"


def start_hourly_arrivals_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Stream Parquet flights from ``input_dir`` and publish the series after each micro-batch.

    The state and output have at most 25 rows per calendar day regardless of flight volume, so state
    can be kept indefinitely for late records and the series published in complete mode.
    """
    flights_df = file_stream_reader(spark, HISTORY_SCHEMA, trigger).parquet(input_dir)
    series_df = hourly_arrivals(flights_df).filter("arr_hour IS NOT NULL")
    publish = make_batch_publisher(_get_series_store(spark, output_dir))
    with limit_state_partitions(spark):
        return start(
            series_df.writeStream.outputMode("complete").foreachBatch(publish),
            output_dir,
            trigger,
        )


def read_hourly_arrivals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest snapshot, with one row per date and scheduled arrival hour."""
    return _get_series_store(spark, output_dir).read()


def _get_series_store(spark: SparkSession, output_dir: str) -> SnapshotStore:
    return SnapshotStore(Location(spark, output_dir) / "series", _SERIES_SCHEMA)
