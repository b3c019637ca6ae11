"""Maintain departure delay statistics per carrier from a stream of reports and corrections.

Each micro-batch is deduplicated to the latest report per flight and applied to an
``IncrementalAggregate``, which retracts those flights' previous contributions. Applying a batch is
idempotent, so replays after a restart are safe. All work runs as joins and aggregations in the JVM.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightlab.operators.reports import REPORT_ORDER
from flightlab.plans.running_totals import IncrementalAggregate, AggregationSpec
from flightlab.schema import HISTORY_SCHEMA, REPORT_SCHEMA
from flightlab.sources.folders import Location
from flightlab.sources.outputs import SnapshotStore
from flightlab.sources.tables import create_local_df
from flightlab.streaming.common import TriggerConfig, start, file_stream_reader

_CARRIER_AGGREGATION = AggregationSpec(
    keys=("unique_carrier",),
    measures=("dep_delay", "dep_delay_new"),
    amounts={
        "n_late": "(dep_delay > 0) IS TRUE",
        "n_delays": "dep_delay_new IS NOT NULL",
        "sum_delay": "coalesce(dep_delay_new, 0)",
    },
)


def start_carrier_delay_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Stream Parquet reports from ``input_dir`` and publish the totals after each micro-batch."""
    empty_history_df = create_local_df(spark, [], HISTORY_SCHEMA)
    aggregate = IncrementalAggregate(
        empty_history_df, f"{output_dir}/carriers", _CARRIER_AGGREGATION
    )
    reports_df = file_stream_reader(spark, REPORT_SCHEMA, trigger).parquet(input_dir)
    projected_df = reports_df.select(
        "flight_id",
        *REPORT_ORDER,
        *_CARRIER_AGGREGATION.keys,
        *_CARRIER_AGGREGATION.measures,
    )
    writer = projected_df.writeStream.foreachBatch(
        lambda batch_df, _: aggregate.apply(batch_df)
    )
    return start(writer, output_dir, trigger)


def read_carrier_delay(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current flight count, late departure count and mean departure delay per carrier."""
    totals_df = SnapshotStore(Location(spark, output_dir) / "carriers/totals").read()
    mean_delay = F.try_divide("sum_delay", "n_delays").alias("mean_delay")
    return totals_df.select("unique_carrier", "n_flights", "n_late", mean_delay)
