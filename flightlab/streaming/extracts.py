"""Ingest monthly CSV extracts as they arrive."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightlab.plans.load import Load, append_extracts
from flightlab.sources.csv_lines import read_file_lines
from flightlab.sources.csv_records import LINES_BY_STATUS_SCHEMA
from flightlab.sources.folders import Location
from flightlab.sources.outputs import BatchStore
from flightlab.streaming.common import TriggerConfig, start, file_stream_reader

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def start_extract_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    trigger: TriggerConfig = TriggerConfig(),
    pattern: str = "*.csv",
    decode_file_name: Callable[[Column], Column] = lambda path: path,
) -> StreamingQuery:
    """Ingest files matching ``pattern`` into a table. Files must appear atomically in ``input_dir``.

    Records and rejected lines are stored with their file's path relative to ``input_dir``. Pass
    ``decode_file_name`` to transform that path if the sender escapes names. Spark's file source
    ignores names starting with ``_`` or a dot, so the job refuses to start if such files exist.

    The stream only discovers new files, at most ``trigger.files_per_batch`` at a time. Their content
    is read by the batch loader, which splits large files across tasks. A micro-batch replayed after
    a restart is written only if it did not complete before.
    """
    if hidden_files := Location(spark, input_dir).find_hidden(pattern):
        raise ValueError(
            f"{input_dir} has files that a stream cannot see: {', '.join(hidden_files)}"
        )
    reader = file_stream_reader(spark, _BINARY_FILE_SCHEMA, trigger).option(
        "pathGlobFilter", pattern
    )
    new_files_df = reader.load(input_dir, "binaryFile").select("path")
    batch_store = _table(spark, output_dir)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not batch_store.has(batch_id) and (
            paths := [row.path for row in batch_df.collect()]
        ):
            lines_df = read_file_lines(spark, input_dir, paths)
            decoded_df = lines_df.withColumn(
                "file_name", decode_file_name(F.col("file_name"))
            )
            append_extracts(decoded_df, batch_store, batch_id)

    return start(
        new_files_df.writeStream.foreachBatch(ingest_batch), output_dir, trigger
    )


def read_ingested(spark: SparkSession, output_dir: str) -> Load:
    """Read the flights ingested so far and the rejected lines."""
    return Load.of(_table(spark, output_dir).read())


def daily_control_totals(flights_df: DataFrame) -> DataFrame:
    """Compute control totals per file and day for reconciliation against the source."""
    return flights_df.groupBy("file_name", "fl_date").agg(
        F.count("*").alias("n_flights"),
        F.count("arr_delay").alias("n_arr_delays"),
        F.coalesce(F.sum("arr_delay"), F.lit(0)).alias("sum_arr_delay"),
    )


def _table(spark: SparkSession, output_dir: str) -> BatchStore:
    return BatchStore(Location(spark, output_dir) / "flights", LINES_BY_STATUS_SCHEMA)
