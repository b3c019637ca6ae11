"""Load CSV files into typed Parquet tables.

Every load reads each line once and partitions the output by status: valid records go to
``status=accepted``, invalid lines to ``status=rejected`` with their source and a reason, and each
file's first line to ``status=header``, which also serves as the manifest of loaded files.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.operators.placement import broadcast_if_small
from flightlab.operators.ranking import add_running_sum
from flightlab.schema import FLIGHT_COLUMNS
from flightlab.sources.csv_lines import read_lines, read_new_lines, source_fingerprint
from flightlab.sources.csv_records import lines_by_status, source_columns
from flightlab.sources.folders import Location
from flightlab.sources.monthly_table import MONTH_COLUMNS, by_month
from flightlab.sources.outputs import BatchStore, JobOutput
from flightlab.sources.scratch import materialize
from flightlab.sources.tables import register_flights_view


class Load(NamedTuple):
    """The result of a load: accepted flights, rejected lines and source file headers."""

    flights: DataFrame
    rejected: DataFrame
    headers: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> "Load":
        """Split a persisted ``lines_by_status`` table by status."""
        source_cols = source_columns(df)
        return cls(
            df.filter("status = 'accepted'").select(*source_cols, *FLIGHT_COLUMNS),
            df.filter("status = 'rejected'").select(
                *source_cols, "reason", "line_text"
            ),
            df.filter("status = 'header'").select(*source_cols, "line_text"),
        )


def load_stage(output: JobOutput, location: str) -> Load:
    """Load the CSV files at ``location`` as a job's ``loaded`` stage."""

    def parse() -> DataFrame:
        return lines_by_status(read_lines(output.folder.spark, location))

    return Load.of(output.table("loaded", parse, partition_by=["status"]))


def load_bucket(spark: SparkSession, location: str, output_dir: str) -> Load:
    """Load the CSV objects at ``location`` into ``output_dir`` and register the ``air`` SQL view."""
    output = JobOutput(spark, output_dir, source=source_fingerprint(spark, location))
    loaded = load_stage(output, location)
    return loaded._replace(flights=register_flights_view(loaded.flights))


def load_history(spark: SparkSession, location: str, data_dir: str) -> DataFrame:
    """Load the CSV files at ``location`` into ``flights.parquet`` in the new ``data_dir``.

    The table is the input for reports and models. ``flight_id`` numbers the lines across files in
    file name order, so the same files always produce the same IDs, samples and splits.
    """
    output = JobOutput(spark, data_dir, source=source_fingerprint(spark, location))
    loaded = load_stage(output, location)

    def assign_flight_ids() -> DataFrame:
        line_counts = loaded.flights.groupBy("file_name").agg(
            F.max("line_no").alias("n_lines")
        )
        file_offsets = add_running_sum(
            line_counts, F.col("n_lines"), ["file_name"], name="last_id"
        )
        flight_id = F.col("last_id") - F.col("n_lines") + F.col("line_no")
        with_offsets = loaded.flights.join(
            broadcast_if_small(materialize(file_offsets)), "file_name"
        )
        return with_offsets.select(flight_id.alias("flight_id"), *FLIGHT_COLUMNS)

    return output.table("flights.parquet", assign_flight_ids)


def load_extracts(spark: SparkSession, location: str, table_dir: str) -> Load:
    """Append the extracts at ``location`` to the table in ``table_dir`` and return the full table.

    An extract can contain late-arriving records for earlier months, so loads append instead of
    overwriting month partitions. Files are identified by their path relative to ``location``, and
    previously loaded files are skipped.
    """
    table = BatchStore(Location(spark, table_dir))
    if batch_ids := table.numbers():
        loaded_files = Load.of(table.read()).headers.select("file_name")
        append_extracts(
            read_new_lines(spark, location, loaded_files), table, batch_ids[-1] + 1
        )
    else:
        append_extracts(read_lines(spark, location), table, 0)
    return Load.of(table.read())


def append_extracts(lines: DataFrame, table: BatchStore, batch_id: int) -> None:
    """Write the lines atomically as one batch, partitioned by status, year and month."""
    table.write(
        batch_id,
        by_month(lines_by_status(lines)),
        partition_by=("status", *MONTH_COLUMNS),
    )
