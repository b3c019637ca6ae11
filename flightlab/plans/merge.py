"""Upsert new and corrected flight records into the stored flight history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flightlab.operators.reports import history_to_reports, get_superseding_reports
from flightlab.schema import FLIGHT_SCHEMA, REPORT_SCHEMA
from flightlab.sources.monthly_table import MonthlyTable
from flightlab.sources.outputs import JobOutput, rows_fingerprint, table_fingerprint
from flightlab.sources.scratch import materialize

# Each row stores its source report's ID and timestamp, so an older report cannot overwrite it.
CURRENT_FLIGHT_SCHEMA = StructType(
    [
        *(REPORT_SCHEMA[name] for name in ("flight_id", "report_id", "reported_at")),
        *FLIGHT_SCHEMA,
    ]
)


def get_current_flights_table(spark: SparkSession, folder: str) -> MonthlyTable:
    """Return the table in ``folder`` that holds the current record for each flight."""
    return MonthlyTable(spark, folder, CURRENT_FLIGHT_SCHEMA)


def start_from_history(history: DataFrame, folder: str) -> MonthlyTable:
    """Initialize the table from ``history``, unless it is already populated.

    Fails if the table was initialized from different files or a different subset of their flights.
    """
    spark = history.sparkSession
    flights_fingerprint = rows_fingerprint(history.select("flight_id"))
    JobOutput(
        spark, folder, source=table_fingerprint(history), flights=flights_fingerprint
    )
    table = get_current_flights_table(spark, folder)
    table.settle()
    if table.is_empty():
        table.write_months(history_to_reports(history))
    return table


def upsert_current_flights(
    history: DataFrame, reports: DataFrame, folder: str
) -> MonthlyTable:
    """Upsert reports into the table in ``folder``, initializing it from ``history`` on first run."""
    table = start_from_history(history, folder)
    merge_reports(table, reports)
    return table


def merge_reports(table: MonthlyTable, reports: DataFrame) -> None:
    """Upsert the latest report for each flight. The merge is idempotent.

    Only files that contain a changed flight are rewritten; the others are scanned only for flight
    IDs and version columns. A single correction rewrites a whole file, so combine small batches first.
    """
    table.settle()
    updates = materialize(get_superseding_reports(reports, table.read(), recall=()))
    if not updates.isEmpty():
        table.upsert(updates)
