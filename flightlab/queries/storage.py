"""Queries that store, export and update the flight history."""

from pyspark.sql import DataFrame, SparkSession

from flightlab.plans.merge import upsert_current_flights
from flightlab.plans.monthly_summary import MonthlyDelaySummary
from flightlab.queries.sql_parts import CURRENT_RECORDS_CTE
from flightlab.schema import CLOCK_COLUMNS, CODE_COLUMNS, HISTORY_SCHEMA
from flightlab.sources.csv_export import read_extracts, write_extracts
from flightlab.sources.monthly_table import MonthlyTable
from flightlab.sources.scratch import new_scratch_path
from flightlab.sources.tables import read_flights, read_reports


def flight_store_year_slice(
    spark: SparkSession, data_dir: str, year: int = 2007
) -> DataFrame:
    """Write the full history partitioned by year and month, and read one year back."""
    table = MonthlyTable(spark, new_scratch_path(spark, "flight-store"))
    table.write_months(read_flights(spark, data_dir))
    return table.read_year(year)


FLIGHT_STORE_YEAR_SLICE_SQL = "SELECT * FROM flights WHERE year = 2007"


def csv_export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as monthly CSV extracts, and read them all back."""
    export_dir = new_scratch_path(spark, "csv-export")
    write_extracts(
        read_flights(spark, data_dir).select(*HISTORY_SCHEMA.names), export_dir
    )
    return read_extracts(spark, export_dir)


_TEXTS = ", ".join(
    f"nullif(nullif({c}, ''), 'NA') AS {c}" for c in CODE_COLUMNS + CLOCK_COLUMNS
)

CSV_EXPORT_ROUND_TRIP_SQL = f"SELECT * REPLACE ({_TEXTS}) FROM flights"


def merge_flight_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history, upsert the reports into it, and return each flight's current record."""
    history = read_flights(spark, data_dir)
    reports = read_reports(spark, data_dir)
    table = upsert_current_flights(history, reports, new_scratch_path(spark, "current"))
    return table.read().drop("reported_at")


MERGE_FLIGHT_REPORTS_SQL = f"WITH {CURRENT_RECORDS_CTE} SELECT * FROM current_records"


def refresh_monthly_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the history's monthly summary, refresh it with the reports, and return it."""
    summary = MonthlyDelaySummary(
        read_flights(spark, data_dir), new_scratch_path(spark, "monthly")
    )
    summary.apply(read_reports(spark, data_dir))
    return summary.read()


REFRESH_MONTHLY_DELAYS_SQL = f"""
WITH {CURRENT_RECORDS_CTE}
SELECT year, month, count(*) AS n_flights, count(report_id) AS n_reported,
       avg(dep_delay) AS mean_dep_delay, avg(arr_delay) AS mean_arr_delay
FROM current_records GROUP BY ALL
"""
