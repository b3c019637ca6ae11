"""Shared test helpers for building small flight DataFrames and comparing results with DuckDB."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightlab.schema import HISTORY_SCHEMA, REPORT_SCHEMA
from flightlab.sources.folders import Location

TABLES = ("flights", "flight_reports", "extract_lines", "bucket_objects")

# A synthetic flight that passes every validation rule.
VALID_FLIGHT = {
    "year": 2007,
    "month": 3,
    "day_of_month": 5,
    "day_of_week": 1,
    "fl_date": date(2007, 3, 5),
    "unique_carrier": "A0",
    "origin": "ATL",
    "origin_state_abr": "GA",
    "dest": "LAX",
    "crs_dep_time": "0905",
    "crs_arr_time": "1105",
    "arr_time": "1110",
    "dep_delay": 3,
    "dep_delay_new": 3,
    "dep_del15": 0,
    "dep_delay_group": 0,
    "arr_delay": 5,
    "arr_delay_new": 5,
    "crs_elapsed_time": 120,
    "actual_elapsed_time": 122,
    "air_time": 100,
    "distance": 600,
    "distance_group": 3,
    "diverted": 0,
    "late_aircraft_delay": None,
}


def make_date_columns(year: int, month: int, day: int = 1) -> dict:
    """Return the calendar column values for a date."""
    flight_date = date(year, month, day)
    return {
        "year": year,
        "month": month,
        "day_of_month": day,
        "day_of_week": flight_date.isoweekday(),
        "fl_date": flight_date,
    }


def make_flight_rows(overrides: Iterable[Mapping]) -> list[dict]:
    """Build one row per mapping of overrides to ``VALID_FLIGHT``, with IDs starting at 1."""
    return [
        {"flight_id": n, **VALID_FLIGHT, **override}
        for n, override in enumerate(overrides, 1)
    ]


def make_report_row(report_id: int, flight_id: int, hour: int, **overrides) -> dict:
    """Build a report row from ``VALID_FLIGHT``, timestamped at ``hour`` on a fixed date."""
    metadata = {"report_id": report_id, "reported_at": datetime(2009, 1, 9, hour)}
    return {"flight_id": flight_id, **metadata, **VALID_FLIGHT, **overrides}


def to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table with the given Spark schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_flights_df(spark: SparkSession, overrides: Iterable[Mapping]) -> DataFrame:
    """Create a flights DataFrame from ``make_flight_rows(overrides)``."""
    return spark.createDataFrame(
        to_arrow_table(make_flight_rows(overrides), HISTORY_SCHEMA), HISTORY_SCHEMA
    )


def create_reports_df(spark: SparkSession, reports: Iterable[Mapping]) -> DataFrame:
    """Create a reports DataFrame from rows built by ``make_report_row``."""
    return spark.createDataFrame(to_arrow_table(reports, REPORT_SCHEMA), REPORT_SCHEMA)


def write_csv_extract(path: Path, *lines: str) -> None:
    """Write the lines to a CSV file under a year, month, date and arrival delay header."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(["YEAR,MONTH,FL_DATE,ARR_DELAY", *lines]))


def list_files_recursively(directory: Path) -> set[Path]:
    """Return all files in the directory and its subdirectories."""
    return {path for path in directory.rglob("*") if path.is_file()}


@contextmanager
def stopping_before(marker: str) -> Iterator[None]:
    """Simulate a crash after the data is written, just before a file ending in ``marker`` is created."""
    create_text = Location.create_text

    def create_or_fail(location: Location, text: str) -> None:
        if location.path.endswith(marker):
            raise OSError("stopped on purpose")
        create_text(location, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "create_text", create_or_fail)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


@contextmanager
def stopping_after_renames(n_renames: int) -> Iterator[None]:
    """Simulate a crash by allowing ``n_renames`` path renames and failing the next one."""
    move_to = Location.move_to
    remaining_renames = iter(range(n_renames))

    def move_or_fail(source: Location, target: Location) -> None:
        if next(remaining_renames, None) is None:
            raise OSError("stopped on purpose")
        move_to(source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "move_to", move_or_fail)
        with pytest.raises(OSError, match="stopped on purpose"):
            yield


@contextmanager
def recorded_work(spark: SparkSession, log: Path) -> Iterator[SimpleNamespace]:
    """Capture Spark task metrics for the enclosed block.

    The yielded namespace is populated on exit from an event log written to the ``log``
    directory, which must not already exist.
    """
    context = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace()
    log.mkdir()
    listener = getattr(spark._jvm, "org.apache.spark.scheduler.EventLoggingListener")(
        "test",
        context.applicationAttemptId(),
        getattr(spark._jvm, "java.net.URI")(log.as_uri()),
        context.getConf().set("spark.eventLog.compress", "false"),
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield metrics
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    lines = (
        line for path in log.rglob("events_*") for line in path.read_text().splitlines()
    )
    tasks = [
        event["Task Metrics"]
        for event in map(json.loads, lines)
        if "Task Metrics" in event
    ]
    metrics.rows_read = sum(task["Input Metrics"]["Records Read"] for task in tasks)
    metrics.shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    metrics.peak_memory = max(task["Peak Execution Memory"] for task in tasks)


def inject_task_failures(df: DataFrame, log: Path) -> DataFrame:
    """Wrap the DataFrame so each task's first attempt emits partial output and then fails."""

    def fail_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        for batch in batches:
            yield batch[: len(batch) // 2]
            if task.attemptNumber() == 0:
                (log / str(task.taskAttemptId())).touch()
                raise OSError("failed on purpose")
            yield batch[len(batch) // 2 :]

    return df.mapInArrow(fail_once, df.schema)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, comparing non-float values before floating-point values."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [None if isinstance(value, float) else value for value in row]
        return [(value is None, value) for value in (*exact_values, *row)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows are equal ignoring order, comparing floats to nine significant digits."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-13)
    return found == wanted


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    actual = result_df.toArrow()
    expected = run_duckdb(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )
