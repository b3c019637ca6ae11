"""Flight record schemas and required-column validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CALENDAR_COLUMNS = ("year", "month", "day_of_month", "day_of_week")
CODE_COLUMNS = ("unique_carrier", "origin", "origin_state_abr", "dest")
CLOCK_COLUMNS = ("crs_dep_time", "crs_arr_time", "arr_time")
MEASURE_COLUMNS = (
    "dep_delay",
    "dep_delay_new",
    "dep_del15",
    "dep_delay_group",
    "arr_delay",
    "arr_delay_new",
    "crs_elapsed_time",
    "actual_elapsed_time",
    "air_time",
    "distance",
    "distance_group",
    "diverted",
    "late_aircraft_delay",
)


def _flight_fields(measure_type: DataType) -> list[StructField]:
    return [
        *(StructField(name, IntegerType()) for name in CALENDAR_COLUMNS),
        StructField("fl_date", DateType()),
        *(StructField(name, StringType()) for name in CODE_COLUMNS + CLOCK_COLUMNS),
        *(StructField(name, measure_type) for name in MEASURE_COLUMNS),
    ]


# One row per scheduled flight. CSV headers use the same names in upper case.
FLIGHT_SCHEMA = StructType(_flight_fields(IntegerType()))
FLIGHT_COLUMNS = tuple(FLIGHT_SCHEMA.names)

# The loaded flight history, keyed by a unique `flight_id`.
HISTORY_SCHEMA = StructType([StructField("flight_id", LongType()), *FLIGHT_SCHEMA])

# A new or corrected flight record reported by a carrier. Its measures may still be fractional.
REPORT_SCHEMA = StructType(
    [
        StructField("report_id", LongType()),
        StructField("flight_id", LongType()),
        StructField("reported_at", TimestampNTZType()),
        *_flight_fields(DoubleType()),
    ]
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any ``required`` columns missing from ``df``, ignoring case."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in dict.fromkeys(required) if name.lower() not in present]
    if missing:
        raise ValueError(f"the input lacks these columns: {', '.join(missing)}")
