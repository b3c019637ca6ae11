"""Queries for delay trends over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flightlab.analysis import trends
from flightlab.queries.sql_parts import ARRIVAL_HOUR_SQL, EXTRACT_LINES_CTE, RECORDS_CTE
from flightlab.sources.csv_lines import read_lines
from flightlab.sources.csv_records import parse_flights_for_day
from flightlab.sources.tables import read_flights, table_path

FIRST_DAY = date(2000, 1, 1)


def yearly_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean departure and arrival delays per year."""
    return trends.yearly_trend(read_flights(spark, data_dir))


YEARLY_DELAY_TREND_SQL = """
SELECT year, count(*) AS n_flights, avg(dep_delay) AS mean_dep_delay,
       avg(dep_delay_new) AS mean_dep_delay_new, avg(arr_delay_new) AS mean_arr_delay_new,
       avg(arr_delay) AS mean_arr_delay
FROM flights GROUP BY year
"""


def monthly_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean delays per calendar month across all years, to show seasonality."""
    return trends.monthly_trend(read_flights(spark, data_dir))


MONTHLY_DELAY_TREND_SQL = """
SELECT month, count(*) AS n_flights, avg(dep_delay) AS mean_dep_delay,
       avg(arr_delay) AS mean_arr_delay
FROM flights GROUP BY month
"""


def hourly_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean arrival delay per day and scheduled hour, with the next hour's mean."""
    return trends.hourly_profile(read_flights(spark, data_dir)).drop("position")


_HOURS = f"fl_date, {ARRIVAL_HOUR_SQL} AS arr_hour, count(*) AS n_flights, avg(arr_delay) AS mean_arr_delay"
_NEXT_MEAN = "lead(mean_arr_delay) OVER (PARTITION BY fl_date, arr_hour IS NULL ORDER BY arr_hour)"

HOURLY_ARRIVAL_DELAY_SQL = f"""
SELECT *, {_NEXT_MEAN} AS next_mean FROM (SELECT {_HOURS} FROM flights GROUP BY 1, 2)
"""


def first_day_arrival_profile(
    spark: SparkSession, data_dir: str, day: date = FIRST_DAY
) -> DataFrame:
    """Compute the hourly mean arrival delay for one day, directly from the raw extracts."""
    return trends.hourly_profile(_read_extracts_for_day(spark, data_dir, day)).drop(
        "fl_date"
    )


FIRST_DAY_ARRIVAL_PROFILE_SQL = f"""
WITH {EXTRACT_LINES_CTE}, {RECORDS_CTE}
SELECT (row_number() OVER (ORDER BY arr_hour NULLS LAST))::INT AS position, arr_hour, n_flights,
       mean_arr_delay, {_NEXT_MEAN} AS next_mean
FROM (SELECT {_HOURS} FROM records WHERE fl_date = DATE '2000-01-01' GROUP BY 1, 2)
"""


def first_day_carrier_profile(
    spark: SparkSession, data_dir: str, day: date = FIRST_DAY
) -> DataFrame:
    """Compute each carrier's hourly mean arrival delay for one day of the raw extracts."""
    return trends.hourly_profile(
        _read_extracts_for_day(spark, data_dir, day), ["unique_carrier"]
    )


FIRST_DAY_CARRIER_PROFILE_SQL = f"""
WITH {EXTRACT_LINES_CTE}, {RECORDS_CTE}, hours AS (
    SELECT unique_carrier, {_HOURS} FROM records WHERE fl_date = DATE '2000-01-01' GROUP BY 1, 2, 3
)
SELECT unique_carrier,
       (row_number() OVER (PARTITION BY unique_carrier ORDER BY arr_hour NULLS LAST))::INT
           AS position,
       arr_hour, n_flights, mean_arr_delay,
       lead(mean_arr_delay) OVER (PARTITION BY unique_carrier, arr_hour IS NULL ORDER BY arr_hour)
           AS next_mean
FROM hours
"""


def first_day_carrier_trend(
    spark: SparkSession, data_dir: str, day: date = FIRST_DAY, method: str = "loess"
) -> DataFrame:
    """Compute each carrier's smoothed arrival delay for one day of the raw extracts."""
    return trends.carrier_trend(_read_extracts_for_day(spark, data_dir, day), method)


def smoothed_carrier_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each carrier's arrival delay by arrival hour using local regression (LOESS)."""
    return trends.loess_carrier_trend(read_flights(spark, data_dir))


def spline_carrier_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a spline to each carrier's arrival delay by arrival hour, with data-driven smoothing."""
    return trends.spline_carrier_trend(read_flights(spark, data_dir))


def _read_extracts_for_day(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    return parse_flights_for_day(
        read_lines(spark, table_path(data_dir, "extract_lines")), day
    )
