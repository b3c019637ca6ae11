"""Data quality queries for nulls, category levels, rule violations and clock times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.analysis.quality import clock_digit_arrays, parse_clock_columns
from flightlab.operators import profiling
from flightlab.plans.audit import audit_flights
from flightlab.queries.sql_parts import valid_time_sql
from flightlab.schema import CLOCK_COLUMNS, CODE_COLUMNS, FLIGHT_COLUMNS, HISTORY_SCHEMA
from flightlab.sources.scratch import new_scratch_path
from flightlab.sources.tables import read_flights


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of nulls in each column."""
    return profiling.null_profile(read_flights(spark, data_dir))


NULL_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, n_rows - count({name}) AS n_missing,
           n_missing / nullif(n_rows, 0) AS missing_share
    FROM flights
    """ for name in HISTORY_SCHEMA.names)


def null_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a null indicator per column for each flight: 1 if null, otherwise 0."""
    return profiling.null_indicators(read_flights(spark, data_dir), keep=["flight_id"])


NULL_INDICATORS_SQL = f"""
SELECT flight_id, {", ".join(f"({name} IS NULL)::INT AS {name}" for name in FLIGHT_COLUMNS)}
FROM flights
"""


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights for each combination of null columns."""
    patterns = profiling.null_patterns(read_flights(spark, data_dir))
    return patterns.withColumnRenamed("n_rows", "n_flights")


_NAMES_IF_NULL = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)" for name in HISTORY_SCHEMA.names
)

NULL_PATTERNS_SQL = f"""
SELECT concat_ws(',', {_NAMES_IF_NULL}) AS missing_columns,
       list_count([{_NAMES_IF_NULL}])::INT AS n_columns, count(*) AS n_flights,
       count(*) / (SELECT count(*) FROM flights) AS share
FROM flights GROUP BY 1, 2
"""


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the distinct carriers, airports and states by sort order and by first appearance."""
    return profiling.category_levels(
        read_flights(spark, data_dir), CODE_COLUMNS, "flight_id"
    )


CATEGORY_LEVELS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {name} AS level,
           (row_number() OVER (ORDER BY {name}))::INT AS level_code,
           (row_number() OVER (ORDER BY min(flight_id)))::INT AS appearance_rank
    FROM flights WHERE {name} IS NOT NULL GROUP BY {name}
    """ for name in CODE_COLUMNS)


def flight_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights that violate each data quality rule and write the failing rows."""
    return audit_flights(
        read_flights(spark, data_dir), new_scratch_path(spark, "violations")
    )


# Each entry is (rule name, space-separated required columns, predicate that must hold).
_RULES = (
    (
        "calendar",
        "fl_date",
        "[year, month, day_of_month, day_of_week]"
        " = [year(fl_date), month(fl_date), day(fl_date), isodow(fl_date)]",
    ),
    (
        "dep_delay_new",
        "dep_delay dep_delay_new",
        "dep_delay_new = greatest(0, dep_delay)",
    ),
    (
        "arr_delay_new",
        "arr_delay arr_delay_new",
        "arr_delay_new = greatest(0, arr_delay)",
    ),
    ("dep_del15", "dep_delay dep_del15", "dep_del15 = if(dep_delay >= 15, 1, 0)"),
    (
        "distance_group",
        "distance distance_group",
        "distance_group = least(11, floor(distance / 250) + 1)",
    ),
    (
        "elapsed_time",
        "actual_elapsed_time crs_elapsed_time arr_delay dep_delay",
        "actual_elapsed_time::BIGINT + dep_delay = crs_elapsed_time::BIGINT + arr_delay",
    ),
    (
        "air_time",
        "air_time actual_elapsed_time",
        "air_time BETWEEN 1 AND actual_elapsed_time",
    ),
    *((name, name, f"{valid_time_sql(name)} IS NOT NULL") for name in CLOCK_COLUMNS),
)

FLIGHT_RULE_VIOLATIONS_SQL = " UNION ALL ".join(f"""
    SELECT '{rule}' AS rule, count(*) AS n_checked, count(*) FILTER (NOT ({predicate})) AS n_violations
    FROM flights WHERE {" AND ".join(f"{name} IS NOT NULL" for name in required_cols.split())}
    """ for rule, required_cols, predicate in _RULES)


def clock_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each flight's three clock times into ``HH:MM``, seconds since midnight and hour."""
    return parse_clock_columns(read_flights(spark, data_dir))


_CLOCK_PARTS = ", ".join(f"""
    printf('%02d:%02d', {name} // 100, {name} % 100) AS {name}_clock,
    {name} // 100 * 3600 + {name} % 100 * 60 AS {name}_seconds, {name} // 100 AS {name}_hour
    """ for name in ("crs_dep", "crs_arr", "arr"))

CLOCK_TIME_PARTS_SQL = f"""
SELECT flight_id, {_CLOCK_PARTS}
FROM (
    SELECT flight_id, {valid_time_sql("crs_dep_time")} AS crs_dep,
           {valid_time_sql("crs_arr_time")} AS crs_arr, {valid_time_sql("arr_time")} AS arr
    FROM flights
)
"""


def clock_time_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each flight's scheduled arrival time into four digit columns."""
    digit_cols = [F.col("digits")[i].alias(f"digit_{i + 1}") for i in range(4)]
    return clock_digit_arrays(read_flights(spark, data_dir)).select(
        "flight_id", *digit_cols
    )


CLOCK_TIME_DIGITS_SQL = f"""
SELECT flight_id, (t // 1000)::TEXT AS digit_1, (t // 100 % 10)::TEXT AS digit_2,
       (t // 10 % 10)::TEXT AS digit_3, (t % 10)::TEXT AS digit_4
FROM (SELECT flight_id, {valid_time_sql("crs_arr_time")} AS t FROM flights)
"""
