"""Single-pass data quality checks for loaded flights and raw extract lines.

Both checks group rows by validation result, adding the row identifier to the grouping key only
for invalid rows. Valid rows are therefore pre-aggregated before the shuffle, and one small result
provides both the counts and the invalid records.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab.functions.clock import (
    clock_digit_array,
    clock_hour,
    clock_seconds,
    clock_text,
    clock_time,
)
from flightlab.operators.reshape import stack_aggregates
from flightlab.schema import CLOCK_COLUMNS
from flightlab.sources.csv_records import LINE_KINDS, REJECTED_KINDS, classify_lines
from flightlab.sources.scratch import materialize


class CheckResult(NamedTuple):
    """Result of a data quality check: summary counts and the invalid rows or lines."""

    counts: DataFrame
    offenders: DataFrame


def flight_rules() -> dict[str, Column]:
    """Return a predicate per rule: true if a flight passes, null if a required column is null."""

    def build_rule(predicate: str, *required_cols: str) -> Column:
        return F.when(
            F.expr(" AND ".join(f"{name} IS NOT NULL" for name in required_cols)),
            F.expr(predicate),
        )

    return {
        "calendar": build_rule(
            "year = year(fl_date) AND month = month(fl_date) AND day_of_month = day(fl_date)"
            " AND day_of_week = weekday(fl_date) + 1",
            *("fl_date", "year", "month", "day_of_month", "day_of_week"),
        ),
        "dep_delay_new": build_rule(
            "dep_delay_new = greatest(dep_delay, 0)", "dep_delay"
        ),
        "arr_delay_new": build_rule(
            "arr_delay_new = greatest(arr_delay, 0)", "arr_delay"
        ),
        "dep_del15": F.expr("dep_del15 = int(dep_delay >= 15)"),
        "distance_group": build_rule(
            "distance_group = least(floor(distance / 250) + 1, 11)", "distance"
        ),
        "elapsed_time": F.expr(
            "bigint(actual_elapsed_time) - crs_elapsed_time = bigint(arr_delay) - dep_delay"
        ),
        "air_time": build_rule(
            "air_time > 0 AND air_time <= actual_elapsed_time", "actual_elapsed_time"
        ),
        **{
            c: F.when(F.col(c).isNotNull(), clock_time(c).isNotNull())
            for c in CLOCK_COLUMNS
        },
    }


def check_rules(flights: DataFrame) -> CheckResult:
    """Return checked and violation counts per rule, plus one row per flight and violated rule."""
    rules = flight_rules()
    rule_results = flights.select(
        "flight_id", *(predicate.alias(name) for name, predicate in rules.items())
    )
    invalid_id = F.when(~F.least(*rules), F.col("flight_id")).alias("flight_id")
    result_counts = materialize(rule_results.groupBy(invalid_id, *rules).count())

    def count_flights_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    aggregates = {
        name: {
            "n_checked": count_flights_where(F.col(name).isNotNull()),
            "n_violations": count_flights_where(~F.col(name)),
        }
        for name in rules
    }
    violations = result_counts.unpivot(
        "flight_id", list(rules), "rule", "holds"
    ).filter(~F.col("holds"))
    return CheckResult(
        stack_aggregates(result_counts, "rule", aggregates), violations.drop("holds")
    )


def audit_lines(lines: DataFrame) -> CheckResult:
    """Return each file's line counts by kind and date range, plus every rejected line."""
    is_rejected = F.col("kind").isin(*REJECTED_KINDS)
    rejected_line_cols = [
        F.when(is_rejected, F.col(name)).alias(name)
        for name in ("line_no", "line_text")
    ]
    line_stats = materialize(
        classify_lines(lines)
        .groupBy("file_name", "kind", *rejected_line_cols)
        .agg(
            F.count("*").alias("n"),
            F.min("fl_date").alias("first"),
            F.max("fl_date").alias("last"),
        )
    )
    count_aliases = {kind: f"n_{kind}" for kind in LINE_KINDS} | {"record": "n_records"}
    kind_counts = [
        F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0)).alias(name)
        for kind, name in count_aliases.items()
    ]
    counts = line_stats.groupBy("file_name").agg(
        F.sum("n").alias("n_lines"),
        *kind_counts,
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )
    rejected_lines = line_stats.filter(is_rejected).withColumnRenamed("kind", "reason")
    return CheckResult(
        counts, rejected_lines.select("file_name", "line_no", "reason", "line_text")
    )


def parse_clock_columns(flights: DataFrame) -> DataFrame:
    """Parse each clock column into ``HH:MM``, seconds since midnight and hour; null if invalid."""
    times = flights.select(
        "flight_id", *(clock_time(name).alias(name) for name in CLOCK_COLUMNS)
    )
    converters = {"clock": clock_text, "seconds": clock_seconds, "hour": clock_hour}
    parsed_cols = [
        convert(F.col(name)).alias(name.replace("time", suffix))
        for name in CLOCK_COLUMNS
        for suffix, convert in converters.items()
    ]
    return times.select("flight_id", *parsed_cols)


def clock_digit_arrays(flights: DataFrame, column: str = "crs_arr_time") -> DataFrame:
    """Split each flight's clock time into a ``digits`` array, which is null for invalid times."""
    return flights.select(
        "flight_id", clock_digit_array(clock_time(column)).alias("digits")
    )
