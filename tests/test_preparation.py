"""Test clock time parsing, cleaning, features and missing values on hand-written edge cases."""

import math
from decimal import Decimal

import pytest
from pyspark.ml.feature import Bucketizer, OneHotEncoder
from pyspark.sql import functions as F

from flightlab.analysis.delays import with_time_of_day
from flightlab.analysis.quality import parse_clock_columns
from flightlab.functions.clock import clock_digits, clock_time, hour_bucket
from flightlab.operators import cleaning, profiling
from flightlab.operators.features import WEEKDAY_INDICATORS, build_model_table
from flightlab.plans.audit import audit_flights
from tests.support import assert_same_rows, create_flights_df, collect_sorted_rows

CLOCK_TIME_CASES = {
    "0000": (0, "morning", "00:00", 0, 0),
    "0059": (1, "morning", "00:59", 3540, 0),
    " 905 ": (9, "morning", "09:05", 32700, 9),
    "1159": (12, "morning", "11:59", 43140, 11),
    "1200": (12, "afternoon", "12:00", 43200, 12),
    "1700": (17, "night", "17:00", 61200, 17),
    "2400": (24, "night", "24:00", 86400, 24),
    "1275": (13, "afternoon", None, None, None),
    "2401": (None, "night", None, None, None),
    **dict.fromkeys(
        [None, "", "NA", "9:05", "-905", "00905", "\t905", "９０５"], (None,) * 5
    ),
}


def test_parses_clock_time_strings(spark):
    flights = create_flights_df(
        spark, [{"crs_dep_time": text} for text in CLOCK_TIME_CASES]
    )
    parsed_df = with_time_of_day(flights).join(
        parse_clock_columns(flights), "flight_id"
    )
    columns = (
        "hour_bucket",
        "time_of_day",
        "crs_dep_clock",
        "crs_dep_seconds",
        "crs_dep_hour",
    )
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(parsed_df, "crs_dep_time", *columns)
    } == CLOCK_TIME_CASES


def test_clock_time_accepts_only_valid_hhmm_values(spark):
    time_strings = sorted(
        {str(n).zfill(width) for n in range(10_000) for width in range(1, 5)}
    )
    times_df = spark.createDataFrame(time_strings, "string")
    digits_df = times_df.select("value", clock_digits(clock_time("value")))
    assert dict(digits_df.dropna().collect()) == {
        text: text.zfill(4)
        for text in time_strings
        if int(text) <= 2400 and int(text) % 100 < 60
    }


def test_hour_buckets_match_bucketizer(spark):
    times = spark.range(2401).select(F.col("id").cast("double").alias("time"))
    splits = [0, *range(59, 2400, 100), 2400]
    buckets = Bucketizer(splits=splits, inputCol="time", outputCol="bucket").transform(
        times
    )
    assert buckets.filter(~hour_bucket("time").eqNullSafe(F.col("bucket"))).isEmpty()


def test_weekday_indicators_match_one_hot_encoder(spark):
    df = build_model_table(
        create_flights_df(spark, [{"day_of_week": day} for day in range(1, 8)])
    )
    encoded_df = (
        OneHotEncoder(inputCol="day_of_week", outputCol="slots").fit(df).transform(df)
    )
    for row in encoded_df.collect():
        assert [
            row[name] for name in WEEKDAY_INDICATORS
        ] == row.slots.toArray().tolist()


def test_delay_features_at_boundary_values(spark):
    delays = (-5, 0, 1, 38, 39, None)
    df = build_model_table(
        create_flights_df(spark, [{"dep_delay": d, "arr_delay": d} for d in delays])
    )
    flags = collect_sorted_rows(
        df, "arr_delay", "dep_late_flag", "dep_early_flag", "dep_early"
    )
    assert flags == [(-5, 0, 1, 5), (0, 0, 1, None), (1, 1, 0, None), (38, 1, 0, None)]
    assert_same_rows(
        collect_sorted_rows(df, "log_arr_early"), [(math.log(6),), *[(None,)] * 3]
    )


def test_polynomial_features_avoid_overflow_and_propagate_nulls(spark):
    df = build_model_table(
        create_flights_df(spark, [{"dep_delay": 216}, {"dep_delay": None}])
    )
    assert collect_sorted_rows(df, "dep_late_flag", "dep_delay_quar") == [
        (1, 216.0**4),
        (None, None),
    ]


def test_build_model_table_reports_missing_columns(spark):
    with pytest.raises(ValueError, match="air_time, crs_elapsed_time"):
        build_model_table(
            create_flights_df(spark, [{}]).drop("crs_elapsed_time", "air_time")
        )


def test_cast_fractional_to_int_handles_all_fractional_types(spark):
    rows = [
        (2.75, -2.75, Decimal("-0.5"), 2**40, "1.5"),
        (math.nan, math.inf, Decimal(2**31), 1, ""),
    ]
    schema = "`a.b` double, f float, d decimal(20, 1), l bigint, s string"
    cast_df = cleaning.cast_fractional_to_int(spark.createDataFrame(rows, schema))
    assert [dtype for _, dtype in cast_df.dtypes] == [
        "int",
        "int",
        "int",
        "bigint",
        "string",
    ]
    assert collect_sorted_rows(cast_df) == [
        (2, -2, 0, 2**40, "1.5"),
        (None, None, None, 1, ""),
    ]
    assert collect_sorted_rows(
        cleaning.cast_fractional_to_int(cast_df)
    ) == collect_sorted_rows(cast_df)


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame(
        [(1.0, "NA"), (math.nan, ""), (None, None)], "x double, s string"
    )
    assert collect_sorted_rows(cleaning.drop_incomplete_rows(df, ["x", "s", "x"])) == [
        (1.0, "NA")
    ]
    profile = profiling.null_profile(df)
    assert collect_sorted_rows(profile, "column_name", "n_missing") == [
        ("s", 1),
        ("x", 2),
    ]


def test_null_patterns_on_wide_table(spark):
    columns = [F.nullif(F.col("id"), F.lit(n % 63)).alias(f"c{n}") for n in range(130)]
    patterns = profiling.null_patterns(spark.range(0, 200, 62).select(*columns))
    assert collect_sorted_rows(patterns) == [
        ("", 0, 2, 0.5),
        ("c0,c63,c126", 3, 1, 0.25),
        ("c62,c125", 2, 1, 0.25),
    ]


def test_audit_writes_each_rule_violation_with_flight_id(spark, tmp_path):
    overrides = [
        {},
        {"day_of_week": 2, "arr_time": "1275"},
        {"air_time": 0},
        {"dep_delay": None},
    ]
    audit_flights(create_flights_df(spark, overrides), str(tmp_path / "violations"))
    violations = spark.read.parquet(str(tmp_path / "violations"))
    assert collect_sorted_rows(violations) == [
        (2, "arr_time"),
        (2, "calendar"),
        (3, "air_time"),
    ]
