"""Feature engineering for the delay models.

Features are defined as SQL strings so that a saved model can store the exact expressions it was
trained with and apply them to new flights.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.functions.clock import clock_number_sql, hour_bucket_sql, time_of_day_sql
from flightlab.operators.cleaning import ARRIVAL_CUTOFF, drop_arrival_outliers
from flightlab.operators.sampling import ROW_KEY
from flightlab.schema import require_columns

# Source columns that are converted to numeric values before features are derived from them.
# Clock times that are already doubles are left unchanged.
NUMERIC_SCHEDULE = {
    **{
        name: f"if(typeof({name}) = 'double', try_cast({name} AS DOUBLE), {clock_number_sql(name)})"
        for name in ("crs_dep_time", "crs_arr_time")
    },
    "crs_elapsed_time": "double(crs_elapsed_time)",
}

# Weekdays run from 1 to 7, so dow_0 is never set and Sunday is the reference level.
WEEKDAY_INDICATORS = tuple(f"dow_{day}" for day in range(7))

DERIVED_FEATURES = {
    "arr_late_flag": "int(arr_delay_new > 0)",
    "arr_early_flag": "int(arr_delay <= 0)",
    "dep_late_flag": "int(dep_delay > 0)",
    "dep_early_flag": "int(dep_delay <= 0)",
    "dep_early": "if(dep_delay < 0, try_subtract(0, dep_delay), NULL)",
    "arr_early": "if(arr_delay < 0, try_subtract(0, arr_delay), NULL)",
    "crs_dep_bucket_hour": f"double({hour_bucket_sql('crs_dep_time')})",
    "crs_dep_bucket_tod": time_of_day_sql("crs_dep_time"),
    "log_arr_early": "if(arr_delay < 0, log1p(-double(arr_delay)), NULL)",
    "log_dep_early": "if(dep_delay < 0, log1p(-double(dep_delay)), NULL)",
    "dep_delay_new_log": "if(dep_delay_new >= 0, log1p(dep_delay_new), NULL)",
    "arr_delay_new_log": "if(arr_delay_new >= 0, log1p(arr_delay_new), NULL)",
    "dep_delay_sq": "double(dep_delay) * dep_delay",
    "dep_delay_cube": "double(dep_delay) * dep_delay * dep_delay",
    "dep_delay_quar": "double(dep_delay) * dep_delay * dep_delay * dep_delay",
    **{
        name: f"double(day_of_week = {day})"
        for day, name in enumerate(WEEKDAY_INDICATORS)
    },
    "dep_delay_distance": "double(dep_delay) * distance",
    "dep_delay_elapsed_time": "double(dep_delay) * crs_elapsed_time",
    # Air time is only known after landing: fine for explaining delays, but leakage in prediction.
    "dep_delay_air_time": "double(dep_delay) * air_time",
    "elapsed_time": "double(crs_elapsed_time)",
}

MODEL_COLUMNS = (
    "year",
    "month",
    "day_of_month",
    "day_of_week",
    "fl_date",
    "unique_carrier",
    "origin",
    "dest",
    "crs_dep_time",
    "dep_delay_new",
    "dep_delay_group",
    "arr_time",
    "arr_delay",
    "arr_delay_new",
    "dep_delay",
    "air_time",
    "distance",
    *DERIVED_FEATURES,
    "diverted",
    "dep_del15",
)

_REQUIRED_COLUMNS = (
    *(c for c in MODEL_COLUMNS if c not in DERIVED_FEATURES),
    "crs_elapsed_time",
)


def cast_schedule_to_double(flights: DataFrame) -> DataFrame:
    """Cast the scheduled time and duration columns, where present, to double."""
    existing_cols = _lowercase_column_names(flights)
    return flights.withColumns(
        {
            name: F.expr(sql)
            for name, sql in NUMERIC_SCHEDULE.items()
            if name in existing_cols
        }
    )


def with_scheduled_duration(flights: DataFrame) -> DataFrame:
    """Restore ``crs_elapsed_time`` on a model table, which stores it as ``elapsed_time``."""
    if _lowercase_column_names(flights) & {"elapsed_time", "crs_elapsed_time"} == {
        "elapsed_time"
    }:
        return flights.withColumn("crs_elapsed_time", F.col("elapsed_time"))
    return flights


def derive_features(
    flights: DataFrame, columns: Sequence[str] = MODEL_COLUMNS
) -> DataFrame:
    """Cast the schedule to double and add any missing ``DERIVED_FEATURES`` listed in ``columns``."""
    missing_features = DERIVED_FEATURES.keys() - _lowercase_column_names(flights)
    feature_exprs = {
        name: F.expr(DERIVED_FEATURES[name])
        for name in columns
        if name in missing_features
    }
    return cast_schedule_to_double(with_scheduled_duration(flights)).withColumns(
        feature_exprs
    )


def build_model_table(
    flights: DataFrame, cutoff: int = ARRIVAL_CUTOFF, key: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Drop arrival outliers, derive features and select the key and ``MODEL_COLUMNS``.

    Both the model jobs and this function accept the result in place of raw flights.
    """
    require_columns(with_scheduled_duration(flights), (*key, *_REQUIRED_COLUMNS))
    return derive_features(drop_arrival_outliers(flights, cutoff)).select(
        *key, *MODEL_COLUMNS
    )


def _lowercase_column_names(df: DataFrame) -> set[str]:
    return {name.lower() for name in df.columns}
