"""Feature sets and training data preparation for the arrival-delay models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flightlab.operators.cleaning import (
    drop_arrival_outliers,
    drop_incomplete_rows,
    select_unique_columns,
)
from flightlab.operators.features import (
    DERIVED_FEATURES,
    NUMERIC_SCHEDULE,
    WEEKDAY_INDICATORS,
    derive_features,
    with_scheduled_duration,
)
from flightlab.operators.sampling import ROW_KEY
from flightlab.schema import require_columns

LABEL = "arr_delay"

# Candidate predictors identified by exploratory analysis.
CANDIDATE_FEATURES = (
    "dep_delay",
    "distance_group",
    "distance",
    "crs_elapsed_time",
    "crs_dep_time",
)
CANDIDATE_CATEGORIES = ("origin", "dest", "unique_carrier")

# Features used for hyperparameter tuning.
TUNING_FEATURES = (
    "dep_delay",
    "year",
    *WEEKDAY_INDICATORS,
    "dep_delay_sq",
    "dep_delay_cube",
    "crs_dep_time",
    "distance",
    "dep_delay_distance",
    "dep_delay_elapsed_time",
    "dep_delay_air_time",
    "diverted",
)
TUNING_FORMULA = f"{LABEL} ~ {' + '.join(TUNING_FEATURES)}"
CANDIDATE_FORMULA = f"{LABEL} ~ {' + '.join(CANDIDATE_FEATURES + CANDIDATE_CATEGORIES)}"

# Features of the final model. None of them depends on the flight's arrival times.
FINAL_FEATURES = (
    "dep_delay",
    *WEEKDAY_INDICATORS,
    "year",
    "month",
    "dep_delay_cube",
    "dep_delay_sq",
    "crs_dep_time",
    "dep_delay_distance",
    "dep_delay_elapsed_time",
    "diverted",
    "dep_del15",
)

# Numeric features that are screened against the label.
SCREENED_FEATURES = (
    *sorted({*TUNING_FEATURES, *FINAL_FEATURES} - set(WEEKDAY_INDICATORS)),
    "dep_delay_quar",
    "dep_delay_new_log",
)


def labelled_flights(flights: DataFrame, features: Sequence[str]) -> DataFrame:
    """Drop arrival outliers and derive the requested features."""
    flights = with_scheduled_duration(flights)
    require_columns(
        flights, [LABEL, *(name for name in features if name not in DERIVED_FEATURES)]
    )
    return derive_features(drop_arrival_outliers(flights), features)


def select_complete_rows(
    flights: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select key, label, feature and ``keep`` columns of labelled flights with all features set."""
    complete_df = drop_incomplete_rows(labelled_flights(flights, features), features)
    return select_unique_columns(complete_df, (*ROW_KEY, LABEL, *features, *keep))


def select_tuning_rows(
    flights: DataFrame, features: Sequence[str] = TUNING_FEATURES
) -> DataFrame:
    """Select the complete rows that also have ``dep_del15``, which the final model requires."""
    return select_complete_rows(flights, (*features, "dep_del15"))


def preparation_sql(features: Sequence[str]) -> str:
    """Build the SQL that derives ``features`` from raw flights, for a pipeline's first stage."""
    source = "__THIS__"
    schedule_cols = [name for name in NUMERIC_SCHEDULE if name in features]
    if schedule_cols:
        numeric_exprs = ", ".join(
            f"{NUMERIC_SCHEDULE[name]} AS {name}" for name in schedule_cols
        )
        source = f"(SELECT * EXCEPT ({', '.join(schedule_cols)}), {numeric_exprs} FROM {source})"
    derived_exprs = [
        f"{sql} AS {name}" for name, sql in DERIVED_FEATURES.items() if name in features
    ]
    return f"SELECT {', '.join(['*', *derived_exprs])} FROM {source}"
