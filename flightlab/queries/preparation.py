"""Cleaning, sampling and feature engineering queries that prepare flights for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.analysis.traffic import traffic_by_fold
from flightlab.ml import inputs
from flightlab.ml.formula import apply_formula
from flightlab.ml.imputation import fit_median_imputer
from flightlab.operators import cleaning, features, sampling
from flightlab.operators.correlation import label_correlations
from flightlab.queries.sql_parts import (
    DEPARTURE_TIME_SQL,
    HOUR_BUCKET_SQL,
    INT_REPORTS_SQL,
    TIME_OF_DAY_SQL,
    clock_to_number_sql,
)
from flightlab.sources.outputs import store
from flightlab.sources.scratch import new_scratch_path
from flightlab.sources.tables import read_flights, read_reports

IMPUTED_PREDICTORS = ("dep_delay", "crs_elapsed_time")


def narrow_to_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight reports with every fractional column truncated to an integer."""
    return cleaning.cast_fractional_to_int(read_reports(spark, data_dir))


NARROW_TO_INTEGER_SQL = INT_REPORTS_SQL


def cast_schedule_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each flight's scheduled departure time, arrival time and duration to double."""
    numeric_df = features.cast_schedule_to_double(read_flights(spark, data_dir))
    return numeric_df.select("flight_id", *features.NUMERIC_SCHEDULE)


CAST_SCHEDULE_TIMES_SQL = f"""
SELECT flight_id, {DEPARTURE_TIME_SQL}::DOUBLE AS crs_dep_time,
       {clock_to_number_sql("crs_arr_time")}::DOUBLE AS crs_arr_time,
       crs_elapsed_time::DOUBLE AS crs_elapsed_time
FROM flights
"""


def iqr_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights whose arrival delay is at most twice the column's interquartile range."""
    filtered_df = cleaning.drop_iqr_outliers(read_flights(spark, data_dir), "arr_delay")
    return filtered_df.select("flight_id", "arr_delay", "cutoff")


IQR_OUTLIER_FILTER_SQL = """
SELECT flight_id, arr_delay, (
    SELECT 2 * (quantile_disc(arr_delay, 0.75)::BIGINT - quantile_disc(arr_delay, 0.25))
    FROM flights
) AS cutoff
FROM flights WHERE arr_delay <= cutoff
"""


def impute_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null departure delays and scheduled durations with medians, and save the imputer."""
    flights = read_flights(spark, data_dir)
    imputer = fit_median_imputer(flights, IMPUTED_PREDICTORS)
    imputer.save(new_scratch_path(spark, "imputer"))
    indicator_cols = [f"{name}_missing" for name in IMPUTED_PREDICTORS]
    return imputer.transform(flights).select(
        "flight_id", *IMPUTED_PREDICTORS, *indicator_cols
    )


IMPUTE_PREDICTORS_SQL = """
SELECT flight_id,
       coalesce(f.dep_delay, (SELECT median(dep_delay) FROM flights)) AS dep_delay,
       coalesce(f.crs_elapsed_time, (SELECT median(crs_elapsed_time) FROM flights))
           AS crs_elapsed_time,
       f.dep_delay IS NULL AS dep_delay_missing,
       f.crs_elapsed_time IS NULL AS crs_elapsed_time_missing
FROM flights f
"""


def sample_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of exactly 10,000 flights."""
    return sampling.sample_rows(read_flights(spark, data_dir))


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each flight to training or validation using a reproducible 75/25 split."""
    return sampling.assign_split(read_flights(spark, data_dir)).select(
        "flight_id", "split"
    )


def kfold_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight count and total miles for each of five folds and its training set."""
    return traffic_by_fold(read_flights(spark, data_dir))


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the feature table used to train the delay models."""
    features_df = features.build_model_table(read_flights(spark, data_dir))
    return store(features_df, new_scratch_path(spark, "model-table"))


MODEL_TABLE_SQL = f"""
SELECT flight_id, year, month, day_of_month, day_of_week, fl_date, unique_carrier, origin, dest,
       {DEPARTURE_TIME_SQL}::DOUBLE AS crs_dep_time, dep_delay_new, dep_delay_group, arr_time, arr_delay,
       arr_delay_new, dep_delay, air_time, distance,
       (arr_delay_new > 0)::INT AS arr_late_flag, (arr_delay <= 0)::INT AS arr_early_flag,
       (dep_delay > 0)::INT AS dep_late_flag, (dep_delay <= 0)::INT AS dep_early_flag,
       CASE WHEN dep_delay < 0 THEN try_cast(-dep_delay::BIGINT AS INT) END AS dep_early,
       CASE WHEN arr_delay < 0 THEN try_cast(-arr_delay::BIGINT AS INT) END AS arr_early,
       {HOUR_BUCKET_SQL}::DOUBLE AS crs_dep_bucket_hour, {TIME_OF_DAY_SQL} AS crs_dep_bucket_tod,
       CASE WHEN arr_delay < 0 THEN ln(1 - arr_delay::DOUBLE) END AS log_arr_early,
       CASE WHEN dep_delay < 0 THEN ln(1 - dep_delay::DOUBLE) END AS log_dep_early,
       CASE WHEN dep_delay_new >= 0 THEN ln(dep_delay_new::DOUBLE + 1) END AS dep_delay_new_log,
       CASE WHEN arr_delay_new >= 0 THEN ln(arr_delay_new::DOUBLE + 1) END AS arr_delay_new_log,
       pow(dep_delay, 2) AS dep_delay_sq, pow(dep_delay, 3) AS dep_delay_cube,
       pow(dep_delay, 4) AS dep_delay_quar,
       {", ".join(f"(day_of_week = {day})::DOUBLE AS dow_{day}" for day in range(7))},
       dep_delay::DOUBLE * distance AS dep_delay_distance,
       dep_delay::DOUBLE * crs_elapsed_time AS dep_delay_elapsed_time,
       dep_delay::DOUBLE * air_time AS dep_delay_air_time,
       crs_elapsed_time::DOUBLE AS elapsed_time, diverted, dep_del15
FROM flights WHERE arr_delay < 39
"""


def feature_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric feature's correlation with arrival delay, excluding outliers."""
    labelled_df = inputs.labelled_flights(
        read_flights(spark, data_dir), inputs.SCREENED_FEATURES
    )
    return label_correlations(labelled_df, inputs.LABEL, inputs.SCREENED_FEATURES)


FEATURE_LABEL_CORRELATIONS_SQL = f"WITH features AS ({MODEL_TABLE_SQL})" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature, count({name}) AS n_rows,
           nullif(corr({name}, arr_delay), 'NaN'::DOUBLE) AS correlation
    FROM features
    """ for name in inputs.SCREENED_FEATURES
)


def formula_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuning formula's label and feature vector, with one column per vector slot."""
    tuning_df = inputs.select_tuning_rows(read_flights(spark, data_dir))
    encoded_df, encoding = apply_formula(tuning_df, inputs.TUNING_FORMULA)
    return encoding.slot_columns(encoded_df, "flight_id", "label")


FORMULA_FEATURES_SQL = f"""
FROM (
    SELECT flight_id, arr_delay::DOUBLE AS label,
           {", ".join(f"{name}::DOUBLE AS {name}" for name in inputs.TUNING_FEATURES)}
    FROM ({MODEL_TABLE_SQL}) WHERE dep_del15 IS NOT NULL
)
WHERE COLUMNS(*) IS NOT NULL
"""


def categorical_formula_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot indices of each flight's airports and carrier in the candidate vector."""
    labelled_df = inputs.labelled_flights(
        read_flights(spark, data_dir), inputs.CANDIDATE_FEATURES
    )
    encoded_df, encoding = apply_formula(labelled_df, inputs.CANDIDATE_FORMULA)
    return encoded_df.select(
        "flight_id",
        "label",
        encoding.set_slot("origin").alias("origin_slot"),
        encoding.set_slot("dest").alias("dest_slot"),
        encoding.set_slot("unique_carrier").alias("carrier_slot"),
        F.lit(len(encoding.slot_names)).alias("n_slots"),
    )


_LEVELS = ", ".join(f"""{name}_levels AS (
        SELECT {name}, nullif(row_number() OVER (ORDER BY count(*) DESC, {name}), count(*) OVER ())
                   - 1 AS {name}_index,
               count(*) OVER () - 1 AS {name}_width
        FROM complete GROUP BY {name}
    )""" for name in ("origin", "dest", "carrier"))

CATEGORICAL_FORMULA_FEATURES_SQL = f"""
WITH complete AS (
    FROM (
        SELECT flight_id, arr_delay, dep_delay, distance_group, distance, crs_elapsed_time,
               {DEPARTURE_TIME_SQL} AS departure, origin, dest, unique_carrier AS carrier
        FROM flights WHERE arr_delay < 39
    )
    WHERE COLUMNS(*) IS NOT NULL
), {_LEVELS}
SELECT flight_id, arr_delay::DOUBLE AS label, (5 + origin_index)::INT AS origin_slot,
       (5 + origin_width + dest_index)::INT AS dest_slot,
       (5 + origin_width + dest_width + carrier_index)::INT AS carrier_slot,
       (5 + origin_width + dest_width + carrier_width)::INT AS n_slots
FROM complete
JOIN origin_levels USING (origin) JOIN dest_levels USING (dest) JOIN carrier_levels USING (carrier)
"""
