"""Density, histogram, quantile and correlation queries."""

from pyspark.sql import DataFrame, SparkSession

from flightlab.analysis import distributions
from flightlab.analysis.distributions import CORRELATION_COLUMNS
from flightlab.operators import correlation
from flightlab.operators.quantiles import percentile_table
from flightlab.queries.sql_parts import TIME_OF_DAY_SQL, unpivot_measures_sql
from flightlab.sources.tables import read_flights


def _density_sql(source_sql: str, keys: str) -> str:
    """Build SQL for a Gaussian kernel density estimate per group.

    ``source_sql`` must return the grouping ``keys``, a value ``v`` and bounds ``lo`` and ``hi``.
    """
    return f"""
    WITH inside AS (
        SELECT struct_pack({keys}) AS curve, v, lo, hi FROM ({source_sql}) WHERE v BETWEEN lo AND hi
    ), curves AS (
        SELECT curve, lo, hi, count(*) AS n, stddev_samp(v) AS s,
               quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr,
               0.9 * if(iqr = 0, s, least(s, iqr / 1.34)) * pow(n, -0.2) AS bandwidth
        FROM inside GROUP BY curve, lo, hi HAVING min(v) < max(v)
    ), grid AS (
        SELECT *, (lo::DOUBLE * (511 - i) + hi::DOUBLE * i) / 511 AS x
        FROM (SELECT *, unnest(range(512)) AS i FROM curves)
    ), heights AS (
        SELECT curve, i, x, bandwidth, n,
               sum(times * exp(-pow((x - v) / bandwidth, 2) / 2) / (n * bandwidth * sqrt(2 * pi())))
                   AS height
        FROM grid JOIN (SELECT curve, v, count(*) AS times FROM inside GROUP BY ALL) USING (curve)
        GROUP BY ALL
    )
    SELECT curve.*, i::INT AS grid_index, x, if(height < 1e-12, 0, height) AS density, bandwidth, n
    FROM heights
    """


def _bin(value: str, width: int) -> str:
    return f"(floor({value} / {width}) * {width})::BIGINT"


def measure_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate densities of departure delay, distance, scheduled duration and departure time."""
    return distributions.estimate_densities(read_flights(spark, data_dir))


MEASURE_DENSITIES_SQL = _density_sql(
    f"""
    SELECT *, min(v) OVER (PARTITION BY measure) AS lo, max(v) OVER (PARTITION BY measure) AS hi
    FROM ({unpivot_measures_sql("dep_delay", "distance", "crs_elapsed_time", "crs_dep_time")})
    """,
    keys="measure",
)


def densities_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate densities of departure delay, air time and departure time over selected ranges."""
    return distributions.densities_in_range(read_flights(spark, data_dir))


DENSITIES_IN_RANGE_SQL = _density_sql(
    f"""
    SELECT * FROM ({unpivot_measures_sql("dep_delay", "air_time", "crs_dep_time")}) JOIN (
        VALUES ('dep_delay', -10, 120), ('dep_delay', -10, 60), ('dep_delay', -10, 20),
               ('dep_delay', -10, 10), ('dep_delay', 0, 5), ('dep_delay', 1, 5),
               ('air_time', 0, (SELECT max(air_time) FROM flights)), ('crs_dep_time', 700, 1700)
    ) limits(measure, lo, hi) USING (measure)
    """,
    keys="measure, lo, hi",
)


def delay_density_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of departure delays of 1 to 60 minutes by time of day."""
    return distributions.delay_density_by_time_of_day(read_flights(spark, data_dir))


DELAY_DENSITY_BY_TIME_OF_DAY_SQL = _density_sql(
    f"SELECT {TIME_OF_DAY_SQL} AS time_of_day, dep_delay AS v, 1 AS lo, 60 AS hi FROM flights",
    keys="time_of_day",
)


def late_delay_density_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delay density of late departures by month and by day of week."""
    return distributions.late_delay_density_by_calendar(read_flights(spark, data_dir))


LATE_DELAY_DENSITY_BY_CALENDAR_SQL = _density_sql(
    """
    SELECT unnest(['month', 'day_of_week']) AS dimension, unnest([month, day_of_week]) AS level,
           dep_delay_new AS v, 1 AS lo, 60 AS hi
    FROM flights WHERE dep_delay >= 1
    """,
    keys="dimension, level",
)


def arrival_density_by_distance_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of arrival delays of -10 to 50 minutes by distance group."""
    return distributions.arrival_density_by_distance_group(
        read_flights(spark, data_dir)
    )


ARRIVAL_DENSITY_BY_DISTANCE_GROUP_SQL = _density_sql(
    "SELECT distance_group, arr_delay AS v, -10 AS lo, 50 AS hi FROM flights",
    keys="distance_group",
)


def joint_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise 2D histograms of departure delay, arrival delay and distance."""
    return distributions.joint_histograms(read_flights(spark, data_dir))


JOINT_HISTOGRAMS_SQL = f"""
WITH binned AS (
    SELECT distance_group, arr_delay, {_bin("dep_delay", 5)} AS dep, {_bin("arr_delay", 5)} AS arr,
           {_bin("distance", 100)} AS miles
    FROM flights
), points(chart, distance_group, x_from, y_from) AS (
    SELECT 'dep_arr', NULL::INT, dep, arr FROM binned
    UNION ALL SELECT 'dep_distance', NULL, dep, miles FROM binned
    UNION ALL SELECT 'arr_distance', NULL, arr, miles FROM binned
              WHERE arr_delay BETWEEN -10 AND 100
    UNION ALL SELECT 'distance_arr_by_group', distance_group, miles, arr FROM binned
)
SELECT *, count(*) AS n_flights FROM points WHERE x_from + y_from IS NOT NULL GROUP BY ALL
"""


def delay_histograms_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay histograms by distance group, month and time of day."""
    return distributions.delay_histograms_by_group(read_flights(spark, data_dir))


DELAY_HISTOGRAMS_BY_GROUP_SQL = " UNION ALL ".join(
    f"""
    SELECT '{measure}' AS measure, '{dimension}' AS dimension, {level}::VARCHAR AS level,
           {_bin(measure, 5)} AS bin_from, count(*) AS n_flights
    FROM flights WHERE {measure} IS NOT NULL GROUP BY ALL
    """
    for measure, dimension, level in (
        ("dep_delay", "distance_group", "distance_group"),
        ("dep_delay", "month", "month"),
        ("dep_delay", "time_of_day", TIME_OF_DAY_SQL),
        ("arr_delay", "distance_group", "distance_group"),
    )
)


def first_states_delay_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departure delay histograms for the first ten origin states in the flight history."""
    flights = read_flights(spark, data_dir)
    return distributions.delay_histogram_for_page(
        flights, "origin_state_abr", 1, 10, "state_position"
    )


FIRST_STATES_DELAY_SPREAD_SQL = f"""
WITH numbered AS (
    SELECT *, (dense_rank() OVER (ORDER BY first_seen))::INT AS state_position
    FROM (SELECT *, min(flight_id) OVER (PARTITION BY origin_state_abr) AS first_seen FROM flights)
)
SELECT state_position, origin_state_abr, {_bin("dep_delay", 5)} AS bin_from, count(*) AS n_flights
FROM numbered WHERE state_position <= 10 AND dep_delay IS NOT NULL GROUP BY ALL
"""


def column_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median and maximum of departure delay, air time and departure time."""
    return distributions.summarize_measures(read_flights(spark, data_dir))


COLUMN_CENTRES_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS measure, count(v) AS n_values, avg(v) AS mean_value,
           median(v) AS median_value, max(v)::DOUBLE AS max_value
    FROM ({unpivot_measures_sql(name)})
    """ for name in ("dep_delay", "air_time", "crs_dep_time"))


def skewness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skewness of the delay, duration, distance and departure time columns."""
    return distributions.skewness_profile(read_flights(spark, data_dir))


SKEWNESS_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS measure, count(d) AS n_values,
           avg(d * d * d) / pow(nullif(avg(d * d), 0), 1.5) AS skewness
    FROM (SELECT v - avg(v) OVER () AS d FROM ({unpivot_measures_sql(name)}))
    """
    for name in "dep_delay arr_delay air_time distance crs_elapsed_time crs_dep_time".split()
)


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, quartiles and max of arrival delay, for choosing an outlier cutoff."""
    return percentile_table(read_flights(spark, data_dir), "arr_delay")


ARRIVAL_DELAY_QUANTILES_SQL = " UNION ALL ".join(f"""
    SELECT {pct} AS pct, count(arr_delay) AS n, quantile_disc(arr_delay, {pct / 100}) AS arr_delay
    FROM flights
    """ for pct in (0, 25, 50, 75, 100))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of nine numeric columns, excluding rows where any is null."""
    return correlation.correlation_matrix(
        read_flights(spark, data_dir), CORRELATION_COLUMNS
    )


_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in CORRELATION_COLUMNS)

CORRELATION_MATRIX_SQL = f"WITH complete AS (FROM flights WHERE {_COMPLETE})" + " UNION ALL ".join(
    f"""
    SELECT '{col_a}' AS col_a, '{col_b}' AS col_b, count(*) AS n_rows,
           nullif(corr({col_a}, {col_b}), 'NaN'::DOUBLE) AS correlation
    FROM complete
    """ for col_a in CORRELATION_COLUMNS for col_b in CORRELATION_COLUMNS
)


def correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of the nine columns, rank the others by absolute correlation with it."""
    return correlation.rank_correlations(correlation_matrix(spark, data_dir))


CORRELATION_RANKING_SQL = f"""
SELECT col_a AS column_name, col_b AS partner, correlation,
       (row_number() OVER (
           PARTITION BY col_a ORDER BY round(abs(correlation), 9) DESC NULLS LAST, col_b
       ))::INT AS position
FROM ({CORRELATION_MATRIX_SQL}) WHERE col_a <> col_b
"""


def correlation_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix, reordered so that correlated columns are adjacent."""
    return correlation.ordered_correlation_matrix(
        read_flights(spark, data_dir), CORRELATION_COLUMNS
    )
