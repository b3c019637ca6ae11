"""Flight volume queries."""

from pyspark.sql import DataFrame, SparkSession

from flightlab.analysis import traffic
from flightlab.sources.tables import read_flights, run_sql


def sql_carrier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null carrier values and total rows per carrier, using Spark SQL on ``air``."""
    return run_sql(
        read_flights(spark, data_dir),
        """
        SELECT unique_carrier, count(unique_carrier) AS n_with_carrier, count(*) AS n_flights
        FROM AIR GROUP BY unique_carrier
        """,
    )


SQL_CARRIER_COUNTS_SQL = """
SELECT unique_carrier, count(unique_carrier) AS n_with_carrier, count(*) AS n_flights
FROM flights GROUP BY ALL
"""


def calendar_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights by year, by month, by day of month and by day of week."""
    return traffic.calendar_counts(read_flights(spark, data_dir))


CALENDAR_FLIGHT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{dimension}' AS dimension, {dimension} AS level, count(*) AS n_flights FROM flights GROUP BY 2"
    for dimension in ("year", "month", "day_of_month", "day_of_week")
)


def place_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights by origin, by destination and by origin state."""
    return traffic.place_counts(read_flights(spark, data_dir))


PLACE_FLIGHT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{dimension}' AS dimension, {dimension} AS code, count(*) AS n_flights FROM flights GROUP BY ALL"
    for dimension in ("origin", "dest", "origin_state_abr")
)


def top_carrier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five carriers by flight count with their cumulative share of all flights."""
    return traffic.top_carrier_share(read_flights(spark, data_dir))


TOP_CARRIER_SHARE_SQL = """
SELECT (row_number() OVER by_size)::INT AS position, unique_carrier, n_flights,
       (sum(n_flights) OVER by_size)::BIGINT AS running_flights,
       running_flights / (SELECT count(*) FROM flights) AS running_share
FROM (SELECT unique_carrier, count(*) AS n_flights FROM flights GROUP BY ALL)
WHERE unique_carrier IS NOT NULL
WINDOW by_size AS (ORDER BY n_flights DESC, unique_carrier)
QUALIFY position <= 5
"""


def busiest_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 origin airports by flight count."""
    return traffic.top_k_by_flight_count(read_flights(spark, data_dir), "origin")


BUSIEST_ORIGINS_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, origin))::INT AS position, origin,
       count(*) AS n_flights
FROM flights GROUP BY origin QUALIFY position <= 50
"""


def airport_volume_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median flight count per origin and per destination."""
    return traffic.airport_volume_stats(read_flights(spark, data_dir))


AIRPORT_VOLUME_STATS_SQL = " UNION ALL ".join(f"""
    SELECT '{side}' AS side, count(*) AS n_airports, avg(n) AS mean_flights,
           median(n) AS median_flights
    FROM (SELECT count(*) AS n FROM flights GROUP BY {side})
    """ for side in ("origin", "dest"))


def airport_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's flight counts and delay metrics as origin and as destination."""
    return traffic.airport_scorecard(read_flights(spark, data_dir))


AIRPORT_SCORECARD_SQL = """
WITH departures AS (
    SELECT origin AS airport, count(*) AS n, avg(dep_delay_new) AS mean_dep_delay_new,
           count(*) FILTER (dep_delay > 0) / count(*) AS left_late_rate
    FROM flights GROUP BY ALL
), arrivals AS (
    SELECT dest AS airport, count(*) AS n, avg(arr_delay_new) AS mean_arr_delay_new,
           count(*) FILTER (arr_delay > 0) / count(*) AS arrived_late_rate
    FROM flights GROUP BY ALL
)
SELECT airport, coalesce(departures.n, 0) AS n_departures, mean_dep_delay_new, left_late_rate,
       coalesce(arrivals.n, 0) AS n_arrivals, mean_arr_delay_new, arrived_late_rate
FROM departures FULL JOIN arrivals USING (airport)
"""
