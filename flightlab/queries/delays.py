"""Delay queries by status, carrier, airport, route and time of day."""

from pyspark.sql import DataFrame, SparkSession

from flightlab.analysis import delays
from flightlab.functions.flights import route
from flightlab.plans.explore import write_status_subsets
from flightlab.queries.sql_parts import HOUR_BUCKET_SQL, HUB_LIST_SQL, TIME_OF_DAY_SQL
from flightlab.sources.scratch import new_scratch_path
from flightlab.sources.tables import read_flights

_STATUS_CONDITIONS = {
    "left_late": "dep_delay >= 1",
    "left_on_time": "dep_delay = 0",
    "left_early": "dep_delay <= -1",
    "arrived_late": "arr_delay >= 1",
    "late_both": "dep_delay >= 1 AND arr_delay >= 1",
}
_MEAN_DELAY = "count(dep_delay_new) AS n_values, avg(dep_delay_new) AS mean_delay"
_ROUTE = "origin || '-' || dest AS origin_dest"


def delay_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of flights for each departure and arrival delay status."""
    return delays.status_shares(read_flights(spark, data_dir))


DELAY_STATUS_SHARES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{status}' AS status, count(*) FILTER ({condition}) AS n_flights,
           n_flights / nullif(count(*), 0) AS share
    FROM flights
    """
    for status, condition in dict(
        _STATUS_CONDITIONS, departure_unknown="dep_delay IS NULL"
    ).items()
)


def delay_conditional_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of a late arrival given a late departure, and vice versa."""
    return delays.conditional_rates(read_flights(spark, data_dir))


DELAY_CONDITIONAL_RATES_SQL = """
SELECT count(*) FILTER (dep_delay >= 1) AS n_left_late,
       count(*) FILTER (arr_delay >= 1) AS n_arrived_late,
       count(*) FILTER (dep_delay >= 1 AND arr_delay >= 1) AS n_late_both,
       n_late_both / nullif(n_left_late, 0) AS arrived_late_given_left_late,
       n_late_both / nullif(n_arrived_late, 0) AS left_late_given_arrived_late
FROM flights
"""


def delay_status_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five delay status subsets and return the flights in each."""
    subsets_df = write_status_subsets(
        read_flights(spark, data_dir), new_scratch_path(spark, "subsets")
    )
    columns = (
        "flight_id",
        "fl_date",
        "unique_carrier",
        "origin",
        "dest",
        "dep_delay",
        "arr_delay",
    )
    return subsets_df.select("subset", *columns)


DELAY_STATUS_EXTRACTS_SQL = " UNION ALL ".join(f"""
    SELECT '{status}' AS subset, flight_id, fl_date, unique_carrier, origin, dest, dep_delay,
           arr_delay
    FROM flights WHERE {condition}
    """ for status, condition in _STATUS_CONDITIONS.items())


def mean_delay_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean departure delay per carrier."""
    return delays.compute_mean_delay(read_flights(spark, data_dir), "unique_carrier")


MEAN_DELAY_BY_CARRIER_SQL = (
    f"SELECT unique_carrier, {_MEAN_DELAY} FROM flights GROUP BY ALL"
)


def largest_carrier_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five carriers with the most flights by mean departure delay."""
    return delays.largest_carrier_delays(read_flights(spark, data_dir))


LARGEST_CARRIER_DELAYS_SQL = """
SELECT *, (rank() OVER (ORDER BY mean_delay NULLS LAST))::INT AS delay_rank
FROM (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, unique_carrier))::INT AS position,
           unique_carrier, count(*) AS n_flights, avg(dep_delay_new) AS mean_delay
    FROM flights WHERE unique_carrier IS NOT NULL GROUP BY unique_carrier QUALIFY position <= 5
)
"""


def mean_delay_by_carrier_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean departure delay per carrier and day of week."""
    return delays.compute_mean_delay(
        read_flights(spark, data_dir), "unique_carrier", "day_of_week"
    )


MEAN_DELAY_BY_CARRIER_WEEKDAY_SQL = f"""
SELECT unique_carrier, day_of_week, {_MEAN_DELAY} FROM flights GROUP BY ALL
"""


def mean_delay_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean departure delay per origin airport."""
    return delays.compute_mean_delay(read_flights(spark, data_dir), "origin")


MEAN_DELAY_BY_ORIGIN_SQL = f"SELECT origin, {_MEAN_DELAY} FROM flights GROUP BY ALL"


def mean_delay_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean departure delay per directed route."""
    return delays.compute_mean_delay(read_flights(spark, data_dir), route())


MEAN_DELAY_BY_ROUTE_SQL = f"SELECT {_ROUTE}, {_MEAN_DELAY} FROM flights GROUP BY ALL"


def worst_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten origins with the highest mean departure delay, including ties."""
    return delays.worst_origins(read_flights(spark, data_dir))


WORST_ORIGINS_SQL = f"""
SELECT *, (rank() OVER (ORDER BY mean_delay DESC))::INT AS delay_rank
FROM ({MEAN_DELAY_BY_ORIGIN_SQL}) WHERE n_values > 0 QUALIFY delay_rank <= 10
"""


def worst_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten directed routes with the highest mean departure delay."""
    return delays.top_routes_by_delay(read_flights(spark, data_dir))


WORST_ROUTES_SQL = f"""
SELECT (row_number() OVER (ORDER BY mean_delay DESC, origin_dest))::INT AS position, *
FROM (SELECT {_ROUTE}, {_MEAN_DELAY} FROM flights GROUP BY ALL)
WHERE n_values > 0 QUALIFY position <= 10
"""


def route_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, mean and max departure delay per route, ranked by descending mean."""
    return delays.route_delay_summary(read_flights(spark, data_dir))


ROUTE_DELAY_SUMMARY_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY mean_delay DESC NULLS LAST, origin_dest))::INT AS position
FROM (
    SELECT {_ROUTE}, count(*) AS n_flights, min(dep_delay_new) AS min_delay,
           avg(dep_delay_new) AS mean_delay, max(dep_delay_new) AS max_delay
    FROM flights GROUP BY ALL
)
"""


def route_delay_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact departure delay quartiles per route."""
    return delays.route_quartiles(read_flights(spark, data_dir))


ROUTE_DELAY_QUARTILES_SQL = f"""
SELECT {_ROUTE}, count(dep_delay_new) AS n, quantile_cont(dep_delay_new, 0.25) AS q1,
       quantile_cont(dep_delay_new, 0.5) AS q2, quantile_cont(dep_delay_new, 0.75) AS q3
FROM flights GROUP BY ALL
"""


def approx_route_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate departure delay quartiles per route, with at most 1% rank error."""
    return delays.approx_route_quartiles(read_flights(spark, data_dir))


def hub_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median, stddev and standard error of departure delay at the ten hubs."""
    return delays.hub_delay_stats(read_flights(spark, data_dir))


HUB_DELAY_STATS_SQL = f"""
SELECT origin, count(*) AS n_flights, {_MEAN_DELAY}, median(dep_delay_new) AS median_delay,
       stddev_samp(dep_delay_new) AS sd_delay, sd_delay / sqrt(n_values) AS se_delay
FROM flights WHERE origin IN {HUB_LIST_SQL} GROUP BY origin
"""


def sampled_hub_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hub delay statistics from a sample of 10,000 flights."""
    return delays.estimate_hub_delay_stats(read_flights(spark, data_dir))


def hub_delay_beside_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hub departures delayed by up to 50 minutes, with each hub's overall mean delay."""
    return delays.compare_delays_to_hub_mean(read_flights(spark, data_dir))


HUB_DELAY_BESIDE_MEAN_SQL = f"""
SELECT flight_id, origin, dep_delay_new,
       avg(dep_delay_new) OVER (PARTITION BY origin) AS origin_mean
FROM flights WHERE origin IN {HUB_LIST_SQL} QUALIFY dep_delay_new BETWEEN 0 AND 50
"""


def late_aircraft_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean departure delay with the mean delay attributed to a late inbound aircraft."""
    return delays.late_aircraft_means(read_flights(spark, data_dir))


LATE_AIRCRAFT_MEANS_SQL = """
SELECT count(*) AS n_flights, avg(dep_delay_new) AS mean_delay_time,
       avg(late_aircraft_delay) AS mean_late_aircraft
FROM flights WHERE dep_delay >= 1 AND late_aircraft_delay > 1
"""


def long_haul_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median arrival delay for the longest distance group."""
    return delays.distance_group_arrival_delay(read_flights(spark, data_dir))


LONG_HAUL_ARRIVAL_DELAY_SQL = """
SELECT count(*) AS n_flights, count(arr_delay) AS n_values, avg(arr_delay) AS mean_arr_delay,
       median(arr_delay) AS median_arr_delay
FROM flights WHERE distance_group = 11
"""


def delay_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late rates and long-delay counts for morning, afternoon and night departures."""
    return delays.delay_by_time_of_day(read_flights(spark, data_dir))


DELAY_BY_TIME_OF_DAY_SQL = f"""
SELECT {TIME_OF_DAY_SQL} AS time_of_day, count(*) AS n_flights,
       count(*) FILTER (dep_delay > 0) AS n_late,
       count(*) FILTER (dep_delay > 20) AS n_long, n_late / n_flights AS late_rate
FROM flights GROUP BY 1
"""


def delay_by_departure_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late rate and mean departure delay for each hour bucket used by the models."""
    return delays.delay_by_departure_hour(read_flights(spark, data_dir))


DELAY_BY_DEPARTURE_HOUR_SQL = f"""
SELECT {HOUR_BUCKET_SQL} AS hour_bucket, count(*) AS n_flights,
       count(*) FILTER (dep_delay > 0) AS n_late,
       n_late / n_flights AS late_rate, avg(dep_delay_new) AS mean_delay
FROM flights GROUP BY 1
"""
