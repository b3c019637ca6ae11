"""Delay rates and statistics by status, carrier, airport, route and time of day.

Unless named otherwise, a mean delay averages ``dep_delay_new``, which is 0 for early departures.
Rate denominators include flights with a null delay.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlab.functions.clock import clock_number, hour_bucket, time_of_day
from flightlab.functions.flights import DELAY_STATUSES, HUBS, has_status, route
from flightlab.operators.quantiles import describe_measure, approx_quartiles
from flightlab.operators.ranking import add_row_number, top_k_rows, top_k_with_ties
from flightlab.operators.reshape import ensure_groups, stack_aggregates
from flightlab.operators.sampling import DEFAULT_SEED, SAMPLE_SIZE, sample_rows

LONG_DELAY_MINUTES = 20
LONG_HAUL_GROUP = 11


def status_shares(flights: DataFrame) -> DataFrame:
    """Return the count and share of flights with each delay status or a null departure delay."""
    conditions = {status: has_status(status) for status in DELAY_STATUSES}
    conditions["departure_unknown"] = F.col("dep_delay").isNull()
    aggregates = {
        status: {
            "n_flights": F.count_if(cond),
            "share": F.try_divide(F.count_if(cond), F.count("*")),
        }
        for status, cond in conditions.items()
    }
    return stack_aggregates(flights, "status", aggregates)


def explode_delay_statuses(flights: DataFrame) -> DataFrame:
    """Return one row per flight and matching delay status, with the status in ``subset``."""
    statuses = F.array(
        *(F.when(has_status(status), status) for status in DELAY_STATUSES)
    )
    return flights.select(F.explode(statuses).alias("subset"), "*").filter(
        "subset IS NOT NULL"
    )


def conditional_rates(flights: DataFrame) -> DataFrame:
    """Compute the probability of a late arrival given a late departure, and vice versa."""
    statuses = ("left_late", "arrived_late", "late_both")
    counts = flights.agg(
        *(F.count_if(has_status(name)).alias(f"n_{name}") for name in statuses)
    )
    return counts.withColumns(
        {
            "arrived_late_given_left_late": F.try_divide("n_late_both", "n_left_late"),
            "left_late_given_arrived_late": F.try_divide(
                "n_late_both", "n_arrived_late"
            ),
        }
    )


def compute_mean_delay(flights: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the count and mean of non-null departure delays per group."""
    return flights.groupBy(*keys).agg(
        F.count("dep_delay_new").alias("n_values"),
        F.avg("dep_delay_new").alias("mean_delay"),
    )


def largest_carrier_delays(flights: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` carriers by flight count, ranked by mean delay.

    ``position`` is 1 for the largest carrier, and ``delay_rank`` is 1 for the least delayed.
    """
    by_carrier = flights.filter(F.col("unique_carrier").isNotNull()).groupBy(
        "unique_carrier"
    )
    carrier_stats = by_carrier.agg(
        F.count("*").alias("n_flights"), F.avg("dep_delay_new").alias("mean_delay")
    )
    top_carriers = top_k_rows(carrier_stats, k, [F.desc("n_flights"), "unique_carrier"])
    delay_window = Window.orderBy(F.asc_nulls_last("mean_delay"))
    return top_carriers.withColumn("delay_rank", F.rank().over(delay_window))


def worst_origins(flights: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` origins with the highest mean delay, including ties."""
    return top_k_with_ties(
        compute_mean_delay(flights, "origin"), k, "mean_delay", "delay_rank"
    )


def top_routes_by_delay(flights: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` directed routes with the highest mean delay, breaking ties by name."""
    with_known_delay = flights.filter(F.col("dep_delay_new").isNotNull())
    return top_k_rows(
        compute_mean_delay(with_known_delay, route()), k, _route_sort_order()
    )


def route_delay_summary(flights: DataFrame) -> DataFrame:
    """Compute the min, mean and max delay per route, numbered by descending mean delay."""
    route_stats = flights.groupBy(route()).agg(
        F.count("*").alias("n_flights"),
        F.min("dep_delay_new").alias("min_delay"),
        F.avg("dep_delay_new").alias("mean_delay"),
        F.max("dep_delay_new").alias("max_delay"),
    )
    return add_row_number(route_stats, _route_sort_order())


def route_quartiles(flights: DataFrame) -> DataFrame:
    """Compute exact, interpolated delay quartiles per route."""
    route_stats = describe_measure(
        flights.select(route(), "dep_delay_new"), "dep_delay_new", ["origin_dest"]
    )
    return route_stats.selectExpr(
        "origin_dest", "n_values AS n", "q1", "median AS q2", "q3"
    )


def approx_route_quartiles(flights: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Approximate each route's delay quartiles with observed values, within ``rank_error``."""
    quartiles = approx_quartiles("dep_delay_new", rank_error)
    return flights.groupBy(route()).agg(
        F.count("dep_delay_new").alias("n"),
        *(quartiles[i].alias(f"q{i + 1}") for i in range(3)),
    )


def filter_hub_departures(flights: DataFrame, hubs: Sequence[str] = HUBS) -> DataFrame:
    """Return the flights that depart from one of ``hubs``."""
    return flights.filter(F.col("origin").isin(*hubs))


def hub_delay_stats(flights: DataFrame, hubs: Sequence[str] = HUBS) -> DataFrame:
    """Compute delay mean, median, standard deviation and standard error per hub with flights."""
    stats = describe_measure(
        filter_hub_departures(flights, hubs), "dep_delay_new", ["origin"]
    )
    return stats.select(
        "origin", F.col("n_rows").alias("n_flights"), "n_values", *_delay_stat_columns()
    )


def estimate_hub_delay_stats(
    flights: DataFrame,
    size: int = SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
    hubs: Sequence[str] = HUBS,
) -> DataFrame:
    """Estimate delay statistics for every hub from a sample of all flights."""
    sample = sample_rows(
        flights.select("flight_id", "origin", "dep_delay_new"), size, seed
    )
    hub_sample = ensure_groups(filter_hub_departures(sample, hubs), "origin", hubs)
    stats = describe_measure(hub_sample, "dep_delay_new", ["origin"])
    return stats.select("origin", F.col("n_values").alias("n"), *_delay_stat_columns())


def compare_delays_to_hub_mean(
    flights: DataFrame, lo: int = 0, hi: int = 50, hubs: Sequence[str] = HUBS
) -> DataFrame:
    """Join hub departures with a delay in ``[lo, hi]`` to their hub's overall mean delay."""
    departures = filter_hub_departures(flights, hubs)
    hub_means = F.broadcast(compute_mean_delay(departures, "origin"))
    return (
        departures.filter(F.col("dep_delay_new").between(lo, hi))
        .join(hub_means, "origin")
        .select(
            "flight_id",
            "origin",
            "dep_delay_new",
            F.col("mean_delay").alias("origin_mean"),
        )
    )


def late_aircraft_means(flights: DataFrame) -> DataFrame:
    """Compute mean total and late-aircraft delay for departures delayed by an inbound aircraft."""
    return flights.filter(
        has_status("left_late") & (F.col("late_aircraft_delay") > 1)
    ).agg(
        F.count("*").alias("n_flights"),
        F.avg("dep_delay_new").alias("mean_delay_time"),
        F.avg("late_aircraft_delay").alias("mean_late_aircraft"),
    )


def distance_group_arrival_delay(
    flights: DataFrame, group: int = LONG_HAUL_GROUP
) -> DataFrame:
    """Compute the mean and median arrival delay for one distance group, by default the longest."""
    return describe_measure(
        flights.filter(F.col("distance_group") == group), "arr_delay"
    ).selectExpr(
        "n_rows AS n_flights",
        "n_values",
        "mean AS mean_arr_delay",
        "median AS median_arr_delay",
    )


def with_time_of_day(flights: DataFrame) -> DataFrame:
    """Add ``time_of_day`` and ``hour_bucket`` columns derived from the scheduled departure time."""
    return (
        flights.withColumn("_clock", clock_number("crs_dep_time"))
        .withColumns(
            {"time_of_day": time_of_day("_clock"), "hour_bucket": hour_bucket("_clock")}
        )
        .drop("_clock")
    )


def delay_by_time_of_day(
    flights: DataFrame, long_delay: int = LONG_DELAY_MINUTES
) -> DataFrame:
    """Count late departures and delays over ``long_delay`` minutes by time of day."""
    n_late = F.count_if(has_status("left_late"))
    return (
        with_time_of_day(flights)
        .groupBy("time_of_day")
        .agg(
            F.count("*").alias("n_flights"),
            n_late.alias("n_late"),
            F.count_if(F.col("dep_delay") > long_delay).alias("n_long"),
            (n_late / F.count("*")).alias("late_rate"),
        )
    )


def delay_by_departure_hour(flights: DataFrame) -> DataFrame:
    """Compute the late rate and mean delay for each hour bucket used by the models."""
    n_late = F.count_if(has_status("left_late"))
    return (
        with_time_of_day(flights)
        .groupBy("hour_bucket")
        .agg(
            F.count("*").alias("n_flights"),
            n_late.alias("n_late"),
            (n_late / F.count("*")).alias("late_rate"),
            F.avg("dep_delay_new").alias("mean_delay"),
        )
    )


def _route_sort_order() -> list[Column]:
    return [F.desc_nulls_last("mean_delay"), F.asc("origin_dest")]


def _delay_stat_columns() -> list[Column]:
    return [
        F.col("mean").alias("mean_delay"),
        F.col("median").alias("median_delay"),
        F.col("sd").alias("sd_delay"),
        F.try_divide("sd", F.sqrt("n_values")).alias("se_delay"),
    ]
