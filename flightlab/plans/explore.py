"""Exploration job that builds report tables and headline metrics from raw CSV objects."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.analysis import delays, distributions, traffic, trends
from flightlab.functions.flights import DELAY_STATUSES, route
from flightlab.operators.correlation import (
    ordered_correlation_matrix,
    correlation_matrix,
)
from flightlab.operators.placement import spread
from flightlab.operators.profiling import null_patterns, null_profile
from flightlab.operators.reshape import stack_aggregates
from flightlab.plans.load import load_stage
from flightlab.schema import FLIGHT_COLUMNS
from flightlab.session import map_concurrently
from flightlab.sources.csv_lines import source_fingerprint
from flightlab.sources.folders import Location
from flightlab.sources.outputs import JobOutput, store, concurrent_partition_writers
from flightlab.sources.tables import register_flights_view

Reports = Mapping[str, Callable[[DataFrame], DataFrame]]

REPORTS: Reports = {
    "flights_by_carrier": lambda df: traffic.count_flights(df, "unique_carrier"),
    "flights_by_calendar": traffic.calendar_counts,
    "flights_by_place": traffic.place_counts,
    "delay_status_shares": delays.status_shares,
    "delay_by_carrier": lambda df: delays.compute_mean_delay(df, "unique_carrier"),
    "delay_by_carrier_weekday": lambda df: delays.compute_mean_delay(
        df, "unique_carrier", "day_of_week"
    ),
    "delay_by_origin": lambda df: delays.compute_mean_delay(df, "origin"),
    "delay_by_route": lambda df: delays.compute_mean_delay(df, route()),
    "delay_at_hubs": delays.hub_delay_stats,
    "delay_by_time_of_day": delays.delay_by_time_of_day,
    "yearly_trend": trends.yearly_trend,
    "monthly_trend": trends.monthly_trend,
    "centres": lambda df: distributions.summarize_measures(
        df, distributions.SHAPE_MEASURES
    ),
    "densities": lambda df: distributions.estimate_densities(
        df, distributions.SHAPE_MEASURES
    ),
    "joint_histograms": distributions.joint_histograms,
    "correlations": lambda df: correlation_matrix(
        df, distributions.CORRELATION_COLUMNS
    ),
    "missing_values": null_profile,
}

# Drill-down reports that complement the ones above.
DETAIL_REPORTS: Reports = {
    "top_carrier_share": traffic.top_carrier_share,
    "busiest_origins": lambda df: traffic.top_k_by_flight_count(df, "origin"),
    "airport_volumes": traffic.airport_volume_stats,
    "conditional_rates": delays.conditional_rates,
    "largest_carrier_delays": delays.largest_carrier_delays,
    "worst_origins": delays.worst_origins,
    "route_delay_summary": delays.route_delay_summary,
    "route_quartiles": delays.route_quartiles,
    "late_aircraft_means": delays.late_aircraft_means,
    "long_haul_arrival_delay": delays.distance_group_arrival_delay,
    "hourly_profile": trends.hourly_profile,
    "carrier_trend": trends.carrier_trend,
    "close_up_densities": distributions.densities_in_range,
    "density_by_time_of_day": distributions.delay_density_by_time_of_day,
    "density_by_calendar": distributions.late_delay_density_by_calendar,
    "density_by_distance_group": distributions.arrival_density_by_distance_group,
    "histograms_by_group": distributions.delay_histograms_by_group,
    "skewness": distributions.skewness_profile,
    "heat_map": lambda df: ordered_correlation_matrix(
        df, distributions.CORRELATION_COLUMNS
    ),
    "missing_patterns": null_patterns,
}


def run_exploration(
    spark: SparkSession,
    location: str,
    report_dir: str,
    extra_reports: Reports | None = None,
    parallelism: int = 6,
) -> DataFrame:
    """Write ``REPORTS``, ``extra_reports`` and ``headlines`` to ``report_dir``; return the headlines.

    The CSV is parsed once into Parquet and registered as the ``air`` view. Each report then reads
    only the columns it needs, ``parallelism`` reports run concurrently, and the headlines are derived
    from the reports. A rerun with ``extra_reports``, such as ``DETAIL_REPORTS``, computes only the
    reports that do not exist yet.
    """
    report_builders = {**REPORTS, **(extra_reports or {})}
    output = JobOutput(spark, report_dir, source=source_fingerprint(spark, location))
    flights = register_flights_view(
        load_stage(output, location).flights.select(*FLIGHT_COLUMNS)
    )

    def write_report(name: str) -> DataFrame:
        return output.table(name, lambda: report_builders[name](flights))

    reports = dict(
        zip(
            report_builders,
            map_concurrently(spark, write_report, report_builders, parallelism),
        )
    )
    return output.table("headlines", lambda: _build_headlines(reports))


def write_status_subsets(flights: DataFrame, output_dir: str) -> DataFrame:
    """Write the full flight records for each delay status to a ``subset=<status>`` partition."""
    with concurrent_partition_writers(flights.sparkSession, len(DELAY_STATUSES)):
        subsets = store(
            delays.explode_delay_statuses(spread(flights)),
            output_dir,
            partition_by=["subset"],
        )
    for status in DELAY_STATUSES:
        partition_dir = Location(flights.sparkSession, output_dir) / f"subset={status}"
        if not partition_dir.exists():
            flights.limit(0).write.parquet(partition_dir.path)
    return subsets


def _build_headlines(reports: Mapping[str, DataFrame]) -> DataFrame:
    def lookup_value(column: str, **row_filter: str) -> Column:
        ((key_col, key_value),) = row_filter.items()
        return F.max(F.when(F.col(key_col) == key_value, F.col(column)))

    def count_codes(dimension: str) -> Column:
        return F.count(F.when(F.col("dimension") == dimension, F.col("code")))

    def build_metrics(report: DataFrame, **metrics: Column) -> DataFrame:
        aggregates = {
            name: {"value": value.cast("double")} for name, value in metrics.items()
        }
        return stack_aggregates(report, "metric", aggregates)

    carriers = reports["flights_by_carrier"]
    n_flights = F.coalesce(F.sum("n_flights"), F.lit(0))
    total_flights = F.lit(carriers.agg(n_flights).first()[0])
    top_five = carriers.dropna().orderBy(F.desc("n_flights")).limit(5)
    n_origins = count_codes("origin")
    n_destinations = count_codes("dest")
    metric_dfs = [
        build_metrics(
            carriers, flights=total_flights, carriers=F.count("unique_carrier")
        ),
        build_metrics(
            top_five, top_five_carrier_share=F.try_divide(n_flights, total_flights)
        ),
        build_metrics(
            reports["flights_by_place"], origins=n_origins, destinations=n_destinations
        ),
        build_metrics(
            reports["delay_status_shares"],
            share_left_late=lookup_value("share", status="left_late"),
            share_left_on_time=lookup_value("share", status="left_on_time"),
            share_left_early=lookup_value("share", status="left_early"),
            share_late_both=lookup_value("share", status="late_both"),
            left_late_given_arrived_late=F.try_divide(
                lookup_value("n_flights", status="late_both"),
                lookup_value("n_flights", status="arrived_late"),
            ),
        ),
        build_metrics(
            reports["centres"],
            mean_dep_delay=lookup_value("mean_value", measure="dep_delay"),
            median_dep_delay=lookup_value("median_value", measure="dep_delay"),
            mean_arr_delay=lookup_value("mean_value", measure="arr_delay"),
        ),
    ]
    return reduce(DataFrame.union, metric_dfs)
