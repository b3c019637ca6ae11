"""Distributions of delays, durations and distances, as small tables ready for plotting.

Density estimates feed density plots, and binned counts replace scatter plots. Nothing is sampled,
and each report scans the flights once regardless of how many curves or charts it contains.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab.analysis.delays import with_time_of_day
from flightlab.analysis.traffic import count_flights
from flightlab.functions.clock import clock_number
from flightlab.functions.flights import has_status
from flightlab.functions.numbers import bin_start, has_multiple_values
from flightlab.operators.density import kernel_density
from flightlab.operators.quantiles import describe_measure, value_counts
from flightlab.operators.ranking import paginate_by_key
from flightlab.operators.reshape import (
    stack_variants,
    stack_aggregates,
    append_null_row,
)
from flightlab.schema import CLOCK_COLUMNS
from flightlab.sources.scratch import materialize

DELAY_BIN_MINUTES = 5
DISTANCE_BIN_MILES = 100

DENSITY_MEASURES = ("dep_delay", "distance", "crs_elapsed_time", "crs_dep_time")
CENTRAL_TENDENCY_MEASURES = ("dep_delay", "air_time", "crs_dep_time")
SHAPE_MEASURES = (*DENSITY_MEASURES, "arr_delay", "air_time")
CORRELATION_COLUMNS = (
    "year",
    "month",
    "day_of_month",
    "day_of_week",
    "dep_delay",
    "arr_delay",
    "crs_elapsed_time",
    "actual_elapsed_time",
    "distance",
)

# Inclusive limits for the zoomed-in densities. An upper limit of None means the measure's maximum.
Limits = tuple[int, int | None]
ZOOM_LIMITS: Mapping[str, Sequence[Limits]] = {
    "dep_delay": ((-10, 120), (-10, 60), (-10, 20), (-10, 10), (0, 5), (1, 5)),
    "air_time": ((0, None),),
    "crs_dep_time": ((700, 1700),),
}
LATE_DEPARTURE_LIMITS = (1, 60)
ARRIVAL_LIMITS = (-10, 50)
ARRIVAL_CHART_LIMITS = (-10, 100)


def estimate_densities(
    flights: DataFrame, measures: Sequence[str] = DENSITY_MEASURES
) -> DataFrame:
    """Estimate the density of each measure over its full range."""
    counts = value_counts(_unpivot_measures(flights, measures), "value", ["measure"])
    return kernel_density(counts, ["measure"]).drop("lo", "hi")


def densities_in_range(
    flights: DataFrame, close_ups: Mapping[str, Sequence[Limits]] = ZOOM_LIMITS
) -> DataFrame:
    """Estimate a separate density for each measure and range in ``close_ups``."""

    def to_struct_array(ranges: Sequence[Limits]) -> Column:
        pairs = [
            F.struct(F.lit(lo), F.lit(hi)).cast("struct<lo:int,hi:int>")
            for lo, hi in ranges
        ]
        return F.array(*pairs)

    limits = [
        F.when(F.col("measure") == name, to_struct_array(close_ups[name]))
        for name in close_ups
    ]
    counts = value_counts(
        _unpivot_measures(flights, list(close_ups)), "value", ["measure"]
    )
    per_range = counts.withColumn("limits", F.explode(F.coalesce(*limits)))
    lo, hi = F.col("limits.lo"), F.col("limits.hi")
    curves = kernel_density(per_range, ["measure", "limits"], lo, hi)
    return curves.drop("limits").withColumns(
        {bound: F.col(bound).cast("int") for bound in ("lo", "hi")}
    )


def density_by_group(
    flights: DataFrame, measure: str, keys: Sequence[str], limits: tuple[int, int]
) -> DataFrame:
    """Estimate the density of ``measure`` per group, on a shared grid within ``limits``."""
    in_range = flights.filter(F.col(measure).between(*limits))
    return kernel_density(value_counts(in_range, measure, keys), keys, *limits).drop(
        "lo", "hi"
    )


def delay_density_by_time_of_day(flights: DataFrame) -> DataFrame:
    """Estimate the delay density of late departures for morning, afternoon and night."""
    enriched = with_time_of_day(flights)
    return density_by_group(
        enriched, "dep_delay", ["time_of_day"], LATE_DEPARTURE_LIMITS
    )


def late_delay_density_by_calendar(flights: DataFrame) -> DataFrame:
    """Estimate the delay density of late departures by month and by day of week."""
    late_departures = flights.filter(has_status("left_late"))
    unpivoted = late_departures.unpivot(
        "dep_delay_new", ["month", "day_of_week"], "dimension", "level"
    )
    return density_by_group(
        unpivoted, "dep_delay_new", ["dimension", "level"], LATE_DEPARTURE_LIMITS
    )


def arrival_density_by_distance_group(flights: DataFrame) -> DataFrame:
    """Estimate the arrival delay density for each distance group."""
    return density_by_group(flights, "arr_delay", ["distance_group"], ARRIVAL_LIMITS)


def joint_histograms(flights: DataFrame) -> DataFrame:
    """Compute four 2D histograms of delays against each other and against distance."""
    dep_bin = bin_start(F.col("dep_delay"), DELAY_BIN_MINUTES)
    arr_bin = bin_start(F.col("arr_delay"), DELAY_BIN_MINUTES)
    distance_bin = bin_start(F.col("distance"), DISTANCE_BIN_MILES)
    in_range_arr_bin = F.when(
        F.col("arr_delay").between(*ARRIVAL_CHART_LIMITS), arr_bin
    )
    null_group = F.lit(None).cast("int")
    charts = {
        "dep_arr": (null_group, dep_bin, arr_bin),
        "dep_distance": (null_group, dep_bin, distance_bin),
        "arr_distance": (null_group, in_range_arr_bin, distance_bin),
        "distance_arr_by_group": (F.col("distance_group"), distance_bin, arr_bin),
    }
    bin_keys = ("distance_group", "x_from", "y_from")
    points = stack_variants(
        flights,
        "chart",
        {chart: dict(zip(bin_keys, charts[chart])) for chart in charts},
    )
    return count_flights(points.dropna(subset=["x_from", "y_from"]), "chart", *bin_keys)


def delay_histograms_by_group(flights: DataFrame) -> DataFrame:
    """Compute delay histograms per group.

    Departure delay is grouped by distance group, by month and by time of day. Arrival delay is
    grouped by distance group only.
    """
    breakdowns = (
        ("dep_delay", "distance_group"),
        ("dep_delay", "month"),
        ("dep_delay", "time_of_day"),
        ("arr_delay", "distance_group"),
    )
    projections = {
        index: {
            "measure": F.lit(measure),
            "dimension": F.lit(dimension),
            "level": F.col(dimension).cast("string"),
            "bin_from": bin_start(F.col(measure), DELAY_BIN_MINUTES),
        }
        for index, (measure, dimension) in enumerate(breakdowns)
    }
    binned = stack_variants(with_time_of_day(flights), "split", projections).filter(
        F.col("bin_from").isNotNull()
    )
    return count_flights(binned, "measure", "dimension", "level", "bin_from")


def delay_histogram_for_page(
    flights: DataFrame, key: str, first: int, last: int, position_col: str = "position"
) -> DataFrame:
    """Bin departure delays for the ``first``-th to ``last``-th values of ``key`` in load order."""
    grouped = flights.groupBy(
        key, bin_start(F.col("dep_delay"), DELAY_BIN_MINUTES).alias("bin_from")
    )
    counts = grouped.agg(
        F.count("*").alias("n_flights"), F.min("flight_id").alias("first_seen")
    )
    page = paginate_by_key(
        materialize(counts), key, first, last, "first_seen", position_col
    )
    return page.filter(F.col("bin_from").isNotNull()).drop("first_seen")


def summarize_measures(
    flights: DataFrame, measures: Sequence[str] = CENTRAL_TENDENCY_MEASURES
) -> DataFrame:
    """Compute the mean, exact median and maximum of each measure."""
    values = _unpivot_measures(append_null_row(flights.select(*measures)), measures)
    return describe_measure(values, "value", ["measure"]).select(
        "measure",
        "n_values",
        F.col("mean").alias("mean_value"),
        F.col("median").alias("median_value"),
        F.col("max").cast("double").alias("max_value"),
    )


def skewness_profile(
    flights: DataFrame, measures: Sequence[str] = SHAPE_MEASURES
) -> DataFrame:
    """Compute each measure's population skewness; values well above 0 suggest a log transform."""
    aggregates = {
        name: {
            "n_values": F.count(name),
            "skewness": F.when(has_multiple_values(name), F.skewness(name)),
        }
        for name in measures
    }
    return stack_aggregates(_select_measures(flights, measures), "measure", aggregates)


def _select_measures(flights: DataFrame, measures: Sequence[str]) -> DataFrame:
    return flights.select(
        *(
            clock_number(name).alias(name) if name in CLOCK_COLUMNS else name
            for name in measures
        )
    )


def _unpivot_measures(flights: DataFrame, measures: Sequence[str]) -> DataFrame:
    return _select_measures(flights, measures).unpivot(
        [], list(measures), "measure", "value"
    )
