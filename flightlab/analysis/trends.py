"""Delay trends by year, month and hour of day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlab.functions.clock import clock_hour, clock_time
from flightlab.operators.smoothing import aggregate_by_hour, loess, smoothing_spline

SMOOTHERS = {"loess": loess, "spline": smoothing_spline}

_CARRIER_KEYS = ("unique_carrier",)


def mean_by_period(
    flights: DataFrame, period: str, measures: Sequence[str]
) -> DataFrame:
    """Compute the flight count and mean of each measure per observed period, ignoring nulls."""
    means = [F.avg(name).alias(f"mean_{name}") for name in measures]
    return flights.groupBy(period).agg(F.count("*").alias("n_flights"), *means)


def yearly_trend(flights: DataFrame) -> DataFrame:
    """Compute mean delays per year, both signed and with negative delays clipped to 0."""
    measures = ("dep_delay", "dep_delay_new", "arr_delay_new", "arr_delay")
    return mean_by_period(flights, "year", measures)


def monthly_trend(flights: DataFrame) -> DataFrame:
    """Compute mean delays per month, pooled over all years."""
    return mean_by_period(flights, "month", ("dep_delay", "arr_delay"))


def hourly_arrivals(
    flights: DataFrame, keys: Sequence[str] = ("fl_date",)
) -> DataFrame:
    """Aggregate flight count and arrival delay count and mean by ``keys`` and scheduled hour.

    ``arr_hour`` is null for invalid arrival times. Supports both batch and streaming DataFrames.
    """
    return flights.groupBy(
        *keys, clock_hour(clock_time("crs_arr_time")).alias("arr_hour")
    ).agg(
        F.count("*").alias("n_flights"),
        F.count("arr_delay").alias("n_values"),
        F.avg("arr_delay").alias("mean_arr_delay"),
    )


def hourly_profile(flights: DataFrame, keys: Sequence[str] = ("fl_date",)) -> DataFrame:
    """Return ``hourly_arrivals`` numbered by hour, with the next observed hour's mean delay.

    The null hour sorts last, has no ``next_mean`` and is never used as another row's ``next_mean``.
    """
    hour_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("arr_hour"))
    valid_hour_mean = F.when(F.col("arr_hour").isNotNull(), F.col("mean_arr_delay"))
    return hourly_arrivals(flights, keys).select(
        *keys,
        F.row_number().over(hour_window).alias("position"),
        "arr_hour",
        "n_flights",
        "mean_arr_delay",
        F.lead(valid_hour_mean).over(hour_window).alias("next_mean"),
    )


def loess_carrier_trend(flights: DataFrame) -> DataFrame:
    """Smooth each carrier's arrival delay by arrival hour using local regression (LOESS)."""
    return _select_trend_columns(loess(_carrier_hourly_points(flights), _CARRIER_KEYS))


def spline_carrier_trend(flights: DataFrame) -> DataFrame:
    """Fit a smoothing spline to each carrier's hourly arrival delay, keeping the hourly means."""
    curves = smoothing_spline(_carrier_hourly_points(flights), _CARRIER_KEYS)
    return _select_trend_columns(
        curves, "mean AS mean_arr_delay", "standard_error", "effective_df"
    )


def carrier_trend(flights: DataFrame, method: str = "loess") -> DataFrame:
    """Smooth each carrier's hourly arrival delay using ``method``, a key of ``SMOOTHERS``."""
    if method not in SMOOTHERS:
        raise ValueError(
            f"the method must be one of {', '.join(SMOOTHERS)}, not {method!r}"
        )
    return _select_trend_columns(
        SMOOTHERS[method](_carrier_hourly_points(flights), _CARRIER_KEYS),
        f"'{method}' AS method",
    )


def _carrier_hourly_points(flights: DataFrame) -> DataFrame:
    with_carrier = flights.filter(F.col("unique_carrier").isNotNull())
    return aggregate_by_hour(with_carrier, _CARRIER_KEYS, "crs_arr_time", "arr_delay")


def _select_trend_columns(curves: DataFrame, *extra_exprs: str) -> DataFrame:
    return curves.selectExpr(
        *_CARRIER_KEYS,
        "hour AS arr_hour",
        "n AS n_flights",
        "smoothed AS smoothed_delay",
        *extra_exprs,
    )
