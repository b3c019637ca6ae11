"""Check reports on small flight datasets against hand-calculated values."""

import pytest

from flightlab.analysis import delays, distributions, traffic
from flightlab.analysis.quality import clock_digit_arrays
from flightlab.operators.cleaning import drop_iqr_outliers
from flightlab.operators.correlation import correlation_matrix, rank_correlations
from flightlab.operators.profiling import category_levels
from tests.support import assert_same_rows, create_flights_df, collect_sorted_rows


@pytest.fixture
def flights_with(spark):
    """Return a factory for valid flights, with IDs from 1 and the given column overrides."""
    return lambda **columns: create_flights_df(
        spark, (dict(zip(columns, row)) for row in zip(*columns.values()))
    )


def test_top_carriers_break_ties_by_code_and_count_nulls_in_total(flights_with):
    flights = flights_with(unique_carrier=[*"ZZZaaBB", None, None, None])
    assert collect_sorted_rows(traffic.top_carrier_share(flights, k=2)) == [
        (1, "Z", 3, 3, 0.3),
        (2, "B", 2, 5, 0.5),
    ]


def test_median_is_interpolated_for_even_airport_count(flights_with):
    flights = flights_with(origin="AAAAAABBCD", dest="XXXXXXXYYZ")
    expected = [("dest", 3, 10 / 3, 2.0), ("origin", 4, 2.5, 1.5)]
    assert_same_rows(traffic.airport_volume_stats(flights).collect(), expected)


def test_scorecard_rate_is_null_without_flights_and_counts_null_delays(flights_with):
    flights = flights_with(
        origin="AAB",
        dest="BCC",
        dep_delay=[8, None, -2],
        dep_delay_new=[8, None, 0],
        arr_delay=[None, 4, 0],
        arr_delay_new=[None, 4, 0],
    )
    assert collect_sorted_rows(traffic.airport_scorecard(flights)) == [
        ("A", 2, 8.0, 0.5, 0, None, None),
        ("B", 1, 0.0, 0.0, 1, None, 0.0),
        ("C", 0, None, None, 2, 2.0, 0.5),
    ]


def test_shares_and_rates_include_null_delays_in_denominators(flights_with):
    flights = flights_with(dep_delay=[1, 9, 0, -1, None], arr_delay=[1, None, 3, 0, 7])
    assert collect_sorted_rows(delays.status_shares(flights)) == [
        ("arrived_late", 3, 0.6),
        ("departure_unknown", 1, 0.2),
        ("late_both", 1, 0.2),
        ("left_early", 1, 0.2),
        ("left_late", 2, 0.4),
        ("left_on_time", 1, 0.2),
    ]
    assert collect_sorted_rows(delays.conditional_rates(flights)) == [
        (2, 3, 1, 1 / 2, 1 / 3)
    ]
    no_late_departures_df = flights.filter("flight_id > 2")
    assert collect_sorted_rows(delays.conditional_rates(no_late_departures_df)) == [
        (0, 2, 0, None, 0.0)
    ]


def test_top_routes_break_ties_by_name(flights_with):
    flights = flights_with(
        origin="BAACD", dest="ABBAA", dep_delay_new=[5, 2, 8, 6, None]
    )
    assert collect_sorted_rows(delays.top_routes_by_delay(flights, k=2)) == [
        (1, "C-A", 1, 6.0),
        (2, "A-B", 2, 5.0),
    ]
    assert delays.top_routes_by_delay(flights).count() == 3


def test_hub_mean_is_computed_before_range_filter(flights_with):
    flights = flights_with(
        origin=[*["ATL"] * 5, "atl"], dep_delay_new=[0, 50, 51, -1, None, 9]
    )
    assert collect_sorted_rows(
        delays.compare_delays_to_hub_mean(flights.filter("flight_id != 4"))
    ) == [
        (1, "ATL", 0, 101 / 3),
        (2, "ATL", 50, 101 / 3),
    ]
    assert (
        collect_sorted_rows(delays.compare_delays_to_hub_mean(flights), "origin_mean")
        == [(25.0,)] * 2
    )


def test_late_aircraft_requires_delay_over_one_minute_and_late_departure(flights_with):
    flights = flights_with(
        dep_delay=[1, 30, 30, 0, None],
        dep_delay_new=[1, None, 30, 0, 9],
        late_aircraft_delay=[2, 20, 1, 9, 9],
    )
    assert collect_sorted_rows(delays.late_aircraft_means(flights)) == [(2, 1.0, 11.0)]


def test_outlier_cutoff_is_twice_the_iqr_without_interpolation(flights_with):
    flights = flights_with(arr_delay=[-90, -1, 0, 1, 2, 4, 10, 11, None])
    actual = collect_sorted_rows(
        drop_iqr_outliers(flights, "arr_delay"), "arr_delay", "cutoff"
    )
    assert actual == [(delay, 10) for delay in (-90, -1, 0, 1, 2, 4, 10)]


def test_bins_round_down_and_nulls_are_excluded_per_histogram(flights_with):
    flights = flights_with(
        dep_delay=[-1, None],
        arr_delay=[100, -11],
        distance=[199, 200],
        distance_group=[1, None],
    )
    assert collect_sorted_rows(distributions.joint_histograms(flights)) == [
        ("arr_distance", None, 100, 100, 1),
        ("dep_arr", None, -5, 100, 1),
        ("dep_distance", None, -5, 100, 1),
        ("distance_arr_by_group", 1, 100, 100, 1),
        ("distance_arr_by_group", None, 200, -15, 1),
    ]


def test_category_levels_are_indexed_by_code_point_and_first_occurrence(flights_with):
    levels_df = category_levels(
        flights_with(origin=["a", None, "Z", "a", ""]), ["origin"], "flight_id"
    )
    assert collect_sorted_rows(levels_df.drop("column_name")) == [
        ("", 1, 3),
        ("Z", 2, 2),
        ("a", 3, 1),
    ]


def test_correlations_rank_by_magnitude_then_name_with_constants_last(flights_with):
    flights = flights_with(
        dep_delay=[1, 2, 3, 50],
        distance=[2, 4, 6, None],
        arr_delay=[3, 2, 1, 0],
        air_time=[1, 3, 2, 0],
    )
    matrix_df = correlation_matrix(
        flights, ["year", "dep_delay", "distance", "arr_delay", "air_time"]
    )
    actual = (
        rank_correlations(matrix_df)
        .filter("column_name = 'dep_delay'")
        .drop("column_name")
        .collect()
    )
    expected = [
        ("arr_delay", -1.0, 1),
        ("distance", 1.0, 2),
        ("air_time", 0.5, 3),
        ("year", None, 4),
    ]
    assert_same_rows(actual, expected)


def test_clock_times_are_split_into_digit_arrays(flights_with):
    flights = flights_with(crs_arr_time=[" 905", "2400", "2401", "1275", None])
    expected = [(1, list("0905")), (2, list("2400")), (3, None), (4, None), (5, None)]
    assert collect_sorted_rows(clock_digit_arrays(flights)) == expected
