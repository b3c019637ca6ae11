"""Check LOESS and spline smoothing against row-level fits and known ground-truth curves."""

from collections import defaultdict

import numpy as np
import pytest

from flightlab.analysis.trends import carrier_trend, spline_carrier_trend
from flightlab.queries import trends
from flightlab.queries.sql_parts import ARRIVAL_HOUR_SQL, EXTRACT_LINES_CTE, RECORDS_CTE
from tests.support import create_flights_df, sort_rows, collect_sorted_rows, run_duckdb

ARRIVALS_SELECT = f"SELECT unique_carrier, {ARRIVAL_HOUR_SQL} AS hour, arr_delay"
FIRST_DAY_ARRIVALS_SQL = f"WITH {EXTRACT_LINES_CTE}, {RECORDS_CTE} {ARRIVALS_SELECT} FROM records WHERE fl_date = '2000-01-01'"


def predict_loess(hours: np.ndarray, delays: np.ndarray, hour: int) -> float | None:
    distances = np.abs(hours - hour)
    radius = np.sort(distances)[max(int(0.75 * len(hours)) - 1, 0)]
    in_window = distances < radius
    if len(set(hours[in_window])) < 3:
        return None
    weights = (1 - (distances[in_window] / radius) ** 3) ** 3
    return np.polyfit(
        hours[in_window] - hour, delays[in_window], 2, w=np.sqrt(weights)
    )[-1]


def assert_matches_loess(actual: list[tuple], arrivals_sql: str, data_dir: str) -> None:
    points_by_carrier = defaultdict(list)
    arrivals = run_duckdb(arrivals_sql, data_dir).drop_null()
    for carrier, *point in zip(*arrivals.to_pydict().values()):
        points_by_carrier[carrier].append(point)
    expected = []
    for carrier, points in points_by_carrier.items():
        hours, delays = np.array(points).T
        for hour in set(hours):
            expected.append(
                (
                    carrier,
                    hour,
                    (hours == hour).sum(),
                    predict_loess(hours, delays, hour),
                )
            )
    assert expected
    for actual_row, expected_row in zip(actual, sort_rows(expected), strict=True):
        assert actual_row[:3] == expected_row[:3]
        assert actual_row[3] == (
            expected_row[3] and pytest.approx(expected_row[3], rel=1e-7, abs=1e-6)
        )


def create_arrivals_df(spark, curves: dict):
    overrides = [
        {
            "unique_carrier": carrier,
            "crs_arr_time": f"{hour}00",
            "arr_delay": round(delay),
        }
        for carrier, (hours, delays) in curves.items()
        for hour, delay in zip(hours, delays)
    ]
    return create_flights_df(spark, overrides)


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_loess_matches_row_level_weighted_fit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = collect_sorted_rows(trends.smoothed_carrier_trend(spark, data_dir))
    assert_matches_loess(actual, f"{ARRIVALS_SELECT} FROM flights", data_dir)


def test_first_day_trend_matches_reference_loess(spark, awkward_dir):
    curves_df = trends.first_day_carrier_trend(spark, awkward_dir).where(
        "method = 'loess'"
    )
    assert_matches_loess(
        collect_sorted_rows(curves_df.drop("method")),
        FIRST_DAY_ARRIVALS_SQL,
        awkward_dir,
    )


@pytest.mark.parametrize("n_flights", [999, 1_001])
def test_requested_method_is_used_regardless_of_input_size(spark, n_flights):
    indices = np.arange(n_flights)
    flights = create_arrivals_df(spark, {"A0": (indices % 24, indices % 7)})
    assert set(collect_sorted_rows(carrier_trend(flights), "method")) == {("loess",)}
    assert set(collect_sorted_rows(carrier_trend(flights, "spline"), "method")) == {
        ("spline",)
    }
    with pytest.raises(ValueError, match="loess, spline"):
        carrier_trend(flights, "guess")


def test_spline_smoothness_adapts_to_true_curve(spark):
    rng = np.random.default_rng(3)
    hours = rng.integers(0, 25, 3_000)
    true_curves = {
        "line": lambda hour: hour - 5.0,
        "wave": lambda hour: 15 * np.sin(hour / 2.5),
    }
    noisy_curves = {
        name: (hours, rng.normal(curve_fn(hours), 20))
        for name, curve_fn in true_curves.items()
    }
    curves = (
        spline_carrier_trend(create_arrivals_df(spark, noisy_curves))
        .toPandas()
        .groupby("unique_carrier")
    )
    for name, curve in curves:
        true_delays = true_curves[name](curve.arr_hour)
        errors = curve.smoothed_delay - true_delays
        raw_errors = curve.mean_arr_delay - true_delays
        assert (errors**2).sum() < (raw_errors**2).sum()
        assert (errors.abs() < 4 * curve.standard_error).all()
    assert (
        curves.effective_df.first()["line"]
        < 4
        < 7
        < curves.effective_df.first()["wave"]
    )


def test_spline_equals_hourly_means_for_sparse_or_constant_data(spark):
    curves = {
        "one": ([5], [3]),
        "two": ([5, 5, 9], [1, 3, 8]),
        "flat": ([1, 2, 7, 24], [4] * 4),
    }
    actual = spline_carrier_trend(create_arrivals_df(spark, curves)).collect()
    assert len(actual) == 7
    assert all(
        row.smoothed_delay == pytest.approx(row.mean_arr_delay) for row in actual
    )


def test_spline_preserves_carrier_means_on_edge_case_data(spark, awkward_dir):
    curves = trends.spline_carrier_trend(spark, awkward_dir).toPandas()
    for _, curve in curves.groupby("unique_carrier"):
        total_delay = curve.n_flights @ curve.mean_arr_delay
        assert curve.n_flights @ curve.smoothed_delay == pytest.approx(
            total_delay, abs=1e-2
        )
