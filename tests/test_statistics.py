"""Check quantiles, densities, correlations and rankings against NumPy and known values."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightlab.analysis.delays import hub_delay_stats
from flightlab.analysis.distributions import skewness_profile
from flightlab.analysis.trends import hourly_profile
from flightlab.operators.correlation import (
    ordered_correlation_matrix,
    correlation_matrix,
    label_correlations,
)
from flightlab.operators.density import kernel_density
from flightlab.operators.quantiles import describe_measure, value_counts
from flightlab.operators.ranking import paginate_by_key, add_row_number, top_k_with_ties
from flightlab.queries import delays, distributions
from flightlab.sources.tables import read_flights, create_local_df
from tests.support import assert_same_rows, create_flights_df, collect_sorted_rows

INTEGER_STRATEGY = st.integers(-5, 5) | st.integers(-(2**31), 2**31 - 1)


@pytest.mark.parametrize("in_bands", [False, True])
@settings(max_examples=10, deadline=None, derandomize=True)
@given(groups=st.lists(st.lists(INTEGER_STRATEGY, min_size=2), min_size=5))
def test_describe_measure_matches_numpy(spark, spread_out, in_bands, groups):
    session = spread_out if in_bands else spark
    rows = [
        (group_id, value)
        for group_id, values in enumerate(groups)
        for value in (*values, None)
    ]
    stats_df = describe_measure(
        create_local_df(session, rows, "g int, x int"), "x", ["g"]
    )
    for (_, *statistics), x in zip(collect_sorted_rows(stats_df), groups, strict=True):
        quartiles = np.percentile(np.array(x, float), [25, 50, 75])
        expected = [
            len(x) + 1,
            len(x),
            np.mean(x),
            np.std(x, ddof=1),
            min(x),
            *quartiles,
            max(x),
        ]
        assert statistics == pytest.approx(expected)


def test_hub_stats_handle_multiple_single_and_all_null_values(spark):
    delays_by_hub = {
        "ATL": (1, 2, 3, 10, None),
        "DEN": (7,),
        "SEA": (None,),
        "atl": (1,),
    }
    overrides = [
        {"origin": hub, "dep_delay_new": d}
        for hub in delays_by_hub
        for d in delays_by_hub[hub]
    ]
    sd = (50 / 3) ** 0.5
    assert_same_rows(
        collect_sorted_rows(hub_delay_stats(create_flights_df(spark, overrides))),
        [
            ("ATL", 5, 4, 4.0, 2.5, sd, sd / 2),
            ("DEN", 1, 1, 7.0, 7.0, None, None),
            ("SEA", 1, 0, None, None, None, None),
        ],
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_approx_route_quartiles_are_observed_values_within_rank_error(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    delays_by_route = defaultdict(list)
    flights = read_flights(spark, data_dir)
    for origin, dest, delay in collect_sorted_rows(
        flights, "origin", "dest", "dep_delay_new"
    ):
        delays_by_route[f"{origin}-{dest}"] += [] if delay is None else [delay]
    actual = collect_sorted_rows(delays.approx_route_quartiles(spark, data_dir))
    assert [route for route, *_ in actual] == sorted(delays_by_route)
    for route, n, *quartiles in actual:
        values = sorted(delays_by_route[route])
        assert n == len(values) and (n or quartiles == [None] * 3)
        for p, value in zip((0.25, 0.5, 0.75), quartiles if n else ()):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.01 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= p * n <= max_rank + tolerance
            )


def test_density_matches_row_level_gaussian_kde(spark):
    samples = {
        "skewed": [0, 0, 1, 2, 3, 5, 8, 900],
        None: [4] * 9 + [6],
        "flat": [3, 3],
        "none": [],
    }
    rows = [
        (name, value) for name, values in samples.items() for value in (*values, None)
    ]
    counts_df = value_counts(
        create_local_df(spark, rows, "g string, x int"), "x", ["g"]
    )
    actual = kernel_density(counts_df, ["g"]).orderBy("grid_index").collect()
    assert {row.g for row in actual} == {"skewed", None}
    for name in ("skewed", None):
        x = np.array(samples[name], float)
        sd = x.std(ddof=1)
        iqr = np.subtract(*np.percentile(x, [75, 25]))
        bandwidth = 0.9 * (min(sd, iqr / 1.34) or sd) * len(x) ** -0.2
        z = (np.linspace(x.min(), x.max(), 512)[:, None] - x) / bandwidth
        expected = np.exp(-z * z / 2).mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
        assert [row.density for row in actual if row.g == name] == pytest.approx(
            expected, abs=1e-12
        )


def test_density_integrates_to_one_on_a_wide_grid(flights):
    density_df = kernel_density(value_counts(flights, "distance"), [], -1_000, 9_220)
    assert density_df.agg(F.sum("density") * 20).first()[0] == pytest.approx(1)


def test_correlations_handle_large_offsets_and_constant_columns(spark):
    df = spark.range(1_000).selectExpr(
        "1e12 + id AS a", "1e12 - 3 * id AS b", "0.1D AS c"
    )
    matrix = {
        row[:2]: row[3]
        for row in collect_sorted_rows(correlation_matrix(df, ["a", "b", "c"]))
    }
    assert matrix["a", "a"] == 1 and matrix["a", "b"] == matrix[
        "b", "a"
    ] == pytest.approx(-1)
    assert all(value is None for pair, value in matrix.items() if "c" in pair)


@pytest.mark.parametrize("n_rows", [343, 777])
def test_constant_columns_have_null_skewness_and_correlation_across_partitions(
    spark, n_rows
):
    df = spark.range(0, n_rows, 1, 7).selectExpr(
        "2007 AS a", "1 AS b", "905 AS c", "id"
    )
    assert (
        collect_sorted_rows(skewness_profile(df, ["a", "b", "c"]), "skewness")
        == [(None,)] * 3
    )
    correlations_df = label_correlations(df, "id", ["a", "b", "c"])
    assert collect_sorted_rows(correlations_df, "correlation") == [(None,)] * 3


def test_heat_map_clusters_correlated_columns(spark):
    column_exprs = {
        "a1": "sin(id)",
        "b1": "cos(3 * id)",
        "a2": "sin(7 * id) - 9 * sin(id)",
        "flat": "1",
    }
    column_exprs |= {"b2": "cos(3 * id) + cos(5 * id)", "a3": "sin(id) + sin(11 * id)"}
    df = spark.range(2_000).selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )
    first_row_df = ordered_correlation_matrix(df, list(column_exprs)).filter(
        "position_a = 1"
    )
    column_order = [
        name for _, name in collect_sorted_rows(first_row_df, "position_b", "col_b")
    ]
    assert column_order[:3] == ["a1", "a2", "a3"] and set(column_order[3:5]) == {
        "b1",
        "b2",
    }


def test_heat_map_values_match_correlation_matrix(spark, awkward_dir):
    columns = ("col_a", "col_b", "correlation")
    assert_same_rows(
        collect_sorted_rows(
            distributions.correlation_heat_map(spark, awkward_dir), *columns
        ),
        collect_sorted_rows(
            distributions.correlation_matrix(spark, awkward_dir), *columns
        ),
    )


def test_top_k_keeps_ties_and_excludes_nulls(spark):
    df = create_local_df(spark, [(9,), (7,), (7,), (1,), (None,)], "x int")
    assert collect_sorted_rows(top_k_with_ties(df, 2, "x")) == [(7, 2), (7, 2), (9, 1)]


def test_row_numbers_are_consecutive_across_range_partitions(spread_out):
    df = spread_out.range(900).selectExpr("id", "id < 600 AS low")
    numbered_df = add_row_number(df, [F.desc("id")], ["low"])
    assert collect_sorted_rows(numbered_df) == [
        (n, n < 600, (600 if n < 600 else 900) - n) for n in range(900)
    ]


def test_pagination_orders_keys_by_first_occurrence(spark):
    df = create_local_df(
        spark, enumerate([12, 3, 12, None, 7, 3, None]), "id int, month int"
    )
    page_df = paginate_by_key(df, "month", 2, 3, "id")
    assert collect_sorted_rows(page_df) == [
        (2, 1, 3),
        (2, 5, 3),
        (3, 3, None),
        (3, 6, None),
    ]


def test_next_mean_skips_missing_hours_but_not_null_means(spark):
    delay_by_time = {"0500": 1, "0600": 2, "0900": None, "2400": 4, "NA": 5}
    flights = create_flights_df(
        spark, [{"crs_arr_time": t, "arr_delay": d} for t, d in delay_by_time.items()]
    )
    profile = collect_sorted_rows(
        hourly_profile(flights), "position", "arr_hour", "next_mean"
    )
    assert profile == [
        (1, 5, 2.0),
        (2, 6, None),
        (3, 9, 4.0),
        (4, 24, None),
        (5, None, None),
    ]
