"""Check that samples, splits and folds are unbiased, complete and independent of partitioning."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flightlab.analysis.delays import hub_delay_stats, estimate_hub_delay_stats
from flightlab.analysis.traffic import traffic_by_fold
from flightlab.functions.flights import HUBS
from flightlab.functions.numbers import deterministic_uniform
from flightlab.operators.sampling import (
    assign_folds,
    assign_split,
    build_fold_sets,
    sample_rows,
    get_split,
)
from flightlab.queries import preparation
from flightlab.sources.tables import read_flights
from tests.support import assert_same_rows, collect_sorted_rows


def is_within_binomial_tolerance(count: int, n: int, p: float) -> bool:
    return abs(count - n * p) <= 5 * math.sqrt(n * p * (1 - p)) + 1


@pytest.mark.parametrize(
    "draw", [assign_split, assign_folds, lambda df, seed: sample_rows(df, 100, seed)]
)
def test_sampling_depends_on_seed_but_not_partitioning_or_row_order(
    spark, awkward_dir, draw
):
    flights = read_flights(spark, awkward_dir)
    shuffled_df = flights.repartition(7).sortWithinPartitions(F.desc("distance"))
    assert collect_sorted_rows(draw(flights, seed=1)) == collect_sorted_rows(
        draw(shuffled_df, seed=1)
    )
    assert collect_sorted_rows(draw(flights, seed=1)) != collect_sorted_rows(
        draw(flights, seed=2)
    )


def test_sample_is_uniform_subset_of_exact_size(spark, data_dir):
    all_rows = collect_sorted_rows(read_flights(spark, data_dir))
    sample = set(collect_sorted_rows(preparation.sample_flights(spark, data_dir)))
    assert len(sample) == 10_000 and sample < set(all_rows)
    decile_counts = Counter(
        10 * i // len(all_rows) for i, row in enumerate(all_rows) if row in sample
    )
    assert all(
        is_within_binomial_tolerance(decile_counts[decile], 10_000, 0.1)
        for decile in range(10)
    )


@pytest.mark.parametrize(("n_rows", "size"), [(0, 5), (3, 5), (5_000, 0), (5_000, 1)])
def test_sample_size_edge_cases(spark, n_rows, size):
    assert sample_rows(spark.range(n_rows), size, key=["id"]).count() == min(
        n_rows, size
    )


def test_split_respects_custom_weights(spark):
    split_df = assign_split(
        spark.range(20_000), {"a": 6, "none": 0, "b": 3, "c": 1}, key=["id"]
    )
    counts = dict(split_df.groupBy("split").count().collect())
    assert counts.keys() == {"a", "b", "c"}
    assert all(
        is_within_binomial_tolerance(counts[name], 20_000, p)
        for name, p in zip("abc", (0.6, 0.3, 0.1))
    )


def test_train_validation_ratio_is_three_to_one_in_every_year(spark, data_dir):
    flights = read_flights(spark, data_dir)
    split_df = preparation.train_validation_split(spark, data_dir).join(
        flights, "flight_id"
    )
    is_training = F.col("split") == "training"
    yearly_counts = (
        split_df.groupBy("year").agg(F.count_if(is_training), F.count("*")).collect()
    )
    assert all(
        is_within_binomial_tolerance(n_training, n, 0.75)
        for _, n_training, n in yearly_counts
    )
    assert sum(n for *_, n in yearly_counts) == flights.count()


def test_training_folds_are_balanced_when_split_uses_same_seed(spark):
    training_df = get_split(assign_split(spark.range(20_000), key=["id"]), "training")
    sizes = dict(
        assign_folds(training_df, key=["id"]).groupBy("fold").count().collect()
    )
    assert all(
        is_within_binomial_tolerance(sizes[fold], sum(sizes.values()), 0.2)
        for fold in range(1, 6)
    )


def test_fold_totals_match_held_out_and_training_sets(spark, awkward_dir):
    def compute_totals(df) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum("distance")).first())

    flights = read_flights(spark, awkward_dir)
    expected = []
    for name, (held_out_df, training_df) in build_fold_sets(
        flights, k=3, seed=9
    ).items():
        assert collect_sorted_rows(
            held_out_df.union(training_df).drop("fold")
        ) == collect_sorted_rows(flights)
        expected.append(
            (
                name,
                *compute_totals(flights),
                *compute_totals(held_out_df),
                *compute_totals(training_df),
            )
        )
    assert collect_sorted_rows(traffic_by_fold(flights, k=3, seed=9)) == expected


def test_all_folds_are_listed_for_empty_input(spark, empty_dir):
    folds = collect_sorted_rows(preparation.kfold_training_sets(spark, empty_dir))
    assert folds == [(f"fold{n}", 0, 0, 0, 0, 0, 0) for n in range(1, 6)]


def test_hub_estimates_match_sample_statistics_and_include_all_hubs(spark, awkward_dir):
    flights = read_flights(spark, awkward_dir)
    sample_stats_df = hub_delay_stats(sample_rows(flights, 300)).drop("n_flights")
    expected = {hub: (hub, 0, None, None, None, None) for hub in HUBS}
    expected |= {row[0]: row for row in collect_sorted_rows(sample_stats_df)}
    assert_same_rows(
        collect_sorted_rows(estimate_hub_delay_stats(flights, 300)), expected.values()
    )


def test_invalid_arguments_raise_value_error(flights):
    with pytest.raises(ValueError, match="sample size"):
        sample_rows(flights, -1)
    with pytest.raises(ValueError, match="weights"):
        assign_split(flights, {"a": 2, "b": -1})
    with pytest.raises(ValueError, match="2 folds"):
        assign_folds(flights, 1)


@pytest.mark.parametrize("size", [0, 1, 1_500, 2_999])
def test_large_sample_matches_sort_and_limit(flights, monkeypatch, size):
    expected = collect_sorted_rows(
        flights.orderBy(deterministic_uniform(["flight_id"], 7, "sample")).limit(size)
    )
    assert collect_sorted_rows(sample_rows(flights, size, seed=7)) == expected
    monkeypatch.setattr("flightlab.operators.sampling.SMALL_SAMPLE", 0)
    assert (
        collect_sorted_rows(sample_rows(flights.repartition(5), size, seed=7))
        == expected
    )
