"""Test that results are unchanged when tasks fail mid-partition and are retried."""

import pytest
from pyspark.sql import DataFrame

from flightlab.analysis import delays
from flightlab.ml.forest import ForestLearner
from flightlab.operators.sampling import sample_rows
from flightlab.plans.explore import write_status_subsets
from flightlab.plans.merge import upsert_current_flights
from flightlab.plans.modelling import holdout_forest
from flightlab.sources.scratch import new_scratch_path
from tests.support import (
    assert_same_rows,
    make_report_row,
    create_reports_df,
    inject_task_failures,
)


def sample(flights: DataFrame) -> DataFrame:
    return sample_rows(flights, 100)


def subsets(flights: DataFrame) -> DataFrame:
    return write_status_subsets(
        flights, new_scratch_path(flights.sparkSession, "subsets")
    )


def merge(flights: DataFrame) -> DataFrame:
    spark = flights.sparkSession
    reports = create_reports_df(spark, [make_report_row(1, 1, hour=1)])
    return upsert_current_flights(
        flights, reports, new_scratch_path(spark, "current")
    ).read()


def forest(flights: DataFrame) -> DataFrame:
    return holdout_forest(flights, ForestLearner(3, 2)).predictions


@pytest.mark.parametrize(
    "job",
    [
        sample,
        subsets,
        merge,
        forest,
        delays.route_delay_summary,
        delays.route_quartiles,
    ],
)
def test_task_retries_do_not_change_results(flights, tmp_path, job):
    flights_2007 = flights.filter("year = 2007")
    assert_same_rows(
        job(inject_task_failures(flights_2007, tmp_path)).collect(),
        job(flights_2007).collect(),
    )
    assert any(tmp_path.iterdir())
