"""Test that bin indices are bit-packed and prediction avoids Python UDF row buffering."""

import re

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from flightlab.ml import cells
from flightlab.ml.arrival import predict
from flightlab.ml.forest import ForestLearner
from flightlab.ml.inputs import FINAL_FEATURES, LABEL, select_complete_rows
from flightlab.operators.sampling import assign_folds
from flightlab.plans.modelling import holdout_forest
from flightlab.session import temporary_settings
from flightlab.sources.scratch import materialize
from tests.support import create_flights_df, collect_sorted_rows


@pytest.fixture(scope="module")
def history(spark):
    """Return synthetic flights, some with a null first feature and some with a null last one."""
    null_overrides = [{"dep_delay": None}, {"dep_del15": None}, *[{}] * 5]
    delays = [
        {"dep_delay": n % 37, "arr_delay": n % 37} | null_overrides[n % 7]
        for n in range(350)
    ]
    return create_flights_df(spark, delays)


@pytest.fixture(scope="module")
def holdout(history):
    return holdout_forest(history, ForestLearner(4, 3))


@pytest.fixture
def stored(monkeypatch) -> list:
    """Capture the DataFrames materialized during binning. The aggregated cells come last."""
    captured_dfs = []
    monkeypatch.setattr(
        cells, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    return captured_dfs


def test_prediction_plan_uses_map_in_arrow_and_prunes_feature_columns(holdout, capsys):
    holdout.predictions.explain("formatted")
    plan = capsys.readouterr().out
    assert "EvalPython" not in plan
    assert "MapInArrow\nInput [4]" in plan


@pytest.mark.parametrize(
    "columns", [["prediction"], ["scored", "fl_date", "prediction", "dow_1"]]
)
def test_predict_matches_model_transform_for_selected_columns(
    spark, history, holdout, columns
):
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        actual = collect_sorted_rows(predict(holdout.model, history, columns))
    assert actual == collect_sorted_rows(holdout.model.transform(history), *columns)


def test_predict_applies_custom_stage_after_forest(history, holdout):
    to_hours_sql = "SELECT flight_id, prediction / 60 AS prediction FROM __THIS__"
    model = PipelineModel(
        [*holdout.model.stages[:-1], SQLTransformer(statement=to_hours_sql)]
    )
    actual = predict(model, history, ["flight_id", "prediction"])
    assert collect_sorted_rows(actual) == collect_sorted_rows(model.transform(history))


def test_bins_are_packed_losslessly(spark, stored):
    df = spark.range(600).selectExpr(
        *(f"hash(id % 200, {n}) AS x{n}" for n in range(11))
    )
    binned = cells.BinnedDataset(df.selectExpr("*", "1 AS y"), "y", df.columns)
    # Two columns of packed bin indices, a count and two sums.
    assert len(stored[-1].columns) == 5

    def collect_sorted_points(points) -> list[list[float]]:
        return sorted(
            np.append(features, weight).tolist()
            for features, weight in points.collect()
        )

    expected = PipelineModel(binned.encoder).transform(df).groupBy("features").count()
    actual = binned.training_points().groupBy("features").sum("weight")
    assert collect_sorted_points(actual) == collect_sorted_points(expected)


@pytest.mark.parametrize("folds", [[], [1, 2, 3, 4, 5]])
def test_bin_aggregation_codegen_stays_below_jit_method_size_limit(
    history, stored, capsys, folds
):
    df = assign_folds(select_complete_rows(materialize(history), FINAL_FEATURES))
    cells.BinnedDataset(df, LABEL, FINAL_FEATURES, folds)
    stored[-1].explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8_000
