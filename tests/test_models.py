"""Test the full-size arrival delay models on held-out flights against a linear baseline."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import functions as F

from flightlab.ml.arrival import fit_candidate_model, validation_errors
from flightlab.ml.forest import ForestLearner, get_forest_stage
from flightlab.ml.inputs import (
    CANDIDATE_FEATURES,
    FINAL_FEATURES,
    labelled_flights,
    select_tuning_rows,
    select_complete_rows,
)
from flightlab.ml.tuning import FOREST_GRID
from flightlab.operators.features import build_model_table, cast_schedule_to_double
from flightlab.operators.sampling import assign_split
from flightlab.plans import modelling
from flightlab.queries import loading, models
from flightlab.sources.outputs import store
from flightlab.sources.tables import read_flights
from tests.support import (
    assert_same_rows,
    list_files_recursively,
    create_flights_df,
    collect_sorted_rows,
    run_duckdb,
    stopping_before,
)


def rmse(rows) -> float:
    return float(np.sqrt(np.mean((rows.prediction - rows.arr_delay) ** 2)))


def compute_linear_fit_rmse(training, evaluation) -> float:
    coefs = np.polyfit(training.dep_delay, training.arr_delay, 1)
    return rmse(evaluation.assign(prediction=np.polyval(coefs, evaluation.dep_delay)))


@pytest.fixture(scope="module")
def usable(flights):
    return select_complete_rows(
        flights, FINAL_FEATURES, keep=["unique_carrier"]
    ).toPandas()


@pytest.fixture(scope="module")
def predicted(spark, small_dir, usable):
    predictions = models.forest_holdout_predictions(spark, small_dir).toPandas()
    return usable.merge(predictions, how="outer", validate="one_to_one")


def test_forest_scores_all_complete_rows_with_rmse_near_linear_baseline(
    predicted, usable
):
    training, validation = (rows for _, rows in predicted.groupby("split"))
    assert len(training) + len(validation) == len(predicted) == len(usable)
    assert predicted.prediction.between(
        training.arr_delay.min(), training.arr_delay.max()
    ).all()
    assert rmse(validation) <= 1.15 * compute_linear_fit_rmse(training, validation)


def test_errors_by_carrier_match_holdout_predictions(spark, small_dir, predicted):
    actual = models.holdout_error_by_carrier(spark, small_dir).collect()
    assert sum(row.n_rows for row in actual) == len(predicted)
    for carrier, *scores in actual:
        rows = predicted[predicted.unique_carrier.fillna("?") == (carrier or "?")]
        validation = rows[rows.split == "validation"]
        errors = validation.prediction - validation.arr_delay
        metrics = [rmse(validation), errors.abs().mean(), errors.mean()]
        assert scores[:2] == [len(rows), len(errors)]
        assert scores[2:] == (pytest.approx(metrics) if len(errors) else [None] * 3)


def test_departure_delay_dominates_feature_importance(spark, small_dir):
    importances = dict(models.forest_feature_importance(spark, small_dir).collect())
    assert importances.keys() == set(FINAL_FEATURES) and sum(
        importances.values()
    ) == pytest.approx(1)
    assert importances["dow_0"] == 0
    assert (
        sum(
            importance
            for name, importance in importances.items()
            if name.startswith("dep_")
        )
        > 0.5
    )


def test_forest_grid_search_evaluates_all_param_combinations(spark, small_dir, flights):
    rows = select_tuning_rows(flights).toPandas()
    actual = models.forest_grid_search(spark, small_dir).toPandas()
    assert tuple(zip(actual.num_trees, actual.max_depth)) == FOREST_GRID
    assert set(actual.n_rows) == {len(rows)}
    assert list(actual.mean_rmse[actual.is_best]) == [actual.mean_rmse.min()]
    assert actual.mean_rmse.max() <= 1.2 * compute_linear_fit_rmse(rows, rows)
    assert actual.mean_rmse.min() <= 1.1 * compute_linear_fit_rmse(rows, rows)


def test_compared_models_outperform_mean_baseline(spark, small_dir, usable):
    actual = models.compare_models(spark, small_dir).toPandas().set_index("model")
    assert set(actual.n_rows) == {len(usable)}
    assert list(actual.position) == list(actual.mean_rmse.rank())
    assert actual.mean_rmse["mean"] == pytest.approx(usable.arr_delay.std(), rel=0.02)
    assert actual.mean_rmse[
        ["linear", "lasso", "forest"]
    ].max() <= 1.2 * compute_linear_fit_rmse(usable, usable)


def test_build_resumes_and_saves_model_that_scores_raw_flights(
    spark, flights, usable, tmp_path
):
    with stopping_before("model/_FINISHED"):
        modelling.build_arrival_model(flights, str(tmp_path))
    completed_files = list_files_recursively(
        tmp_path / "sets"
    ) | list_files_recursively(tmp_path / "tuning")
    (summary,) = modelling.build_arrival_model(flights, str(tmp_path)).collect()
    assert (
        list_files_recursively(tmp_path / "sets")
        | list_files_recursively(tmp_path / "tuning")
        == completed_files
    )

    def read_output(name: str):
        return spark.read.parquet(str(tmp_path / name))

    assert summary.n_rows == summary.n_training + summary.n_validation == len(usable)
    assert summary.validation_rmse <= min(
        1.2 * compute_linear_fit_rmse(usable, usable), summary.baseline_rmse
    )
    assert (
        summary.top_feature
        == max(
            collect_sorted_rows(read_output("importances"), "importance", "feature")
        )[1]
    )
    tuning = collect_sorted_rows(
        read_output("tuning"), "mean_rmse", "num_trees", "max_depth"
    )
    assert len(tuning) == 9
    assert min(tuning) == (summary.cv_rmse, summary.num_trees, summary.max_depth)

    model = PipelineModel.load(str(tmp_path / "model"))
    assert get_forest_stage(model).getNumTrees == summary.num_trees
    validation = read_output("validation_predictions")
    assert summary.validation_rmse == pytest.approx(rmse(validation.toPandas()))
    assert set(collect_sorted_rows(validation)) < set(
        collect_sorted_rows(model.transform(flights), *validation.columns)
    )


@pytest.mark.parametrize(
    "fit", [modelling.holdout_forest, modelling.holdout_candidate_model]
)
def test_validation_rows_do_not_leak_into_training(spark, awkward_dir, fit):
    flights = read_flights(spark, awkward_dir)
    corruptions = {"arr_delay": "-500", "dep_delay": "77", "origin": "'NEW'"}
    corrupted_df = assign_split(flights).withColumns(
        {
            name: F.expr(f"if(split = 'validation', {sql}, {name})")
            for name, sql in corruptions.items()
        }
    )
    first, second = (
        fit(df).predictions.toPandas() for df in (flights, corrupted_df.drop("split"))
    )
    assert np.isfinite(first.prediction).all() and np.isfinite(second.prediction).all()
    joined = first[first.split == "training"].merge(second, on="flight_id")
    assert list(joined.prediction_x) == pytest.approx(list(joined.prediction_y))


def test_candidate_model_imputes_missing_values_without_dropping_rows(
    spark, small_dir, flights
):
    labelled = labelled_flights(flights, CANDIDATE_FEATURES).toPandas()
    rows = labelled.merge(models.candidate_predictor_model(spark, small_dir).toPandas())
    assert len(rows) == len(labelled) and rows.imputed.any()
    assert list(rows.imputed) == list(rows[list(CANDIDATE_FEATURES)].isna().any(axis=1))
    rows = rows.fillna({"dep_delay": rows.dep_delay[rows.split == "training"].median()})
    training, validation = (group for _, group in rows.groupby("split"))
    assert rmse(validation) <= 1.25 * compute_linear_fit_rmse(training, validation)


def test_saved_candidate_model_retains_imputation_and_airport_encoding(spark, tmp_path):
    overrides = [
        {
            "origin": origin,
            "dep_delay": n % 11,
            "arr_delay": n % 11 + extra_delay + n % 3,
        }
        for origin, extra_delay in (("ATL", 0), ("DEN", 20), ("SEA", 0))
        for n in range(400 if origin != "SEA" else 100)
    ]
    holdout = modelling.holdout_candidate_model(create_flights_df(spark, overrides))
    modelling.save_holdout(holdout, str(tmp_path))
    missing_values = {"dep_delay": None, "unique_carrier": None, "crs_dep_time": "NA"}
    new_flights = create_flights_df(
        spark,
        [{"origin": origin, **missing_values} for origin in ("ATL", "DEN", "NEW")],
    )
    scored = PipelineModel.load(str(tmp_path / "model")).transform(new_flights)
    expected = {"ATL": 6, "DEN": 26, "NEW": 6}
    assert dict(collect_sorted_rows(scored, "origin", "prediction")) == pytest.approx(
        expected, abs=1.5
    )


@pytest.mark.parametrize("origins", [("ATL",), ("ATL", "DEN")])
def test_candidate_model_trains_on_flights_with_null_carrier(spark, origins):
    overrides = [
        {"unique_carrier": None, "origin": origin, "arr_delay": 20 * index + n % 3}
        for index, origin in enumerate(origins)
        for n in range(300)
    ]
    flights = create_flights_df(spark, overrides)
    scored = fit_candidate_model(flights).transform(flights)
    expected = {origin: 20 * index + 1 for index, origin in enumerate(origins)}
    assert dict(collect_sorted_rows(scored, "origin", "prediction")) == pytest.approx(
        expected, abs=1
    )


def test_new_flights_are_scored_from_their_latest_report(spark, small_dir, usable):
    expected = run_duckdb(models.NEW_FLIGHTS_SQL, small_dir).to_pandas()
    actual = models.score_new_flights(spark, small_dir).toPandas()
    rows = expected.merge(actual)
    assert len(rows) == len(expected) == len(actual)
    assert list(rows.prediction.notna()) == list(rows.scored)
    landed = rows[rows.scored & (rows.arr_delay < 39)]
    assert rmse(landed) <= 1.2 * compute_linear_fit_rmse(usable, landed)


def test_scoring_ignores_arrival_columns_and_requires_all_features(
    spark, flights, tmp_path
):
    model = modelling.load_or_train_model(flights, str(tmp_path), ForestLearner(3, 2))
    null_arrival_fields = dict.fromkeys(
        ("arr_time", "arr_delay", "air_time", "actual_elapsed_time")
    )
    new_flights = create_flights_df(
        spark, [{}, null_arrival_fields, {"crs_dep_time": "9:05"}, {"distance": None}]
    )
    landed, airborne, *unscored = (
        model.transform(new_flights).select("scored", "prediction").collect()
    )
    assert landed == airborne and landed.scored
    assert unscored == [(False, None)] * 2


def test_cast_schedule_to_double_is_idempotent(flights):
    cast_df = cast_schedule_to_double(flights)
    assert collect_sorted_rows(cast_schedule_to_double(cast_df)) == collect_sorted_rows(
        cast_df
    )


def test_stored_model_table_trains_same_forests_as_raw_flights(flights, tmp_path):
    learner = ForestLearner(3, 2)

    def run_pipelines(source_df, output_dir) -> list:
        return [
            modelling.holdout_forest(source_df, learner).predictions,
            modelling.load_or_train_model(
                source_df, str(output_dir / "scoring"), learner
            ).transform(flights),
            modelling.build_arrival_model(
                source_df, str(output_dir / "build"), [learner]
            ),
        ]

    stored_df = store(build_model_table(flights), str(tmp_path / "table"))
    for actual, expected in zip(
        run_pipelines(stored_df, tmp_path / "a"), run_pipelines(flights, tmp_path / "b")
    ):
        assert_same_rows(actual.collect(), expected.collect())


def test_forest_trained_on_cleaning_job_splits_scores_all_complete_records(
    spark, data_dir
):
    actual = models.model_from_stored_sets(spark, data_dir)
    records = loading.csv_scan(spark, data_dir).selectExpr(
        "object_id", "line_no", "try_cast(DEP_DELAY AS DOUBLE) AS dep_delay"
    )
    rows = actual.toPandas().merge(records.toPandas(), validate="one_to_one")
    history = loading.bucket_flight_history(spark, data_dir)
    assert actual.columns == [
        "object_id",
        "line_no",
        "arr_delay",
        "split",
        "prediction",
    ]
    assert len(rows) == select_complete_rows(history, FINAL_FEATURES).count()
    training, validation = (group for _, group in rows.groupby("split"))
    assert rmse(validation) <= 1.15 * compute_linear_fit_rmse(training, validation)


def test_stored_features_and_split_are_not_recomputed(spark, tmp_path):
    model_df = build_model_table(
        create_flights_df(spark, [{"arr_delay": 20 * (n % 2)} for n in range(200)])
    )
    overrides = {
        "dep_delay_sq": model_df.arr_delay,
        "split": F.expr("if(flight_id > 2, 'training', 'validation')"),
    }
    model_df.withColumns(overrides).write.partitionBy("split").parquet(
        str(tmp_path / "sets")
    )
    actual = modelling.train_on_splits(
        spark, str(tmp_path / "sets"), str(tmp_path), ForestLearner(20, 2)
    )
    first, second = collect_sorted_rows(
        actual.where("split = 'validation'"), "flight_id", "prediction"
    )
    assert first[1] < second[1]
    assert (
        dict(spark.read.parquet(str(tmp_path / "importances")).collect())[
            "dep_delay_sq"
        ]
        == 1
    )
    assert (
        spark.read.parquet(str(tmp_path / "validation_errors")).first().n_validation
        == 2
    )


@pytest.mark.parametrize(
    "query",
    [
        models.forest_holdout_predictions,
        models.holdout_error_by_carrier,
        models.candidate_predictor_model,
        models.model_from_stored_sets,
        models.yearly_model_backtest,
    ],
)
def test_empty_input_yields_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_errors_by_carrier_avoid_row_level_forest_transform(flights, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(
            RandomForestRegressionModel, "transform", lambda *_: pytest.fail("by row")
        )
        holdout = modelling.holdout_forest(
            flights, ForestLearner(9, 5), keep=["unique_carrier"]
        )
    transformed_df = holdout.model.transform(assign_split(flights)).where(
        "scored AND arr_delay < 39"
    )
    actual, expected = (
        validation_errors(df, "unique_carrier").collect()
        for df in (holdout.predictions, transformed_df)
    )
    assert_same_rows(actual, expected)
