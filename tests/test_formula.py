"""Tests for formula parsing, and for fitting and applying categorical encoders and imputers."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import RFormula, SQLTransformer

from flightlab.ml.formula import Formula, apply_formula
from flightlab.ml.imputation import fit_median_imputer
from flightlab.sources.tables import create_local_df
from tests.support import collect_sorted_rows


def collect_feature_vectors(df, key_col: str) -> dict:
    return {row[key_col]: row.features.toArray().tolist() for row in df.collect()}


def test_formula_parsing_ignores_whitespace_and_duplicate_terms():
    assert Formula.from_text(" y~a +\n b + a") == Formula("y", ("a", "b"))


@pytest.mark.parametrize(
    "text", ["y", "y ~", "~ a", "y ~ a * b", "y ~ a +", "y ~ a ~ b"]
)
def test_invalid_formula_is_rejected(text):
    with pytest.raises(ValueError, match="response ~ column"):
        Formula.from_text(text)


def test_feature_vectors_match_mllib_rformula(flights):
    formula = "arr_delay ~ dep_delay + origin + distance + unique_carrier"
    complete_df = flights.dropna(
        subset=["arr_delay", *Formula.from_text(formula).terms]
    )
    expected_df = RFormula(formula=formula).fit(complete_df).transform(complete_df)
    encoded_df, _ = apply_formula(flights, formula)
    assert collect_feature_vectors(encoded_df, "flight_id") == collect_feature_vectors(
        expected_df, "flight_id"
    )


def test_saved_encoder_applies_fitted_categories_to_new_rows(spark, tmp_path):
    schema = "y int, x int, code string, same string"
    train_rows = [(1, 5, code, "s") for code in ("b", "b", "", "", "a", None)]
    _, encoding = apply_formula(
        create_local_df(spark, train_rows, schema), "y ~ code + same + x"
    )
    assert encoding.slot_names == ["code=", "code=b", "x"]

    encoding.model.save(str(tmp_path / "encoding"))
    new_rows = [(1, 7, code, "other") for code in ("", "b", "a", "unseen", None)]
    loaded_model = PipelineModel.load(str(tmp_path / "encoding"))
    encoded_df = loaded_model.transform(create_local_df(spark, new_rows, schema))
    baseline_vectors = dict.fromkeys(("a", "unseen", None), [0, 0, 7])
    assert collect_feature_vectors(encoded_df, "code") == {
        "": [1, 0, 7],
        "b": [0, 1, 7],
        **baseline_vectors,
    }


def test_saved_imputer_applies_fitted_medians_to_new_rows(spark, tmp_path):
    train_df = create_local_df(
        spark, [(x, None) for x in (1, 2, 3, 10, None)], "x int, never int"
    )
    fit_median_imputer(train_df, ["x", "never"]).save(str(tmp_path / "imputer"))
    new_df = create_local_df(spark, [(None, None), (-4, 6)], "x int, never int")
    imputed_df = SQLTransformer.load(str(tmp_path / "imputer")).transform(new_df)
    assert collect_sorted_rows(imputed_df, "x_missing", "x", "never") == [
        (False, -4.0, 6.0),
        (True, 2.5, None),
    ]
