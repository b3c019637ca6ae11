"""Imputation of missing predictors, so incomplete flights can be modelled instead of dropped."""

from collections.abc import Sequence

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame

from flightlab.operators.quantiles import compute_medians
from flightlab.schema import quoted


def fit_median_imputer(
    df: DataFrame, columns: Sequence[str], fallback: float | None = None
) -> SQLTransformer:
    """Fit a stage that fills nulls with exact medians and adds ``<column>_missing`` flags.

    The medians of ``df`` are embedded in the stage, so it can be saved and applied to new data.
    All-null columns are filled with ``fallback``. The median is used because delays and durations
    are skewed; MLlib's ``Imputer`` only approximates it.
    """
    select_exprs = []
    for name, median in compute_medians(df, columns).items():
        fill_value = fallback if median is None else median
        literal = "double(NULL)" if fill_value is None else f"double('{fill_value!r}')"
        column = quoted(name)
        flag = quoted(f"{name}_missing")
        select_exprs += [
            f"coalesce({column}, {literal}) AS {column}",
            f"{column} IS NULL AS {flag}",
        ]
    replaced_cols = ", ".join(map(quoted, columns))
    statement = (
        f"SELECT * EXCEPT ({replaced_cols}), {', '.join(select_exprs)} FROM __THIS__"
    )
    return SQLTransformer(statement=statement)
