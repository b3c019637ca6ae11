"""Additive model formulas, such as ``arr_delay ~ dep_delay + origin``, as label and feature vector.

Slots are laid out as by MLlib's ``RFormula``. Unlike it, this counts the levels of all text terms
in one scan, checks their number before holding them, and accepts empty text and single-level terms.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab.operators.cleaning import drop_incomplete_rows
from flightlab.schema import require_columns

# Limit cardinality because levels are stored in the model, which is sent to every task.
MAX_LEVELS = 100_000


@dataclass(frozen=True)
class Formula:
    """A response column and its additive predictor terms."""

    response: str
    terms: tuple[str, ...]

    @classmethod
    def from_text(cls, text: str) -> "Formula":
        """Parse ``response ~ term + term + ...``, deduplicating repeated terms."""
        response, _, rhs = (side.strip() for side in text.partition("~"))
        terms = tuple(dict.fromkeys(term.strip() for term in rhs.split("+")))
        if not all(name.isidentifier() for name in (response, *terms)):
            raise ValueError(
                f"expected 'response ~ column + column + ...', not {text!r}"
            )
        return cls(response, terms)


@dataclass(frozen=True)
class FeatureEncoding:
    """A fitted encoding. ``levels`` lists each categorical term's values, most frequent first.

    Categorical terms are one-hot encoded, with one vector slot per level except the last. The last
    level, nulls and unseen levels encode as all zeros. ``model`` adds the ``features`` vector and
    uses only built-in stages, so it can be saved and loaded.
    """

    terms: tuple[str, ...]
    levels: Mapping[str, Sequence[str]]
    model: PipelineModel

    @property
    def slot_names(self) -> list[str]:
        """The feature names in vector order: the term if numeric, otherwise ``term=level``."""
        return [name for term in self.terms for name in self._slots_of(term)]

    def slot_columns(self, encoded_df: DataFrame, *keep: str) -> DataFrame:
        """Select the ``keep`` columns and expand the feature vector into one column per slot."""
        slots = [
            F.col("slots")[i].alias(name) for i, name in enumerate(self.slot_names)
        ]
        return encoded_df.withColumn("slots", vector_to_array("features")).select(
            *keep, *slots
        )

    def set_slot(self, term: str) -> Column:
        """Return the feature vector index of a categorical term's active slot, or null if none."""
        preceding = self.terms[: self.terms.index(term)]
        offset = sum(len(self._slots_of(t)) for t in preceding)
        width = len(self._slots_of(term))
        index = F.col(_index_column(term)).cast("int") if width else F.lit(0)
        return F.when(index < width, index + offset)

    def _slots_of(self, term: str) -> list[str]:
        if term not in self.levels:
            return [term]
        return [f"{term}={level}" for level in self.levels[term][:-1]]


def fit_encoding(
    df: DataFrame,
    terms: Sequence[str],
    max_levels: int = MAX_LEVELS,
    weight_col: str | None = None,
) -> FeatureEncoding:
    """Fit a one-hot encoding for the string terms, passing other terms through unchanged.

    ``weight_col`` names a column of frequency weights. Raises ``ValueError`` if the string terms
    have more than ``max_levels`` levels in total.
    """
    require_columns(df, terms)
    string_terms = [
        name for name, dtype in df.select(*terms).dtypes if dtype == "string"
    ]
    levels = _levels_by_frequency(df, string_terms, max_levels, weight_col)
    one_hot_levels = {
        term: values[:-1] for term, values in levels.items() if len(values) > 1
    }
    used_terms = [
        term for term in terms if term in one_hot_levels or term not in string_terms
    ]
    input_cols = [
        _one_hot_column(term) if term in one_hot_levels else term for term in used_terms
    ]
    stages = [*_indicator_stages(df, one_hot_levels), *_assembling_stages(input_cols)]
    return FeatureEncoding(tuple(terms), levels, PipelineModel(stages))


def apply_formula(
    df: DataFrame, formula_text: str, max_levels: int = MAX_LEVELS
) -> tuple[DataFrame, FeatureEncoding]:
    """Return the complete rows with ``label`` and ``features`` added, and the fitted encoding."""
    formula = Formula.from_text(formula_text)
    require_columns(df, (formula.response, *formula.terms))
    complete_df = drop_incomplete_rows(df, (formula.response, *formula.terms))
    encoding = fit_encoding(complete_df, formula.terms, max_levels)
    labelled_df = complete_df.withColumn(
        "label", F.col(formula.response).cast("double")
    )
    return encoding.model.transform(labelled_df), encoding


def _levels_by_frequency(
    df: DataFrame, terms: Sequence[str], max_levels: int, weight_col: str | None
) -> dict[str, list[str]]:
    if not terms:
        return {}
    long_df = df.unpivot(
        [weight_col] if weight_col else [], list(terms), "term", "level"
    ).dropna()
    counts_df = long_df.groupBy("term", "level").agg(
        F.sum(weight_col or F.lit(1)).alias("count")
    )
    level_rows = counts_df.orderBy(F.desc("count"), "level").take(max_levels + 1)
    if len(level_rows) > max_levels:
        raise ValueError(
            f"{', '.join(terms)} have more than {max_levels} levels to encode"
        )
    return {
        term: [row.level for row in level_rows if row.term == term] for term in terms
    }


def _indicator_stages(
    df: DataFrame, levels: Mapping[str, Sequence[str]]
) -> list[Transformer]:
    if not levels:
        return []
    # MLlib rejects empty level names, so prefix each level as `term=level`.
    level_exprs = ", ".join(
        f"concat('{term}=', `{term}`) AS `{term}_level`" for term in levels
    )
    prefixer = SQLTransformer(statement=f"SELECT *, {level_exprs} FROM __THIS__")
    # All other values map to one extra, final index, which the one-hot encoder drops.
    indexers = [
        StringIndexerModel.from_labels(
            [f"{term}={level}" for level in levels[term]],
            inputCol=f"{term}_level",
            outputCol=_index_column(term),
            handleInvalid="keep",
        )
        for term in levels
    ]
    encoder = OneHotEncoder(
        inputCols=list(map(_index_column, levels)),
        outputCols=list(map(_one_hot_column, levels)),
    )
    return [
        prefixer,
        *indexers,
        encoder.fit(PipelineModel([prefixer, *indexers]).transform(df)),
    ]


def _assembling_stages(input_cols: Sequence[str]) -> list[Transformer]:
    renamed_cols = [
        "given_features" if name == "features" else name for name in input_cols
    ]
    assembler = VectorAssembler(inputCols=renamed_cols, outputCol="features")
    if "features" not in input_cols:
        return [assembler]
    rename_sql = "SELECT * EXCEPT (features), features AS given_features FROM __THIS__"
    return [SQLTransformer(statement=rename_sql), assembler]


def _index_column(term: str) -> str:
    return f"{term}_index"


def _one_hot_column(term: str) -> str:
    return f"{term}_slots"
