"""Data profiling: missing values and categorical levels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab.functions.numbers import is_missing
from flightlab.operators.ranking import add_row_number
from flightlab.operators.reshape import stack_aggregates
from flightlab.sources.scratch import materialize

_FLAGS_PER_WORD = 63


def null_indicators(table: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Replace every column not in ``keep`` with an indicator: 1 if missing, otherwise 0."""
    return table.withColumns(
        {
            field.name: is_missing(field).cast("int")
            for field in table.drop(*keep).schema
        }
    )


def null_profile(table: DataFrame) -> DataFrame:
    """Return the count and share of missing values in each column."""
    aggregates = {
        field.name: {"n_rows": F.count("*"), "n_missing": F.count_if(is_missing(field))}
        for field in table.schema
    }
    profile_df = stack_aggregates(table, "column_name", aggregates)
    return profile_df.withColumn("missing_share", F.try_divide("n_missing", "n_rows"))


def null_patterns(table: DataFrame) -> DataFrame:
    """Return each combination of columns missing together, with its ``n_rows`` and ``share``.

    Rows are grouped by bitmask, so column names are decoded only once per pattern.
    """
    bitmasks: dict[str, Column] = {}
    name_exprs = []
    for position, field in enumerate(table.schema):
        mask_col = f"word_{position // _FLAGS_PER_WORD}"
        bit = 1 << position % _FLAGS_PER_WORD
        bitmasks[mask_col] = (
            bitmasks.get(mask_col, F.lit(0)) + is_missing(field).cast("bigint") * bit
        )
        name_exprs.append(F.when(F.col(mask_col).bitwiseAND(bit) != 0, field.name))
    patterns_df = materialize(
        table.groupBy(*(mask.alias(name) for name, mask in bitmasks.items())).count()
    )
    missing_cols = F.array_compact(F.array(*name_exprs))
    return patterns_df.select(
        F.array_join(missing_cols, ",").alias("missing_columns"),
        F.size(missing_cols).alias("n_columns"),
        F.col("count").alias("n_rows"),
        (F.col("count") / patterns_df.agg(F.sum("count")).scalar()).alias("share"),
    )


def category_levels(
    table: DataFrame, columns: Sequence[str], order_by: str
) -> DataFrame:
    """Return the distinct non-null values of each column with two 1-based indexes.

    ``level_code`` ranks them by value and ``appearance_rank`` by their minimum ``order_by``.
    """
    levels_df = (
        table.unpivot(order_by, list(columns), "column_name", "level")
        .filter(F.col("level").isNotNull())
        .groupBy("column_name", "level")
        .agg(F.min(order_by).alias("first_seen"))
    )
    encoded_df = add_row_number(levels_df, ["level"], ["column_name"], "level_code")
    ranked_df = add_row_number(
        encoded_df, ["first_seen", "level"], ["column_name"], "appearance_rank"
    )
    return ranked_df.drop("first_seen")
