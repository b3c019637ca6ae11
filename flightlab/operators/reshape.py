"""Unpivot helpers that let several aggregations share one scan and one shuffle."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each label to the named column expressions of one output row.
Variants = Mapping[object, Mapping[str, Column]]


def stack_variants(
    df: DataFrame, label_col: str, variants: Variants, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and variant, with the variant's key in ``label_col``."""
    return df.select(*keep_cols, F.inline(_build_variant_array(label_col, variants)))


def stack_aggregates(df: DataFrame, label_col: str, aggregates: Variants) -> DataFrame:
    """Return one row per entry of ``aggregates``, each computed over the whole DataFrame.

    All rows are computed in a single pass and are returned even if the input is empty.
    """
    return df.agg(_build_variant_array(label_col, aggregates).alias("rows")).select(
        F.inline_outer("rows")
    )


def ensure_groups(df: DataFrame, key_col: str, key_values: Iterable) -> DataFrame:
    """Append a null-padded row per key value, so its group appears in a later aggregation."""
    placeholders = _single_row_df(df).select(
        F.explode(F.lit(list(key_values))).alias(key_col)
    )
    return df.unionByName(placeholders, allowMissingColumns=True)


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, so every column has a group after unpivoting."""
    return df.unionByName(_single_row_df(df).select(), allowMissingColumns=True)


def _single_row_df(df: DataFrame) -> DataFrame:
    return df.sparkSession.range(0, 1, numPartitions=1)


def _build_variant_array(label_col: str, variants: Variants) -> Column:
    structs = [
        F.struct(
            F.lit(key).alias(label_col),
            *(value.alias(name) for name, value in values.items())
        )
        for key, values in variants.items()
    ]
    return F.array(*structs)
