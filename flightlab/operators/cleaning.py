"""Type casting and removal of outliers and incomplete rows."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from flightlab.functions.numbers import is_missing
from flightlab.operators.quantiles import (
    lower_quantile,
    add_cumulative_counts,
    value_counts,
)
from flightlab.schema import quoted

# Arrival delays of at least this many minutes are outliers: just over twice the typical IQR of 19.
ARRIVAL_CUTOFF = 39


def select_unique_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` in order, ignoring duplicate names."""
    return df.select(*map(quoted, dict.fromkeys(columns)))


def cast_fractional_to_int(df: DataFrame) -> DataFrame:
    """Truncate every fractional column to ``int``; NaN and out-of-range values become null."""
    fractional_cols = [
        field.name for field in df.schema if isinstance(field.dataType, FractionalType)
    ]
    return df.withColumns(
        {name: F.col(quoted(name)).try_cast("int") for name in fractional_cols}
    )


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``.

    Unlike ``dropna``, these predicates are pushed down to the file scan.
    """
    predicates = [
        ~is_missing(field) for field in select_unique_columns(df, columns).schema
    ]
    return df.filter(reduce(and_, predicates, F.lit(True)))


def drop_arrival_outliers(
    flights: DataFrame, cutoff: int = ARRIVAL_CUTOFF
) -> DataFrame:
    """Keep flights with a non-null arrival delay of less than ``cutoff`` minutes."""
    return flights.filter(F.col("arr_delay") < cutoff)


def drop_iqr_outliers(df: DataFrame, measure: str, multiplier: int = 2) -> DataFrame:
    """Keep rows where ``measure`` is at most ``multiplier`` times its IQR; add a ``cutoff`` column.

    The cutoff is not offset by the upper quartile and there is no lower bound, because delays are
    centred on zero and only their upper tail is long.
    """
    iqr = lower_quantile(0.75).cast("bigint") - lower_quantile(0.25)
    cutoff = (
        add_cumulative_counts(value_counts(df, measure))
        .agg(multiplier * iqr)
        .first()[0]
    )
    upper_bound = F.lit(cutoff).cast("bigint")
    return df.filter(F.col(measure) <= upper_bound).withColumn("cutoff", upper_bound)
