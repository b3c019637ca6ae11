"""Column expressions for missing and constant values, binning and deterministic random numbers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from flightlab.schema import quoted

_FRACTION_BITS = 53


def is_missing(field: StructField) -> Column:
    """Check whether the column is null or, for floating-point columns, NaN."""
    name = quoted(field.name)
    is_floating = isinstance(field.dataType, (FloatType, DoubleType))
    return F.expr(f"isnull(nanvl({name}, NULL))" if is_floating else f"isnull({name})")


def has_multiple_values(column: str) -> Column:
    """Return an aggregate that checks whether the column has at least two distinct values.

    Variance is unreliable here: merged across tasks, it is often slightly above 0 for a constant.
    """
    return F.min(column) < F.max(column)


def bin_start(value: Column, width: int) -> Column:
    """Return the lower edge of the value's bin; with a width of 5, -1 maps to -5."""
    return F.floor(value / width) * width


def deterministic_uniform(key: Sequence[str], seed: int, purpose: str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the row's key, seed and purpose.

    Unlike ``rand``, it is stable across repartitioning and task retries. ``purpose`` salts the
    hash, so different purposes are independent even with the same seed. For example, folds assigned
    within a training split remain uniformly distributed.
    """
    hash_bits = F.xxhash64(F.lit(f"{purpose}:{seed}"), *key)
    return F.shiftrightunsigned(hash_bits, 64 - _FRACTION_BITS) / float(
        2**_FRACTION_BITS
    )
