"""Deterministic sampling, train/validation splits and cross-validation folds.

Each row's random value is a hash of its key and the seed, so it is independent of row order and
partitioning, needs no shuffle, and is stable across task retries.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.functions.numbers import deterministic_uniform
from flightlab.sources.scratch import materialize

DEFAULT_SEED = 42
ROW_KEY = ("flight_id",)
SPLIT_WEIGHTS = {"training": 0.75, "validation": 0.25}
FOLD_COUNT = 5
SAMPLE_SIZE = 10_000

# Samples up to this size are selected in a single task.
SMALL_SAMPLE = 100_000


def ensure_row_key(
    table: DataFrame, key: Sequence[str] | None = None
) -> tuple[DataFrame, tuple[str, ...]]:
    """Return the table and its row key columns: ``key`` if given, otherwise ``flight_id``.

    A table with neither is materialized with a surrogate key, which is stable only as long as its
    partitioning is unchanged.
    """
    if key or set(ROW_KEY) <= set(table.columns):
        return table, tuple(key or ROW_KEY)
    return materialize(table.withColumn("row_key", F.monotonically_increasing_id())), (
        "row_key",
    )


def sample_rows(
    table: DataFrame,
    size: int = SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
    key: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are fewer.

    ``key`` must be unique. The sample consists of the rows with the lowest random values. Rows above
    an upper threshold are filtered out during the scan. For large samples, rows below a lower
    threshold are accepted without a shuffle, so only about ``20 * sqrt(size)`` waitlisted rows are
    sorted in a single task (Meng, 2013).
    """
    if size < 0:
        raise ValueError(f"the sample size must not be negative, but is {size}")
    n_rows = table.count()
    if size >= n_rows:
        return table
    rand = deterministic_uniform(key, seed, "sample")
    # By the Chernoff bound, the probability that a count is off by this much is below exp(-50).
    margin = 10 * math.sqrt(size) + 100
    candidates = table.filter(rand < (size + margin) / n_rows)
    if size <= SMALL_SAMPLE:
        return candidates.orderBy(rand, *key).limit(size)
    candidates = materialize(candidates)
    is_accepted = rand < (size - margin) / n_rows
    accepted = candidates.filter(is_accepted)
    waitlisted = candidates.filter(~is_accepted)
    return accepted.union(waitlisted.orderBy(rand, *key).limit(size - accepted.count()))


def assign_split(
    table: DataFrame,
    weights: Mapping[str, float] = SPLIT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    key: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Add a ``split`` column, choosing each name with probability proportional to its weight."""
    total = sum(weights.values())
    if not total > 0 or min(weights.values()) < 0:
        raise ValueError(
            f"weights must be non-negative and not all zero, but are {dict(weights)}"
        )
    rand = deterministic_uniform(key, seed, "split")
    bounds = list(accumulate(weights.values()))
    choices = [
        F.when(rand < bound / bounds[-1], name) for name, bound in zip(weights, bounds)
    ]
    return table.withColumn("split", F.coalesce(*choices))


def get_split(table: DataFrame, name: str) -> DataFrame:
    """Return the rows that ``assign_split`` assigned to the named split."""
    return table.filter(F.col("split") == name)


def assign_folds(
    table: DataFrame,
    k: int = FOLD_COUNT,
    seed: int = DEFAULT_SEED,
    key: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Add a ``fold`` column, uniformly distributed from 1 to ``k``."""
    if k < 2:
        raise ValueError(f"there must be at least 2 folds, not {k}")
    return table.withColumn(
        "fold", (deterministic_uniform(key, seed, "fold") * k).cast("int") + 1
    )


def get_held_out_set(folds_df: DataFrame, fold: int) -> DataFrame:
    """Return the rows in the given fold."""
    return folds_df.filter(F.col("fold") == fold)


def get_training_set(folds_df: DataFrame, fold: int) -> DataFrame:
    """Return the rows in all folds except the given one."""
    return folds_df.filter(F.col("fold") != fold)


def build_fold_sets(
    table: DataFrame,
    k: int = FOLD_COUNT,
    seed: int = DEFAULT_SEED,
    key: Sequence[str] = ROW_KEY,
) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Map ``fold1`` through ``fold<k>`` to (held-out, training) pairs, keeping all columns."""
    folds_df = assign_folds(table, k, seed, key)
    return {
        f"fold{n}": (get_held_out_set(folds_df, n), get_training_set(folds_df, n))
        for n in range(1, k + 1)
    }
