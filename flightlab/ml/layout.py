"""Deterministic partitioning and checkpointing of training data for iterative learners."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from flightlab.sources.scratch import materialize

# For a large forest, MLlib holds several kilobytes per input row and a histogram per partition.
_ROWS_PER_PARTITION = 50_000
_PARTITION_STEP = 8
_MAX_PARTITIONS = 200_000


def repartition_deterministically(
    df: DataFrame, key_cols: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Hash-partition and sort the rows by their unique key, then checkpoint the result.

    MLlib draws bootstrap samples by row position. A deterministic layout makes a seeded fit
    reproducible on any cluster and after executor loss. The checkpoint avoids recomputing the
    input on every pass.
    """
    n_rows = df.count() if n_rows is None else n_rows
    n_steps = math.ceil(n_rows / (_ROWS_PER_PARTITION * _PARTITION_STEP))
    n_partitions = min(max(n_steps, 1) * _PARTITION_STEP, _MAX_PARTITIONS)
    return materialize(
        df.repartition(n_partitions, *key_cols).sortWithinPartitions(*key_cols)
    )
