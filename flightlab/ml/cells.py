"""Pre-aggregate rows for tree training into cells, one per distinct combination of feature bins.

MLlib splits a feature only at the edges of 32 quantile bins. Rows with identical bins take the same
path through every tree, and the squared error of a split depends only on their count and mean. One
aggregation therefore reduces any number of flights to a training table with one row per non-empty
cell, without sampling. The bin edges are also computed from all rows.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import Bucketizer, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from flightlab.ml.bags import assign_to_bags
from flightlab.ml.errors import EmptyTrainingSetError
from flightlab.ml.formula import fit_encoding
from flightlab.ml.layout import repartition_deterministically
from flightlab.ml.packed_bins import pack_bins, unpack_bins
from flightlab.operators.ranking import add_running_sum
from flightlab.operators.sampling import DEFAULT_SEED
from flightlab.schema import quoted
from flightlab.sources.scratch import materialize

MAX_BINS = 32
BIN_SUFFIX = "_bin"

BOOTSTRAP_SHARE = 1e-4

MAX_UNBAGGED_CELLS = 50_000

_FEW_CELLS_PER_CORE = 50_000
_BATCHES_COUNTED_TOGETHER = 25
_ALL_PARTITIONS = 2**31 - 1


class BinnedDataset:
    """Complete ``rows`` aggregated by cell, with a row count and label sum for each of ``folds``.

    Without ``folds``, all rows form a single fold. The ``encoder`` stages map any row to its cell's
    ``features`` vector. MLlib uses kilobytes per cell, so fits trade memory for speed only when
    ``are_few`` is true.

    Each tree's bootstrap samples whole training points, and no point represents more than
    ``bootstrap_share`` of the rows. At 0, every row is a point, as in a standard random forest.

    If all features are numeric and there are more than ``MAX_UNBAGGED_CELLS`` cells, the points are
    randomly partitioned into ``bags``, which the bootstrap samples instead. A ``bootstrap_share``
    of 0 disables this.
    """

    def __init__(
        self,
        rows: DataFrame,
        label_col: str,
        features: Sequence[str],
        folds: Sequence[int] = (),
        seed: int = DEFAULT_SEED,
        bootstrap_share: float = BOOTSTRAP_SHARE,
    ):
        self.seed = seed
        self._bootstrap_share = bootstrap_share
        self._folds = list(folds) or [0]
        edges = _compute_bin_edges(rows, features)
        binning_stages = _binning_stages(edges)
        grid = [f"{name}{BIN_SUFFIX}" if name in edges else name for name in features]

        agg_exprs = []
        for fold in self._folds:
            in_fold = F.col("fold") == fold if folds else F.lit(True)
            label = F.when(in_fold, F.col(label_col).cast("double"))
            agg_exprs += [
                F.count(label).alias(f"_n_{fold}"),
                F.zeroifnull(F.sum(label)).alias(f"_sum_{fold}"),
                F.sum(label * label).alias(f"_squares_{fold}"),
            ]
        bin_cols = [f"{name}{BIN_SUFFIX}" for name in edges]
        # Whole-stage codegen would fuse binning with the scan into a method too large for the JIT.
        binned_df = PipelineModel(binning_stages).transform(
            rows.coalesce(_ALL_PARTITIONS)
        )
        cells_df = _sum_by_cell(binned_df, grid, bin_cols, agg_exprs)
        fold_size_exprs = [F.zeroifnull(F.sum(f"_n_{fold}")) for fold in self._folds]
        n_cells, *fold_sizes = cells_df.agg(F.count("*"), *fold_size_exprs).first()
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        encoding_model = fit_encoding(cells_df, grid).model

        self.sizes = dict(zip(self._folds, fold_sizes))
        self.are_few = n_cells <= _FEW_CELLS_PER_CORE * n_cores
        self.encoder = [*binning_stages, *encoding_model.stages]
        encoded_df = encoding_model.transform(
            _mark_binary_features_nominal(cells_df, edges)
        )
        if (
            n_cells > MAX_UNBAGGED_CELLS
            and len(edges) == len(grid)
            and bootstrap_share > 0
        ):
            sum_cols = [
                f"{prefix}_{fold}" for fold in self._folds for prefix in ("_n", "_sum")
            ]
            copies = self._copies(self._folds)
            self.bags = assign_to_bags(
                cells_df, n_cells, grid, MAX_BINS, sum_cols, copies, seed
            )
            self._table = encoded_df
        else:
            self.bags = None
            self._table = repartition_deterministically(encoded_df, grid, n_cells)

    @property
    def fit_side_by_side(self) -> bool:
        """Whether memory usage is low enough to run several fits concurrently."""
        return self.are_few or self.bags is not None

    def in_training(self, without: int | None = None) -> list[bool]:
        """Return a mask of the training folds, excluding ``without``. Raise if all are empty."""
        if not any(size for fold, size in self.sizes.items() if fold != without):
            raise EmptyTrainingSetError
        return [fold != without for fold in self._folds]

    def training_points(self, without: int | None = None) -> DataFrame:
        """Return cell ``features``, mean ``label`` and ``weight``, excluding fold ``without``.

        A cell with many rows, such as a heavily duplicated flight, is split into several points.
        """
        folds = list(compress(self._folds, self.in_training(without)))
        n = _sum_over_folds("_n", folds)
        total = _sum_over_folds("_sum", folds)
        copies = self._copies(folds)
        weight = F.explode(F.array_repeat(n / copies, copies)).alias("weight")
        return self._table.filter(n > 0).select(
            "features", (total / n).alias("label"), weight
        )

    def test_points(self, fold: int) -> DataFrame:
        """Return one fold's cells with ``features``, ``weight``, mean ``label`` and ``scatter``.

        A cell's sum of squared errors is ``scatter + weight * (prediction - label) ** 2``.
        """
        n, total, sum_squares = (
            F.col(f"{prefix}_{fold}") for prefix in ("_n", "_sum", "_squares")
        )
        return self._table.filter(n > 0).select(
            "features",
            n.alias("weight"),
            (total / n).alias("label"),
            F.greatest(sum_squares - total * total / n, F.lit(0.0)).alias("scatter"),
        )

    def _copies(self, folds: Sequence[int]) -> Column:
        n_rows = sum(self.sizes[fold] for fold in folds)
        rows_per_point = max(math.ceil(n_rows * self._bootstrap_share), 1)
        return F.ceil(_sum_over_folds("_n", folds) / rows_per_point).cast("int")


def partial_value_counts(rows: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each ``value`` by ``feature`` index, for each chunk of batches."""

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_COUNTED_TOGETHER):
            flat_values = pa.concat_arrays(
                [batch["values"].flatten() for batch in chunk]
            )
            for feature in range(len(numeric_cols)):
                column = flat_values.take(
                    np.arange(feature, len(flat_values), len(numeric_cols))
                )
                values, counts = column.value_counts().flatten()
                feature_indices = np.full(len(values), feature, np.int32)
                yield pa.record_batch(
                    {"feature": feature_indices, "value": values, "count": counts}
                )

    # Spark transfers one array column to Python much faster than the equivalent scalar columns.
    values_col = F.array(*(F.col(name).cast("double") for name in numeric_cols)).alias(
        "values"
    )
    return rows.select(values_col).mapInArrow(
        count_values, "feature int, value double, count bigint"
    )


def _sum_by_cell(
    rows: DataFrame,
    grid: Sequence[str],
    bins: Sequence[str],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Aggregate by ``grid``, keeping the ``bins`` columns packed for the shuffle and storage."""
    packed_cols = pack_bins(bins)
    other_cols = [name for name in grid if name not in bins]
    aggregated_df = materialize(
        rows.withColumns(packed_cols).groupBy(*packed_cols, *other_cols).agg(*agg_exprs)
    )
    return aggregated_df.withColumns(unpack_bins(bins)).drop(*packed_cols)


def _sum_over_folds(prefix: str, folds: Sequence[int]) -> Column:
    return sum(F.col(f"{prefix}_{fold}") for fold in folds)


def _compute_bin_edges(
    rows: DataFrame, features: Sequence[str]
) -> dict[str, list[float]]:
    """Return the inner edges of up to ``MAX_BINS`` roughly equal-frequency bins per numeric feature.

    A single scan counts every value of every feature. A feature with at most ``MAX_BINS`` distinct
    values gets one bin per value.
    """
    fields = zip(features, rows.select(*features).schema)
    numeric_cols = [
        name for name, field in fields if isinstance(field.dataType, NumericType)
    ]
    if not numeric_cols:
        return {}
    finite_counts = partial_value_counts(rows, numeric_cols).filter(
        F.abs("value") < math.inf
    )
    counts = materialize(
        finite_counts.groupBy("feature", "value").agg(F.sum("count").alias("count"))
    )
    feature_stats = counts.groupBy("feature").agg(
        F.count("*").alias("n_values"), F.sum("count").alias("n")
    )
    # Cap the counts, since even a very frequent value needs only one bin.
    capped_count = F.least("count", F.ceil(F.col("n") / MAX_BINS))
    weight = (
        F.when(F.col("n_values") > MAX_BINS, capped_count).otherwise(1).alias("weight")
    )
    weighted_df = counts.join(F.broadcast(feature_stats), "feature").select(
        "feature", "value", weight
    )
    total_weights = weighted_df.groupBy("feature").agg(F.sum("weight").alias("total"))
    bin_ranges = (
        add_running_sum(weighted_df, F.col("weight"), ["value"], ["feature"], "filled")
        .join(F.broadcast(total_weights), "feature")
        .groupBy(
            "feature", F.expr(f"floor((filled - weight / 2) / total * {MAX_BINS})")
        )
        .agg(F.min("value").alias("least"), F.max("value").alias("greatest"))
    )
    edges = {name: [] for name in numeric_cols}
    for lower, upper in pairwise(sorted(bin_ranges.collect())):
        if lower.feature == upper.feature:
            midpoint = lower.greatest / 2 + upper.least / 2
            edges[numeric_cols[lower.feature]].append(
                midpoint if midpoint > lower.greatest else upper.least
            )
    # Bucketizer requires at least one inner edge, even for a constant feature.
    return {name: inner_edges or [0.0] for name, inner_edges in edges.items()}


def _mark_binary_features_nominal(
    cells: DataFrame, edges: dict[str, list[float]]
) -> DataFrame:
    """Mark two-bin features as nominal so that MLlib skips the threshold search for them."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": 3}}
    binary_cols = [
        f"{name}{BIN_SUFFIX}"
        for name, inner_edges in edges.items()
        if len(inner_edges) == 1
    ]
    return reduce(lambda df, name: df.withMetadata(name, metadata), binary_cols, cells)


def _binning_stages(edges: dict[str, list[float]]) -> list[Transformer]:
    if not edges:
        return []
    bin_cols = [f"{name}{BIN_SUFFIX}" for name in edges]
    bucketizer = Bucketizer(
        inputCols=list(edges),
        outputCols=bin_cols,
        splitsArray=[
            [-math.inf, *inner_edges, math.inf] for inner_edges in edges.values()
        ],
        handleInvalid="keep",
    )
    # Bucketizer marks its output as nominal, so trees would ignore bin order. Renumbering drops that
    # metadata. 1-based bins also keep the vectors dense, which trees read twice as fast as sparse.
    renumber_sql = ", ".join(
        f"tinyint({name} + 1) AS {name}" for name in map(quoted, bin_cols)
    )
    statement = f"SELECT * EXCEPT ({', '.join(map(quoted, bin_cols))}), {renumber_sql} FROM __THIS__"
    return [bucketizer, SQLTransformer(statement=statement)]
