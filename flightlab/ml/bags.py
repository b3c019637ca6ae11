"""Train a random forest on many cells, with one aggregation per depth level shared by all trees.

MLlib visits every training point once per tree and level. Here the points are randomly partitioned
into bags, and each tree's bootstrap samples whole bags. A bag's sums over a region of the grid can
then be reused by every tree, weighted by how often that tree sampled the bag. Nodes whose regions
are bounded on the same features share one pass over the bag, even across trees. Features with few
distinct bin combinations, such as powers of one variable, are bundled and aggregated as one.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab.ml.packed_bins import decode_bin_matrix, to_word_array
from flightlab.ml.trees import Node, Split, make_leaf
from flightlab.schema import quoted
from flightlab.sources.scratch import materialize

MIN_BAGS = 72

_CELLS_PER_BAG = 100_000
_BAGS_PER_TASK = 3
_NODES_PER_GROUP = 128

# One (feature index, lowest bin, highest bin) per feature that bounds the region, inclusive.
Region = tuple[tuple[int, int, int], ...]


class Bags(NamedTuple):
    """A materialized table with one row per ``bag``: its points' ``bins`` and per-fold ``sums``."""

    table: DataFrame
    n_bags: int
    n_bins: int
    bundle_of: list[int]

    @property
    def n_features(self) -> int:
        """The number of features."""
        return len(self.bundle_of)


class _SplitCandidate(NamedTuple):
    """A frontier node that may be split on one of the features in ``candidates``."""

    tree: int
    position: int
    region: Region
    candidates: list[int]


class _NodeGroup(NamedTuple):
    """Frontier nodes whose regions are bounded on the same feature bundles.

    Both mappings are keyed by bundle, then feature. ``bounds`` holds a mask of the bins inside each
    region. ``wanted`` holds the indices of the nodes that have the feature as a candidate, its
    index in their candidate lists, and their region indices.
    """

    n_regions: int
    bounds: dict[int, dict[int, np.ndarray]]
    wanted: dict[int, dict[int, np.ndarray]]


def assign_to_bags(
    cells: DataFrame,
    n_cells: int,
    bin_cols: Sequence[str],
    n_bins: int,
    sum_cols: Sequence[str],
    copies: Column,
    seed: int,
) -> Bags:
    """Split each cell evenly into ``copies`` points and assign each point to a random bag.

    ``bin_cols`` hold 1-based bin indices. ``sum_cols`` hold a count and a label sum for each fold.
    """
    n_bags = MIN_BAGS * max(math.ceil(n_cells / (MIN_BAGS * _CELLS_PER_BAG)), 1)
    point_hash = F.xxhash64(F.lit(seed), *map(quoted, bin_cols), "_copy")
    points = (
        cells.select(*map(quoted, bin_cols), *sum_cols, copies.alias("_copies"))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
        .withColumn("bag", F.pmod(point_hash, F.lit(n_bags)).cast("int"))
        .select("bag", to_word_array(bin_cols).alias("bins"), *sum_cols, "_copies")
    )

    def pack_bag(bag: pa.Table) -> pa.Table:
        bins = decode_bin_matrix(bag["bins"], len(bin_cols)) - 1
        point_sums = (
            np.array([bag[name].to_numpy() for name in sum_cols])
            / bag["_copies"].to_numpy()
        )
        order = np.lexsort(bins)
        packed = {
            "bins": [bins[:, order].tobytes()],
            "sums": [point_sums[:, order].tobytes()],
        }
        return pa.table(
            {
                "bag": bag["bag"][:1],
                **packed,
                "bundles": [_find_feature_bundles(bins, n_bins)],
            }
        )

    bags_df = materialize(
        points.repartitionById(n_bags // _BAGS_PER_TASK, "bag")
        .groupBy("bag")
        .applyInArrow(
            pack_bag, "bag int, bins binary, sums binary, bundles array<bigint>"
        )
    )
    return Bags(
        bags_df.drop("bundles"), n_bags, n_bins, bags_df.select("bundles").first()[0]
    )


def bootstrap_bag_counts(n_bags: int, n_trees: int, seed: int) -> np.ndarray:
    """Return how often each tree samples each bag in ``n_bags`` draws with replacement."""
    return np.random.default_rng(seed % 2**64).multinomial(
        n_bags, [1 / n_bags] * n_bags, n_trees
    )


def grow_trees(
    bags: Bags, in_training: Sequence[bool], n_trees: int, max_depth: int, seed: int
) -> list[list[Node]]:
    """Grow trees level by level on the folds selected by the ``in_training`` mask.

    Each node uses the split that most reduces squared error among a random third of the features.
    """
    bag_counts = bootstrap_bag_counts(bags.n_bags, n_trees, seed)
    rngs = np.random.default_rng(seed % 2**64).spawn(n_trees)

    def make_frontier_node(tree: int, position: int, region: Region) -> _SplitCandidate:
        candidates = rngs[tree].permutation(bags.n_features)[
            : math.ceil(bags.n_features / 3)
        ]
        return _SplitCandidate(tree, position, region, candidates.tolist())

    trees = [[] for _ in range(n_trees)]
    frontier = [make_frontier_node(tree, 0, ()) for tree in range(n_trees)]
    for depth in range(max(max_depth, 1)):
        splits = _find_best_splits(bags, in_training, bag_counts, frontier)
        parents = frontier
        frontier = []
        for parent, (candidate_idx, last_bin, gain, *sums) in zip(
            parents, splits, strict=True
        ):
            nodes = trees[parent.tree]
            feature = parent.candidates[int(candidate_idx)]
            last_bin = int(last_bin)
            if depth == 0:
                nodes.append(make_leaf(*sums[:3]))
            if gain <= 0 or depth == max_depth:
                continue
            # The model uses 1-based bin indices.
            split = Split(feature, [last_bin + 1.5])
            nodes[parent.position] = nodes[parent.position]._replace(
                gain=gain, left=len(nodes), right=len(nodes) + 1, split=split
            )
            child_regions = _split_region(parent.region, feature, last_bin, bags.n_bins)
            for region, child_sums in zip(child_regions, (sums[3:6], sums[6:])):
                frontier.append(make_frontier_node(parent.tree, len(nodes), region))
                nodes.append(make_leaf(*child_sums))
        if not frontier:
            break
    return trees


def _split_region(
    region: Region, feature: int, last_bin: int, n_bins: int
) -> list[Region]:
    other_bounds = [bound for bound in region if bound[0] != feature]
    low, high = next(
        (bound[1:] for bound in region if bound[0] == feature), (0, n_bins - 1)
    )
    child_bounds = (feature, low, last_bin), (feature, last_bin + 1, high)
    return [tuple(sorted([*other_bounds, child_bound])) for child_bound in child_bounds]


def _find_best_splits(
    bags: Bags,
    in_training: Sequence[bool],
    bag_counts: np.ndarray,
    frontier: Sequence[_SplitCandidate],
) -> list[list[float]]:
    """Sum each frontier node's histograms over all bags and select the best splits in chunks."""
    n_features = bags.n_features
    n_bins = bags.n_bins
    fold_mask = np.array(in_training)
    n_nodes = len(frontier)
    shape = (len(frontier[0].candidates), 3, n_bins)
    bundle_of = bags.bundle_of
    tree_of = np.array([node.tree for node in frontier])
    node_groups = _group_nodes(frontier, bundle_of, n_bins)

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = np.zeros((n_nodes, *shape))
        bag = None
        for batch in batches:
            for bag, bins, sums in zip(
                batch["bag"].to_pylist(), batch["bins"], batch["sums"]
            ):
                n, total = (
                    np.frombuffer(sums.as_buffer())
                    .reshape(len(fold_mask), 2, -1)[fold_mask]
                    .sum(0)
                )
                train_idx = np.flatnonzero(n)
                points = np.frombuffer(bins.as_buffer(), np.uint8).reshape(
                    n_features, -1
                )
                codes, bin_of = _encode_bundles(
                    points.take(train_idx, axis=1), bundle_of, n_bins
                )
                n, total = n[train_idx], total[train_idx]
                stats = np.array([n, total, total**2 / n])
                weights = bag_counts[tree_of, bag]
                for group in node_groups:
                    _accumulate_histograms(
                        histograms, group, codes, bin_of, stats, weights
                    )
        if bag is not None:
            for start in range(0, n_nodes, _NODES_PER_GROUP):
                chunk = histograms[start : start + _NODES_PER_GROUP].tobytes()
                yield pa.record_batch(
                    {"first": [start], "bag": [bag], "histograms": [chunk]}
                )

    def select_splits(partials: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(chunk.as_buffer())
            for chunk in partials.sort_by("bag")["histograms"]
        )
        splits = _select_best_splits(total.reshape(-1, *shape))
        return pa.table({"first": partials["first"][:1], "splits": [splits.tolist()]})

    split_chunks = (
        bags.table.mapInArrow(
            build_histograms, "first bigint, bag bigint, histograms binary"
        )
        .groupBy("first")
        .applyInArrow(select_splits, "first bigint, splits array<array<double>>")
        .collect()
    )
    return [split for _, splits in sorted(split_chunks) for split in splits]


def _factorize_pairs(
    codes: np.ndarray, n_codes: int, values: np.ndarray, n_values: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index the distinct pairs. Return each point's pair index, and each pair's code and value."""
    pairs = codes * n_values + values
    is_present = np.zeros(n_codes * n_values, bool)
    is_present[pairs] = True
    return (is_present.cumsum() - 1).take(pairs), *np.divmod(
        np.flatnonzero(is_present), n_values
    )


def _find_feature_bundles(bins: np.ndarray, n_bins: int) -> list[int]:
    """Return a bundle index for each feature. Bundling affects only speed, not the fitted model."""
    bundles, bundle_of = [], []
    for column in bins:
        n_distinct = np.count_nonzero(np.bincount(column))
        empty_bundle = (np.zeros(len(column), np.intp), 1)
        for bundle_idx, (codes, n_codes) in enumerate([*bundles, empty_bundle]):
            joint_codes, pair_codes, _ = _factorize_pairs(
                codes, n_codes, column, n_bins
            )
            if len(pair_codes) <= min(1.4 * (n_codes + n_distinct), 4 * n_bins):
                bundles[bundle_idx : bundle_idx + 1] = [(joint_codes, len(pair_codes))]
                bundle_of.append(bundle_idx)
                break
    return bundle_of


def _encode_bundles(
    bins: np.ndarray, bundle_of: Sequence[int], n_bins: int
) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Return each point's code in each bundle, and a code-to-bin lookup array for each feature."""
    codes, bin_of = np.zeros((max(bundle_of) + 1, bins.shape[1]), np.intp), {}
    for feature, bundle in enumerate(bundle_of):
        bundled_features = [other for other in bin_of if bundle_of[other] == bundle]
        n_codes = len(bin_of[bundled_features[0]]) if bundled_features else 1
        codes[bundle], prev_codes, feature_bins = _factorize_pairs(
            codes[bundle], n_codes, bins[feature], n_bins
        )
        bin_of |= {
            feature: feature_bins,
            **{other: bin_of[other][prev_codes] for other in bundled_features},
        }
    return codes, bin_of


def _group_nodes(
    frontier: Sequence[_SplitCandidate], bundle_of: Sequence[int], n_bins: int
) -> list[_NodeGroup]:
    nodes_by_bundles = defaultdict(lambda: defaultdict(list))
    for node_idx, node in enumerate(frontier):
        bundles = sorted({bundle_of[feature] for feature, _, _ in node.region})
        nodes_by_bundles[tuple(bundles)][node.region].append(node_idx)
    groups = []
    for bundles, regions in nodes_by_bundles.items():
        bounds, targets = {bundle: {} for bundle in bundles}, defaultdict(
            lambda: defaultdict(list)
        )
        for region_idx, (region, node_indices) in enumerate(regions.items()):
            for feature, low, high in region:
                feature_masks = bounds[bundle_of[feature]]
                in_region = feature_masks.setdefault(
                    feature, np.ones((len(regions), n_bins), bool)
                )
                in_region[region_idx, :low] = in_region[region_idx, high + 1 :] = False
            for node_idx in node_indices:
                for candidate_idx, feature in enumerate(frontier[node_idx].candidates):
                    targets[bundle_of[feature]][feature].append(
                        (node_idx, candidate_idx, region_idx)
                    )
        target_arrays = {
            bundle: {feature: np.array(rows).T for feature, rows in features.items()}
            for bundle, features in targets.items()
        }
        groups.append(_NodeGroup(len(regions), bounds, target_arrays))
    return groups


def _accumulate_histograms(
    histograms: np.ndarray,
    group: _NodeGroup,
    codes: np.ndarray,
    bin_of: dict[int, np.ndarray],
    stats: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Add one bag's ``stats`` to the histograms of the nodes in ``group``, in place.

    The group's bounds partition the points into disjoint boxes. Statistics are summed once per box,
    then rolled up over the boxes in each node's region.
    """
    box_ids = np.zeros(codes.shape[1], np.intp)
    membership = np.ones((group.n_regions, 1), bool)
    for bundle, feature_masks in group.bounds.items():
        in_region = np.all(
            [mask[:, bin_of[feature]] for feature, mask in feature_masks.items()],
            axis=0,
        )
        patterns = np.ascontiguousarray(in_region.T).view(f"V{group.n_regions}").ravel()
        _, first_codes, pattern_ids = np.unique(
            patterns, return_index=True, return_inverse=True
        )
        box_ids, prev_boxes, box_patterns = _factorize_pairs(
            box_ids,
            membership.shape[1],
            pattern_ids.take(codes[bundle]),
            len(first_codes),
        )
        membership = membership[:, prev_boxes] & in_region[:, first_codes[box_patterns]]
    in_any_region = membership.any(axis=0).take(box_ids)
    if np.count_nonzero(in_any_region) < 0.7 * len(in_any_region):
        point_idx = np.flatnonzero(in_any_region)
        box_ids, codes, stats = (
            box_ids.take(point_idx),
            codes.take(point_idx, axis=1),
            stats.take(point_idx, axis=1),
        )

    n_boxes = membership.shape[1]
    one_hot = np.eye(histograms.shape[-1])
    membership = membership.astype(float)
    for bundle, features in group.wanted.items():
        n_codes = len(bin_of[next(iter(features))])
        flat_idx = box_ids * n_codes + codes[bundle]
        by_box = np.array(
            [np.bincount(flat_idx, stat, n_boxes * n_codes) for stat in stats]
        )
        by_region = membership @ by_box.reshape(3, n_boxes, n_codes)
        for feature, (node_idx, candidate_idx, region_idx) in features.items():
            by_bin = (by_region @ one_hot[bin_of[feature]]).swapaxes(0, 1)
            histograms[node_idx, candidate_idx] += (
                by_bin[region_idx] * weights[node_idx, None, None]
            )


def _select_best_splits(histograms: np.ndarray) -> np.ndarray:
    """Return the best split for each node.

    Each row holds the candidate feature's index, the last bin of the left child and the gain,
    followed by the sums for the parent, the left child and the right child.
    """
    prefix_sums = histograms.cumsum(axis=-1)
    suffix_sums = histograms[..., ::-1].cumsum(axis=-1)[..., ::-1]
    left = prefix_sums[..., :-1]
    right = suffix_sums[..., 1:]
    n_left, n_right = left[:, :, 0], right[:, :, 0]
    with np.errstate(invalid="ignore", divide="ignore"):
        mean_left = left[:, :, 1] / n_left
        mean_right = right[:, :, 1] / n_right
        gains = n_left * n_right * ((mean_left - mean_right) / (n_left + n_right)) ** 2
    is_degenerate = (n_left * n_right == 0) | np.isclose(
        mean_left, mean_right, rtol=1e-13, atol=0
    )
    gains[is_degenerate] = 0
    node_idx = np.arange(len(gains))
    candidate_idx, last_bin = np.divmod(
        gains.reshape(len(gains), -1).argmax(axis=1), gains.shape[-1]
    )
    sums = (
        suffix_sums[:, 0, :, 0],
        left[node_idx, candidate_idx, :, last_bin],
        right[node_idx, candidate_idx, :, last_bin],
    )
    return np.column_stack(
        [candidate_idx, last_bin, gains[node_idx, candidate_idx, last_bin], *sums]
    )
