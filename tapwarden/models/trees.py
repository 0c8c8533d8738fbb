"""Executor-side functions for binning features and fitting deep decision trees.

The trees follow MLlib: weighted quantile bins, Poisson bootstrap sampling, sqrt(num_features)
candidate features per node, and Gini impurity. Only each tree's feature importances are kept.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module into task closures so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COLUMN_SCHEMA = "slot bigint, bins binary, labels binary, weights binary"
TREE_SCHEMA = "tree bigint, shares array<double>"

_MAX_BINS = 32

# An impurity decrease below this fraction of the node's weight is treated as rounding error.
_MIN_GAIN = 1e-12


def _compute_quantile_bins(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Assign values to bins of roughly equal weight. A value exceeding that weight gets its own."""
    _, bin_ids = np.unique(values, return_inverse=True)
    value_weights = np.bincount(bin_ids, weights) * (_MAX_BINS / weights.sum())
    if len(value_weights) > _MAX_BINS:
        bin_ids = (value_weights.cumsum() - value_weights / 2).clip(max=_MAX_BINS - 1)[
            bin_ids
        ]
    return bin_ids.astype(np.uint8)


def bin_feature(feature_table: pa.Table) -> pa.Table:
    """Bin a feature into one row with a byte per flow. Slot 0 also carries labels and weights."""
    feature_table = feature_table.sort_by(
        [("flow_id", "ascending"), ("row_id", "ascending")]
    )
    slot = feature_table["slot"][0].as_py()
    weights = feature_table["weight"].to_numpy()
    binned_row = {
        "slot": slot,
        "bins": _compute_quantile_bins(
            feature_table["value"].to_numpy(), weights
        ).tobytes(),
        "labels": (
            b""
            if slot
            else feature_table["label_idx"].to_numpy().astype(np.int32).tobytes()
        ),
        "weights": b"" if slot else weights.tobytes(),
    }
    return pa.Table.from_pylist([binned_row])


def _weighted_purity(class_weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return ``weight * (1 - Gini impurity)`` per node. ``offsets`` marks each node's first class."""
    sum_squares, total = (
        np.add.reduceat(x, offsets) for x in (class_weights**2, class_weights)
    )
    return np.divide(sum_squares, total, out=sum_squares, where=total > 0)


def _compute_tree_importances(
    bins: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    max_depth: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Grow a tree level by level and return each feature's normalized impurity decrease."""
    num_features = len(bins)
    num_classes = labels.max() + 1
    weights = weights * rng.poisson(size=len(weights))
    rows = np.flatnonzero(weights)
    importances = np.zeros(num_features)
    node_ids, num_nodes = np.zeros_like(rows), 1
    for _ in range(max_depth):
        has_class = np.zeros((num_nodes, num_classes), bool)
        has_class[node_ids, labels[rows]] = True
        is_impure = has_class.sum(axis=1) > 1
        if not is_impure.any():
            break
        is_active = is_impure[node_ids]
        has_class = has_class[is_impure]
        rows = rows[is_active]
        node_ids = (is_impure.cumsum() - 1)[node_ids[is_active]]
        num_nodes = len(has_class)

        # Deep nodes have few classes, so only build histograms for (node, class) pairs that occur.
        pair_ends = has_class.cumsum().reshape(has_class.shape)
        offsets = np.append(0, pair_ends[:-1, -1])
        hist_size = pair_ends[-1, -1] * _MAX_BINS
        hist_base = (pair_ends[node_ids, labels[rows]] - 1) * _MAX_BINS
        row_weights = weights[rows]
        best_gain = _MIN_GAIN * np.bincount(node_ids, row_weights)
        best_feature = np.full(num_nodes, -1)
        threshold = np.zeros(num_nodes, int)
        candidates = rng.random((num_nodes, num_features)).argsort()[
            :, : math.ceil(math.sqrt(num_features))
        ]
        for candidate in candidates.T:
            hist_idx = hist_base + bins.take((candidate * len(labels))[node_ids] + rows)
            left = (
                np.bincount(hist_idx, row_weights, hist_size)
                .reshape(-1, _MAX_BINS)
                .cumsum(axis=1)
            )
            purity = _weighted_purity(left, offsets) + _weighted_purity(
                left[:, -1:] - left, offsets
            )
            gain = purity.max(axis=1) - purity[:, -1]
            is_better = gain > best_gain
            best_gain[is_better], best_feature[is_better] = (
                gain[is_better],
                candidate[is_better],
            )
            threshold[is_better] = purity[is_better].argmax(axis=1)

        has_split = best_feature >= 0
        importances += np.bincount(
            best_feature[has_split], best_gain[has_split], num_features
        )
        rows = rows[has_split[node_ids]]
        node_ids = node_ids[has_split[node_ids]]
        node_ids = 2 * node_ids + (
            bins[best_feature[node_ids], rows] > threshold[node_ids]
        )
        num_nodes = 2 * num_nodes
    return importances / importances.sum() if importances.any() else importances


def fit_tree_group(
    num_trees: int,
    num_groups: int,
    max_depth: int,
    seed: int,
    binned_features: pa.Table,
) -> pa.Table:
    """Fit one group of trees (the ``grove`` column) and return a row of importances per tree.

    Each tree is seeded by its ID, so results do not depend on how the trees are grouped.
    """
    rows = sorted(binned_features.to_pylist(), key=lambda row: row["slot"])
    bins = np.stack([np.frombuffer(row.pop("bins"), np.uint8) for row in rows])
    _, labels = np.unique(
        np.frombuffer(rows[0]["labels"], np.int32), return_inverse=True
    )
    weights = np.frombuffer(rows[0]["weights"])
    tree_ids = range(rows[0]["grove"], num_trees, num_groups)
    rngs = (np.random.default_rng([seed % 2**64, tree_id]) for tree_id in tree_ids)
    importances = [
        _compute_tree_importances(bins, labels, weights, max_depth, rng) for rng in rngs
    ]
    return pa.table({"tree": list(tree_ids), "shares": importances})
