"""Grow the remaining subtrees of deep regression trees once Spark has split their nodes down to a few cells."""

import numpy as np
import pyarrow as pa

from reelmill.learning.kernels.trees import TIE_TOLERANCE

LEAF = -1

# Aggregate by key in a dense array if it needs at most this many entries per row; otherwise aggregate by sorting.
_ENTRIES_PER_ROW = 10


def grow_subtrees(cells: pa.Table, max_depth: int) -> pa.Table:
    """Return the nodes of the subtrees rooted at the nodes in ``cells``, which must include every cell of each root.

    See ``reelmill.learning.trees.deep`` for the input and output schemas.
    """
    bins = cells["bins"].combine_chunks().flatten().to_numpy().reshape(len(cells), -1)
    is_holdout, n, total, sum_squares = (
        cells[column].to_numpy() for column in ("held", "n", "total", "squares")
    )
    node_keys = (
        cells["tree"].to_numpy().astype(np.int64) << 32 | cells["node"].to_numpy()
    )
    root_keys, node_idx = np.unique(node_keys, return_inverse=True)
    n, (tree_ids, node_ids), active_idx, levels = (
        n.astype(float),
        np.divmod(root_keys, 2**32),
        np.arange(len(cells)),
        [],
    )
    while len(node_ids):
        depths = np.frexp(node_ids)[1] - 1
        n_nodes = len(node_ids)
        is_test = is_holdout[active_idx]
        train_idx = active_idx[~is_test]
        train_nodes = node_idx[~is_test]
        test_idx = active_idx[is_test]
        test_nodes = node_idx[is_test]
        mean = np.bincount(train_nodes, total[train_idx]) / np.bincount(
            train_nodes, n[train_idx]
        )
        squared_errors = sum_squares[test_idx] - mean[test_nodes] * (
            2 * total[test_idx] - n[test_idx] * mean[test_nodes]
        )
        feature, split_bin = _find_best_splits(
            train_nodes,
            bins[train_idx],
            n[train_idx],
            total[train_idx] - n[train_idx] * mean[train_nodes],
        )
        feature[depths >= max_depth] = LEAF
        level = {
            "tree": tree_ids.astype(np.int32),
            "node": node_ids,
            "depth": depths,
            "feature": feature.astype(np.int32),
            "cut": split_bin.astype(np.int32),
            "mean": mean,
            "held_n": np.bincount(test_nodes, n[test_idx], n_nodes).astype(np.int64),
            "held_error": np.bincount(test_nodes, squared_errors, n_nodes).astype(
                float
            ),
        }
        levels.append(pa.table(level))

        is_split = feature != LEAF
        active_idx = active_idx[is_split[node_idx]]
        node_idx = node_idx[is_split[node_idx]]
        node_idx = 2 * (np.cumsum(is_split) - 1)[node_idx] + (
            bins[active_idx, feature[node_idx]] > split_bin[node_idx]
        )
        tree_ids = tree_ids[is_split].repeat(2)
        node_ids = (2 * node_ids[is_split, None] + [0, 1]).ravel()
    return pa.concat_tables(levels).combine_chunks()


def _find_best_splits(
    node_idx: np.ndarray, bins: np.ndarray, n: np.ndarray, residual: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each node, the feature and last left-hand bin of the split that most reduces squared error.

    Sorted by node and bin, each candidate's left side is a cumulative sum. Each node's residuals sum to
    zero, so only accumulated rounding error has to be subtracted at node boundaries.
    """
    node_counts = np.bincount(node_idx, n)
    node_offsets = np.cumsum(node_counts) - node_counts
    n_nodes = len(node_counts)
    bin_bits = int(bins.max()).bit_length()
    best_gain = np.zeros(n_nodes)
    feature = np.full(n_nodes, LEAF)
    split_bin = np.zeros(n_nodes, dtype=np.int64)
    node_keys = node_idx << bin_bits
    for j in range(bins.shape[1]):
        keys, cumulative_counts, left_residual = _cumulative_sums_by_key(
            node_keys + bins[:, j], n_nodes << bin_bits, n, residual
        )
        node = keys >> bin_bits
        left_counts = cumulative_counts - node_offsets[node]
        count_product = left_counts * (node_counts[node] - left_counts)
        node_ends = np.flatnonzero(count_product == 0)
        count_product[node_ends] = np.inf
        left_residual -= np.append(0, left_residual[node_ends[:-1]])[node]
        gain = left_residual**2 / count_product
        node_starts = np.append(0, node_ends[:-1] + 1)
        max_gain = np.maximum.reduceat(gain, node_starts)
        candidates = np.flatnonzero(gain >= (max_gain * (1 - TIE_TOLERANCE))[node])
        improved = np.flatnonzero(max_gain > best_gain * (1 + TIE_TOLERANCE))
        split_keys = keys[
            candidates[np.searchsorted(candidates, node_starts[improved])]
        ]
        best_gain[improved], feature[improved], split_bin[improved] = (
            max_gain[improved],
            j,
            split_keys - (improved << bin_bits),
        )
    return feature, split_bin


def _cumulative_sums_by_key(
    keys: np.ndarray, key_limit: int, n: np.ndarray, residual: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct ``keys`` (all below ``key_limit``) and cumulative sums of ``n`` and ``residual``."""
    if key_limit <= _ENTRIES_PER_ROW * len(keys):
        counts = np.bincount(keys, n)
        distinct_keys = np.flatnonzero(counts > 0)
        return (
            distinct_keys,
            counts[distinct_keys].cumsum(),
            np.bincount(keys, residual)[distinct_keys].cumsum(),
        )
    # Sorting keys with their index packed into the low bits is several times faster than argsort.
    index_bits = len(keys).bit_length()
    packed_keys = np.sort((keys << index_bits) + np.arange(len(keys)))
    sorted_keys = packed_keys >> index_bits
    order = packed_keys & (2**index_bits - 1)
    group_ends = np.flatnonzero(np.append(sorted_keys[1:] != sorted_keys[:-1], True))
    return (
        sorted_keys[group_ends],
        n[order].cumsum()[group_ends],
        residual[order].cumsum()[group_ends],
    )
