"""Routes a block of binned rows through decision trees and builds per-leaf histograms.

``bins`` always has shape (features, rows).
"""

from collections.abc import Sequence

import numpy as np

from reelmill.learning.kernels.packing import Block

# One level of a tree: each node's split feature, and the child index on the next level for each node and bin.
Level = tuple[np.ndarray, np.ndarray]

# Splits whose gains are within this relative tolerance are tied. Ties go to the first feature, then lowest threshold.
TIE_TOLERANCE = 1e-9


def to_bins(x: np.ndarray, edges: Sequence[Sequence[float]]) -> np.ndarray:
    """Map each value to its bin index: the number of its feature's ``edges`` less than or equal to it."""
    bins = [
        np.searchsorted(feature_edges, values, side="right")
        for values, feature_edges in zip(x, edges)
    ]
    return np.array(bins, dtype=np.min_scalar_type(max(map(len, edges))))


def route(levels: Sequence[Level], bins: np.ndarray) -> np.ndarray:
    """Return the index of the node that each row reaches after traversing ``levels``."""
    n_rows = bins.shape[1]
    row_indices = np.arange(n_rows)
    node_indices = np.zeros(n_rows, dtype=np.intp)
    for split_features, children in levels:
        row_bins = bins.take((split_features * n_rows).take(node_indices) + row_indices)
        node_indices = children.take(
            node_indices * children.shape[1] + row_bins
        ).astype(np.intp)
    return node_indices


def build_histogram(cells: np.ndarray, values: np.ndarray, n_cells: int) -> np.ndarray:
    """Return the row count and the sum of ``values`` in each of ``n_cells`` histogram cells.

    Each column of ``cells`` lists the cells that one input row contributes to.
    """
    keys = cells.ravel()
    weights = np.broadcast_to(values, cells.shape).ravel()
    return np.array(
        [np.bincount(keys, minlength=n_cells), np.bincount(keys, weights, n_cells)]
    )


def tally_leaves(plans: Sequence[tuple], block: Block) -> np.ndarray:
    """Build histograms for the selected leaves of several trees and concatenate them horizontally.

    A tree's plan holds its levels, each leaf's cell offset (-1 if not selected), each feature's bin offset,
    the number of cells, the held-out fold, the target index, and the block keys of the bin and target arrays.
    """
    histograms = []
    for (
        levels,
        leaf_offsets,
        bin_offsets,
        n_cells,
        held_out,
        target_index,
        bins_key,
        targets_key,
    ) in plans:
        row_offsets = leaf_offsets.take(route(levels, block[bins_key]))
        row_indices = np.flatnonzero((row_offsets >= 0) & (block["fold"] != held_out))
        cells = (
            row_offsets.take(row_indices)
            + bin_offsets
            + block[bins_key].take(row_indices, axis=1)
        )
        histograms.append(
            build_histogram(
                cells, block[targets_key][target_index].take(row_indices), n_cells
            )
        )
    return np.hstack(histograms)
