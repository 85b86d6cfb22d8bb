"""Histogram-based training of several depth-limited trees at once, with one pass over the data per level.

For every leaf that can still split, each pass aggregates the row count and target sum per feature and bin.
These histograms are sufficient to choose a split, and their size is independent of the row count. The trees
for all folds and hyperparameters of a search read the same cached blocks, which must contain:

* ``bins``: bin indices, with shape (features, rows);
* ``fold``: each row's fold, used to exclude a tree's holdout fold from training;
* ``targets``: the values to fit, with shape (targets, rows).

A ``TreeSpec`` may name other arrays in place of ``bins`` and ``targets``.

Splits minimize squared error. For a 0/1 target that equals half the Gini impurity, so the same splits
maximize the Gini decrease.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np

from reelmill.learning.blocks import Blocks, PrepickledFunction
from reelmill.learning.kernels.trees import TIE_TOLERANCE, Level, tally_leaves

# Sentinel holdout fold for a tree that trains on all rows.
NO_FOLD = -1

# Up to this depth a tree has at most 8,191 nodes regardless of data size, so it can be sent to every task.
MAX_DEPTH = 12

# A level whose histograms have more cells than this takes several passes.
CELLS_PER_PASS = 1_000_000

_aggregate_leaf_stats = PrepickledFunction(tally_leaves)


@dataclass(frozen=True)
class TreeSpec:
    """Training parameters for one tree: ``target`` indexes the targets array, and fold ``held_out`` is excluded."""

    max_depth: int
    held_out: int = NO_FOLD
    target: int = 0
    bins: str = "bins"
    targets: str = "targets"


@dataclass(frozen=True)
class LeafStats:
    """Per-leaf statistics, from left to right: node ID ``number``, row count ``n`` and target sum ``total``.

    The root is node 1, and node k has children 2k and 2k + 1.
    """

    number: np.ndarray
    n: np.ndarray
    total: np.ndarray

    @property
    def means(self) -> np.ndarray:
        """Each leaf's prediction (its mean target), or 0 if the tree was fitted on empty input."""
        return self.total / self.n.clip(1)


@dataclass(frozen=True)
class Tree:
    """A tree whose ``levels`` route rows (see ``kernels.trees``). Truncated at depth d, it has ``leaves[d]``."""

    levels: list[Level]
    leaves: list[LeafStats]

    def cut(self, depth: int) -> "Tree":
        """Return the tree truncated at ``depth``. Splits are greedy, so this equals a fit with that depth limit."""
        return Tree(self.levels[:depth], self.leaves[: depth + 1])

    def split_at(self, depth: int, leaf_index: int) -> tuple[int, list[int]] | None:
        """Return the split feature and left-child bins for one of ``leaves[depth]``, or ``None`` if it isn't split."""
        if depth == len(self.levels):
            return None
        feature, child_by_bin = (array[leaf_index] for array in self.levels[depth])
        left_bins = np.flatnonzero(child_by_bin < child_by_bin.max()).tolist()
        return (int(feature), left_bins) if left_bins else None


@dataclass(frozen=True)
class _Splits:
    """The best split per leaf: its ``feature``, its ``left`` bin mask, and each child's row count and target sum."""

    feature: np.ndarray
    left: np.ndarray
    n: np.ndarray
    total: np.ndarray

    def __getitem__(self, mask: np.ndarray) -> "_Splits":
        return _Splits(
            self.feature[mask], self.left[mask], self.n[mask], self.total[mask]
        )


@dataclass(frozen=True)
class _Frontier:
    """Leaves that can still split, sorted by ``tree``. ``place`` is each leaf's index within its tree.

    ``histograms`` holds row counts in ``[0]`` and target sums in ``[1]``, indexed by leaf and then by bin,
    with the bins of all features concatenated.
    """

    tree: np.ndarray
    place: np.ndarray
    histograms: np.ndarray

    def __getitem__(self, mask: np.ndarray) -> "_Frontier":
        return _Frontier(self.tree[mask], self.place[mask], self.histograms[:, mask])


def grow_trees(
    blocks: Blocks, specs: Sequence[TreeSpec], bin_counts: Sequence[int], ordered: bool
) -> list[Tree]:
    """Grow one tree per spec. Bins are split at a threshold if ``ordered``, and into any two subsets otherwise."""
    max_depths = np.array([spec.max_depth for spec in specs])
    if max_depths.max() > MAX_DEPTH:
        raise ValueError(f"these trees can be up to {MAX_DEPTH} levels deep")
    builder = _ForestBuilder(blocks, specs, bin_counts)
    frontier = builder.roots()
    for depth in range(max_depths.max()):
        splits = _find_best_splits(frontier.histograms, bin_counts, ordered)
        should_split = splits.left.any(axis=1) & (depth < max_depths[frontier.tree])
        frontier = frontier[should_split]
        splits = splits[should_split]
        children = builder.split(frontier, splits)
        can_split_again = (splits.n.max(axis=1) > 1) & (
            depth + 1 < max_depths[frontier.tree]
        )
        frontier = builder.below(frontier[can_split_again], children[can_split_again])
    return builder.trees


class _ForestBuilder:
    """Builds ``trees`` level by level, one per spec, and computes their leaf histograms."""

    def __init__(
        self, blocks: Blocks, specs: Sequence[TreeSpec], bin_counts: Sequence[int]
    ):
        self._blocks = blocks
        self._requests = specs
        self._bin_counts = bin_counts
        self.trees = [Tree([], []) for _ in specs]

    def roots(self) -> _Frontier:
        """Initialize every tree as a single leaf, and return those leaves as the first frontier."""
        tree_ids = np.arange(len(self.trees))
        leaf_indices = np.zeros(len(self.trees), dtype=int)
        histograms = self._measure(tree_ids, leaf_indices)
        n, total = histograms[:, :, : self._bin_counts[0]].sum(axis=2, keepdims=True)
        for tree_id in tree_ids:
            self.trees[tree_id].leaves.append(
                LeafStats(np.array([1]), n[tree_id], total[tree_id])
            )
        return _Frontier(tree_ids, leaf_indices, histograms)

    def split(self, frontier: _Frontier, splits: _Splits) -> np.ndarray:
        """Add a level to the trees in ``frontier``. Return each leaf's child indices, smaller child first."""
        children = np.zeros(splits.n.shape, dtype=int)
        for tree_id in np.unique(frontier.tree):
            in_tree = frontier.tree == tree_id
            children[in_tree] = _add_level(
                self.trees[tree_id], frontier.place[in_tree], splits[in_tree]
            )
        return np.take_along_axis(children, splits.n.argsort(axis=1), axis=1)

    def below(self, parents: _Frontier, children: np.ndarray) -> _Frontier:
        """Build the next frontier from ``children`` using histogram subtraction.

        Only the smaller child is aggregated; its histogram is subtracted from the parent's to get its sibling's.
        """
        smaller = self._measure(parents.tree, children[:, 0])
        larger = parents.histograms - smaller
        larger[1] *= larger[0] > 0
        histograms = np.stack([smaller, larger], axis=2).reshape(
            2, -1, smaller.shape[2]
        )
        return _Frontier(parents.tree.repeat(2), children.ravel(), histograms)

    def _measure(self, tree: np.ndarray, leaf_indices: np.ndarray) -> np.ndarray:
        n_bins = sum(self._bin_counts)
        histograms = np.empty((2, len(leaf_indices), n_bins))
        batch_size = max(1, CELLS_PER_PASS // n_bins)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(leaf_indices), batch_size)
        ):
            histograms[:, batch] = self._one_pass(
                tree[batch], leaf_indices[batch], n_bins
            ).reshape(2, -1, n_bins)
        return histograms

    def _one_pass(
        self, tree: np.ndarray, leaf_indices: np.ndarray, n_bins: int
    ) -> np.ndarray:
        bin_offsets = np.cumsum([0, *self._bin_counts[:-1]])[:, None]
        plans = []
        for tree_id in np.unique(tree):
            current_tree = self.trees[tree_id]
            spec = self._requests[tree_id]
            selected = leaf_indices[tree == tree_id]
            leaf_offsets = np.full(
                len(current_tree.leaves[-1].n) if current_tree.leaves else 1, -1
            )
            leaf_offsets[selected] = np.arange(len(selected)) * n_bins
            plans.append(
                (
                    current_tree.levels,
                    leaf_offsets,
                    bin_offsets,
                    len(selected) * n_bins,
                    *astuple(spec)[1:],
                )
            )
        array_names = {array_name for plan in plans for array_name in plan[-2:]}
        return self._blocks.total(
            partial(_aggregate_leaf_stats, plans),
            (2, len(leaf_indices) * n_bins),
            array_names,
        )


def _find_best_splits(
    histograms: np.ndarray, bin_counts: Sequence[int], ordered: bool
) -> _Splits:
    """Find each leaf's best split, breaking ties by feature order. If no split has positive gain, no bin goes left."""
    n_leaves = histograms.shape[1]
    best_gain = np.zeros(n_leaves)
    feature = np.zeros(n_leaves, dtype=np.intp)
    left = np.zeros((n_leaves, max(bin_counts)), dtype=bool)
    child_stats = np.zeros((2, n_leaves, 2))
    for j, stats in enumerate(np.split(histograms, np.cumsum(bin_counts)[:-1], axis=2)):
        gain, is_left = (
            _find_best_threshold(*stats) if ordered else _find_best_subset(*stats)
        )
        is_better = gain > best_gain * (1 + TIE_TOLERANCE)
        is_left = is_left[is_better]
        stats = stats[:, is_better]
        best_gain[is_better], feature[is_better], left[is_better] = (
            gain[is_better],
            j,
            False,
        )
        left[is_better, : bin_counts[j]] = is_left
        child_stats[:, is_better] = np.stack(
            [(stats * is_left).sum(axis=2), (stats * ~is_left).sum(axis=2)], axis=2
        )
    return _Splits(feature, left, *child_stats)


def _find_best_threshold(
    n: np.ndarray, total: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared-error reduction and the left bin mask of each leaf's best threshold split."""
    left_n = n.cumsum(axis=1)
    left_total = total.cumsum(axis=1)
    node_n = left_n[:, -1:]
    node_total = left_total[:, -1:]
    denom = left_n * (node_n - left_n) * node_n
    gains = np.divide(
        (left_total * node_n - left_n * node_total) ** 2,
        denom,
        out=np.zeros(n.shape),
        where=denom > 0,
    )
    best = gains.max(axis=1)
    return (
        best,
        np.arange(n.shape[1])
        <= (gains >= best[:, None] * (1 - TIE_TOLERANCE)).argmax(axis=1)[:, None],
    )


def _find_best_subset(
    n: np.ndarray, total: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`_find_best_threshold`, but for arbitrary subsets of bins.

    The optimal subset is a threshold split on the bins' mean targets (Breiman et al., 1984). The side with
    fewer rows becomes the left child, so bins unseen at the leaf go right with the majority.
    """
    order = np.divide(total, n, out=np.full(n.shape, np.inf), where=n > 0).argsort(
        axis=1, kind="stable"
    )
    gain, is_low = _find_best_threshold(
        *(np.take_along_axis(stats, order, axis=1) for stats in (n, total))
    )
    is_low = np.take_along_axis(is_low, order.argsort(axis=1), axis=1)
    is_smaller = 2 * (n * is_low).sum(axis=1) <= n.sum(axis=1)
    return gain, (is_low == is_smaller[:, None]) & (n > 0)


def _add_level(tree: Tree, places: np.ndarray, splits: _Splits) -> np.ndarray:
    """Split the leaves at indices ``places``, and return the indices of their left and right children.

    An unsplit leaf is carried over to the new level, and a split leaf is replaced by its two children.
    """
    old_leaves = tree.leaves[-1]
    fanout = np.ones(len(old_leaves.n), dtype=int)
    fanout[places] = 2
    offsets = fanout.cumsum() - fanout
    feature = np.zeros(len(fanout), dtype=np.intp)
    feature[places] = splits.feature
    child_by_bin = np.repeat(
        offsets.astype(np.int16)[:, None], splits.left.shape[1], axis=1
    )
    child_by_bin[places] += ~splits.left

    children = offsets[places, None] + [0, 1]
    new_leaves = LeafStats(
        old_leaves.number.repeat(fanout),
        old_leaves.n.repeat(fanout),
        old_leaves.total.repeat(fanout),
    )
    new_leaves.number[children] = 2 * old_leaves.number[places, None] + [0, 1]
    new_leaves.n[children], new_leaves.total[children] = splits.n, splits.total
    tree.levels.append((feature, child_by_bin))
    tree.leaves.append(new_leaves)
    return children
