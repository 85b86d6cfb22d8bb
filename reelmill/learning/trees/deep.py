"""Distributed regression trees that are too large for one machine.

At depth 20 or 30 a tree has about as many nodes as the data has rows, and MLlib keeps all of them in one
process. Here the tree is stored as a DataFrame and grown as in PLANET (Panda et al., 2009):

1. The top ``CROWN_DEPTH`` levels grow from histograms over one cached, binned copy of the rows (see ``growth``).
2. Below that, rows are represented as cells: a ``bins`` vector with a row count ``n``, a label sum ``total``
   and a sum of squared labels ``squares``. Nodes with many cells are split by a distributed aggregation, with
   duplicate binned rows merged into one cell.
3. Nodes with few cells are deferred, and each one's subtree is then grown within a single task.

Several trees grow in the same passes. Holdout cells, flagged ``held``, are routed through a tree without
affecting its splits. Each node records its holdout row count ``held_n`` and squared error ``held_error``, so
every depth limit can be scored from the same table. Node k, at ``depth``, predicts ``mean`` and routes the bins
of ``feature`` up to and including ``cut`` to node 2k, and the rest to 2k + 1.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmill.functions.sqltext import typed_literal
from reelmill.learning.blocks import Blocks
from reelmill.learning.kernels.branches import LEAF, grow_subtrees
from reelmill.learning.kernels.packing import Block
from reelmill.learning.kernels.trees import TIE_TOLERANCE, route, to_bins
from reelmill.learning.scaling import as_point
from reelmill.learning.trees.binning import Binning, find_bins
from reelmill.learning.trees.growth import NO_FOLD, TreeSpec, Tree, grow_trees
from reelmill.operators.ordering import top_per_group
from reelmill.workspace import (
    BROADCAST_ROWS,
    run_concurrently,
    get_max_parallelism,
    materialize,
    materialize_summary,
    broadcast_if_small,
)

CROWN_DEPTH = 10

# A node with at most BRANCH_CELLS cells is grown in one task. Such nodes are hashed into buckets of roughly
# _CELLS_PER_GROUP cells.
BRANCH_CELLS = 10_000
_CELLS_PER_GROUP = 20_000

_NODE_SCHEMA = "tree INT, node BIGINT, depth INT, feature INT, cut INT, mean DOUBLE, held_n BIGINT, held_error DOUBLE"
_CELL_SCHEMA = "tree INT, node BIGINT, held BOOLEAN, bins ARRAY<SMALLINT>, n BIGINT, total DOUBLE, squares DOUBLE"
_NODE_COLUMNS, _CELL_COLUMNS = (
    [column.split()[0] for column in schema.split(", ")]
    for schema in (_NODE_SCHEMA, _CELL_SCHEMA)
)
_LEVELS_PER_SUBTREE = 6
_ROWS_PER_TASK = 10_000


@dataclass(frozen=True)
class DistributedTree:
    """A fitted tree stored as subtrees: each row of ``pieces`` holds a few levels of ``nodes`` from its ``root``.

    ``place`` numbers the nodes within a subtree, starting at 1. Node k routes values of its ``feature`` below
    its ``threshold`` to node 2k. The deepest subtree is rooted at ``depth``.
    """

    features: Sequence[str]
    pieces: DataFrame
    depth: int

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``leaf`` and ``prediction``, using one join per non-root subtree on the longest path."""
        goes_right = "int(get(_x, _at.feature) >= _at.threshold)"
        traversal_expr = f"""aggregate(sequence(2, {_LEVELS_PER_SUBTREE}), _nodes[1],
                             (_at, level) -> IF(_at.feature = {LEAF}, _at, _nodes[2 * _at.place + {goes_right}]))"""
        output_columns = {
            "leaf": F.expr(
                f"nvl(int(IF(_at.feature = {LEAF}, _at.node, 2 * _at.node + {goes_right})), leaf)"
            ),
            "prediction": F.expr("nvl(_at.prediction, prediction)"),
        }
        routed_df = rows.withColumns(
            {"_x": as_point(self.features), "leaf": F.lit(1), "prediction": F.lit(0.0)}
        )
        for depth in range(0, self.depth + 1, _LEVELS_PER_SUBTREE):
            routed_df = self._with_piece(routed_df, depth).withColumn(
                "_at", F.expr(traversal_expr)
            )
            routed_df = routed_df.withColumns(output_columns).drop("_nodes", "_at")
        return routed_df.select(*rows.columns, "leaf", "prediction")

    def _with_piece(self, routed_df: DataFrame, depth: int) -> DataFrame:
        """Attach each row's subtree at ``depth`` as ``_nodes``.

        Subtrees near the root are hot join keys, but there are at most 2**depth of them, so they are broadcast.
        """
        subtrees_df = self.pieces.filter(F.col("depth") == depth).selectExpr(
            "int(root) AS leaf", "nodes AS _nodes"
        )
        if depth == 0:
            return routed_df.withColumn("_nodes", subtrees_df.select("_nodes").scalar())
        can_broadcast = 2 ** (depth + _LEVELS_PER_SUBTREE) <= BROADCAST_ROWS
        return routed_df.join(
            F.broadcast(subtrees_df) if can_broadcast else subtrees_df, "leaf", "left"
        )


def fit_distributed_tree(
    rows: DataFrame, features: Sequence[str], max_depth: int, max_bins: int
) -> DistributedTree:
    """Fit a regression tree to the ``label`` of all ``rows``, minimizing squared error."""
    rows = rows.withColumn("fold", F.lit(0))
    binning = find_bins(rows, features, [max_bins])
    edges = typed_literal(binning.edges[max_bins], "ARRAY<ARRAY<DOUBLE>>")
    with _grow_tree_nodes(rows, features, binning, [NO_FOLD], max_depth) as nodes_df:
        nodes_df = (
            nodes_df.withColumn("threshold", F.get(F.get(edges, "feature"), "cut"))
            .withColumn("prediction", F.col("mean") + binning.centre)
            .selectExpr(
                "*",
                f"depth % {_LEVELS_PER_SUBTREE} AS below",
                "shiftright(node, below) AS root",
            )
            .selectExpr("*", "int(node - shiftleft(root - 1, below)) AS place")
        )
        node_map = "map_from_entries(collect_list(struct(place, struct(place, node, feature, threshold, prediction))))"
        subtrees_df = nodes_df.groupBy("root").agg(
            F.min("depth").alias("depth"), F.expr(node_map).alias("nodes")
        )
        subtrees_df = materialize(subtrees_df, "tree-pieces")
    return DistributedTree(
        features, subtrees_df, subtrees_df.agg(F.max("depth")).first()[0] or 0
    )


def cross_validate(
    rows: DataFrame,
    features: Sequence[str],
    depths: Sequence[int],
    bin_limits: Sequence[int],
) -> dict[tuple[int, int], list[float]]:
    """Return the holdout RMSE on each ``fold`` of ``rows``, for every combination of depth limit and bin limit."""
    scores = {(depth, max_bins): [] for depth in depths for max_bins in bin_limits}
    binning = find_bins(rows, features, bin_limits)
    if len(binning.folds) < 2:
        return scores
    sse_exprs = (
        f"sum(IF(depth = {depth} OR depth < {depth} AND feature = {LEAF}, held_error, 0))"
        for depth in depths
    )
    with _grow_tree_nodes(
        rows, features, binning, binning.folds, max(depths)
    ) as nodes_df:
        summary = (
            nodes_df.groupBy("tree")
            .agg(F.max("held_n"), F.expr(f"array({', '.join(sse_exprs)})"))
            .collect()
        )
    for tree_id, holdout_count, sse_by_depth in sorted(summary):
        for depth, sse in zip(depths, sse_by_depth):
            scores[depth, bin_limits[tree_id // len(binning.folds)]].append(
                math.sqrt(max(sse, 0) / holdout_count)
            )
    return scores


@contextmanager
def _grow_tree_nodes(
    rows: DataFrame,
    features: Sequence[str],
    binning: Binning,
    folds: Sequence[int],
    max_depth: int,
) -> Iterator[DataFrame]:
    """Yield the nodes of one ``tree`` per bin limit and holdout fold, with trees numbered in that order.

    The DataFrame must be consumed before the context exits.
    """
    spark = rows.sparkSession
    edges = binning.edges
    centre = binning.centre
    depth = min(CROWN_DEPTH, max_depth)
    specs = {
        limit: [TreeSpec(depth, fold, bins=f"bins_{limit}") for fold in folds]
        for limit in edges
    }

    def prepare_block(block: Block) -> Block:
        binned = {
            f"bins_{limit}": to_bins(block["x"], bin_edges)
            for limit, bin_edges in edges.items()
        }
        return {
            **binned,
            "fold": block["fold"],
            "targets": block["label"][None] - centre,
        }

    def grow_top_levels(limit: int) -> list[Tree]:
        return grow_trees(
            blocks,
            specs[limit],
            [len(bin_edges) + 1 for bin_edges in edges[limit]],
            ordered=True,
        )

    points_df = rows.select(
        as_point(features).alias("x"), "label", F.col("fold").cast("tinyint")
    )
    with Blocks(
        points_df,
        _ROWS_PER_TASK,
        prepare=prepare_block,
        apart=[f"bins_{limit}" for limit in edges],
    ) as blocks:
        trees = itertools.chain(*run_concurrently(spark, grow_top_levels, edges))
        partial_trees = _PartialTrees(
            blocks, list(itertools.chain(*specs.values())), list(trees), depth
        )
        node_dfs, (small_df, large_df) = [partial_trees.nodes()], partial_trees.cells()
        for depth in itertools.count(depth):
            if large_df is None or large_df.isEmpty():
                break
            level_df = materialize_summary(
                _split_nodes(large_df, depth, max_depth), "tree-level"
            )
            node_dfs.append(level_df.select(*_NODE_COLUMNS))
            routed_df = materialize(
                _route_to_children(large_df, level_df), "tree-cells"
            )
            small_df = small_df.union(
                routed_df.filter(F.col("size") <= BRANCH_CELLS).drop("size")
            )
            large_df = routed_df.filter(F.col("size") > BRANCH_CELLS).drop("size")

        n_buckets = 1 + binning.count * len(edges) * len(folds) // _CELLS_PER_GROUP
        bucketed = small_df.selectExpr(
            "*", f"pmod(xxhash64(tree, node), {n_buckets}) AS bundle"
        )
        bucketed = bucketed.repartition(
            min(n_buckets, 4 * get_max_parallelism(spark)), "bundle"
        ).groupBy("bundle")
        node_dfs.append(
            bucketed.applyInArrow(
                lambda cells: grow_subtrees(cells, max_depth), _NODE_SCHEMA
            )
        )
        yield reduce(DataFrame.union, node_dfs)


class _PartialTrees:
    """Trees grown to ``depth``, exposed as the nodes above that depth and the cells of the nodes at that depth."""

    def __init__(
        self,
        blocks: Blocks,
        specs: Sequence[TreeSpec],
        trees: Sequence[Tree],
        depth: int,
    ):
        self._blocks = blocks
        self._trees = trees
        self._depth = depth
        self._routes = routes = [
            (tree.levels, spec.bins, spec.held_out) for tree, spec in zip(trees, specs)
        ]

        def compute_holdout_stats(block: Block) -> np.ndarray:
            stats = []
            for levels, column, held_out in routes:
                mask = block["fold"] == held_out
                leaf_indices, labels = (
                    route(levels, block[column].compress(mask, axis=1)),
                    block["targets"][0, mask],
                )
                stats.append(
                    [
                        np.bincount(leaf_indices, labels**power, 2**depth)
                        for power in range(3)
                    ]
                )
            return np.array(stats)

        # Count, sum and sum of squares of the holdout labels, per leaf in each tree's last level.
        self._held = blocks.total(compute_holdout_stats, (len(trees), 3, 2**depth))

    def nodes(self) -> DataFrame:
        """Return the nodes above ``depth``. Each tree has fewer than ``2**depth`` of them."""
        node_tables = []
        for tree_id, (tree, holdout) in enumerate(zip(self._trees, self._held)):
            holdout = holdout[:, : len(tree.leaves[-1].n)]
            for depth, leaves in reversed(list(enumerate(tree.leaves))):
                feature = cut = np.full(len(leaves.n), LEAF)
                if depth < len(tree.levels):
                    feature, child_by_bin = tree.levels[depth]
                    holdout = np.add.reduceat(holdout, child_by_bin[:, 0], axis=1)
                    cut = child_by_bin.argmax(axis=1) - 1
                    feature = np.where(cut < 0, LEAF, feature)
                sse = holdout[2] - leaves.means * (
                    2 * holdout[1] - holdout[0] * leaves.means
                )
                columns = np.broadcast_arrays(
                    tree_id,
                    leaves.number,
                    depth,
                    feature,
                    cut,
                    leaves.means,
                    holdout[0],
                    sse,
                )
                is_new = (leaves.number >= 2**depth) & (depth < self._depth)
                node_tables.append(
                    pa.table([column[is_new] for column in columns], _NODE_COLUMNS)
                )
        return self._blocks.spark.createDataFrame(
            pa.concat_tables(node_tables).combine_chunks(), _NODE_SCHEMA
        )

    def cells(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the cells of the small nodes at ``depth``, and those of the large nodes (``None`` if there are none).

        A node is small if it has at most ``BRANCH_CELLS`` rows.
        """
        node_ids = np.zeros(self._held[:, 0].shape, np.int64)
        sizes = self._held[:, 0].copy()
        for tree_id, leaves in enumerate(tree.leaves[-1] for tree in self._trees):
            node_ids[tree_id, : len(leaves.n)] = leaves.number * (
                leaves.number >= 2**self._depth
            )
            sizes[tree_id, : len(leaves.n)] += leaves.n
        small_df = self._cells_at(node_ids * (sizes <= BRANCH_CELLS))
        if not node_ids[sizes > BRANCH_CELLS].any():
            return small_df, None
        large_df = self._cells_at(node_ids * (sizes > BRANCH_CELLS))
        merged_df = large_df.groupBy(*_CELL_COLUMNS[:4]).agg(
            *(F.sum(stat).alias(stat) for stat in _CELL_COLUMNS[4:])
        )
        return small_df, materialize(merged_df, "tree-cells")

    def _cells_at(self, numbers: np.ndarray) -> DataFrame:
        """Return one cell per tree and row, skipping rows whose leaf has node ID 0 in ``numbers``."""
        routes = self._routes

        def emit_cells(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
            for block, (tree_id, (levels, column, held_out)) in (
                (b, r) for b in blocks for r in enumerate(routes)
            ):
                node_ids = numbers[tree_id].take(route(levels, block[column]))
                rows = np.flatnonzero(node_ids)
                bins = block[column].take(rows, axis=1).T.astype(np.int16)
                labels = block["targets"][0, rows]
                bin_lists = pa.ListArray.from_arrays(
                    np.arange(len(rows) + 1, dtype=np.int32) * bins.shape[1],
                    bins.ravel(),
                )
                keys = (
                    np.full(len(rows), tree_id, np.int32),
                    node_ids[rows],
                    block["fold"][rows] == held_out,
                    bin_lists,
                )
                yield pa.record_batch(
                    [*keys, np.ones(len(rows), np.int64), labels, labels**2],
                    _CELL_COLUMNS,
                )

        return self._blocks.scan(emit_cells, _CELL_SCHEMA)


def _split_nodes(cells: DataFrame, depth: int, max_depth: int) -> DataFrame:
    """Return one row per node in ``cells``, with its best split and the cell count of each child."""
    stat_exprs = {
        "cells": "1",
        "rows": "IF(held, 0, n)",
        "total": "IF(held, 0, total)",
        "held_n": "IF(held, n, 0)",
        "held_total": "IF(held, total, 0)",
        "held_squares": "IF(held, squares, 0)",
    }
    histograms_df = (
        cells.selectExpr("*", "posexplode(bins) AS (feature, cut)")
        .groupBy("tree", "node", "feature", "cut")
        .agg(
            *(F.expr(f"sum({expr}) AS bin_{stat}") for stat, expr in stat_exprs.items())
        )
    )
    window = Window.partitionBy("tree", "node", "feature")
    candidates_df = histograms_df.withColumns(
        {stat: F.sum(f"bin_{stat}").over(window) for stat in stat_exprs}
        | {
            f"left_{stat}": F.sum(f"bin_{stat}").over(window.orderBy("cut"))
            for stat in ("cells", "rows", "total")
        }
    )
    gain_expr = "try_divide(pow(left_total - left_rows * mean, 2), double(left_rows) * (rows - left_rows))"
    gains_df = candidates_df.withColumn("mean", F.expr("total / rows")).withColumn(
        "gain", F.expr(gain_expr)
    )
    gains_df = gains_df.selectExpr(
        "*",
        f"gain >= max(gain) OVER (PARTITION BY tree, node) * {1 - TIE_TOLERANCE}D AS is_best",
    )
    return top_per_group(
        gains_df, ["tree", "node"], [F.desc_nulls_last("is_best"), "feature", "cut"], 1
    ).selectExpr(
        "tree",
        "node",
        f"{depth} AS depth",
        f"IF(gain > 0 AND {depth < max_depth}, feature, {LEAF}) AS feature",
        "int(cut) AS cut",
        "mean",
        "held_n",
        "held_squares - mean * (2 * held_total - held_n * mean) AS held_error",
        "left_cells AS left_size",
        "cells - left_cells AS right_size",
    )


def _route_to_children(cells: DataFrame, level_df: DataFrame) -> DataFrame:
    """Route each cell to a child node and add that child's cell count as ``size``. Cells at leaves are dropped."""
    splits_df = broadcast_if_small(level_df).select(
        "tree", "node", "feature", "cut", "left_size", "right_size"
    )
    joined_df = cells.join(splits_df.filter(F.col("feature") != LEAF), ["tree", "node"])
    goes_right = "get(bins, feature) > cut"
    routed_df = joined_df.withColumn("node", F.expr(f"2 * node + int({goes_right})"))
    return routed_df.selectExpr(
        *_CELL_COLUMNS, f"IF({goes_right}, right_size, left_size) AS size"
    )
