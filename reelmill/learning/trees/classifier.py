"""Binary decision tree classifier for categorical features: training, scoring, persistence and explanation.

Each split maximizes the Gini decrease over all binary partitions of a feature's categories. MLlib's
classification tree can miss that split, because it orders categories by their count of class 1 instead of
their proportion. A fitted tree is plain data, and scores rows with SQL expressions on its split features.

Labelled input must have non-null feature columns and a ``label`` of 0 or 1.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.sqltext import typed_literal, name
from reelmill.learning.blocks import Blocks
from reelmill.learning.categories import CategoryCodes
from reelmill.learning.kernels.packing import Block
from reelmill.learning.trees.growth import TreeSpec, Tree, grow_trees
from reelmill.sources.journal import Journal
from reelmill.workspace import create_local_df

# Every task keeps a counter per node and category, so high-cardinality features such as IDs are rejected by default.
MAX_CATEGORIES = 100_000

_ROWS_PER_TASK = 25_000


@dataclass(frozen=True)
class Node:
    """A tree node with ``n0`` training rows of class 0 and ``n1`` of class 1.

    The root is ``number`` 1. Node k routes the category codes in ``left`` to node 2k and all other values of
    its ``feature`` to 2k + 1. A leaf has no feature.
    """

    number: int
    n0: int
    n1: int
    feature: str | None = None
    left: Sequence[int] = ()

    @property
    def depth(self) -> int:
        """The number of splits above the node."""
        return self.number.bit_length() - 1

    @property
    def probability(self) -> float:
        """The fraction of training rows in class 1, or 0 if the tree was fitted on empty input."""
        return self.n1 / max(self.n0 + self.n1, 1)

    @property
    def impurity(self) -> float:
        """The Gini impurity multiplied by the row count."""
        return 2 * self.n0 * self.probability


@dataclass(frozen=True)
class TreeClassifier:
    """A fitted classifier: ``nodes`` sorted by number, and each split feature's ``categories`` sorted by code."""

    nodes: dict[int, Node]
    categories: dict[str, list[str]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        max_depth: int = 5,
        max_categories: int = MAX_CATEGORIES,
    ) -> "TreeClassifier":
        """Fit the category encoding and the tree on labelled rows."""
        codes = CategoryCodes.fit(df, features)
        with build_encoded_blocks(
            df.withColumn("fold", F.lit(0)), codes, max_categories
        ) as blocks:
            return cls.from_tree(
                grow_categorical_trees(blocks, codes, [TreeSpec(max_depth)])[0], codes
            )

    @classmethod
    def from_tree(cls, tree: Tree, codes: CategoryCodes) -> "TreeClassifier":
        """Build a classifier from a :func:`grow_categorical_trees` tree, resolving feature and category names."""
        nodes = {}
        for depth, leaves in enumerate(tree.leaves):
            for leaf_index, (node_id, n, n1) in enumerate(
                zip(leaves.number.tolist(), leaves.n, leaves.total)
            ):
                split = tree.split_at(depth, leaf_index)
                rule = (codes.features[split[0]], split[1]) if split else ()
                nodes[node_id] = Node(node_id, int(n - n1), int(n1), *rule)
        split_features = {node.feature for node in nodes.values()}
        categories = {
            feature: codes.categories(feature)
            for feature in codes.features
            if feature in split_features
        }
        return cls(dict(sorted(nodes.items())), categories)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeClassifier | None":
        """Load the latest classifier saved under ``path``, or return ``None`` if no save has completed."""
        record = Journal(spark, path).latest()
        return record and cls(
            {node["number"]: Node(**node) for node in record["nodes"]},
            record["categories"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the tree and its category codes atomically, as a single record."""
        Journal(spark, path).append(
            {
                "nodes": list(map(asdict, self.nodes.values())),
                "categories": self.categories,
            }
        )

    @property
    def depth(self) -> int:
        """The number of splits on the longest path."""
        return self.nodes[max(self.nodes)].depth

    def importances(self, features: Sequence[str]) -> dict[str, float]:
        """Return each feature's fraction of the total Gini decrease, or 0 if no split uses it."""
        gains = dict.fromkeys(features, 0.0)
        for node_id, node in self.nodes.items():
            if node.feature:
                gains[node.feature] += node.impurity - sum(
                    self.nodes[2 * node_id + side].impurity for side in (0, 1)
                )
        return {
            feature: gain / (sum(gains.values()) or 1)
            for feature, gain in gains.items()
        }

    def left_categories(self, node: Node) -> list[str]:
        """Return the sorted categories that ``node`` routes to its left child."""
        return sorted(self.categories[node.feature][code] for code in node.left)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``leaf`` node ID, the ``probability`` of class 1, and the ``prediction``.

        Null and unseen categories go to the child with more training rows. Supports streaming DataFrames.
        """
        node_index = {node_id: index for index, node_id in enumerate(self.nodes)}
        feature_index = {
            feature: index for index, feature in enumerate(self.categories)
        }
        # Encode the tree as array literals indexed by node, so the generated code size depends only on depth.
        left = self._by_node(self.left_categories, "ARRAY<STRING>")
        value = F.get(
            "_values",
            self._by_node(lambda node: feature_index.get(node.feature), "INT"),
        )
        right_child = self._by_node(
            lambda node: node_index[
                2 * node.number + 1 if node.feature else node.number
            ],
            "INT",
        )
        next_index = right_child - F.array_contains(left, value).eqNullSafe(True).cast(
            "int"
        )

        values_expr = (
            f"CAST(array({', '.join(map(name, feature_index))}) AS ARRAY<STRING>)"
        )
        routed_df = df.selectExpr("*", f"{values_expr} AS _values", "0 AS _place")
        for _ in range(self.depth):
            routed_df = routed_df.withColumn("_place", next_index)
        output_columns = {
            "leaf": self._by_node(lambda node: node.number, "INT"),
            "probability": self._by_node(lambda node: node.probability, "DOUBLE"),
            "prediction": self._by_node(lambda node: int(node.n1 > node.n0), "INT"),
        }
        return routed_df.withColumns(output_columns).drop("_values", "_place")

    def decision_paths(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return one row per ``step`` of each input row's path from root to leaf.

        Each step has the ``node``, its split ``feature`` and the row's ``category`` for that feature (both
        null at the leaf), and the final ``prediction``.
        """
        features = [
            self.nodes[node_id].feature if node_id in self.nodes else None
            for node_id in range(2**self.depth)
        ]
        steps_df = (
            self.transform(df)
            .selectExpr("*", "length(bin(leaf)) - 1 AS _depth")
            .selectExpr("*", "explode(sequence(0, _depth)) AS step")
            .selectExpr("*", "shiftright(leaf, _depth - step) AS node")
            .withColumn(
                "feature", F.get(typed_literal(features, "ARRAY<STRING>"), "node")
            )
        )
        values = (
            F.when(F.col("feature") == feature, F.col(name(feature)))
            for feature in self.categories
        )
        category = F.coalesce(*values, F.lit(None).cast("string")).alias("category")
        return steps_df.select(
            F.col(id_column).alias("id"),
            "step",
            "node",
            "feature",
            category,
            "prediction",
        )

    def node_profile(self, spark: SparkSession) -> DataFrame:
        """Return each node's position, its split ``rule`` as a JSON array, and its class counts ``n0`` and ``n1``."""

        def format_rule(node: Node) -> str | None:
            return node.feature and json.dumps(
                self.left_categories(node), ensure_ascii=False, separators=(",", ":")
            )

        rows = [
            (
                node_id,
                node_id // 2 or None,
                node.depth,
                node.feature,
                format_rule(node),
                node.n0,
                node.n1,
            )
            for node_id, node in self.nodes.items()
        ]
        schema = "node INT, parent INT, depth INT, feature STRING, rule STRING, n0 BIGINT, n1 BIGINT"
        return create_local_df(spark, rows, schema)

    def class_counts(self, df: DataFrame) -> DataFrame:
        """Count the labelled rows per class, as ``n0`` and ``n1``, for every ``node`` that at least one row reaches."""
        counts = [
            F.count_if(F.col("label") == label).alias(f"n{label}") for label in (0, 1)
        ]
        leaf_df = self.transform(df).groupBy("leaf").agg(*counts)
        path_expr = "explode(transform(sequence(0, length(bin(leaf)) - 1), up -> shiftright(leaf, up))) AS node"
        return (
            leaf_df.selectExpr(path_expr, "n0", "n1")
            .groupBy("node")
            .agg(*(F.sum(c).alias(c) for c in ("n0", "n1")))
        )

    def _by_node(self, get_value: Callable[[Node], object], data_type: str) -> Column:
        """Build a column that looks up ``get_value(node)`` for each row's current node."""
        return F.get(
            typed_literal(
                [get_value(node) for node in self.nodes.values()], f"ARRAY<{data_type}>"
            ),
            "_place",
        )


def build_encoded_blocks(
    df: DataFrame, codes: CategoryCodes, max_categories: int
) -> Blocks:
    """Encode labelled rows and cache them as blocks, with category codes as bins. Requires a ``fold`` column."""
    max_cardinality = max(codes.sizes.values(), default=0)
    if max_cardinality > max_categories:
        raise ValueError(
            f"a feature has {max_cardinality} categories, and max_categories is {max_categories}"
        )
    code_columns = codes.outputs
    code_dtype = np.min_scalar_type(max_cardinality)

    def prepare_block(block: Block) -> Block:
        bins = np.array([block[column] for column in code_columns], dtype=code_dtype)
        return {"bins": bins, "fold": block["fold"], "targets": block["label"][None]}

    encoded_df = codes.encode(df).selectExpr(
        *code_columns, "smallint(fold) AS fold", "tinyint(label) AS label"
    )
    return Blocks(encoded_df, _ROWS_PER_TASK, prepare=prepare_block)


def grow_categorical_trees(
    blocks: Blocks, codes: CategoryCodes, specs: Sequence[TreeSpec]
) -> list[Tree]:
    """Grow trees on :func:`build_encoded_blocks` output, with one bin per category and one for all other values."""
    return grow_trees(
        blocks,
        specs,
        [codes.sizes[feature] + 1 for feature in codes.features],
        ordered=False,
    )
