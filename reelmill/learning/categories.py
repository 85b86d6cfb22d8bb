"""Integer encoding of categorical features, fitted once and reused on new rows."""

import itertools
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.sqltext import typed_literal, name, string
from reelmill.learning.scaling import as_point
from reelmill.operators.ordering import number_rows
from reelmill.workspace import collect_if_small, materialize, create_local_df

# Above this total number of categories, the code table is ranked and stored on the cluster instead of the driver.
LOCAL_CATEGORIES = 20_000

# A feature with more categories than this is encoded by a join instead of an inline lookup.
INLINE_CATEGORIES = 128

_SCHEMA = "feature STRING, category STRING, n BIGINT, code INT"


class CategoryCodes:
    """Zero-based category codes per feature, ordered by descending frequency with ties broken by code point order.

    ``table`` has one row per ``feature`` and ``category`` with its count ``n`` and its ``code``. Null and
    unseen values are encoded as ``sizes[feature]``, one past the feature's last code.
    """

    def __init__(self, table: DataFrame, features: Sequence[str]):
        self.table = table
        self.features = tuple(features)
        self.outputs = tuple(
            f"ft{position}" for position in range(1, len(features) + 1)
        )
        local_codes = collect_if_small(table, LOCAL_CATEGORIES)
        if local_codes is None:
            self.sizes = Counter(dict(table.groupBy("feature").count().collect()))
            local_codes = table.filter(F.col("code") < INLINE_CATEGORIES).collect()
        else:
            self.sizes = Counter(row.feature for row in local_codes)
        self._first = defaultdict(list)
        for row in sorted(local_codes, key=lambda row: row.code):
            self._first[row.feature].append(row.category)

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str]) -> "CategoryCodes":
        """Fit the codes for all features in one pass."""
        values = rows.selectExpr(
            f"posexplode(array({', '.join(map(name, features))})) AS (position, category)"
        )
        feature = F.get(
            typed_literal(list(features), "ARRAY<STRING>"), "position"
        ).alias("feature")
        counts = (
            values.dropna().groupBy("position", "category").agg(F.count("*").alias("n"))
        )
        counts = counts.select(feature, "category", "n")
        local_counts = collect_if_small(counts, LOCAL_CATEGORIES)
        if local_counts is None:
            ranked = number_rows(
                counts, [F.desc("n"), "category"], "code", by=["feature"]
            )
            return cls(
                materialize(
                    ranked.withColumn("code", F.expr("int(code - 1)")), "codes"
                ),
                features,
            )
        sorted_counts = sorted(
            local_counts, key=lambda row: (row.feature, -row.n, row.category)
        )
        groups = itertools.groupby(sorted_counts, key=lambda row: row.feature)
        code_rows = [
            (*row, code) for _, group in groups for code, row in enumerate(group)
        ]
        return cls(create_local_df(rows.sparkSession, code_rows, _SCHEMA), features)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, features: Sequence[str]
    ) -> "CategoryCodes":
        """Load a code table written by :meth:`save`."""
        return cls(spark.read.schema(_SCHEMA).parquet(path), features)

    def save(self, path: str) -> None:
        """Write the code table to a new Parquet directory."""
        self.table.hint("rebalance").write.parquet(path)

    def categories(self, feature: str) -> list[str]:
        """Return a feature's categories ordered by code. Check ``sizes`` first if the cardinality may be high."""
        if self.sizes[feature] <= INLINE_CATEGORIES:
            return self._first[feature]
        return [
            row.category for row in self._codes_of(feature).orderBy("code").collect()
        ]

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add the codes as columns ``ft1``, ``ft2`` and so on. Also supports streaming DataFrames."""
        joined, code_exprs = rows, []
        for feature, output_column in zip(self.features, self.outputs):
            if self.sizes[feature] > INLINE_CATEGORIES:
                joined = joined.join(
                    self._codes_of(feature).toDF(feature, output_column),
                    feature,
                    "left",
                )
                code = output_column
            elif self.sizes[feature]:
                entries = ", ".join(
                    f"{string(value)}, {i}"
                    for i, value in enumerate(self.categories(feature))
                )
                code = f"try_element_at(map({entries}), {name(feature)})"
            else:
                code = "NULL"
            code_exprs.append(
                f"coalesce({code}, {self.sizes[feature]}) AS {output_column}"
            )
        return joined.selectExpr(*map(name, rows.columns), *code_exprs)

    def with_vector(self, rows: DataFrame, column: str = "features") -> DataFrame:
        """Add the codes as a vector column, with metadata so that MLlib treats them as nominal features."""
        nominal_attrs = [
            {"idx": position, "name": feature, "num_vals": self.sizes[feature] + 1}
            for position, feature in enumerate(self.features)
        ]
        metadata = {
            "ml_attr": {
                "attrs": {"nominal": nominal_attrs},
                "num_attrs": len(nominal_attrs),
            }
        }
        vector = array_to_vector(as_point(self.outputs)).alias(
            column, metadata=metadata
        )
        return self.encode(rows).select("*", vector).drop(*self.outputs)

    def _codes_of(self, feature: str) -> DataFrame:
        return self.table.filter(F.col("feature") == feature).select("category", "code")
