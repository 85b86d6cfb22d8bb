"""Filter rows and select columns for model input. Missing values are never imputed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.numeric import all_elements_finite, all_finite
from reelmill.functions.sqltext import name


def conform_columns(
    df: DataFrame, column_mapping: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Select, rename and cast columns using ``{target: (source, type)}``. Values that fail to cast become null."""
    return df.selectExpr(
        *(
            f"try_cast({name(source)} AS {dtype}) AS {name(target)}"
            for target, (source, dtype) in column_mapping.items()
        )
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (default: all). Infinities do not count as missing."""
    return df.dropna(subset=columns and list(columns))


def filter_finite_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows whose ``columns`` are all finite numbers."""
    return df.filter(all_finite(columns))


def filter_complete_points(points: DataFrame, dimensions: int) -> DataFrame:
    """Keep the points whose ``x`` has exactly ``dimensions`` finite values."""
    return points.filter((F.size("x") == dimensions) & all_elements_finite(F.col("x")))


def is_labelled(feature_cols: Sequence[str], label_col: str) -> Column:
    """Return a predicate on string columns: all features are non-null and the label is exactly ``0`` or ``1``."""
    not_null_checks = [f"{name(feature)} IS NOT NULL" for feature in feature_cols]
    return F.expr(" AND ".join([*not_null_checks, f"{name(label_col)} IN ('0', '1')"]))


def select_labelled_categories(
    df: DataFrame, id_col: str, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Select ``id``, the features and an integer ``label`` from the rows that satisfy :func:`is_labelled`."""
    valid_df = df.filter(is_labelled(feature_cols, label_col))
    feature_mapping = {feature: (feature, "STRING") for feature in feature_cols}
    return conform_columns(
        valid_df,
        {"id": (id_col, "STRING"), **feature_mapping, "label": (label_col, "INT")},
    )
