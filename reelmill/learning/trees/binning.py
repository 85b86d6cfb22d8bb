"""Equal-frequency binning, which provides the candidate split thresholds for regression trees."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelmill.operators.quantiles import quantiles


@dataclass(frozen=True)
class Binning:
    """Bin edges and summary statistics of ``count`` rows, computed before tree training.

    ``edges`` lists the bins' lower bounds per bin limit and feature. ``centre`` is the mean label;
    centring on it avoids precision loss in sums. ``folds`` lists the non-empty folds.
    """

    count: int
    centre: float
    folds: list[int]
    edges: dict[int, list[list[float]]]


def find_bins(
    df: DataFrame, features: Sequence[str], bin_limits: Sequence[int]
) -> Binning:
    """Compute bin edges from each feature's approximate quantiles, and summarise ``label`` and ``fold``."""
    count, label_mean, folds = df.selectExpr(
        "count(*)", "nvl(avg(label), 0)", "sort_array(collect_set(fold))"
    ).first()
    thresholds = defaultdict(set)
    for feature, n_bins, _, value in quantiles(
        df, features, bin_limits, accuracy=10 * max(bin_limits)
    ).collect():
        # Adding zero turns -0.0 into 0.0.
        thresholds[n_bins, feature].add(value + 0.0)
    edges = {
        n_bins: [sorted(thresholds[n_bins, feature]) or [0.0] for feature in features]
        for n_bins in bin_limits
    }
    return Binning(count, label_mean, folds, edges)
