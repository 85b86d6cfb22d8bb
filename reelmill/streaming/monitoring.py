"""Monitor deployed models for classifier quality and cluster drift."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmill.functions.geometry import squared_distance_to_centre
from reelmill.operators.classifier_quality import (
    compute_confusion_metrics,
    clean_scores,
)
from reelmill.operators.clusters import assign_nearest, cluster_means
from reelmill.streaming.sinks import AVAILABLE_NOW_TRIGGER, Trigger, commit_batches


def monitor_classifiers(
    log: DataFrame, root: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain each model's confusion counts and F-score in the ``quality`` table.

    Redelivered log rows are deduplicated no matter how late they arrive.
    """
    return _write_snapshot_stream(
        compute_confusion_metrics(clean_scores(log), ["model"]),
        root,
        "quality",
        trigger,
    )


def monitor_clusters(
    points: DataFrame,
    centres: np.ndarray,
    root: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain each fixed centre's point count ``n``, ``cost`` and ``drift`` in the ``drift`` table.

    Drift is the distance from a centre to the mean of its assigned points. Restarts must use the same centres.
    """
    assigned = assign_nearest(points, centres)
    stats = cluster_means(
        assigned, "cluster", centres.shape[1], F.sum("dist2").alias("cost")
    )
    drift = F.sqrt(squared_distance_to_centre("mean", centres, "cluster"))
    return _write_snapshot_stream(
        stats.select("cluster", "n", "cost", drift.alias("drift")),
        root,
        "drift",
        trigger,
    )


def _write_snapshot_stream(
    metrics: DataFrame, root: str, table: str, trigger: Trigger
) -> StreamingQuery:
    return commit_batches(
        metrics,
        root,
        lambda store, batch_df: store.replace(table, batch_df),
        "complete",
        trigger,
    )
