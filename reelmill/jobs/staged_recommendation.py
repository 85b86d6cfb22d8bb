"""Run the recommendation job in three persisted stages, so that a restart reruns only unfinished stages."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from reelmill.operators import co_likes, partners
from reelmill.sources.formats import read_ratings
from reelmill.sources.store import TableStore


@dataclass(frozen=True)
class Stage:
    """A job stage. ``build`` transforms the upstream records; ``weight`` is a SQL expression summed in the report."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    weight: str


def _build_baskets(ratings: DataFrame) -> DataFrame:
    return co_likes.user_baskets(co_likes.filter_likes(ratings))


def _pairs(baskets: DataFrame) -> DataFrame:
    return co_likes.both_ways(co_likes.basket_pair_counts(baskets))


STAGES = (
    Stage("baskets", _build_baskets, "size(movies)"),
    Stage("pairs", _pairs, "n_users"),
    Stage("partners", partners.best_of_counts, "n_users"),
)


def run_stages(
    store: TableStore, ratings: str, stages: Sequence[Stage] = STAGES
) -> DataFrame:
    """Run the stages whose output has not yet been committed to ``store``.

    The ``ratings`` location is read only if the first stage has to run. A store initialized from a different input
    is rejected. Returns one row per ``stage`` with its ``n_records``, the ``total`` of their weights, and whether it
    was ``reused``.
    """
    store.bind(input=ratings.rstrip("/"), likes_kept_by="stages")
    records, reports = None, []
    for stage in stages:
        reused = stage.name in store
        if not reused:
            stage_input = (
                read_ratings(store.spark, ratings) if records is None else records
            )
            with store.commit():
                store.replace(stage.name, stage.build(stage_input))
        records = store.read(stage.name)
        reports.append(
            records.selectExpr(
                f"'{stage.name}' AS stage",
                "count(*) AS n_records",
                f"nvl(sum({stage.weight}), 0) AS total",
                f"{reused} AS reused",
            )
        )
    return reduce(DataFrame.union, reports)
