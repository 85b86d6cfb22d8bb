"""Exact top-k search by integer inner product.

Queries and candidates are each hash-partitioned by id into bounded-size blocks, so duplicate vectors cause no skew
and neither side is collected or broadcast. A task searches one candidate block for one query block using a pivot
table (``kernels.pivots``), and only ``k`` rows per query and block are shuffled for the final merge.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.llm.kernels.arrays import flatten_list_array
from reelmill.llm.kernels.pivots import PivotTable
from reelmill.workspace import get_max_parallelism


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``(vec_id, vector)``, quantizing each component ``x`` of ``embedding`` to the long ``floor(scale * x)``.

    Rows are dropped if the embedding is null or contains a null or non-finite component. Components that overflow
    are clamped to the range of a long. Other columns are ignored.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = F.transform(components, lambda x: F.floor(x * scale))
    return embeddings.filter(is_finite).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    num_pivots: int = 32,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates per query as ``(query_id, rank, vec_id, score)``.

    Both inputs must have the columns produced by :func:`quantize`. Ties are broken by ascending ``vec_id``. Rows with
    a null id or vector are ignored, and duplicate ids count once, with their best score. Shorter vectors are
    zero-padded, and scores are clamped to the range of a long. The result is empty if either input is empty.
    """
    if min(k, num_pivots, block_rows) < 1:
        raise ValueError("k, pivots and block_rows must be positive")
    queries, candidates = (
        df.select("vec_id", "vector").dropna() for df in (queries, candidates)
    )
    num_query_blocks, num_candidate_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, candidates)
    )

    def search_block(block_pair: pa.Table) -> pa.Table:
        ids = block_pair["vec_id"].to_numpy()
        is_query = block_pair["asks"].to_numpy()
        components, offsets = flatten_list_array(block_pair["vector"])
        sizes = np.diff(offsets)
        vectors = np.zeros((len(ids), sizes.max()), np.int64)
        vectors[np.arange(sizes.max()) < sizes[:, None]] = components
        hits = [(np.empty(0, np.int64),) * 3]
        if is_query.any() and not is_query.all():
            pivot_table = PivotTable(ids[~is_query], vectors[~is_query], num_pivots)
            # Duplicate ids can occupy top-k slots, so fetch one extra result per duplicate row.
            fetch_limit = k + len(ids[~is_query]) - len(np.unique(ids[~is_query]))
            for query_id, query in zip(ids[is_query], vectors[is_query]):
                hit_ids, scores = pivot_table.search(
                    query, fetch_limit, query_id if exclude_self else None
                )
                top_indices = np.sort(np.unique(hit_ids, return_index=True)[1])[:k]
                hits.append(
                    (
                        np.full(len(top_indices), query_id),
                        hit_ids[top_indices],
                        scores[top_indices],
                    )
                )
        return pa.table(
            [np.concatenate(column) for column in zip(*hits)],
            ["query_id", "vec_id", "score"],
        )

    query_blocks = queries.withColumns(
        {
            "asks": F.lit(True),
            "query_block": _hash_block_id(num_query_blocks),
            "block": _explode_block_ids(num_candidate_blocks),
        }
    )
    candidate_blocks = candidates.withColumns(
        {
            "asks": F.lit(False),
            "query_block": _explode_block_ids(num_query_blocks),
            "block": _hash_block_id(num_candidate_blocks),
        }
    )
    num_partitions = min(
        num_query_blocks * num_candidate_blocks,
        get_max_parallelism(queries.sparkSession),
    )
    block_pairs = (
        query_blocks.unionByName(candidate_blocks)
        .repartition(num_partitions, "query_block", "block")
        .groupBy("query_block", "block")
    )
    hits = block_pairs.applyInArrow(
        search_block, "query_id BIGINT, vec_id BIGINT, score BIGINT"
    )
    best_scores = (
        hits.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _hash_block_id(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
