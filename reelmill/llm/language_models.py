"""Text scoring with byte-level prediction by partial matching (PPM) and a word unigram baseline.

Both models count every event in the training texts and are stored as DataFrames that grow with the corpus. For
scoring, a bounded number of the most frequent events is sent to each task and summed map-side. Rarer events are looked
up with a join, so scores reflect the full model while the hot keys are never shuffled.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.llm.corpus import select_text_columns
from reelmill.llm.kernels.arrays import (
    KeyHashTable,
    to_list_array,
    sizes_to_offsets,
    segment_sums,
)
from reelmill.llm.kernels.events import byte_events, aggregate_counts, word_events
from reelmill.llm.kernels.text import chunks, to_utf8_bytes
from reelmill.workspace import materialize, broadcast_if_small

# Maximum number of events per model sent to each task, at 32 bytes each.
SHIPPED_EVENTS = 1_000_000

_ALPHABET_SIZE = 256
_CHUNK_BYTES = 1 << 19

EventExtractor = Callable[[Sequence[bytes]], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class UnigramModel:
    """Unigram model over words and end-of-text, with add-one smoothing. Words are keyed by 64-bit hashes."""

    events: EventExtractor
    table: DataFrame
    total: int
    distinct: int

    @classmethod
    def fit(cls, docs: DataFrame) -> "UnigramModel":
        """Fit token counts on all rows, including duplicates. Empty input gives every token probability one."""
        counts = materialize(_count_events(docs, word_events), "word-counts")
        total, distinct = counts.selectExpr("nvl(sum(n), 0)", "count(*)").first()
        table = counts.withColumn(
            "log10_p", F.log10((F.col("n") + 1) / (total + distinct + 1))
        )
        return cls(word_events, table, total, distinct)

    def unseen(self, keys: DataFrame) -> DataFrame:
        """Return ``(key, log10_p)`` for distinct keys that are missing from the table."""
        return keys.withColumn(
            "log10_p", -F.log10(F.lit(self.total + self.distinct + 1))
        )


@dataclass(frozen=True)
class PpmModel:
    """A pretrained trie of byte contexts up to ``order``, with escape method C and symbol exclusion (Moffat, 1990).

    A context seen ``n`` times with ``d`` distinct next symbols assigns a symbol probability ``count / (n + d)`` and
    escapes to the next shorter context with probability ``d / (n + d)``. Symbols seen in the longer context are then
    excluded. Below the empty context, the remaining symbols are equally likely. A context that has seen every symbol
    never escapes.

    A node key is a sentinel 1 bit followed by the context bytes; an edge key is its node key followed by the symbol.
    ``table`` holds the full-order edges. ``trie`` holds each key's log probability as an edge (``log10_p``) and its
    log escape probability as a node (``log10_escape``), which includes the renormalization for exclusion.
    """

    events: EventExtractor
    table: DataFrame
    trie: DataFrame
    order: int

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 4) -> "PpmModel":
        """Fit byte counts on all rows, including duplicates. Empty input gives a uniform distribution."""
        if not 0 <= order <= 6:
            raise ValueError("order must be between 0 and 6")
        extract_events = partial(byte_events, order=order)
        # A context has at most 256 edges and 256 longer contexts, so these aggregations and joins have no hot keys.
        edges = _count_events(docs, extract_events).select(
            F.explode(_all_suffix_keys(order)).alias("key"), "n"
        )
        edges = (
            edges.groupBy("key")
            .agg(F.sum("n").alias("n"))
            .withColumn("node", F.shiftright("key", 8))
        )
        node_window = Window.partitionBy("node")
        edges = edges.withColumns(
            {"seen": F.sum("n").over(node_window), "d": F.count("*").over(node_window)}
        )
        edges = materialize(
            edges.selectExpr(
                "key", "node", "n", "d", f"seen + d % {_ALPHABET_SIZE} AS mass"
            ),
            "ppm-edges",
        )

        suffix_edges = edges.selectExpr(
            "key AS suffix", "n AS suffix_n", "mass AS suffix_mass"
        )
        edges_with_suffix = edges.withColumn("suffix", _backoff_key(order)).join(
            suffix_edges, "suffix", "left"
        )
        nodes = edges_with_suffix.groupBy("node", "d", "mass").agg(
            F.expr(f"nvl(max(suffix_mass), {_ALPHABET_SIZE}) AS below"),
            F.expr("sum(nvl(suffix_n, 1)) AS excluded"),
        )
        exclusion_factor = "try_divide(below, below - excluded)"
        escapes = nodes.selectExpr(
            "node AS key", f"log10(d / mass * {exclusion_factor}) AS log10_escape"
        )
        log_probs = edges.selectExpr("key", "n", "log10(n / mass) AS log10_p")
        is_full_order = F.col("key") >= _sentinel_bit(order + 1)
        trie = materialize(
            log_probs.filter(~is_full_order).drop("n").join(escapes, "key", "full"),
            "ppm-trie",
        )
        return cls(extract_events, log_probs.filter(is_full_order), trie, order)

    def unseen(self, keys: DataFrame) -> DataFrame:
        """Return ``(key, log10_p)`` for distinct keys missing from the table by backing off to shorter contexts."""
        backoff_path = keys.select(
            "key", F.posexplode(_all_suffix_keys(self.order)).alias("level", "edge")
        )
        steps = backoff_path.selectExpr(
            "key",
            "level",
            "stack(2, true, edge, false, shiftright(edge, 8)) AS (is_edge, step)",
        )
        trie = self.trie.withColumnRenamed("key", "step")
        # Every path ends in keys of at most two bytes, so broadcast those to avoid skew (65,793 keys at most).
        is_short_key = F.col("step") < _sentinel_bit(3)
        joined = steps.filter(is_short_key).join(
            F.broadcast(trie.filter(is_short_key)), "step", "left"
        )
        joined = joined.unionByName(
            steps.filter(~is_short_key).join(trie.filter(~is_short_key), "step")
        )
        longest_match = "max(if(is_edge AND log10_p IS NOT NULL, struct(level, log10_p), NULL)) AS hit"
        escapes = "sort_array(collect_list(if(is_edge, NULL, struct(level, nvl(log10_escape, 0) AS cost)))) AS escapes"
        base_log_prob = f"nvl(hit.log10_p, -log10({_ALPHABET_SIZE}))"
        total_log_prob = f"aggregate(escapes, {base_log_prob}, (total, e) -> total + if(e.level > nvl(hit.level, -1), e.cost, 0))"
        return (
            joined.groupBy("key")
            .agg(F.expr(longest_match), F.expr(escapes))
            .selectExpr("key", f"{total_log_prob} AS log10_p")
        )


Model = UnigramModel | PpmModel


def score(docs: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Score each row, returning ``doc_id`` and a ``(n_events, n_known, log10_p)`` struct column per model name.

    ``log10_p`` covers the whole text including end-of-text, so an empty text has one event. ``n_known`` counts the
    events seen in training. Rows are scored independently, including duplicates and rows with a null id.
    """
    partial_scores = materialize(
        _score_frequent_events(docs, list(models.values())), "partial-scores"
    )
    scored, score_columns = partial_scores, []
    for i, (name, model) in enumerate(models.items()):
        rare_events = partial_scores.select("row", F.inline(f"rare_{i}")).join(
            model.table, "key", "left"
        )
        rare_events = materialize(
            rare_events.select(
                "row", "times", "log10_p", F.expr("if(n IS NULL, key, NULL) AS key")
            ),
            "rare",
        )
        unseen_events = rare_events.filter("key IS NOT NULL").drop("log10_p")
        unseen_events = unseen_events.join(
            broadcast_if_small(
                materialize(
                    model.unseen(unseen_events.select("key").distinct()), "unseen"
                )
            ),
            "key",
        )
        rare_scores = (
            rare_events.filter("key IS NULL").unionByName(unseen_events).groupBy("row")
        )
        rare_scores = rare_scores.agg(
            F.expr("sum(nvl2(key, times, 0))"), F.expr("sum(times * log10_p)")
        )
        scored = scored.join(
            rare_scores.toDF("row", f"unknown_{i}", f"rest_{i}"), "row", "left"
        )
        n_events = F.col(f"n_events_{i}")
        log10_p = F.col(f"log10_p_{i}")
        score_struct = F.struct(
            n_events.alias("n_events"),
            (n_events - F.zeroifnull(f"unknown_{i}")).alias("n_known"),
            (log10_p + F.zeroifnull(f"rest_{i}")).alias("log10_p"),
        )
        score_columns.append(score_struct.alias(name))
    return scored.select("doc_id", *score_columns)


def _count_events(docs: DataFrame, extract_events: EventExtractor) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in aggregate_counts(
            extract_events(to_utf8_bytes(chunk["text"]))[0] for chunk in chunks(batches)
        ):
            yield from pa.table({"key": keys, "n": counts}).to_batches(1 << 16)

    partial_counts = (
        select_text_columns(docs)
        .select("text")
        .mapInArrow(count_partition, "key BIGINT, n BIGINT")
    )
    # Counts are already aggregated per task, so repartition first to avoid a redundant map-side aggregation.
    return partial_counts.repartition("key").groupBy("key").agg(F.sum("n").alias("n"))


def _collect_frequent_events(model: Model) -> tuple[KeyHashTable, np.ndarray]:
    """Collect frequent events and their log probabilities, using the lowest count cutoff that fits ``SHIPPED_EVENTS``."""
    count_bucket = F.floor(8 * F.log2("n"))
    histogram = sorted(
        model.table.groupBy(count_bucket).count().collect(), reverse=True
    )
    cutoff_index = np.searchsorted(
        np.cumsum([size for _, size in histogram]), SHIPPED_EVENTS, "right"
    )
    frequent_events = model.table.filter(
        count_bucket
        > (histogram[cutoff_index][0] if cutoff_index < len(histogram) else -1)
    )
    keys, log_probs = (
        column.to_numpy()
        for column in frequent_events.select("key", "log10_p").toArrow().columns
    )
    return KeyHashTable(keys), np.append(log_probs, 0.0)


def _score_frequent_events(docs: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Assign each row a unique id and, for each model, score its frequent events and list its rare events."""
    lookups = [(model.events, *_collect_frequent_events(model)) for model in models]

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_row_id = TaskContext.get().partitionId() << 36
        for chunk in chunks(batches, _CHUNK_BYTES):
            columns = {
                "row": next_row_id + np.arange(len(chunk)),
                "doc_id": chunk["doc_id"],
            }
            next_row_id += len(chunk)
            for i, (extract_events, table, log_probs) in enumerate(lookups):
                keys, offsets = extract_events(to_utf8_bytes(chunk["text"]))
                indices = table.find(keys)
                missing = np.flatnonzero(indices < 0)
                bounds = pairwise(np.searchsorted(missing, offsets))
                rare_counts = [
                    np.unique(keys[missing[start:end]], return_counts=True)
                    for start, end in bounds
                ]
                rare_structs = pa.StructArray.from_arrays(
                    map(np.concatenate, zip(*rare_counts)), ["key", "times"]
                )
                columns[f"n_events_{i}"] = np.diff(offsets)
                columns[f"log10_p_{i}"] = segment_sums(log_probs.take(indices), offsets)
                columns[f"rare_{i}"] = to_list_array(
                    rare_structs,
                    sizes_to_offsets(
                        [len(unique_keys) for unique_keys, _ in rare_counts]
                    ),
                )
            yield pa.record_batch(columns)

    fields_template = "n_events_{0} BIGINT, log10_p_{0} DOUBLE, rare_{0} ARRAY<STRUCT<key BIGINT, times BIGINT>>"
    schema = ", ".join(
        ["row BIGINT, doc_id BIGINT", *map(fields_template.format, range(len(models)))]
    )
    return select_text_columns(docs).mapInArrow(score_partition, schema)


def _sentinel_bit(length: int) -> int:
    """Return the sentinel bit that prefixes a key of ``length`` bytes."""
    return 1 << 8 * length


def _suffix_key(length: int) -> Column:
    return (
        F.col("key")
        .bitwiseAND(_sentinel_bit(length) - 1)
        .bitwiseOR(_sentinel_bit(length))
    )


def _all_suffix_keys(order: int) -> Column:
    """Return the edge keys of a full-order ``key`` for each context length from 0 to ``order``."""
    return F.array(*(_suffix_key(length) for length in range(1, order + 2)))


def _backoff_key(order: int) -> Column:
    """Return the edge's key in the next shorter context, or null if its context is already empty."""
    cases = (
        F.when(F.col("key") >= _sentinel_bit(length + 1), _suffix_key(length))
        for length in range(order, 0, -1)
    )
    return F.coalesce(*cases, F.lit(None).cast("long"))
