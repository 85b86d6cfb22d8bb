"""Toxicity scoring with a factorization machine over hashed terms.

In addition to a linear weight per term, the model learns latent factors that capture pairwise interactions. It can
therefore distinguish an insult aimed at a group from either word alone, which a linear model cannot.

Every term in the labelled texts gets a weight and factors during training. The hashed texts are cached on the
executors, where tasks aggregate the gradients. Scoring takes a single pass with no shuffle.
"""

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from reelmill.llm.corpus import wrap_in_struct, select_text_columns, sanitize_text
from reelmill.llm.kernels.arrays import KeyHashTable, flatten_list_array, to_list_array
from reelmill.llm.kernels.factorization import (
    Examples,
    FactorizationMachine,
    SumAggregator,
    sum_gradients,
    compress_gradients,
    decompress_gradients,
)
from reelmill.llm.kernels.terms import TERM_BITS, hash_terms
from reelmill.llm.kernels.text import chunks, split_batch
from reelmill.workspace import checkpoint_rows, materialize, broadcast_if_small

THRESHOLD = 0.7

# Training sets with up to this many terms are collected to the driver, where a pass is cheaper than launching a job.
LOCAL_TERMS = 1 << 21

# Critical value of the likelihood-ratio statistic at the 5% significance level.
_CHI_SQUARE_CRITICAL_VALUE = 3.84
# A term's weight penalty is this divided by its statistic's excess over the critical value (adaptive lasso; Zou, 2006).
_SPARSITY = 5.0
_HELD_TERMS = 1 << 19
_CLOSURE_BYTES = 1 << 18
_PASSES_PER_CLEANUP = 8
_PARTIAL_SUMS_SCHEMA = StructType().add("sums", BinaryType())


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine and the hashes, modulo ``space``, of the terms with non-zero parameters."""

    terms: KeyHashTable
    machine: FactorizationMachine
    space: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 30_000,
        slots: int = 1 << 21,
        rank: int = 4,
    ) -> "ToxicityModel":
        """Train on the documents that have a ``toxic`` label of 0 or 1 in ``labels``.

        Samples up to ``max_examples`` labels by id hash and uses all terms in their texts. If there are more distinct
        terms than ``slots``, they are hashed into that many buckets. Rows with a null id or any other label are
        dropped, ids with conflicting labels are treated as toxic, and examples are deduplicated by text and label.
        With no training examples, every text scores 0.5.
        """
        valid = labels.select(
            F.col("doc_id").cast("long"), F.col("toxic").cast("int")
        ).filter("toxic IN (0, 1)")
        valid = valid.join(docs.select("doc_id"), "doc_id", "left_semi").groupBy(
            "doc_id"
        )
        sampled = (
            valid.agg(F.max("toxic").alias("toxic"))
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(max_examples)
        )
        texts = select_text_columns(docs).join(
            broadcast_if_small(materialize(sampled, "toxicity-labels")), "doc_id"
        )
        examples = materialize(_hash_texts(texts).distinct(), "toxicity-examples")

        num_examples, num_positives = examples.selectExpr(
            "count(*)", "sum(toxic)"
        ).first()
        hash_space, hashes, toxic_counts, counts = _count_terms(examples, slots)
        if not num_examples:
            return cls(
                KeyHashTable(hashes),
                FactorizationMachine(0.0, np.zeros(0), np.zeros((0, rank))),
                hash_space,
            )

        prior = (num_positives + 0.5) / (num_examples + 1)
        num_partitions = int(
            np.clip(
                counts.sum() // _HELD_TERMS,
                1,
                docs.sparkSession.sparkContext.defaultParallelism,
            )
        )
        cached = checkpoint_rows(
            _index_terms(examples, KeyHashTable(hashes), hash_space).repartition(
                num_partitions
            )
        ).persist()
        try:
            restrict = _TrainingSet(cached, counts, rank).restrict
            fitted = FactorizationMachine.fit(
                restrict,
                prior,
                *_compute_penalties_and_init_scale(toxic_counts, counts),
                rank,
            )
        finally:
            cached.unpersist()
        nonzero_mask = (fitted.weights != 0) | fitted.factors.any(axis=1)
        machine = FactorizationMachine(
            fitted.bias, fitted.weights[nonzero_mask], fitted.factors[nonzero_mask]
        )
        return cls(KeyHashTable(hashes[nonzero_mask]), machine, hash_space)

    def score(self, text: Column) -> Column:
        """Return the toxicity probability. Texts with no known terms, such as empty ones, use only the bias."""
        terms = self.terms
        machine = self.machine
        hash_space = self.space

        @F.arrow_udf("double")
        def toxicity(column: pa.Array) -> pa.Array:
            batches = chunks([pa.record_batch({"text": column.fill_null("")})])
            hashed = (hash_terms(batch["text"]) for batch in batches)
            scores = [
                machine.probabilities(*terms.members(hashes % hash_space, offsets))
                for hashes, offsets in hashed
            ]
            return pa.array(np.concatenate([[], *scores]))

        return toxicity(text)

    def transform(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return ``(doc_id, score, predicted)`` for every row; ``predicted`` is 1 if ``score >= threshold``."""
        scored = select_text_columns(docs).select(
            "doc_id", self.score(F.col("text")).alias("score")
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep the rows that score below ``threshold``, preserving all columns."""
        return (
            wrap_in_struct(docs)
            .filter(self.score(sanitize_text("row.text")) < threshold)
            .select("row.*")
        )


def _hash_texts(texts: DataFrame) -> DataFrame:
    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield pa.record_batch(
                {
                    "terms": to_list_array(*hash_terms(chunk["text"])),
                    "toxic": chunk["toxic"],
                }
            )

    return texts.mapInArrow(hash_chunks, "terms ARRAY<BIGINT>, toxic INT")


def _count_terms(
    examples: DataFrame, slots: int
) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash space size, the sorted term hashes, and their counts in toxic texts and in all texts."""
    counts, hash_space = (
        examples.select(F.explode("terms").alias("term"), "toxic").groupBy("term"),
        1 << TERM_BITS,
    )
    counts = materialize(
        counts.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")),
        "toxicity-terms",
    )
    if counts.count() > slots:
        counts, hash_space = (
            counts.groupBy((F.col("term") % slots).alias("term")).sum("toxic", "n"),
            slots,
        )
    return hash_space, *(
        column.to_numpy() for column in counts.toArrow().sort_by("term").columns
    )


def _compute_penalties_and_init_scale(
    toxic: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each term's weight penalty, factor penalty and factor initialization scale."""
    # A term's gradient noise grows with the square root of its count, so the penalties scale with it too.
    noise = np.sqrt(counts)
    evidence = np.maximum(
        _compute_likelihood_ratio(toxic, counts) - _CHI_SQUARE_CRITICAL_VALUE, 1 / noise
    )
    # Initialize rare terms near zero; otherwise the thousands in a long text would dominate its pairwise interactions.
    return (
        np.float32(_SPARSITY / evidence),
        np.float32(2 + noise / 2),
        0.05 * counts / (counts + 20),
    )


def _compute_likelihood_ratio(toxic: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the one-sided likelihood-ratio statistic for each term being overrepresented in toxic texts.

    Expected counts use each class's share of all term occurrences, so that text length does not bias the result.
    """
    toxic_share = toxic.sum() / max(counts.sum(), 1)
    cells = (
        (toxic, counts * toxic_share),
        (counts - toxic, counts * (1 - toxic_share)),
    )
    return (
        2
        * sum(
            observed * np.log(observed.clip(1e-9) / expected.clip(1e-9))
            for observed, expected in cells
        )
        * (toxic > counts * toxic_share)
    )


def _index_terms(
    examples: DataFrame, terms: KeyHashTable, hash_space: int
) -> DataFrame:
    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(
                batch, batch["terms"].value_lengths().to_numpy(), _HELD_TERMS
            ):
                hashes, offsets = flatten_list_array(chunk["terms"])
                labels = chunk["toxic"].to_numpy()
                seeds = chunk["seed"].to_numpy()
                yield Examples(
                    terms.find(hashes % hash_space), offsets, labels, seeds
                ).rows()

    seeded = examples.withColumn("seed", F.xxhash64("terms", "toxic"))
    return seeded.mapInArrow(index_batches, "features BINARY, label INT, seed BIGINT")


class _TrainingSet:
    """Cached examples with term frequencies ``counts``. Local and distributed aggregation give identical sums.

    Examples are processed in chunks, and the tasks' partial sums are decompressed one at a time. Driver memory
    therefore stays close to the model size, regardless of the number of tasks.
    """

    def __init__(self, examples: DataFrame, counts: np.ndarray, rank: int):
        self._examples = examples
        self._counts = counts
        self._lines = 1 + rank
        self._passes = 0
        self._whole = (
            _collect_examples(examples) if counts.sum() <= LOCAL_TERMS else None
        )

    def restrict(self, term_mask: np.ndarray) -> SumAggregator:
        """Return an aggregator that sums over all examples, using only the terms selected by ``term_mask``."""

        def filter_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                chunk.restricted(term_mask).rows()
                for chunk in Examples.in_parts(batches, _HELD_TERMS)
            )

        if self._counts[term_mask].sum() > LOCAL_TERMS:
            return partial(self._total, term_mask)
        if self._whole:
            local_chunks = [chunk.restricted(term_mask) for chunk in self._whole]
        else:
            local_chunks = _collect_examples(
                self._scan(filter_terms, self._examples.schema)
            )
        shape = self._lines, np.count_nonzero(term_mask) + 1
        return lambda grad_fn: sum_gradients(map(grad_fn, local_chunks), shape)

    def _total(
        self, term_mask: np.ndarray, grad_fn: Callable[[Examples], np.ndarray]
    ) -> np.ndarray:
        payload, shape = zlib.compress(cloudpickle.dumps((term_mask, grad_fn)), 1), (
            self._lines,
            int(term_mask.sum()) + 1,
        )
        # Unlike a large closure, a broadcast can be destroyed as soon as the step finishes. However, it allocates a
        # multi-megabyte buffer regardless of payload size, and most payloads are small because the model is sparse.
        if is_large := len(payload) > _CLOSURE_BYTES:
            payload = self._examples.sparkSession.sparkContext.broadcast(payload)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            term_mask, grad_fn = cloudpickle.loads(
                zlib.decompress(payload.value if is_large else payload)
            )
            gradients = (
                grad_fn(chunk.restricted(term_mask))
                for chunk in Examples.in_parts(batches, _HELD_TERMS)
            )
            yield pa.record_batch(
                {"sums": [compress_gradients(sum_gradients(gradients, shape))]}
            )

        try:
            partial_sums = self._scan(sum_partition, _PARTIAL_SUMS_SCHEMA).collect()
        finally:
            if is_large:
                payload.destroy()
        return sum_gradients(
            (decompress_gradients(row.sums, shape) for row in partial_sums), shape
        )

    def _scan(self, map_fn: Callable, schema: StructType) -> DataFrame:
        # Spark only frees a finished job's task data after garbage collection. Without an explicit GC, the JVM
        # grows its heap instead, retaining the buffers of hundreds of short jobs.
        self._passes += 1
        if self._passes % _PASSES_PER_CLEANUP == 0:
            self._examples.sparkSession._jvm.System.gc()
        return self._examples.mapInArrow(map_fn, schema)


def _collect_examples(examples: DataFrame) -> list[Examples]:
    return list(
        Examples.in_parts(examples.toArrow().combine_chunks().to_batches(), _HELD_TERMS)
    )
