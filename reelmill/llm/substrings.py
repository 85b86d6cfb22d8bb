"""Exact substring deduplication: keep only the first occurrence of long word sequences, using an FM-index per shard.

Searching every shard for every document would be quadratic in corpus size, so sharding is content-based: texts are
split into overlapping passages such that identical windows always map to the same shard.

1. Shuffle only the passage anchors. A passage with a unique anchor cannot be a duplicate.
2. Shuffle the remaining passages to their shards. Index each shard, run its passages through the index with
   backward search, and emit the positions whose matching statistic reaches the window length.
3. Merge those positions into per-document spans and remove them from the text.

Hashes are used only for partitioning; words are compared exactly. To prevent skew from boilerplate, hot n-grams are
never used as anchors, and identical passages are deduplicated both before the shuffle and within each shard.
Documents are joined to their candidate windows and then to their spans, and both joins reuse one shuffle of the text.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmill.llm.corpus import wrap_in_struct, select_text_columns, sanitize_text
from reelmill.llm.kernels import parcels
from reelmill.llm.kernels.arrays import Columns, rebatch, find_runs
from reelmill.llm.kernels.grams import (
    NGRAM_COUNT_SCHEMA,
    HotNgrams,
    find_repeated_ngrams,
    count_frequent_ngrams,
)
from reelmill.llm.kernels.passages import (
    RANGE_COLUMNS,
    Passages,
    get_anchor_length,
    remove_word_spans,
    merge_ranges,
    find_repeated_windows,
    split_duplicates,
)
from reelmill.llm.kernels.text import Words, chunks, hash_ngrams, to_utf8_bytes
from reelmill.llm.repeats import (
    Batches,
    bucket_count,
    map_bucket_partitions,
    select_hot_grams,
)
from reelmill.workspace import materialize

# Target number of windows per shard.
SHARD_WINDOWS = 150_000
# Number of passages buffered for map-side deduplication before the shuffle.
_MAX_BUFFERED_PASSAGES = 100_000

_RANGE_SCHEMA = "doc_id BIGINT, start BIGINT, end BIGINT"


def remove_repeats(docs: DataFrame, window_size: int = 20) -> DataFrame:
    """Return ``(doc_id, text, n_words, n_removed)`` for each row, with :func:`repeated_spans` removed from ``text``.

    Whitespace following a span is removed with it. The rest of the text is unchanged.
    """
    return _remove_repeated_spans(select_text_columns(docs), window_size)


def drop_repeats(docs: DataFrame, window_size: int = 20) -> DataFrame:
    """Deduplicate ``text`` as in :func:`remove_repeats`, preserving all rows and columns. Null text stays null."""
    wrapped_df = wrap_in_struct(docs).select(
        "doc_id", sanitize_text("row.text").alias("text"), F.col("row")
    )
    stripped_df = wrapped_df.withColumn(
        "row", F.col("row").withField("text", F.substring("row.text", 1, 0))
    )
    deduplicated_df = _remove_repeated_spans(stripped_df, window_size)
    return deduplicated_df.select(
        F.col("row").withField("text", F.concat("row.text", "text")).alias("row")
    ).select("row.*")


def repeated_spans(docs: DataFrame, window_size: int = 20) -> DataFrame:
    """Return the maximal spans covered by repeated windows as ``(doc_id, start, end)``, in zero-based word offsets.

    A window is ``window_size`` consecutive words of a document. It is repeated if the same sequence also occurs in a
    document with a smaller id, or starts earlier in the same document. Shorter texts have no windows. Rows with a
    null id are ignored. Duplicate rows count as one document; if different texts share an id, their spans are merged.
    """
    return _spans(select_text_columns(docs).filter("doc_id IS NOT NULL"), window_size)


def _spans(rows: DataFrame, window_size: int) -> DataFrame:
    if window_size < 1:
        raise ValueError("window must be positive")
    spark = rows.sparkSession
    text_df = rows.select("doc_id", "text")
    ngram_counts = materialize(
        _count_anchor_grams(text_df, window_size), "anchor-tallies"
    )
    hot_ngrams = select_hot_grams(ngram_counts.filter("gram IS NOT NULL"))
    total_ngrams = (
        ngram_counts.filter("gram IS NULL").agg(F.sum("times")).first()[0] or 0
    )
    # A minimizer over n random hashes stays the same for (n + 1) / 2 consecutive windows on average.
    num_buckets = bucket_count(
        spark, 2 * total_ngrams // (window_size - get_anchor_length(window_size) + 2)
    )

    candidates = materialize(
        _find_candidate_windows(text_df, hot_ngrams, window_size, num_buckets),
        "suspects",
    )
    num_shards = bucket_count(
        spark,
        candidates.agg(F.sum(F.expr("end - start"))).first()[0] or 0,
        SHARD_WINDOWS,
    )
    passages = _extract_candidate_passages(
        _with_ranges(rows, candidates), hot_ngrams, window_size, num_shards
    )
    return _merged(
        _search_shards(passages, window_size, num_buckets), stretch=window_size - 1
    )


def _with_ranges(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add each document's sorted ``ranges``. A left join adds no filter on ``rows``, so Spark reuses their shuffle."""
    ranges_by_doc = ranges.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges")
    )
    return rows.join(ranges_by_doc.hint("shuffle_hash"), "doc_id", "left")


def _count_anchor_grams(rows: DataFrame, window_size: int) -> DataFrame:
    """Count frequent n-grams. Each partition also emits its total n-gram count in a row with a null ``gram``."""
    anchor_length = get_anchor_length(window_size)

    def count_partition(batches: Batches) -> Batches:
        chunk_totals = []

        def iter_ngrams() -> Iterator[Columns]:
            for chunk in chunks(batches):
                words = Words(to_utf8_bytes(chunk["text"]))
                word_offsets, counts = words.windows(anchor_length)
                chunk_totals.append(len(word_offsets))
                yield hash_ngrams(words.hashes(), anchor_length)[
                    word_offsets
                ], np.repeat(chunk["doc_id"].to_numpy(), counts)

        yield from count_frequent_ngrams(iter_ngrams())
        yield pa.record_batch(
            [pa.nulls(1, "int64"), pa.nulls(1, "int64"), [sum(chunk_totals)]],
            ["doc_id", "gram", "times"],
        )

    return rows.mapInArrow(count_partition, NGRAM_COUNT_SCHEMA)


def _find_candidate_windows(
    rows: DataFrame, hot_ngrams: HotNgrams, window_size: int, buckets: int
) -> DataFrame:
    """Return the ranges of windows whose anchor is hot or occurs more than once."""

    def emit_anchors(batches: Batches) -> Iterator[Columns]:
        for chunk in chunks(batches):
            passages = Passages(
                Words(to_utf8_bytes(chunk["text"])), hot_ngrams, window_size
            )
            doc_ids = chunk["doc_id"].to_numpy()[passages.rows]
            # These are candidates even without a matching passage, so bucket them by document id.
            always_candidate = passages.is_hot | passages.may_repeat_itself
            bucket_ids = parcels.hash_to_bucket(
                np.where(always_candidate, doc_ids, passages.anchors), buckets
            )
            yield bucket_ids, np.where(
                always_candidate, -1, passages.anchors & 0x7FFFFFFF
            ), doc_ids, passages.starts, passages.sizes

    def filter_candidates(batches: Batches) -> Iterator[Columns]:
        for anchor_codes, *range_columns in parcels.deserialize_buckets(batches):
            candidates, _ = find_repeated_ngrams(anchor_codes)
            yield parcels.hash_to_bucket(range_columns[0][candidates], buckets), *(
                column[candidates] for column in range_columns
            )

    anchor_buckets = rows.mapInArrow(
        lambda batches: parcels.serialize_buckets(emit_anchors(batches)), parcels.SCHEMA
    )
    return _merged(
        map_bucket_partitions(
            anchor_buckets,
            lambda batches: parcels.serialize_buckets(filter_candidates(batches)),
            parcels.SCHEMA,
        )
    )


def _extract_candidate_passages(
    rows: DataFrame, hot_ngrams: HotNgrams, window_size: int, num_shards: int
) -> DataFrame:
    """Return candidate passages with their shard id as ``bucket``. Null text marks duplicates of earlier passages."""

    def iter_candidate_passages(batches: Batches) -> Iterator[Columns]:
        for chunk in chunks(
            batch.filter(batch["ranges"].is_valid()) for batch in batches
        ):
            words, ranges = Words(to_utf8_bytes(chunk["text"])), chunk["ranges"]
            passages, row_indices = Passages(words, hot_ngrams, window_size), np.repeat(
                np.arange(len(chunk)), ranges.value_lengths()
            )
            bounds = np.column_stack(
                [
                    row_indices << 32 | bound.to_numpy()
                    for bound in ranges.flatten().flatten()
                ]
            ).ravel()
            in_range = (
                np.searchsorted(bounds, passages.rows << 32 | passages.starts, "right")
                % 2
                == 1
            )
            starts = passages.starts[in_range]
            sizes = passages.sizes[in_range]
            word_offsets = passages.firsts[in_range]
            texts = np.array(
                words.slices(word_offsets, word_offsets + sizes + window_size - 1),
                object,
            )
            yield passages.anchors[in_range], chunk["doc_id"].to_numpy()[
                passages.rows[in_range]
            ], starts, starts + sizes, texts

    def deduplicate_and_shard(batches: Batches) -> Batches:
        column_names = ["bucket", *RANGE_COLUMNS, "text"]
        for anchors, *range_columns, texts in rebatch(
            iter_candidate_passages(batches), _MAX_BUFFERED_PASSAGES
        ):
            texts = pa.array(texts, pa.binary())
            originals, duplicates = split_duplicates(*range_columns[:2], texts)
            output_columns = [column[originals] for column in range_columns]
            yield pa.record_batch(
                [
                    parcels.hash_to_bucket(anchors[originals], num_shards),
                    *output_columns,
                    texts.take(originals),
                ],
                column_names,
            )
            output_columns = merge_ranges(
                *(column[duplicates] for column in range_columns)
            )
            yield pa.record_batch(
                [
                    parcels.hash_to_bucket(output_columns[0], num_shards),
                    *output_columns,
                    pa.nulls(len(output_columns[0]), "binary"),
                ],
                column_names,
            )

    # Map-side deduplication depends on row order, so sort to keep the output deterministic across task retries.
    return rows.sortWithinPartitions("doc_id", "text").mapInArrow(
        deduplicate_and_shard, f"bucket BIGINT, {_RANGE_SCHEMA}, text BINARY"
    )


def _search_shards(passages: DataFrame, window_size: int, buckets: int) -> DataFrame:
    """Return the repeated windows as serialized ``(doc_id, start, size)`` records, bucketed by document id."""

    def iter_shards(batches: Batches) -> Iterator[pa.Table]:
        slices = (
            batch.slice(*run)
            for batch in batches
            for run in zip(*find_runs(batch["bucket"].to_numpy()))
        )
        return (
            pa.Table.from_batches(shard)
            for _, shard in groupby(
                slices, lambda batch_slice: batch_slice["bucket"][0]
            )
        )

    def search_partition(batches: Batches) -> Iterator[Columns]:
        for shard in iter_shards(batches):
            repeated_ranges = [
                [
                    column.to_numpy()
                    for column in shard.filter(shard["text"].is_null()).select(
                        RANGE_COLUMNS
                    )
                ]
            ]
            if len(shard := shard.drop_null()):
                doc_ids, starts, ends = (
                    shard[name].to_numpy() for name in RANGE_COLUMNS
                )
                texts = shard["text"].combine_chunks()
                originals, duplicates = split_duplicates(doc_ids, starts, texts)
                row_indices, positions = find_repeated_windows(
                    texts.take(originals), window_size
                )
                positions += starts[originals[row_indices]]
                repeated_ranges += [
                    (doc_ids[duplicates], starts[duplicates], ends[duplicates]),
                    (doc_ids[originals[row_indices]], positions, positions + 1),
                ]
            doc_ids, starts, ends = merge_ranges(
                *map(np.concatenate, zip(*repeated_ranges))
            )
            yield parcels.hash_to_bucket(
                doc_ids, buckets
            ), doc_ids, starts, ends - starts

    return map_bucket_partitions(
        passages,
        lambda batches: parcels.serialize_buckets(search_partition(batches)),
        parcels.SCHEMA,
    )


def _merged(doc_buckets: DataFrame, stretch: int = 0) -> DataFrame:
    """Extend each serialized ``(doc_id, start, size)`` range by ``stretch``, then merge into maximal ranges."""

    def merge_partition(batches: Batches) -> Batches:
        for doc_ids, starts, sizes in parcels.deserialize_buckets(batches):
            yield pa.record_batch(
                list(merge_ranges(doc_ids, starts, starts + sizes + stretch)),
                RANGE_COLUMNS,
            )

    return map_bucket_partitions(doc_buckets, merge_partition, _RANGE_SCHEMA)


def _remove_repeated_spans(rows: DataFrame, window_size: int) -> DataFrame:
    def remove_spans(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            deduplicated_texts, n_words, n_removed = remove_word_spans(
                to_utf8_bytes(chunk["text"]), chunk["ranges"].to_pylist()
            )
            updated_columns = {
                "text": pa.array(deduplicated_texts, pa.string()),
                "n_words": n_words,
                "n_removed": n_removed,
            }
            yield pa.record_batch(
                {name: chunk[name] for name in chunk.column_names if name != "ranges"}
                | updated_columns
            )

    schema = (
        StructType(list(rows.schema)).add("n_words", "long").add("n_removed", "long")
    )
    # Rows with a null id bypass the joins to avoid skew, since they would all hash to one partition.
    non_null_id_df = rows.filter("doc_id IS NOT NULL")
    null_id_df = rows.filter("doc_id IS NULL")
    with_ranges_df = _with_ranges(non_null_id_df, _spans(non_null_id_df, window_size))
    # Order matters: a union's first branch keeps its aliases, which would stop Spark from reusing the text shuffle.
    return null_id_df.unionByName(with_ranges_df, allowMissingColumns=True).mapInArrow(
        remove_spans, schema
    )
