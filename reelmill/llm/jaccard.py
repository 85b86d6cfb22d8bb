"""Exact Jaccard similarity join on word shingles, and near-duplicate removal based on it.

Sets are compared in size-banded tiles: popcounts of hashed bitmaps give an upper bound on each overlap, and only
pairs that pass this filter are intersected. Tiling the whole corpus would be quadratic, so tiles are built within
candidate groups (the ``pool`` column) that are guaranteed to contain every similar pair:

1. Documents with identical sets are deduplicated to the one with the smallest id.
2. Prefix filtering: ordered from rare to common, two similar sets share a shingle in roughly their first fifth.
   Most documents have only unique shingles in that prefix, regardless of boilerplate, and are pruned.
3. The rest are grouped by the first document containing each such shingle. Large groups split into bounded tiles.
4. In a large group, the core members near its centre are linked to each other by the triangle inequality. They are
   compared only with non-core members, which avoids quadratic cost for large clusters of near duplicates.

A tile emits one row per document, not per pair. Shingles are compared by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.llm.components import find_connected_components
from reelmill.llm.corpus import wrap_in_struct, select_text_columns
from reelmill.llm.kernels import parcels
from reelmill.llm.kernels.arrays import Columns, flatten_list_array
from reelmill.llm.kernels.grams import (
    NGRAM_COUNT_SCHEMA,
    HotNgrams,
    count_frequent_ngrams,
)
from reelmill.llm.kernels.shingles import (
    Tile,
    matches_fingerprint,
    compute_core_mask,
    find_shared_shingles,
    shingle_sets,
    summarize_links,
    count_remaining_shingles,
)
from reelmill.llm.kernels.text import chunks, to_utf8_bytes
from reelmill.llm.repeats import (
    Batches,
    bucket_count,
    map_bucket_partitions,
    select_hot_grams,
)
from reelmill.llm.sieve import bloom_filter_join
from reelmill.operators.ordering import top_per_group
from reelmill.workspace import get_max_parallelism, materialize, broadcast_if_small

# Approximate maximum number of documents and shingles on each side of a tile.
TILE_DOCUMENTS = 1024
TILE_SHINGLES = 500_000

# Number of members sampled to estimate a large candidate group's centre. The choice doesn't affect results.
_NUM_REFERENCE_SETS = 15


def similarity_join(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for every row.

    A document's shingles are its distinct n-grams of ``shingle_words`` words, ASCII-lowercased; a shorter text is
    one shingle. Two documents are linked when their Jaccard similarity is at least ``percent``. ``component_id`` is
    the smallest id in the connected component, and ``n_links`` counts directly linked documents, duplicates included.

    Texts without words and rows with a null id have no links. Duplicate rows count as one document and get the
    same result. If different texts share an id, their links are combined under that id.
    """
    return _classes(docs, shingle_words, percent, count_links=True)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`similarity_join` component, with all its columns.

    If several rows share that id, one is kept. Rows with a null id and texts without words are all kept.
    """
    components_by_doc = (
        _classes(docs, shingle_words, percent, count_links=False)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    duplicates = components_by_doc.agg(
        F.expr("bool_or(doc_id = component_id) AS stays"), F.count("*").alias("rows")
    )
    duplicates = materialize(
        duplicates.filter("NOT stays OR rows > 1").drop("rows"), "duplicates"
    )
    rows = wrap_in_struct(docs)
    deduplicated = bloom_filter_join(rows, duplicates, ["doc_id"], "left_anti")
    if not (repeated_ids := duplicates.filter("stays")).isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(F.xxhash64(F.to_json("row")))
        )
        first_rows = (
            bloom_filter_join(rows, repeated_ids, ["doc_id"], "left_semi")
            .withColumn("place", row_number)
            .filter("place = 1")
        )
        deduplicated = deduplicated.unionByName(first_rows.drop("place"))
    return deduplicated.select("row.*")


def _classes(
    docs: DataFrame, shingle_words: int, percent: int, count_links: bool
) -> DataFrame:
    """Assign components. Without ``count_links``, redundant links may be skipped and ``n_links`` is meaningless."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be positive and percent between 1 and 100")
    rows = select_text_columns(docs)
    shingle_stats = materialize(
        _compute_fingerprints_and_counts(rows, shingle_words), "shingle-sets"
    )
    fingerprints = shingle_stats.filter("gram IS NULL").select(
        "doc_id", "n_shingles", "fingerprint"
    )
    representatives = fingerprints.filter(
        "doc_id IS NOT NULL AND n_shingles > 0"
    ).groupBy("fingerprint", "n_shingles")
    representatives = representatives.agg(
        F.min("doc_id").alias("doc_id"), F.count_distinct("doc_id").alias("copies")
    )
    representatives = materialize(representatives, "originals")

    rows = rows.filter("doc_id IS NOT NULL")
    buckets = bucket_count(
        docs.sparkSession, fingerprints.agg(F.sum("n_shingles")).first()[0] or 0
    )
    shared_counts = _count_shared_shingles(
        rows,
        select_hot_grams(shingle_stats.filter("gram IS NOT NULL")),
        buckets,
        shingle_words,
    )
    # Prefix filter: a link needs ``percent`` of a set's shingles, so that many must remain from the rarest shared one.
    prefixes = shared_counts.join(representatives, "doc_id").filter(
        100 * F.col("remaining") >= percent * F.col("n_shingles")
    )
    prefixes = materialize(
        prefixes.select("doc_id", "n_shingles", "copies", "holder"), "prefixes"
    )
    members = materialize(
        _join_texts(_assign_candidate_groups(prefixes), rows), "members"
    )
    members = _flag_core_members(members, shingle_words, percent, count_links)
    link_summaries = _compare(
        _assign_bands_and_slices(members, percent), shingle_words, percent
    ).unionByName(_build_core_links(members))
    link_summaries = materialize(link_summaries, "tiles")

    roots = find_connected_components(
        link_summaries.filter("root < doc_id").select(
            F.col("doc_id").alias("node"), "root"
        )
    )
    link_counts = link_summaries.groupBy("doc_id").agg(F.sum("links").alias("links"))
    results = representatives.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).join(link_counts, "doc_id", "left")
    results = results.selectExpr(
        "fingerprint",
        "nvl(root, doc_id) AS root",
        "copies - 1 + nvl(links, 0) AS links",
    )
    return fingerprints.join(results, "fingerprint", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "nvl2(doc_id, nvl(root, doc_id), NULL) AS component_id",
        "nvl2(doc_id, nvl(links, 0), 0) AS n_links",
    )


def _compute_fingerprints_and_counts(rows: DataFrame, shingle_words: int) -> DataFrame:
    """Emit two kinds of rows in one scan: each document's set size and fingerprint, and frequent n-gram counts."""
    schema = pa.schema(
        dict.fromkeys(("doc_id", "gram", "times", "n_shingles"), pa.int64())
        | {"fingerprint": "binary"}
    )

    def scan_partition(batches: Batches) -> Batches:
        fingerprint_rows = []

        def iter_occurrences() -> Iterator[Columns]:
            for chunk in chunks(batches):
                sets = shingle_sets(to_utf8_bytes(chunk["text"]), shingle_words)
                fingerprint_rows.extend(
                    {
                        "doc_id": doc_id,
                        "n_shingles": len(shingles),
                        "fingerprint": xxhash.xxh3_128_digest(shingles),
                    }
                    for doc_id, shingles in zip(chunk["doc_id"].to_pylist(), sets)
                )
                yield np.concatenate(sets), np.repeat(
                    chunk["doc_id"].fill_null(0).to_numpy(), list(map(len, sets))
                )

        for count_rows in chain(
            map(pa.RecordBatch.to_pylist, count_frequent_ngrams(iter_occurrences())),
            [[]],
        ):
            yield pa.RecordBatch.from_pylist(count_rows + fingerprint_rows, schema)
            fingerprint_rows.clear()

    return rows.mapInArrow(
        scan_partition, f"{NGRAM_COUNT_SCHEMA}, n_shingles BIGINT, fingerprint BINARY"
    )


def _count_shared_shingles(
    rows: DataFrame, hot_ngrams: HotNgrams, buckets: int, shingle_words: int
) -> DataFrame:
    """Return corpus-wide ``(doc_id, holder, remaining)``; see ``kernels.shingles.count_remaining_shingles``."""

    def route_shingles(batches: Batches) -> Iterator[Columns]:
        for chunk in chunks(batches):
            sets = shingle_sets(to_utf8_bytes(chunk["text"]), shingle_words)
            doc_ids = np.repeat(chunk["doc_id"].to_numpy(), list(map(len, sets)))
            yield *hot_ngrams.route(np.concatenate(sets), doc_ids, buckets), doc_ids

    def emit_shared_shingles(batches: Batches) -> Iterator[Columns]:
        for occurrences in parcels.deserialize_buckets(batches):
            shared = find_shared_shingles(*occurrences, hot_ngrams)
            yield parcels.hash_to_bucket(shared[0], buckets), *shared

    def count_remaining(batches: Batches) -> Batches:
        for shared in parcels.deserialize_buckets(batches):
            yield pa.record_batch(
                list(count_remaining_shingles(*shared)),
                ["doc_id", "holder", "remaining"],
            )

    by_shingle = rows.mapInArrow(
        lambda batches: parcels.serialize_buckets(route_shingles(batches)),
        parcels.SCHEMA,
    )
    by_document = map_bucket_partitions(
        by_shingle,
        lambda batches: parcels.serialize_buckets(emit_shared_shingles(batches)),
        parcels.SCHEMA,
    )
    return map_bucket_partitions(
        by_document, count_remaining, "doc_id BIGINT, holder BIGINT, remaining BIGINT"
    )


def _assign_candidate_groups(prefixes: DataFrame) -> DataFrame:
    """Assign candidate groups. Overlapping groups get one merge pass, so most near duplicates are in just one."""
    with_min_holder = prefixes.withColumn(
        "home", F.min("holder").over(Window.partitionBy("doc_id"))
    )
    groups = with_min_holder.groupBy("holder").agg(
        F.min("home").alias("pool"), F.count("*").alias("members")
    )
    groups = materialize(groups.filter("members > 1").drop("members"), "pools")
    return prefixes.join(broadcast_if_small(groups), "holder").drop("holder").distinct()


def _join_texts(members: DataFrame, rows: DataFrame) -> DataFrame:
    """Add each member's ``text``, which is smaller than its shingle set, and ``earlier``, its groups with lower ids."""
    joined = bloom_filter_join(rows, materialize(members, "pool-members"), ["doc_id"])
    groups_per_doc = joined.groupBy("doc_id", "text").agg(
        F.collect_set(F.struct("pool", "n_shingles", "copies")).alias("all")
    )
    earlier_expr = "array_distinct(filter(all.pool, other -> other < pool)) AS earlier"
    return (
        groups_per_doc.selectExpr("*", "inline(all)")
        .selectExpr("*", earlier_expr)
        .drop("all")
    )


def _slices(condition: Column) -> Column:
    """Return the number of slices (tile sides) needed for the rows of a group that match ``condition``."""
    load_factor = F.greatest(
        F.count_if(condition) / TILE_DOCUMENTS,
        F.sum(F.when(condition, F.col("n_shingles"))) / TILE_SHINGLES,
    )
    return F.least(F.ceil(load_factor), F.count_if(condition))


def _flag_core_members(
    members: DataFrame, shingle_words: int, percent: int, count_links: bool
) -> DataFrame:
    """Add ``is_core``; see ``kernels.shingles.compute_core_mask``. A document can be core only in its first group."""

    def select_core_members(group: pa.Table) -> pa.Table:
        sets = shingle_sets(
            to_utf8_bytes(group["text"].combine_chunks()), shingle_words
        )
        is_reference = group["guides"].to_numpy()
        core_mask = compute_core_mask(
            sets, list(compress(sets, is_reference)), percent, count_links
        )
        return group.filter(
            core_mask & ~is_reference & matches_fingerprint(group, sets)
        ).select(["pool", "doc_id", "n_shingles"])

    large_groups = (
        members.groupBy("pool")
        .agg(_slices(F.lit(True)).alias("slices"))
        .filter("slices > 1")
    )
    if (large_groups := materialize(large_groups, "large-pools")).isEmpty():
        return members.withColumn("is_core", F.lit(False))
    large_group_members = members.join(broadcast_if_small(large_groups), "pool")
    references = top_per_group(
        large_group_members,
        ["pool"],
        [F.xxhash64("doc_id"), "text"],
        _NUM_REFERENCE_SETS,
    ).drop("rank")
    references = references.selectExpr(
        "*", "true AS guides", "explode(sequence(0, slices - 1)) AS slice"
    )
    candidates = large_group_members.filter("size(earlier) = 0").selectExpr(
        "*", "false", "pmod(xxhash64(doc_id), slices)"
    )
    core_members = (
        references.union(candidates)
        .groupBy("pool", "slice")
        .applyInArrow(select_core_members, "pool LONG, doc_id LONG, n_shingles LONG")
    )
    core_members = broadcast_if_small(materialize(core_members.distinct(), "cores"))
    return members.join(
        core_members.withColumn("is_core", F.lit(True)), core_members.columns, "left"
    ).fillna({"is_core": False})


def _build_core_links(members: DataFrame) -> DataFrame:
    """Return ``(doc_id, root, links)`` for the links within each core, without comparing its members."""
    core_members = members.filter("is_core").select("pool", "doc_id", "copies")
    totals = core_members.groupBy("pool").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("total")
    )
    with_totals = core_members.join(
        broadcast_if_small(materialize(totals, "core-totals")), "pool"
    )
    return with_totals.selectExpr("doc_id", "root", "total - copies AS links")


def _assign_bands_and_slices(members: DataFrame, percent: int) -> DataFrame:
    """Assign each group member a size band and a slice, using enough slices per band to bound the tile size.

    Bands are wide enough that similar sets fall in the same or adjacent bands. A member is compared with the first
    ``within`` slices of its own band, and the first ``below`` and ``above`` slices of the adjacent ones. Core slices
    come last and are compared only with non-core members.
    """
    members = members.withColumn(
        "band", F.floor(F.log("n_shingles") / (math.log(100 / percent) + 1e-9))
    )
    is_core = F.col("is_core")
    band_window = Window.partitionBy("pool").orderBy("band")
    bands = members.groupBy("pool", "band").agg(
        _slices(~is_core).alias("outer"), _slices(is_core).alias("inner")
    )
    slices_to_compare = {}
    for name, offset in (("below", -1), ("within", 0), ("above", 1)):
        slice_counts = {
            f"{kind}_{name}": F.max(kind).over(band_window.rangeBetween(offset, offset))
            for kind in ("outer", "inner")
        }
        bands = bands.withColumns(slice_counts)
        slices_to_compare[name] = F.expr(
            f"nvl(outer_{name} + if(is_core, 0, inner_{name}), 0)"
        )
    slice_id = F.expr(
        "if(is_core, outer + pmod(xxhash64(doc_id), inner), pmod(xxhash64(doc_id), outer))"
    )
    return members.join(
        broadcast_if_small(materialize(bands, "bands")), ["pool", "band"]
    ).withColumns(slices_to_compare | {"slice": slice_id})


def _compare(seated: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Compare shingle sets tile by tile and return ``(doc_id, root, links)`` for each document in each tile."""

    def compare_tile(key: tuple, members: pa.Table) -> pa.Table:
        sets = shingle_sets(
            to_utf8_bytes(members["text"].combine_chunks()), shingle_words
        )
        match_mask = matches_fingerprint(members, sets)
        sets = list(compress(sets, match_mask))
        members = members.filter(match_mask)
        doc_ids = members["doc_id"].to_numpy()
        is_left = members["is_left"].to_numpy()
        is_diagonal = key[1:3] == key[3:5]
        links = (
            Tile(sets).links(is_left, percent)
            if is_diagonal or not is_left.all()
            else []
        )
        roots, counts = summarize_links(
            links,
            doc_ids,
            members["copies"].to_numpy(),
            flatten_list_array(members["earlier"]),
        )
        return pa.table({"doc_id": doc_ids, "root": roots, "links": counts})

    def build_tiles_expr(count_column: str, *field_exprs: str) -> str:
        fields = ", ".join(
            f"{value} AS {name}"
            for name, value in zip((*tile_keys[1:], "is_left"), field_exprs)
        )
        return f"transform(slice(sequence(0, {count_column}), 1, int({count_column})), other -> struct({fields}))"

    tile_keys = ("pool", "left_band", "left_slice", "right_band", "right_slice")
    tiles_within = build_tiles_expr(
        "within",
        "band",
        "least(slice, other)",
        "band",
        "greatest(slice, other)",
        "slice <= other",
    )
    tiles_above = build_tiles_expr(
        "above", "band", "slice", "band + 1", "other", "true"
    )
    tiles_below = build_tiles_expr(
        "below", "band - 1", "other", "band", "slice", "false"
    )
    member_columns = ("pool", "doc_id", "text", "n_shingles", "copies", "earlier")
    members = seated.selectExpr(
        *member_columns, f"inline(concat({tiles_within}, {tiles_above}, {tiles_below}))"
    )
    grouped = members.repartition(
        get_max_parallelism(seated.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
    return grouped.applyInArrow(
        compare_tile, "doc_id BIGINT, root BIGINT, links BIGINT"
    )
