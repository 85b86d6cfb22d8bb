"""Test the built-in corpus queries on sample tables against SQL, reference implementations and labels."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from reelmill.llm import queries, queries_sql
from reelmill.llm.corpus import load
from reelmill.sources.tables import table_path
from tests.llm import brute_force
from tests.llm.libraries import encode_with_reference_tokenizer, build_tiktoken_encoding
from tests.support import assert_rows_equal, collect_sorted_rows, get_sample_data_dir

SQL_BY_QUERY = {
    queries.near_duplicate_classes: queries_sql.NEAR_DUPLICATE_CLASSES,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.repeated_substrings: queries_sql.REPEATED_SUBSTRINGS,
    queries.warc_round_trip: queries_sql.ARCHIVED_PAGES,
}


@pytest.fixture(scope="module")
def texts(spark, medium_tables):
    return dict(
        load(spark, medium_tables, "documents").select("doc_id", "text").collect()
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def assign_fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, medium_tables, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(medium_tables, name)}'"
            )
        expected = pa.table(connection.sql(SQL_BY_QUERY[query]).arrow())
    actual = query(spark, medium_tables).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(actual, collect_sorted_rows(expected))


def test_toxicity_is_accurate_on_held_out_labels(spark):
    data_dir = get_sample_data_dir("sf0.1")
    scored_rows = (
        queries.toxicity_scores(spark, data_dir)
        .join(load(spark, data_dir, "labels"), "doc_id", "left")
        .collect()
    )
    assert len(scored_rows) == load(spark, data_dir, "documents").count()
    assert all(
        (row.held_out, row.predicted)
        == (assign_fold(row.doc_id, 3) == 1, row.score >= 0.7)
        for row in scored_rows
    )
    clean_scores, toxic_scores = (
        np.array(
            [row.score for row in scored_rows if row.held_out and row.toxic == label]
        )
        for label in (0, 1)
    )
    # Label noise limits recall: 5% of texts labelled toxic are junk with no abusive words, so no model can detect them.
    assert np.mean(toxic_scores >= 0.7) > 0.87 and np.mean(clean_scores >= 0.7) < 0.01
    assert np.mean(np.sign(toxic_scores[:, None] - clean_scores) + 1) / 2 > 0.95


def test_personal_data_spans_match_reference_regexes(spark, medium_tables, texts):
    expected = []
    for doc_id, spans in (
        (doc_id, brute_force.strict_spans(text)) for doc_id, text in texts.items()
    ):
        counts = (
            sum(span[2] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        expected.append(
            (
                doc_id,
                *counts,
                sha256(",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)),
            )
        )
    assert_rows_equal(
        queries.personal_data_spans(spark, medium_tables).drop("spans"), expected
    )


def test_bpe_round_trip_is_lossless(spark, medium_tables, texts):
    encoding = build_tiktoken_encoding()
    ids_by_doc = {
        doc_id: encoding.encode_ordinary(text) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in ids_by_doc.items()
    ]
    assert_rows_equal(
        queries.bpe_round_trip(spark, medium_tables).filter("aligned").drop("aligned"),
        expected,
    )


def test_packed_piece_checksums_match_reference_tokens(spark, medium_tables, texts):
    ids_by_doc = dict(zip(texts, encode_with_reference_tokenizer(texts.values())))
    pieces = queries.packed_sequences(spark, medium_tables).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert (
        sum(piece.length for piece in pieces)
        == total_tokens
        > 0.995 * 1024 * len({piece.sequence_id for piece in pieces})
    )


def test_quality_verdicts_agree_with_labels(spark, medium_tables, texts):
    quality_df = queries.quality_verdicts(spark, medium_tables)
    assert_rows_equal(
        quality_df.select(quality_df.columns[:6]),
        [
            (doc_id, *brute_force.text_counts(text)[:5])
            for doc_id, text in texts.items()
        ],
    )
    labelled_df = quality_df.join(
        load(spark, medium_tables, "labels"), "doc_id"
    ).filter("NOT base_failed")
    retention_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_rates[1] > 0.97 and retention_rates[0] < 0.2


def test_language_models_are_fit_on_training_folds_only(spark, medium_tables, texts):
    training_texts = [
        text for doc_id, text in texts.items() if assign_fold(doc_id, 7) != 2
    ]
    total_tokens = sum(len(brute_force.words(text)) + 1 for text in training_texts)
    unigram_scores = zip(
        texts, brute_force.unigram_scores(training_texts, list(texts.values()))
    )
    expected = [
        (
            doc_id,
            assign_fold(doc_id, 7) == 2,
            token_count,
            in_vocab_count,
            total_tokens,
            score,
        )
        for doc_id, (token_count, in_vocab_count, score) in unigram_scores
    ]
    scores = queries.language_model_scores(spark, medium_tables).toArrow()
    assert_rows_equal(scores.select(range(6)), expected)
    held_out = scores["held_out"].to_numpy()
    bits_per_byte = scores["bits_per_byte"].to_numpy()
    assert np.median(bits_per_byte[~held_out]) < np.median(bits_per_byte[held_out]) < 3
