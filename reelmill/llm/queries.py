"""Predefined ``(spark, data_dir)`` queries that apply each corpus operator to a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.llm import (
    bpe,
    jaccard,
    language_models,
    packing,
    quality,
    search,
    substrings,
    warc,
)
from reelmill.llm.corpus import WHITESPACE_CHARS, in_fold, load
from reelmill.llm.language_models import PpmModel, UnigramModel
from reelmill.llm.pii.candidates import STRICT_PATTERNS
from reelmill.llm.pii.detector import PiiDetector
from reelmill.llm.pii.examples import generate_synthetic_examples
from reelmill.llm.toxicity import ToxicityModel
from reelmill.workspace import new_scratch_path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "byte_bpe_50k.json"

# (number of folds, index of the held-out fold)
TOXICITY_HOLD_OUT = 3, 1
LANGUAGE_MODEL_HOLD_OUT = 7, 2


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return jaccard.similarity_join(load(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained without the held-out fold's labels."""
    scored_df = fit_toxicity(spark, data_dir).transform(
        load(spark, data_dir, "documents")
    )
    return scored_df.select(
        "doc_id", in_fold(*TOXICITY_HOLD_OUT).alias("held_out"), "score", "predicted"
    )


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents outside the held-out fold."""
    labels = load(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_HOLD_OUT))
    return ToxicityModel.fit(load(spark, data_dir, "documents"), labels)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, counts by kind, and a digest of the spans matched by the strict patterns."""

    def serialize_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    spans_df = fit_pii_detector(spark).find(load(spark, data_dir, "documents"))
    return spans_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in STRICT_PATTERNS
        ),
        f"sha2({serialize_spans('filter(spans, span -> span.strict)')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def fit_pii_detector(spark: SparkSession) -> PiiDetector:
    """Train the PII detector on synthetic examples, since no table has PII labels."""
    return PiiDetector.fit(generate_synthetic_examples(spark))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    vocabulary = bpe.load_vocabulary(MULTILINGUAL_RANKS)
    decoded_df = bpe.decode(
        bpe.encode(load(spark, data_dir, "documents"), vocabulary), vocabulary
    )
    return decoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "aligned",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by inner product for every 50th ``vec_id``, excluding self-matches."""
    vectors = search.quantize(load(spark, data_dir, "embeddings"))
    return search.top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within the packed 1,024-token training sequences."""
    return training_pieces(load(spark, data_dir, "documents")).drop("ids")


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents using the training tokenizer and return each piece with its token ids and their checksum."""
    pieces = packing.pack_documents(docs, bpe.load_vocabulary(TRAINING_TOKENIZER))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality filter for its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = quality.assess_quality(load(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and word unigram models trained on six of seven folds."""
    docs = load(spark, data_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_MODEL_HOLD_OUT)
    unigram_model = UnigramModel.fit(docs.filter(~is_held_out))
    ppm_model = PpmModel.fit(docs.filter(~is_held_out))
    return language_models.score(
        docs, {"words": unigram_model, "ppm": ppm_model}
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("words.n_events").alias("n_tokens"),
        F.col("words.n_known").alias("n_known"),
        F.lit(unigram_model.total).cast("long").alias("train_tokens"),
        F.col("words.log10_p").alias("base_score"),
        F.col("ppm.log10_p").alias("score"),
        F.expr("-ppm.log10_p / log10(2) / ppm.n_events").alias("bits_per_byte"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's word counts and a digest of its remaining words."""
    deduplicated_df = substrings.remove_repeats(load(spark, data_dir, "documents"))
    normalized_text = F.trim(
        F.regexp_replace("text", rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read back and summarize each record."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(load(spark, data_dir, "pages"), archive_dir)
    headers = F.col("headers")
    stored_bytes = F.when(F.col("record_type") == "response", F.length("payload"))
    return warc.read_archives(spark, archive_dir).select(
        headers["page-id"].cast("long").alias("page_id"),
        stored_bytes.otherwise(headers["payload-length"].cast("long")).alias(
            "payload_bytes"
        ),
        "payload_digest",
        "record_type",
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
        "fault",
    )
