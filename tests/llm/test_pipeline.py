"""Test that each pipeline stage's changes propagate to the packed sequences.

The toxic text and the email address in these tests are synthetic.
"""

import pytest

import corpus_pipeline
from reelmill.workspace import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, apply_random_edits, generate_text
from tests.llm.libraries import concat_token_ids, encode_with_reference_tokenizer

CLEAN_TEXTS = {doc_id: generate_text(doc_id, 80) for doc_id in range(60)} | dict(
    enumerate(EDGE_CASE_TEXTS, 100)
)


@pytest.fixture
def data_dir(documents, table, tmp_path):
    def write_inputs(rows, labels):
        documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
        table("doc_id BIGINT, toxic INT", labels).write.parquet(
            str(tmp_path / "labels.parquet")
        )
        return str(tmp_path)

    return write_inputs


def test_each_stage_consumes_previous_stage_output(spark, data_dir):
    toxic_texts = {
        doc_id: f"{generate_text(doc_id, 80)} nincompoop" for doc_id in range(200, 230)
    }
    input_output_pairs = {
        300: (
            f"{generate_text(300, 90)} {generate_text(5, 55)} end",
            f"{generate_text(300, 90)} end",
        ),
        301: ("write to me@example.org soon", "write to [EMAIL] soon"),
        302: (generate_text(200, 80), generate_text(200, 80)),
    }
    extra_rows = [
        (400, CLEAN_TEXTS[1]),
        (401, apply_random_edits(CLEAN_TEXTS[2], 0, 1)),
        (3, CLEAN_TEXTS[3]),
        (None, "no id"),
    ]
    rows = [
        *CLEAN_TEXTS.items(),
        *toxic_texts.items(),
        *((doc_id, texts[0]) for doc_id, texts in input_output_pairs.items()),
        *extra_rows,
    ]
    input_dir = data_dir(
        rows,
        [
            (doc_id, int(doc_id in toxic_texts))
            for doc_id in (*range(60), *range(200, 225))
        ],
    )

    docs = input_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, input_dir), name)
        assert (
            docs.dtypes == input_df.dtypes
            and docs.filter("n_chars != length(text)").isEmpty()
        )
    expected = (
        CLEAN_TEXTS
        | {doc_id: texts[1] for doc_id, texts in input_output_pairs.items()}
        | {None: "no id"}
    )
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, input_dir).collect()
    assert concat_token_ids(pieces, "doc_id", "start") == dict(
        zip(expected, encode_with_reference_tokenizer(expected.values()))
    )


def test_empty_tables_produce_no_pieces(spark, data_dir):
    pieces = corpus_pipeline.run(spark, data_dir([], []))
    assert pieces.isEmpty() and {"doc_id", "sequence_id", "ids"} <= set(pieces.columns)


def test_redaction_does_not_require_python_on_executors(
    spark, documents, monkeypatch, tmp_path
):
    docs = documents([(1, "write to me@example.org soon")])
    monkeypatch.setattr(
        spark.sparkContext, "pythonExec", str(tmp_path / "missing-python")
    )
    redacted_df = corpus_pipeline.redact_personal_data(spark, docs, "")
    assert [row.text for row in redacted_df.collect()] == ["write to [EMAIL] soon"]
