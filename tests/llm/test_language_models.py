"""Test unigram and PPM scores against the brute-force reference models."""

import pytest

from reelmill.llm import language_models
from reelmill.llm.language_models import PpmModel, UnigramModel
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, assign_doc_ids, generate_text
from tests.support import assert_rows_equal

TRAINING_TEXTS = [
    *(generate_text(seed, 40, vocabulary=300) for seed in range(30)),
    *EDGE_CASE_TEXTS[:6],
    "twice",
    "twice",
]
SCORING_ROWS = assign_doc_ids(
    [
        *TRAINING_TEXTS[:5],
        *EDGE_CASE_TEXTS,
        generate_text(99, 3000),
        generate_text(0, 40, vocabulary=300).upper(),
        "zq ♥ jjj",
    ]
)
SCORING_ROWS += [
    (None, "no id"),
    (None, "no id either"),
    (7, "twice"),
    (7, "twice"),
    (7, "another text"),
]


def score_documents(documents, training_texts, order):
    training_df = documents(list(enumerate(training_texts)))
    models = {
        "words": UnigramModel.fit(training_df),
        "ppm": PpmModel.fit(training_df, order),
    }
    return language_models.score(documents(SCORING_ROWS), models).select(
        "doc_id", "words.*", "ppm.n_events", "ppm.log10_p"
    )


def compute_expected_scores(training_texts, order):
    ppm = brute_force.Ppm(training_texts, order)
    unigram_scores = brute_force.unigram_scores(
        training_texts, [text for _, text in SCORING_ROWS]
    )
    return [
        (doc_id, *unigram_stats, len(ppm.events(text)), ppm.score(text))
        for (doc_id, text), unigram_stats in zip(SCORING_ROWS, unigram_scores)
    ]


@pytest.mark.parametrize("order", [0, 4, 6])
def test_scores_match_brute_force(documents, order):
    assert_rows_equal(
        score_documents(documents, TRAINING_TEXTS, order).toDF(*"abcdef"),
        compute_expected_scores(TRAINING_TEXTS, order),
    )


@pytest.mark.parametrize("shipped", [0, 60])
def test_scores_include_events_beyond_broadcast_limit(
    documents, monkeypatch, as_if_large, shipped
):
    monkeypatch.setattr(language_models, "SHIPPED_EVENTS", shipped)
    assert_rows_equal(
        score_documents(documents, TRAINING_TEXTS, 3).toDF(*"abcdef"),
        compute_expected_scores(TRAINING_TEXTS, 3),
    )


def test_empty_training_set_gives_uniform_byte_probabilities(documents):
    assert_rows_equal(
        score_documents(documents, [], 4).toDF(*"abcdef"),
        compute_expected_scores([], 4),
    )


@pytest.mark.parametrize("context", [b"\xff\xff\xff", b"lm ", b"zlm", b"zzz"])
def test_ppm_probabilities_with_exclusion_sum_to_one(context):
    model = brute_force.Ppm(TRAINING_TEXTS, 3)
    assert sum(model.chance(context, symbol) for symbol in range(256)) == pytest.approx(
        1
    )


def test_empty_table(documents):
    assert (
        language_models.score(
            documents([]), {"words": UnigramModel.fit(documents([]))}
        ).count()
        == 0
    )
