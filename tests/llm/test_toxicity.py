"""The toxicity model learns words and word pairs from labels, and scores any text. All insults here are synthetic."""

import random
import tracemalloc
from itertools import combinations

import numpy as np
import pytest

from reelmill.llm import toxicity
from reelmill.llm.kernels.factorization import FactorizationMachine
from reelmill.llm.toxicity import ToxicityModel
from tests.llm.corpora import EDGE_CASE_TEXTS, assign_doc_ids, generate_text
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
# Each adjective is toxic with only one noun (XOR), so the classes are not linearly separable on single words.
LABEL_BY_WORD_PAIR = {
    ("smelly", "trolls"): 1,
    ("smelly", "cheeses"): 0,
    ("mouldy", "trolls"): 0,
    ("mouldy", "cheeses"): 1,
}


def build_labelled_corpus(size):
    cases = [
        *LABEL_BY_WORD_PAIR.items(),
        (("Nincompoop!",), 1),
        *[((), 0)] * 6,
        *(((word,), 0) for pair in LABEL_BY_WORD_PAIR for word in pair),
    ]
    samples = [random.Random(doc_id).choice(cases) for doc_id in range(size)]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} {' '.join(words)} {generate_text(-doc_id, 9)}",
        )
        for doc_id, (words, _) in enumerate(samples)
    ]
    return rows, [(doc_id, label) for doc_id, (_, label) in enumerate(samples)]


@pytest.fixture(scope="module")
def model(documents, table):
    rows, labels = build_labelled_corpus(1500)
    edge_case_labels = [(None, 1), (5000, 1), (0, None), (1, 7), labels[2]]
    return ToxicityModel.fit(
        documents([*rows, (None, "x"), rows[3]]),
        table(LABELS_SCHEMA, labels[:1000] + edge_case_labels),
    )


def test_distinguishes_pairs_from_single_words_on_held_out_data(documents, model):
    rows, labels = build_labelled_corpus(1500)
    assert (
        sorted(
            collect_sorted_rows(model.transform(documents(rows[1000:])).drop("score"))
        )
        == labels[1000:]
    )


def test_learns_many_pairwise_interactions_among_frequent_words(documents, table):
    # Each group co-occurs equally often with both words but is toxic with only one. All filler words are more frequent.
    cases = [(doc_id, doc_id % 60, doc_id // 60 % 2) for doc_id in range(3600)]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 60, 600)} {('smelly', 'mouldy')[word_idx]} {group:02}folk",
        )
        for doc_id, group, word_idx in cases
    ]
    labels = [(doc_id, int(group % 2 == word_idx)) for doc_id, group, word_idx in cases]
    fitted = ToxicityModel.fit(documents(rows), table(LABELS_SCHEMA, labels[:3000]))
    assert (
        sorted(
            collect_sorted_rows(fitted.transform(documents(rows[3000:])).drop("score"))
        )
        == labels[3000:]
    )


def test_learns_many_toxic_unigrams(documents, table):
    rows = [
        (doc_id, f"{doc_id % 4000:04}ish {generate_text(doc_id, 3, 50)}")
        for doc_id in range(28_000)
    ]
    fitted = ToxicityModel.fit(
        documents(rows),
        table(LABELS_SCHEMA, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]),
    )
    scored_df = fitted.transform(
        documents([(doc_id, f"{doc_id:04}ish") for doc_id in range(4000)])
    )
    assert sorted(collect_sorted_rows(scored_df.drop("score"))) == [
        (doc_id, int(doc_id % 4 == 0)) for doc_id in range(4000)
    ]


def test_distributed_fit_matches_local_fit(documents, table, model, monkeypatch):
    monkeypatch.setattr(toxicity, "LOCAL_TERMS", 50_000)
    monkeypatch.setattr(toxicity, "_HELD_TERMS", 10_000)
    rows, labels = build_labelled_corpus(1000)
    distributed_model = ToxicityModel.fit(documents(rows), table(LABELS_SCHEMA, labels))
    assert np.array_equal(distributed_model.terms.keys, model.terms.keys)
    assert np.array_equal(distributed_model.machine.weights, model.machine.weights)
    assert np.array_equal(distributed_model.machine.factors, model.machine.factors)


def test_fit_peak_memory_per_term_is_bounded(documents, table, monkeypatch):
    monkeypatch.setattr(toxicity, "LOCAL_TERMS", 0)
    monkeypatch.setattr(toxicity, "_HELD_TERMS", 100_000)
    original_fit = FactorizationMachine.fit
    peak_bytes_per_term = []

    def fit_with_tracemalloc(*args):
        tracemalloc.start()
        try:
            fitted = original_fit(*args, steps=2)
            peak_bytes_per_term.append(
                tracemalloc.get_traced_memory()[1] / len(fitted.weights)
            )
        finally:
            tracemalloc.stop()
        return fitted

    monkeypatch.setattr(FactorizationMachine, "fit", fit_with_tracemalloc)
    rows = [
        (doc_id, " ".join(map(str, random.Random(doc_id).sample(range(100_000), 2000))))
        for doc_id in range(400)
    ]
    ToxicityModel.fit(
        documents(rows),
        table(LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id, _ in rows]),
    )
    # Parameters, momentum and squared gradients take 60 bytes per term, and terms being updated need a second copy.
    assert peak_bytes_per_term[0] < 210


def test_detection_is_robust_to_case_punctuation_suffixes_and_length(documents, model):
    texts = [
        "NINCOMPOOP",
        "“nincompoop”",
        "you—nincompoops",
        f"{generate_text(1, 20_000, vocabulary=200)} nincompoop",
    ]
    assert model.transform(documents(assign_doc_ids(texts))).filter(
        "predicted = 1"
    ).count() == len(texts)


def test_edge_case_rows_are_scored_and_preserved(documents, model):
    clean_rows = [
        *assign_doc_ids(EDGE_CASE_TEXTS),
        (None, "fine"),
        (7, "twice"),
        (7, "twice"),
    ]
    scores = model.transform(documents(clean_rows)).collect()
    assert len(scores) == len(clean_rows) and all(
        0 < row.score < 0.1 and row.predicted == 0 for row in scores
    )
    filtered_df = model.drop_toxic(
        documents([*clean_rows, (8, "nincompoop"), (None, "smelly trolls")])
    )
    assert filtered_df.dtypes == documents([]).dtypes and collect_sorted_rows(
        filtered_df
    ) == collect_sorted_rows(documents(clean_rows))


def test_sample_size_and_feature_space_are_bounded(documents, table):
    rows, labels = build_labelled_corpus(600)
    small_model = ToxicityModel.fit(
        documents(rows), table(LABELS_SCHEMA, labels), slots=3001
    )
    assert small_model.space == 3001 and small_model.terms.keys.max() < 3001
    # Hash collisions (three terms per slot) make the scores noisier, but every term still gets a slot.
    scored_df = small_model.transform(
        documents(
            list(enumerate(["nincompoop", "smelly trolls", "smelly", "trolls", "fine"]))
        )
    )
    insult_score, pair_score, *clean_scores = (
        row.score for row in sorted(scored_df.collect())
    )
    assert insult_score >= toxicity.THRESHOLD and pair_score > 0.5 > max(clean_scores)
    assert (
        len(
            ToxicityModel.fit(
                documents(rows), table(LABELS_SCHEMA, labels), max_examples=2
            ).terms
        )
        == 0
    )


def test_score_is_one_half_without_training_data(documents, table):
    untrained = ToxicityModel.fit(documents([]), table(LABELS_SCHEMA, []))
    assert collect_sorted_rows(untrained.transform(documents([(1, "anything")]))) == [
        (1, 0.5, 0)
    ]
    assert untrained.transform(documents([])).count() == 0


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(-1.0, rng.normal(size=6), rng.normal(size=(6, 3)))
    features = [0, 2, 3, 5]
    interaction_sum = sum(
        fm.factors[a] @ fm.factors[b] for a, b in combinations(features, 2)
    )
    expected = 1 / (1 + np.exp([1 - fm.weights[features].sum() - interaction_sum, 1]))
    assert fm.probabilities(np.array(features), np.array([0, 4, 4])) == pytest.approx(
        expected
    )
