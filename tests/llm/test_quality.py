"""Tests for the quality classifier: FTRL updates, held-out accuracy and edge cases."""

import math
from random import Random

import numpy as np
import pytest

from barsignals.llm.labelled import sample_labelled_docs
from barsignals.llm.quality import FtrlParams, QualityModel
from tests.building import collect_column, make_df, rows_of
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_prose, generate_words

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def labels(spark, pairs):
    return make_df(
        spark,
        ({"doc_id": doc_id, "quality": label} for doc_id, label in pairs),
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def examples() -> list[tuple[str, int]]:
    """Generate labelled synthetic prose and low-quality text (all caps, menus, a repeated word or spam keywords)."""
    rng = Random(0)

    def generate_low_quality_text(num_words: int) -> str:
        words = generate_words(rng, num_words)
        spam = " ".join(
            rng.choice([word, word, "casino", "bonus"])
            for word in generate_prose(rng, num_words).split()
        )
        return rng.choice(
            [
                "!! ".join(words).upper(),
                " | ".join(words),
                f"{words[0]} " * num_words,
                spam,
            ]
        )

    lengths = [rng.randint(20, 200) for _ in range(600)]
    return [
        (
            (generate_low_quality_text(length), 0)
            if rng.random() < 0.3
            else (generate_prose(rng, length), 1)
        )
        for length in lengths
    ]


@pytest.fixture(scope="module")
def model(spark, examples) -> QualityModel:
    texts, true_labels = zip(*examples)
    return QualityModel.fit(
        documents(spark, texts), labels(spark, enumerate(true_labels[:400]))
    )


def test_ftrl_updates_match_reference_formula():
    ftrl = FtrlParams(alpha=0.5, beta=1, l1=0.1, l2=0.2, epochs=1)
    samples = [(1.0, 1), (2.0, 1), (0.5, 0), (3.0, 1)]

    def compute_weight(z: float, n: float) -> float:
        return (
            0
            if abs(z) <= 0.1
            else -(z - math.copysign(0.1, z)) / ((1 + math.sqrt(n)) / 0.5 + 0.2)
        )

    z = n = 0
    for value, label in samples:
        gradient = (1 / (1 + math.exp(-compute_weight(z, n) * value)) - label) * value
        z += gradient - (
            math.sqrt(n + gradient**2) - math.sqrt(n)
        ) / 0.5 * compute_weight(z, n)
        n += gradient**2
    vectors = [(np.array([7, 8]), np.array([value, 0.01])) for value, _ in samples]
    weights = ftrl.learn(vectors, [label for _, label in samples])
    assert weights[7] == pytest.approx(compute_weight(z, n))
    assert np.flatnonzero(weights).tolist() == [7]


def test_classifies_held_out_texts_accurately(spark, examples, model):
    texts, true_labels = zip(*examples[400:])
    docs = documents(spark, texts)
    predicted = collect_column(model.score(docs), "predicted", "doc_id")
    assert np.mean(np.equal(predicted, true_labels)) >= 0.97
    accepted_df = model.keep_accepted(docs)
    assert accepted_df.columns == docs.columns
    assert collect_column(accepted_df, "doc_id") == np.flatnonzero(predicted).tolist()


def test_scores_edge_cases_and_duplicates_consistently(spark, model):
    scores = [
        row["score"]
        for row in rows_of(
            model.score(
                documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS))
            )
        )
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1]
    assert scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
    assert model.score(documents(spark, [])).isEmpty()


def test_scoring_does_not_truncate_long_text(spark, model):
    prefix = generate_prose(Random(1), 3_000)
    assert collect_column(
        model.score(documents(spark, [prefix, prefix + " ba |" * 30_000])),
        "predicted",
        "doc_id",
    ) == [1, 0]


def test_score_is_one_half_without_labels(spark):
    docs = documents(spark, ["some text", None])
    assert collect_column(
        QualityModel.fit(docs, labels(spark, [])).score(docs), "score"
    ) == [0.5, 0.5]


def test_labelled_sample_is_deduplicated_and_respects_limit(spark):
    docs = documents(spark, ["a", "b", None, "c", "d"], ids=[1, 1, 2, 3, None])
    labels_df = labels(
        spark, [(1, 0), (1, 1), (2, 0), (2, 0), (2, 1), (3, None), (None, 1)]
    )
    assert rows_of(sample_labelled_docs(docs, labels_df, "quality", 9), "doc_id") == [
        {"doc_id": 1, "label": 1, "text": "b"},
        {"doc_id": 2, "label": 0, "text": ""},
    ]
    assert sample_labelled_docs(docs, labels_df, "quality", 1).count() == 1
