"""Tests for the abuse grammar and insult lexicon learning. All abusive texts are synthetic test data."""

from itertools import product
from random import Random

import pytest

from barsignals.llm import abuse_grammar
from barsignals.llm.toxicity import ToxicityModel
from barsignals.llm.transducers import Transducer
from tests.building import collect_column, make_df, rows_of
from tests.llm.texts import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_words

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def test_composed_transducer_matches_sequential_application():
    symbols = [*abuse_grammar.WORD_CLASSES, "word"]
    rule_names = ("NEGATION", "REPORTED_SPEECH", "INSULT", "THREAT", "TARGET")
    transducers = [
        Transducer.from_rules([*symbols, "abuse"], getattr(abuse_grammar, name))
        for name in rule_names
    ]
    composed = abuse_grammar.build_clause_transducer()
    for clause in product(symbols, repeat=4):
        expected, expected_weight = clause, 0.0
        for transducer in transducers:
            expected, weights = zip(*transducer.run(expected))
            expected_weight += sum(weights)
        outputs, weights = zip(*composed.run(clause))
        assert (outputs, round(sum(weights), 9)) == (
            expected,
            round(expected_weight, 9),
        )


def test_predictions_use_clause_context(spark):
    expected = {
        "You are such an idiot.": 1,
        "You are not an idiot.": 0,
        "She said you are an idiot.": 0,
        'The sign read "you idiot" in red.': 0,
        "She said nothing, but you’re a MORON!": 1,
        "I will kill you.": 1,
        "I will never hurt you.": 0,
        "We will kill the process.": 0,
        "Take out the trash. You know where.": 0,
        "What a stupid loser.": 1,
        "Du bist ein Trottel.": 1,
        "Tu n'es pas un imbécile.": 0,
        "Your skills are unbeaten.": 0,
        'The note read "Go away. You are an idiot." and no more.': 0,
        'A stray " opens nothing. You idiot.': 1,
        "I don't think you are stupid.": 0,
        "You are not stupid or ugly, nor a fool.": 0,
        "No, you idiot!": 1,
        "I said you are an idiot.": 1,
        "You're an absolute moron.": 1,
    }
    predicted = collect_column(
        ToxicityModel().score(documents(spark, expected)), "predicted", "doc_id"
    )
    assert dict(zip(expected, predicted, strict=True)) == expected


def test_long_texts_cause_no_false_positives_or_negatives(spark):
    neutral_text = "All is well here. " * 3_000
    texts = [
        f"Take out the trash. {neutral_text} The weather was ugly.",
        "She said you are an idiot. " * 50,
        f"{neutral_text} You idiot. {neutral_text}",
        f"{neutral_text} Pathetic. Just trash. {neutral_text}",
    ]
    assert collect_column(
        ToxicityModel().score(documents(spark, texts)), "predicted", "doc_id"
    ) == [0, 0, 1, 1]


def test_reports_clause_offsets_at_end_of_long_text(spark):
    text = "𝒳 is fine. " * 20_000 + "You pathetic clown! Goodbye."
    ((clause,),) = collect_column(
        ToxicityModel().score(documents(spark, [text])), "clauses", "doc_id"
    )
    assert text[clause["start"] : clause["end"]] == "You pathetic clown"


def test_learns_new_insults_but_not_cooccurring_words(spark):
    rng = Random(0)

    def generate_text(is_toxic: bool) -> str:
        insults = [
            f"zorg{syllable}" for syllable in rng.sample(SYLLABLES, 3 * is_toxic)
        ]
        return " ".join(
            rng.sample(generate_words(rng, 60) + insults, 60 + len(insults))
        )

    true_labels = [int(i % 5 == 0) for i in range(600)] + [1] * 10
    texts = [generate_text(label) for label in true_labels[:600]] + [
        generate_text(True) + " innocuous"
    ] * 10
    docs = documents(spark, [*texts, "innocuous innocuous innocuous"])
    train_labels = (
        {"doc_id": doc_id, "toxic": label}
        for doc_id, label in enumerate(true_labels)
        if doc_id >= 200
    )
    model = ToxicityModel.fit(docs, make_df(spark, train_labels, LABELS_SCHEMA))
    assert "zorg*" in model.insults
    assert collect_column(model.score(docs), "predicted", "doc_id") == [*true_labels, 0]


def test_exempts_benign_word_with_insult_prefix(spark):
    rng = Random(0)
    toxic = [
        " ".join(
            [
                *generate_words(rng, 40),
                *(f"zorg{word}" for word in generate_words(rng, 3)),
            ]
        )
        for _ in range(80)
    ]
    clean = [
        " ".join(generate_words(rng, 40) + ["zorgonzola"] * (i < 3)) for i in range(400)
    ]
    docs = documents(
        spark,
        [
            *toxic,
            *clean,
            "Zorgonzola is mild. Buy your zorgonzola here.",
            "You zorgling!",
        ],
    )
    train_labels = (
        {"doc_id": doc_id, "toxic": int(doc_id < 80)} for doc_id in range(480)
    )
    model = ToxicityModel.fit(docs, make_df(spark, train_labels, LABELS_SCHEMA))
    assert collect_column(model.score(docs), "predicted", "doc_id") == [1] * 80 + [
        0
    ] * 401 + [1]


@pytest.mark.parametrize("label", [0, 1, None])
def test_edge_cases_and_duplicates_score_zero_with_single_class_or_null_labels(
    spark, label
):
    docs = documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS))
    model = ToxicityModel.fit(
        docs, make_df(spark, [{"doc_id": 1, "toxic": label}] * 2, LABELS_SCHEMA)
    )
    scored = rows_of(model.score(docs).select("score", "predicted", "clauses"))
    assert scored == [{"score": 0, "predicted": 0, "clauses": []}] * 2 * len(
        EDGE_CASE_TEXTS
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        ToxicityModel.fit(docs, make_df(spark, [], LABELS_SCHEMA)).score(docs).isEmpty()
    )
