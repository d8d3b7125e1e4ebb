"""Tests for data mixing: per-source targets, how closely they are met, and weighted sampling."""

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from barsignals.llm.mixing import (
    Mixture,
    named_weights,
    prose_quality,
    repeating_weights,
)
from tests.building import collect_column, make_df, rows_of
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.settings import LARGE_INPUT_SETTINGS


def make_corpus_df(spark, rows):
    records = (dict(zip(("doc_id", "source", "text", "merit"), row)) for row in rows)
    return with_clashing_columns(
        make_df(
            spark, records, "doc_id BIGINT, source STRING, text STRING, merit DOUBLE"
        )
    )


def test_sources_meet_capped_targets_regardless_of_query_plan(spark, configure):
    rng, rows = Random(0), []
    for source, num_pairs in {"B": 5, "a": 300, "é": 35, "𝒳": 120, None: 40}.items():
        for length in (rng.randrange(101) for _ in range(num_pairs)):
            rows += [
                (len(rows), source, generate_prose(rng, length)),
                (len(rows) + 1, source, generate_prose(rng, 100 - length)),
            ]
    docs = make_corpus_df(spark, rows)
    mixture = Mixture(repeating_weights([3, 1, 2]), budget=1.5)
    plan = rows_of(mixture.plan(docs), "doc_id")

    # Four sources reach their caps in turn, so the rest of the 75,000-word budget goes to the largest source.
    targets = {"B": 1_000, "a": 35_000, "é": 7_000, "𝒳": 24_000, None: 8_000}
    assert {row["source"]: row["target"] for row in plan} == pytest.approx(targets)
    sampled_words = Counter()
    for row in plan:
        sampled_words[row["source"]] += row["size"] * row["copies"]
    assert sampled_words == pytest.approx(targets, abs=2)
    assert {row["copies"] for row in plan if row["source"] == "a"} == {1, 2}

    configure(LARGE_INPUT_SETTINGS)
    mixed = mixture.apply(docs.repartition(3))
    assert mixed.columns == docs.columns
    assert Counter(collect_column(mixed, "doc_id")) == Counter(
        {row["doc_id"]: row["copies"] for row in plan}
    )


def test_first_draw_probability_is_proportional_to_quality(spark):
    rows = [
        (doc_id, f"s{doc_id // 4}", "word", quality)
        for doc_id, quality in enumerate([1, 3, 6, None] * 1_500)
    ]
    plan = Mixture(repeating_weights([1]), budget=0.25, quality=F.col("merit")).plan(
        make_corpus_df(spark, rows)
    )
    sample_counts = Counter(
        doc_id % 4 for doc_id in collect_column(plan.filter("copies = 1"), "doc_id")
    )
    assert sample_counts == pytest.approx({0: 150, 1: 450, 2: 900}, abs=55)


def test_supports_token_budgets_and_samples_infinite_quality_first(spark):
    rows = [
        (doc_id, "ab"[doc_id % 2], "word", math.inf if doc_id < 20 else 1.0)
        for doc_id in range(200)
    ]
    token_count = F.expr(
        "CASE WHEN doc_id = -1 THEN NULL WHEN doc_id = -2 THEN -5 WHEN source = 'a' THEN 30 ELSE 10 END"
    )
    mixture = Mixture(
        repeating_weights([1]), budget=0.3, quality=F.col("merit"), size=token_count
    )
    plan = mixture.plan(
        make_corpus_df(spark, [*rows, (-1, "a", "word", 1.0), (-2, "b", "word", 1.0)])
    )
    sampled_rows = rows_of(plan.filter("copies = 1 AND size != 0"))
    assert Counter((row["source"], row["target"]) for row in sampled_rows) == {
        ("a", 600): 20,
        ("b", 600): 60,
    }
    assert {row["doc_id"] for row in sampled_rows} > set(range(20))


@pytest.mark.parametrize(
    "settings", [{"budget": -1}, {"budget": math.nan}, {"max_epochs": 0}]
)
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError, match="budget"):
        Mixture(repeating_weights([1]), **settings)


def test_handles_edge_case_rows_duplicates_and_zero_weight_sources(spark):
    rows = [(doc_id, "", text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, None, "a b"),
        (None, None, "a b"),
        (20, "wordless", None),
        (21, "unwanted", "a"),
    ]
    mixture = Mixture(named_weights({"": 1, None: 1, "wordless": 1}), budget=5)
    plan = rows_of(mixture.plan(make_corpus_df(spark, rows)), "doc_id")
    sizes = [len((text or "").encode().split()) for text in EDGE_CASE_TEXTS]
    assert [(row["size"], row["size"] * row["copies"]) for row in plan] == [
        *((size, 2 * size) for size in sizes),
        *[(0, 0), (1, 0), (2, 4), (2, 4)],
    ]
    assert mixture.plan(make_corpus_df(spark, [])).isEmpty()


def test_prose_scores_higher_than_noisy_or_repetitive_text(spark):
    text = generate_prose(Random(0), 200)
    docs = documents(spark, [text, text.replace(" ", "### "), "ba " * 200]).withColumn(
        "merit", prose_quality()
    )
    prose_score, *junk_scores = collect_column(docs, "merit", "doc_id")
    assert 0 < 2 * max(junk_scores) < prose_score <= 1
