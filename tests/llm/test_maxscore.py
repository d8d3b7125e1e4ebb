"""Tests for MaxScore top-k search against brute-force pairwise scoring."""

import math
from random import Random

import numpy as np
import pytest

from barsignals.llm.maxscore import find_rows_above_threshold, quantize, top_k
from tests.building import make_df, rows_of
from tests.llm.texts import with_clashing_columns


def make_vectors_df(spark, pairs):
    rows = ({"vec_id": vec_id, "vector": vector} for vec_id, vector in pairs)
    return with_clashing_columns(
        make_df(spark, rows, "vec_id BIGINT, vector ARRAY<BIGINT>")
    )


def found(result) -> list[tuple]:
    return [tuple(row.values()) for row in rows_of(result, "query_id", "rank")]


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries.items()):
        scores = [
            (-sum(map(math.prod, zip(query, candidate))), vec_id)
            for vec_id, candidate in candidates.items()
        ]
        top_matches = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_matches, 1)
        ]
    return results


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_components": 1_500, "block_components": 100}]
)
@pytest.mark.parametrize("largest", [2, 80, 836, 5_000, 2**28])
def test_top_k_matches_brute_force(spark, sizes, largest):
    rng = Random(largest)

    def generate_vector() -> list[int]:
        return [
            rng.choice([0, rng.randint(-largest, largest)])
            for _ in range(rng.choice([0, 5, 12, 12]))
        ]

    duplicate_vector = [largest] * 12
    candidates = {
        vec_id: duplicate_vector if vec_id % 3 == 0 else generate_vector()
        for vec_id in range(-100, 600)
    }
    queries = {
        vec_id: vector for vec_id, vector in candidates.items() if vec_id % 25 == 0
    }
    result = top_k(
        make_vectors_df(spark, queries.items()),
        make_vectors_df(spark, candidates.items()),
        5,
        **sizes,
    )
    assert found(result) == brute_force_top_k(queries, candidates, 5)


@pytest.mark.parametrize("density", [0.1, 0.5, 1])
def test_returns_exactly_the_rows_above_threshold(density):
    rng = np.random.default_rng(0)
    queries = rng.integers(-9, 10, (1_200, 16))
    postings = rng.integers(-9, 10, (16, 300))
    queries *= rng.random(queries.shape) < density
    thresholds = np.arange(-300, 900)
    query_indices, row_indices, scores = find_rows_above_threshold(
        queries, postings, thresholds
    )
    expected_scores = queries @ postings
    assert sorted(zip(query_indices, row_indices)) == list(
        zip(*np.nonzero(expected_scores > thresholds[:, None]))
    )
    assert (scores == expected_scores[query_indices, row_indices]).all()


def test_quantize_drops_invalid_embeddings(spark):
    embeddings = [
        [0.5, -0.001],
        None,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [],
    ]
    rows = (
        {"vec_id": vec_id, "embedding": embedding}
        for vec_id, embedding in enumerate(embeddings)
    )
    quantized = quantize(make_df(spark, rows, "vec_id BIGINT, embedding ARRAY<FLOAT>"))
    assert rows_of(quantized, "vec_id") == [
        {"vec_id": 0, "vector": [128, -1]},
        {"vec_id": 5, "vector": []},
    ]


def test_handles_duplicate_and_null_ids_score_overflow_and_fewer_than_k_rows(spark):
    vectors = make_vectors_df(
        spark,
        [
            (1, [2]),
            (1, [2**62]),
            (2, [-8]),
            (2, [-8]),
            (None, [9]),
            (3, None),
            (4, [None]),
        ],
    )
    assert found(top_k(vectors, vectors, 5)) == [
        (1, 1, 2, -(2**63)),
        (2, 1, 1, -(2**63)),
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    non_empty_df = make_vectors_df(spark, [(1, [2])])
    empty_df = make_vectors_df(spark, [])
    assert (
        found(top_k(non_empty_df, empty_df, 5))
        == found(top_k(empty_df, non_empty_df, 5))
        == []
    )
