"""Tests for closed syncmers: anchor selection, shared passage detection and similarity."""

from itertools import pairwise
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from barsignals.llm.syncmers import (
    CHARACTER_DELIMITER,
    Syncmers,
    parse_anchors,
    jaccard_similarity,
)
from tests.building import collect_column, make_df, rows_of
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_words

SPARK_SEED = 42


def find_closed_syncmer_positions(tokens: list[str], k: int, s: int) -> list[int]:
    def hash_smer(smer: list[int]) -> int:
        digest = SPARK_SEED
        for token_hash in smer:
            digest = xxhash.xxh64_intdigest(token_hash.to_bytes(8, "little"), digest)
        return digest - (digest >> 63 << 64)

    padded = (
        [0] * (k - 1)
        + [xxhash.xxh64_intdigest(token.encode(), SPARK_SEED) for token in tokens]
        + [0] * (k - 1)
    )
    smer_hashes = [
        hash_smer(padded[start : start + s]) for start in range(len(padded) - s + 1)
    ]
    hashes_per_kmer = [
        smer_hashes[start : start + k - s + 1] for start in range(len(padded) - k + 1)
    ]
    return [
        start - (k - 1)
        for start, hashes in enumerate(hashes_per_kmer)
        if min(hashes) in (hashes[0], hashes[-1])
    ]


def fingerprint_pairs(spark, *pairs):
    df = make_df(
        spark,
        ({"n": n, "a": a, "b": b} for n, (a, b) in enumerate(pairs)),
        "n INT, a STRING, b STRING",
    )
    return df.withColumns({name: Syncmers().fingerprint(name) for name in "ab"})


@pytest.mark.parametrize(
    "syncmers", [Syncmers(), Syncmers(3, 1), Syncmers(12, 4, CHARACTER_DELIMITER)]
)
def test_anchors_match_reference_and_have_bounded_gaps(spark, syncmers):
    texts = [
        " ".join(generate_words(Random(0), 400)),
        "same " * 30,
        "one",
        "漢字𝒳 without spaces",
    ]
    anchors_df = syncmers.with_fingerprint(documents(spark, texts)).withColumn(
        "found", parse_anchors(F.col("fingerprint"))
    )
    for text, anchors in zip(
        texts, collect_column(anchors_df, "found", "doc_id"), strict=True
    ):
        positions = [anchor["position"] for anchor in anchors]
        assert positions == find_closed_syncmer_positions(
            text.split() if syncmers.separator else list(text), syncmers.k, syncmers.s
        )
        assert positions
        assert all(
            current - previous <= syncmers.k - syncmers.s
            for previous, current in pairwise(positions)
        )


def test_detects_shared_passage_at_different_offsets(spark):
    rng = Random(1)
    passage = generate_words(rng, 60)
    left, right = (
        " ".join(generate_words(rng, offset) + passage) for offset in (100, 350)
    )
    pairs = fingerprint_pairs(
        spark,
        (f"{left} and more", right),
        (left, " ".join(generate_words(rng, 99))),
        (None, left),
    )
    (match,) = rows_of(
        Syncmers().shared_passages(pairs.withColumn("shift", F.lit("extra")), "a", "b")
    )
    assert (match["n"], match["shift"]) == (0, 250)
    assert 100 <= match["start"] < 106 < 154 < match["end"] <= 160


def test_jaccard_similarity_reflects_text_overlap(spark):
    first, second, third = (
        " ".join(generate_words(Random(seed), 1_000)) for seed in range(3)
    )
    overlapping_pair = f"{first} {second}", f"{first} {third}"
    pairs = fingerprint_pairs(
        spark,
        (first, first),
        overlapping_pair,
        (first, second),
        (None, " "),
        ("", first),
    )
    scores = collect_column(
        pairs.withColumn("score", jaccard_similarity(F.col("a"), F.col("b"))),
        "score",
        "n",
    )
    assert scores == [1, pytest.approx(1 / 3, abs=0.04), 0, 1, 0]


def test_fingerprints_edge_cases_and_duplicates_without_python_udfs(spark, plan_of):
    fingerprinted_df = Syncmers().with_fingerprint(
        documents(spark, EDGE_CASE_TEXTS * 2).repartition(2)
    )
    fingerprints = collect_column(fingerprinted_df, "fingerprint", "doc_id")
    assert fingerprints[: len(EDGE_CASE_TEXTS)] == fingerprints[len(EDGE_CASE_TEXTS) :]
    assert fingerprints[:3] == [""] * 3
    assert len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 2
    assert "Python" not in plan_of(fingerprinted_df)
    assert Syncmers().with_fingerprint(documents(spark, [])).isEmpty()
