"""Tests for sequence packing: token preservation, sequence limits and packing efficiency."""

from collections import defaultdict
from dataclasses import astuple
from itertools import accumulate, combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barsignals.llm import packing, tokenizing
from barsignals.llm.batches import compute_table_stats
from barsignals.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_bins_by_dot_product,
    pack_documents,
)
from barsignals.llm.tokenizing import TOKEN_ID_DTYPE, resolve_vocabulary_path
from tests.building import make_df, rows_of
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_prose

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"
END = 2
INSTRUCTIONS_SCHEMA = "doc_id BIGINT, ask STRING, text STRING"


def encode_texts(vocabulary: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(vocabulary))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reassemble_examples(segments: list[dict]) -> dict[tuple, list[int]]:
    examples = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment["start"]):
        ids = examples[segment["doc_id"], segment["copy"]]
        assert (segment["start"], segment["length"]) == (
            len(ids),
            len(segment["ids"]) // 4,
        )
        ids += np.frombuffer(segment["ids"], TOKEN_ID_DTYPE).tolist()
    assert all(
        segment["doc_tokens"] == len(examples[segment["doc_id"], segment["copy"]])
        for segment in segments
    )
    return examples


def compute_sequence_stats(segments: list[dict]) -> np.ndarray:
    """Return the token, segment and loss-token counts for each sequence."""
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment["offset"]):
        sequences[segment["sequence_id"]].append(
            (segment["offset"], segment["length"], segment["loss_tokens"])
        )
    totals = []
    for offsets, lengths, loss_tokens in (
        zip(*sequence) for sequence in sequences.values()
    ):
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        totals.append((sum(lengths), len(lengths), sum(loss_tokens)))
    return np.array(totals)


@pytest.mark.parametrize("vocabulary", [BY_WORD, BY_BYTE])
def test_packs_each_token_once_with_high_utilization(spark, vocabulary):
    rng = Random(0)
    texts = [*EDGE_CASE_TEXTS, "it's <|endoftext|>, <|ENDOFTEXT|> \u0301a"]
    texts += [generate_prose(rng, rng.randint(1, 1_500)) for _ in range(90)]
    segments = rows_of(
        pack_documents(
            documents(spark, texts), resolve_vocabulary_path(vocabulary), END
        )
    )
    assert reassemble_examples(segments) == {
        (doc_id, 0): [*ids, END]
        for doc_id, ids in enumerate(encode_texts(vocabulary, texts))
    }
    assert all(
        segment["length"] == segment["doc_tokens"]
        for segment in segments
        if segment["doc_tokens"] <= 4096
    )
    assert (compute_sequence_stats(segments) <= astuple(SequenceLimits())).all()
    assert compute_sequence_stats(segments)[:, 0].mean() >= 0.98 * 4096


def test_instruction_packing_respects_all_limits(spark):
    rng = Random(1)
    limits = SequenceLimits(tokens=256, segments=5, loss_tokens=100)
    lengths = [(rng.choice([2, 50]), rng.choice([2, 25])) for _ in range(300)] + [
        (400, 300),
        (0, 0),
    ]
    rows = [
        {
            "doc_id": doc_id,
            "ask": generate_prose(rng, prompt_length) or None,
            "text": generate_prose(rng, response_length),
        }
        for doc_id, (prompt_length, response_length) in enumerate(lengths)
    ]
    docs = make_df(spark, rows, INSTRUCTIONS_SCHEMA)
    segments, repartitioned_segments = (
        rows_of(
            pack_documents(
                df, resolve_vocabulary_path(BY_WORD), END, limits=limits, prompt="ask"
            ),
            "doc_id",
            "start",
        )
        for df in (docs, docs.repartition(5))
    )
    prompts, responses = (
        encode_texts(BY_WORD, (row[name] for row in rows)) for name in ("ask", "text")
    )
    assert reassemble_examples(segments) == {
        (i, 0): [*prompts[i], *responses[i], END] for i in range(len(rows))
    }
    assert compute_sequence_stats(segments)[:, 2].sum() == sum(
        map(len, responses)
    ) + len(rows)
    assert (compute_sequence_stats(segments) <= astuple(limits)).all()
    assert not any(
        (left + right <= astuple(limits)).all()
        for left, right in combinations(compute_sequence_stats(segments), 2)
    )
    assert repartitioned_segments == segments


def test_bin_packing_groups_complementary_items():
    demands = np.array([[8, 8, 2, 2], [2, 2, 8, 8]])
    assert pack_bins_by_dot_product(demands, np.array([10, 10])) == [[0, 2], [1, 3]]


def test_bin_count_is_near_optimal():
    rng = np.random.default_rng(0)
    capacity = np.array([4096, 2048])
    optimal_bins = [
        (rng.dirichlet([1] * 6, 2) * capacity[:, None]).astype(int) for _ in range(200)
    ]
    assert len(
        pack_bins_by_dot_product(np.hstack(optimal_bins), capacity)
    ) <= 1.05 * len(optimal_bins)


def test_packs_duplicate_rows_and_null_ids(spark):
    docs = documents(spark, ["a", "a", None, "b"], ids=[1, 1, 2, None])
    (a,), (b,) = encode_texts(BY_WORD, "ab")
    expected = {(1, 0): [a, END], (1, 1): [a, END], (2, 0): [END], (None, 0): [b, END]}
    assert (
        reassemble_examples(
            rows_of(pack_documents(docs, resolve_vocabulary_path(BY_WORD), END))
        )
        == expected
    )
    assert pack_documents(
        documents(spark, []), resolve_vocabulary_path(BY_WORD), END
    ).isEmpty()


@pytest.mark.parametrize("doc_id", [7, None])
def test_skewed_duplicates_are_spread_across_partitions(spark, doc_id):
    docs = make_df(
        spark,
        [{"doc_id": doc_id, "text": "a"}] * 3_001 + [{"doc_id": 8, "text": "a"}],
        INSTRUCTIONS_SCHEMA,
    )
    ((a,),) = encode_texts(BY_WORD, "a")
    expected = dict.fromkeys(
        [(8, 0), *((doc_id, copy) for copy in range(3_001))], [a, END]
    )
    assert (
        reassemble_examples(
            rows_of(pack_documents(docs, resolve_vocabulary_path(BY_WORD), END))
        )
        == expected
    )

    collapsed_df = packing._collapse_duplicates(
        docs, compute_table_stats(docs, "doc_id", F.lit(0))
    )
    partition_counts = (
        collapsed_df.groupBy(F.spark_partition_id())
        .agg(F.sum(F.size("copies")))
        .collect()
    )
    assert max(copies for _, copies in partition_counts) < 1_500


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    docs = make_df(
        spark,
        [{"doc_id": 1, "ask": "a", "text": "b b"}, {"doc_id": 2, "text": "b b"}],
        INSTRUCTIONS_SCHEMA,
    )
    segments = pack_documents(
        docs,
        resolve_vocabulary_path(BY_WORD),
        END,
        limits=SequenceLimits(6, 1, 6),
        prompt="ask",
    )
    (a,), (b,) = encode_texts(BY_WORD, "ab")
    assert sorted(
        (row["input_ids"], row["loss_mask"])
        for row in rows_of(assemble_sequences(segments, 0, tokens=6))
    ) == [
        ([a, b, b, END], [False, True, True, True]),
        ([b, b, END, 0, 0, 0], [True] * 3 + [False] * 3),
    ]


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_IDS", 300)
    with open(resolve_vocabulary_path(BY_WORD), encoding="utf-8") as file:
        encoder = tokenizing._Encoder(file.read())
    texts = [generate_prose(Random(seed), 50) for seed in range(8)]
    actual = [
        np.frombuffer(encoder.encode(pa.array([text]))[0][0], TOKEN_ID_DTYPE).tolist()
        for text in texts
    ]
    assert actual == encode_texts(BY_WORD, texts)
