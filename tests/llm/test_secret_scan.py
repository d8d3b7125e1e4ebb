"""Tests for secret scanning. All keys and passwords here are fake and grant no access."""

import math
import string
from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barsignals.llm.secret_scan import (
    SecretRules,
    redact_secrets,
    scan_secrets,
    iter_window_entropies,
)
from tests.building import collect_column
from tests.llm.texts import EDGE_CASE_TEXTS, documents

HIGH_ENTROPY_TOKEN = "q7Zp2LxV9mKd4RtB8wYc3NhJ"


@settings(deadline=None, database=None)
@given(st.text("abcdef", max_size=60), st.integers(1, 20))
def test_sliding_window_entropy_matches_brute_force(text, window_size):
    window_counts = [
        Counter(text[start : start + window_size])
        for start in range(len(text) - window_size + 1)
    ]
    expected = [
        -sum(
            count / window_size * math.log2(count / window_size)
            for count in counts.values()
        )
        for counts in window_counts
    ]
    assert list(iter_window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-9
    )


def test_spans_report_kind_and_code_point_offsets(spark):
    expected = {
        '𝒳 API_Key" : "abc.def-ghi=" x': [("assign", 2, 26)],
        "password=elevenchars": [],
        "token=secret= twelve_chars": [],
        "to\u212aen=twelve_chars": [],
        "token = 00112233aabbccdd": [("assign", 0, 24), ("hex", 8, 24)],
        "AKIA" + "A" * 13: [],
        "xAKIA" + "1" * 16: [("access", 1, 21), ("hex", 5, 21)],
        "0" * 15 + "G" + "f" * 16: [("hex", 16, 32)],
        f"é {HIGH_ENTROPY_TOKEN}.": [("entropy", 2, 26)],
        f"secret: {HIGH_ENTROPY_TOKEN}": [("assign", 0, 32)],
        "a" * 200
        + "g" * 200
        + HIGH_ENTROPY_TOKEN: [("hex", 0, 200), ("entropy", 0, 424)],
    }
    actual = collect_column(scan_secrets(documents(spark, expected)), "spans", "doc_id")
    assert {
        text: [tuple(span.values())[:3] for span in spans]
        for text, spans in zip(expected, actual)
    } == expected


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + string.digits,
        string.ascii_letters + string.digits + "+/",
    ],
)
def test_detects_random_keys_with_high_recall(alphabet):
    rng = Random(0)
    assert (
        sum(
            bool(SecretRules().spans("".join(rng.choices(alphabet, k=40))))
            for _ in range(500)
        )
        >= 480
    )


@pytest.mark.parametrize(
    "harmless",
    [
        "Donaudampfschifffahrtsgesellschaftskapitaen",
        "QuickBrownFoxJumpsOverLazyDogFactory2",
        "docs/guides/working-with-json_v2/index",
        "3F2504E0-4F89-41D3-9A0C-0305E82C3301",
        f"sha256-{HIGH_ENTROPY_TOKEN}==",
        f"data:image/png;base64,{HIGH_ENTROPY_TOKEN}",
        f"{HIGH_ENTROPY_TOKEN}EXAMPLE",
    ],
)
def test_ignores_words_and_allow_listed_strings(harmless):
    assert SecretRules().spans(harmless) == []


def test_allow_list_does_not_suppress_pattern_matches():
    assert [
        span.kind
        for span in SecretRules(allow_list=[".+"]).spans(
            f"token={HIGH_ENTROPY_TOKEN} {HIGH_ENTROPY_TOKEN}"
        )
    ] == ["assign"]


def test_redacts_all_secrets_and_preserves_other_text(spark):
    text_with_secrets = (
        f'{EDGE_CASE_TEXTS[-1]} token = "00112233aabbccdd.x" and {HIGH_ENTROPY_TOKEN}'
    )
    docs = documents(spark, [*EDGE_CASE_TEXTS, text_with_secrets, text_with_secrets])
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    expected_text = f'{EDGE_CASE_TEXTS[-1]} token = "[SECRET]" and [SECRET]'
    assert collect_column(redacted_df, "text", "doc_id") == [
        *EDGE_CASE_TEXTS,
        expected_text,
        expected_text,
    ]
    assert not any(collect_column(scan_secrets(redacted_df), "spans", "doc_id"))
    assert scan_secrets(documents(spark, [])).isEmpty()
