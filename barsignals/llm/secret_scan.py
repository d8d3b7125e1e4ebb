"""Detect and redact secrets using known patterns and entropy checks.

Every long run of key-like characters is a candidate. For each character class, a window slides
over the candidate's runs of that class, and the candidate is flagged if any window's Shannon entropy
reaches the class threshold. The allow-list suppresses only entropy findings, never pattern matches.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.llm.batches import apply_text_udf, spread, with_text_udf_columns

REDACTION_PLACEHOLDER = "[SECRET]"

# Maps each kind to (regex, capture group of the secret value, minimum value length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{20,}={0,2}"

# High-entropy false positives: UUIDs, integrity hashes, inline data, placeholders and sequential characters.
ALLOW_LIST = (
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"sha(256|384|512)[-:][A-Za-z0-9+/]+=*",
    r";base64,[A-Za-z0-9+/]+=*",
    r"(?i)(?<![\w+/-])[\w+/-]*?(example|placeholder|xxxxxxxx|abcdefgh|0123456789)[\w+/=-]*",
)


class Span(NamedTuple):
    """A finding's offsets in code points, with ``end`` exclusive. The secret value begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


@dataclass(frozen=True)
class CharacterClass:
    """An entropy threshold for runs of ``alphabet``: ``bits`` per character over ``window`` consecutive characters."""

    alphabet: str
    window: int
    bits: float

    def is_random(self, candidate: str) -> bool:
        runs = re.findall(f"[{self.alphabet}]{{{self.window},}}", candidate)
        non_word_runs = (run for run in runs if not _is_word_like(run))
        return any(
            entropy >= self.bits
            for run in non_word_runs
            for entropy in iter_window_entropies(run, self.window)
        )


# Hexadecimal, single-case alphanumeric and base64. Each threshold is slightly below a random window's typical entropy.
CHARACTER_CLASSES = (
    CharacterClass("0-9a-fA-F", 24, 3.0),
    CharacterClass("0-9A-Z", 20, 3.45),
    CharacterClass("0-9a-z", 20, 3.45),
    CharacterClass("0-9A-Za-z+/_-", 20, 3.65),
)

_SPANS_SCHEMA = (
    "spans array<struct<kind string, start long, end long, value_start long>>"
)
_WORD_OR_NUMBER_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_NUMBER_IN_WORD_PATTERN = re.compile(r"[A-Za-z][0-9]+(?=[A-Za-z])")
_MEAN_WORD_LENGTH = 3.5
_MAX_NUMBERS_IN_WORDS = 2


def iter_window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield each sliding window's entropy in bits per character. Each step updates two counts in constant time."""
    terms = [
        0.0,
        *(
            -count / window_size * math.log2(count / window_size)
            for count in range(1, window_size + 1)
        ),
    ]
    counts, entropy = Counter(), 0.0
    for i, incoming in enumerate(text):
        if i >= window_size:
            outgoing = text[i - window_size]
            entropy += terms[counts[outgoing] - 1] - terms[counts[outgoing]]
            counts[outgoing] -= 1
        entropy += terms[counts[incoming] + 1] - terms[counts[incoming]]
        counts[incoming] += 1
        if i >= window_size - 1:
            yield entropy


@dataclass(frozen=True)
class SecretRules:
    """Secret detection rules. Entropy findings contained in an ``allow_list`` match are suppressed."""

    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def spans_of_all(self, texts: pa.Array) -> list[list[Span]]:
        # Prefilter with a single regex pass to skip texts with no pattern match and no entropy candidate.
        prefilter_pattern = "|".join(
            [
                CANDIDATE_PATTERN,
                *(pattern for pattern, _, _ in SECRET_PATTERNS.values()),
            ]
        )
        match_mask = pc.match_substring_regex(texts, prefilter_pattern).to_pylist()
        return [
            self.spans(text.as_py()) if has_match else []
            for text, has_match in zip(texts, match_mask)
        ]

    def spans(self, text: str) -> list[Span]:
        """Return pattern matches and high-entropy spans, sorted by start offset.

        Each pattern contributes its leftmost non-overlapping matches that meet the minimum length.
        """
        pattern_spans = [
            Span(kind, *match.span(), match.start(group))
            for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[group]) >= min_length
        ]
        return sorted(
            [*pattern_spans, *self._random_spans(text, pattern_spans)],
            key=lambda span: span.start,
        )

    def _random_spans(self, text: str, pattern_spans: list[Span]) -> list[Span]:
        candidates = re.finditer(CANDIDATE_PATTERN, text)
        entropy_spans = [
            match.span()
            for match in candidates
            if any(rule.is_random(match[0]) for rule in self.classes)
        ]
        if not entropy_spans:
            return []
        allowed_spans = (
            match.span()
            for pattern in self.allow_list
            for match in re.finditer(pattern, text, re.ASCII)
        )
        covered_mask = bytearray(len(text))
        for start, end in [
            *allowed_spans,
            *((span.start, span.end) for span in pattern_spans),
        ]:
            covered_mask[start:end] = b"\1" * (end - start)
        return [
            Span("entropy", start, end, start)
            for start, end in entropy_spans
            if 0 in covered_mask[start:end]
        ]


def scan_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Add or replace a ``spans`` column of findings, sorted by start and then kind (assign, access, hex, entropy).

    Each row's full ``text`` is scanned independently, including duplicates. Null or empty text has no
    spans, and empty input produces empty output. Spans of different kinds may overlap.
    """
    return with_text_udf_columns(
        docs, "text", lambda texts: list(zip(rules.spans_of_all(texts))), _SPANS_SCHEMA
    )


def redact_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Replace each secret in ``text`` with ``REDACTION_PLACEHOLDER``, merging overlapping secrets.

    Only the value of an assignment is redacted. Null text stays null, and other columns are unchanged.
    """

    def redact_batch(texts: pa.Array) -> list[tuple[str | None]]:
        texts_with_spans = zip(texts, rules.spans_of_all(texts))
        return [
            (_without(text.as_py(), spans) if spans else None,)
            for text, spans in texts_with_spans
        ]

    redacted_text = apply_text_udf("text", redact_batch, "text string")["text"]
    return spread(docs).withColumn("text", F.coalesce(redacted_text, "text"))


def _is_word_like(text: str) -> bool:
    """Return whether case and letter/digit transitions are rare enough to suggest a name, path or number."""
    parts = _WORD_OR_NUMBER_PATTERN.findall(text)
    has_long_parts = sum(map(len, parts)) >= _MEAN_WORD_LENGTH * len(parts)
    return (
        has_long_parts
        and len(_NUMBER_IN_WORD_PATTERN.findall(text)) <= _MAX_NUMBERS_IN_WORDS
    )


def _without(text: str, spans: list[Span]) -> str:
    parts, prev_end = [], None
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if prev_end is None or start > prev_end:
            parts += [text[prev_end:start], REDACTION_PLACEHOLDER]
        prev_end = max(prev_end or 0, end)
    return "".join([*parts, text[prev_end:]])
