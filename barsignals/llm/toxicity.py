"""Clause-level toxicity scoring using the weighted grammar in ``abuse_grammar``."""

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from barsignals.llm.abuse_grammar import (
    BASE_INSULT_WEIGHT,
    WORD_CLASSES,
    build_clause_transducer,
)
from barsignals.llm.batches import with_text_udf_columns
from barsignals.llm.insult_lexicon import (
    WORD_PATTERN,
    learn_insult_lexicon,
    get_matching_terms,
)
from barsignals.llm.labelled import sample_labelled_docs

MAX_EXAMPLES = 24_000
TOXICITY_THRESHOLD = 0.7

# Half-life of evidence in code points. The decay stops isolated matches from accumulating over a long text.
HALF_LIFE = 2_000

# A single-line quotation stays in one clause, even if it contains multiple sentences.
_QUOTATION_PATTERN = r'"[^"\n]*"|“[^“”\n]*”|„[^„“\n]*“|«[^«»\n]*»'
_CLAUSE_PATTERN = regex.compile(
    rf'(?=\S)(?:[^.!?;\n"“„«]+|{_QUOTATION_PATTERN}|["“„«])++'
)
_TOKEN_PATTERN = regex.compile(
    "|".join([WORD_PATTERN, WORD_CLASSES["pause"], *WORD_CLASSES["quote"].split()])
)


def _build_seed_lexicon() -> dict[str, float]:
    return dict.fromkeys(WORD_CLASSES["insult"].split(), BASE_INSULT_WEIGHT)


@dataclass(frozen=True)
class ToxicityModel:
    """A grammar-based toxicity model that can be used without training.

    ``insults`` maps each term to its evidence weight as a standalone insult; a weight of 0 exempts the word.
    """

    insults: dict[str, float] = field(default_factory=_build_seed_lexicon)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        label: str = "toxic",
        max_examples: int = MAX_EXAMPLES,
    ) -> "ToxicityModel":
        """Extend the seed lexicon using at most ``max_examples`` labelled documents (see ``sample_labelled_docs``)."""
        return cls(
            learn_insult_lexicon(
                sample_labelled_docs(docs, labels, label, max_examples),
                _build_seed_lexicon(),
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, ``predicted`` (1 if the score is at least 0.7) and the matched ``clauses``.

        Each clause has ``start`` and exclusive ``end`` offsets in code points, and its ``evidence``. The
        score is based on the peak evidence: a clause's own plus the decayed evidence of earlier clauses.
        Only ``text`` is read, without truncation; null or empty text scores 0. Rows are scored
        independently, so duplicates get the same score and empty input produces empty output.
        Existing columns with the three output names are replaced.
        """
        schema = "score double, predicted int, clauses array<struct<start long, end long, evidence double>>"
        return with_text_udf_columns(docs, "text", _ClauseScorer(self.insults), schema)


def _peak_evidence(clauses: list[tuple[int, int, float]]) -> float:
    peak = decayed_sum = prev_end = 0.0
    for start, end, evidence in clauses:
        decayed_sum = decayed_sum * 0.5 ** ((start - prev_end) / HALF_LIFE) + evidence
        peak, prev_end = max(peak, decayed_sum), end
    return peak


class _ClauseScorer:
    def __init__(self, insults: dict[str, float]):
        self._insults = insults
        self._grammar = build_clause_transducer()
        self._classes = {
            word: name for name, words in WORD_CLASSES.items() for word in words.split()
        }
        triggers = [
            term.removesuffix("*") for term, evidence in insults.items() if evidence
        ]
        self._any_trigger = "|".join(
            map(regex.escape, [*triggers, *WORD_CLASSES["threat"].split()])
        )

    def __call__(self, texts: pa.Array) -> list[tuple]:
        # Every weighted path in the grammar consumes an insult or a threat, so skip parsing texts with neither.
        trigger_mask = pc.match_substring_regex(
            texts, self._any_trigger, ignore_case=True
        ).to_pylist()
        classify, results = cache(self._read), []
        for text, has_trigger in zip(texts, trigger_mask):
            clauses = (
                self._matched_clauses(text.as_py(), classify) if has_trigger else []
            )
            score = 1 - math.exp(-_peak_evidence(clauses))
            results.append((score, int(score >= TOXICITY_THRESHOLD), clauses))
        return results

    def _matched_clauses(
        self, text: str, classify: Callable[[str], tuple[str, float]]
    ) -> list[tuple[int, int, float]]:
        matches = []
        for clause in _CLAUSE_PATTERN.finditer(text.replace("’", "'")):
            tokens = [
                classify(token) for token in _TOKEN_PATTERN.findall(clause[0].lower())
            ]
            transitions = self._grammar.run([symbol for symbol, _ in tokens])
            evidence = sum(
                weight * multiplier
                for (_, weight), (_, multiplier) in zip(transitions, tokens)
            )
            if evidence:
                matches.append((*clause.span(), evidence))
        return matches

    def _read(self, word: str) -> tuple[str, float]:
        """Return the word's class and the weight multiplier for the transition that consumes it."""
        word_class = self._classes.get(word, "insult")
        if word_class != "insult":
            return word_class, 1.0
        evidence = max(
            self._insults.get(term, 0.0) for term in get_matching_terms(word)
        )
        is_insult = evidence and self._insults.get(word) != 0
        return ("insult", evidence / BASE_INSULT_WEIGHT) if is_insult else ("word", 1.0)
