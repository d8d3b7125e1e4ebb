"""Learn a corpus-specific insult lexicon from document labels.

A term is a word, or a stem such as ``dumm*`` that matches every word with that prefix. The model is
a noisy-OR: each distinct word in a document adds the weights of its terms. The log-likelihood is
concave, and an L1 penalty removes terms that merely co-occur with real insults.
A word that shares a prefix with an insult but occurs mostly in clean documents is exempted from that stem.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsignals.llm.abuse_grammar import BASE_INSULT_WEIGHT
from barsignals.sources.scratch import materialize, scratch_scope

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+(?:'\p{L}+)?"
STEM_LENGTHS = range(4, 9)

# Candidate limits: maximum count, minimum frequency in toxic documents and minimum toxic-to-clean rate ratio.
MAX_TERMS = 512
MIN_DOC_FREQUENCY = 3
MIN_RATE_RATIO = 20

# L1 penalty per unit of weight, and the minimum weight for a candidate to count as an insult.
PENALTY = 0.5
MIN_WEIGHT = 0.05

# A stem shared by several selected terms is also selected if its toxic-to-clean odds reach this threshold.
MIN_STEM_ODDS = 3

MAX_EXEMPTIONS = 4_096

_NUM_ITERATIONS = 400


def get_matching_terms(word: str) -> list[str]:
    """Return the terms that match ``word``: the word itself and its stems."""
    return [
        word,
        *(f"{word[:length]}*" for length in STEM_LENGTHS if length <= len(word)),
    ]


def learn_insult_lexicon(
    train_df: DataFrame, seed_lexicon: dict[str, float]
) -> dict[str, float]:
    """Learn each term's per-occurrence weight from a size-bounded table of ``doc_id``, ``text`` and ``label``.

    All ``seed_lexicon`` terms are kept, and at most ``MAX_TERMS`` are added. A selected term's weight is
    capped according to its document frequency and floored at ``BASE_INSULT_WEIGHT``. Up to
    ``MAX_EXEMPTIONS`` words get weight 0, which overrides the weights of their stems.
    """
    with scratch_scope():
        train_df = materialize(
            train_df.repartition(train_df.sparkSession.sparkContext.defaultParallelism)
        )
        distinct_words = F.array_distinct(
            F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
        )
        words_df = train_df.select(
            "doc_id", "label", F.explode(distinct_words).alias("word")
        )
        word_labels_df = words_df.selectExpr(
            "word", "label AS toxic", "1 - label AS clean"
        )
        vocab_df = materialize(
            word_labels_df.groupBy("word").agg(*_label_count_aggregates())
        )
        candidates_df = materialize(_find_candidate_terms(vocab_df))
        doc_term_counts = (
            words_df.filter("label = 1")
            .select("doc_id", _explode_terms())
            .join(F.broadcast(candidates_df.select("term")), "term")
            .groupBy("doc_id", "term")
            .count()
            .toArrow()
            .sort_by([("doc_id", "ascending"), ("term", "ascending")])
        )
        label_counts = dict(train_df.groupBy("label").count().collect())
        lexicon = seed_lexicon | _select_terms(
            doc_term_counts, dict(candidates_df.collect()), label_counts, seed_lexicon
        )
        return dict.fromkeys(_find_exempt_words(vocab_df, lexicon), 0.0) | lexicon


def _select_terms(
    doc_term_counts: pa.Table,
    clean_counts: dict[str, int],
    label_counts: dict[int, int],
    seed_lexicon: dict[str, float],
) -> dict[str, float]:
    """Return the candidates that predict toxicity, with their weights. ``label_counts`` is documents per label."""
    terms, term_idx = np.unique(doc_term_counts["term"].to_numpy(), return_inverse=True)
    _, doc_idx = np.unique(doc_term_counts["doc_id"].to_numpy(), return_inverse=True)
    seed_weights = np.array([seed_lexicon.get(term, 0.0) for term in terms])
    counts = doc_term_counts["count"].to_numpy()
    clean_freqs = np.array([clean_counts[term] for term in terms])
    deltas = _fit_noisy_or(
        doc_idx,
        term_idx,
        counts,
        seed_weights,
        clean_freqs + PENALTY,
        label_counts.get(1, 0),
        label_counts.get(0, 0),
    )
    weights = seed_weights + deltas
    doc_freqs = np.bincount(term_idx, minlength=len(terms))
    clipped_weights = np.maximum(
        np.minimum(weights, np.log1p(doc_freqs) / 2), BASE_INSULT_WEIGHT
    )
    is_selected = (weights >= MIN_WEIGHT) & (doc_freqs >= MIN_DOC_FREQUENCY)
    is_reliable = (
        np.bincount(term_idx, counts, len(terms)) >= MIN_STEM_ODDS * clean_freqs
    )
    is_selected |= is_reliable & _has_several_forms(terms, terms[is_selected])
    return dict(zip(terms[is_selected].tolist(), clipped_weights[is_selected].tolist()))


def _find_exempt_words(vocab_df: DataFrame, lexicon: dict[str, float]) -> list[str]:
    """Return the most frequent words that match a ``lexicon`` term but occur in more clean than toxic documents."""
    matched_df = (
        vocab_df.filter("clean > toxic")
        .select("*", _explode_terms())
        .filter(F.col("term").isin(list(lexicon)))
    )
    top_words_df = (
        matched_df.select("word", "clean")
        .distinct()
        .orderBy(F.desc("clean"), "word")
        .limit(MAX_EXEMPTIONS)
    )
    return [word for word, _ in top_words_df.collect()]


def _label_count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("toxic", "clean")]


def _has_several_forms(terms: np.ndarray, selected_terms: np.ndarray) -> np.ndarray:
    form_counts = (
        term.endswith("*")
        and sum(other.startswith(term[:-1]) for other in selected_terms)
        for term in terms
    )
    return np.fromiter(form_counts, int) > 1


def _explode_terms() -> Column:
    word = F.col("word")
    stems = (
        F.when(F.length(word) >= length, F.concat(word.substr(1, length), F.lit("*")))
        for length in STEM_LENGTHS
    )
    return F.explode(F.array(word, *stems)).alias("term")


def _find_candidate_terms(vocab_df: DataFrame) -> DataFrame:
    """Return the ``MAX_TERMS`` terms most associated with toxic documents, with their ``clean`` counts.

    A stem is kept only if the toxic words it matches diverge right after it; otherwise a longer term is equivalent.
    """
    count_aggs = _label_count_aggregates()
    continuation = F.expr("IF(toxic > 0, hash(left(word, length(term))), NULL)")
    toxic_total, clean_total = (
        total or 1 for total in vocab_df.agg(*count_aggs).first()
    )
    rate_ratio = (F.col("toxic") / toxic_total) / ((F.col("clean") + 0.1) / clean_total)
    return (
        vocab_df.select("*", _explode_terms())
        .dropna()
        .groupBy("term")
        .agg(*count_aggs, (F.min(continuation) < F.max(continuation)).alias("branches"))
        .filter("branches OR NOT endswith(term, '*')")
        .filter((F.col("toxic") >= MIN_DOC_FREQUENCY) & (rate_ratio >= MIN_RATE_RATIO))
        .orderBy(F.desc(F.col("toxic") * F.log(rate_ratio)), "term")
        .limit(MAX_TERMS)
        .select("term", "clean")
    )


def _fit_noisy_or(
    doc_idx: np.ndarray,
    term_idx: np.ndarray,
    counts: np.ndarray,
    seed_weights: np.ndarray,
    costs: np.ndarray,
    num_toxic: int,
    num_clean: int,
) -> np.ndarray:
    """Fit maximum-likelihood increments to ``seed_weights`` from the term counts in toxic documents.

    Each multiplicative update scales an increment by its gain on toxic documents relative to its ``costs``
    on clean ones. A background weight accounts for toxic documents that no term explains.
    """
    deltas = np.full(len(seed_weights), 0.1)
    background_weight = 0.01
    for _ in range(_NUM_ITERATIONS):
        doc_scores = background_weight + np.bincount(
            doc_idx, counts * (seed_weights + deltas)[term_idx], num_toxic
        )
        gradient = 1 / np.expm1(np.clip(doc_scores, 1e-9, 50))
        deltas *= np.clip(
            (
                np.bincount(term_idx, counts * gradient[doc_idx], len(seed_weights))
                / costs
            )
            ** 0.25,
            0.9,
            1.1,
        )
        background_weight *= np.sqrt(gradient.sum() / (num_clean + PENALTY))
    return deltas
