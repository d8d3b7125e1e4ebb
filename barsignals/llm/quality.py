"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
Training runs in parallel on shards of the examples, and the resulting weights are averaged.
Scoring is one sparse dot product per text and needs no shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsignals.llm.batches import apply_text_udf, slice_by_bytes, spread
from barsignals.llm.labelled import sample_labelled_docs
from barsignals.llm.words import (
    WordSpans,
    combine,
    counts_to_offsets,
    build_shingle_sets,
    split_words,
)

FEATURE_BITS = 20
MAX_EXAMPLES = 32_000
EXAMPLES_PER_SHARD = 2_000
QUALITY_THRESHOLD = 0.5


def _build_byte_class_table(*char_groups: str, otherwise: int) -> bytes:
    classes = {
        ord(character): class_id
        for class_id, group in enumerate(char_groups)
        for character in group
    }
    return bytes(classes.get(byte, otherwise) for byte in range(256))


# Runs of newlines and runs of punctuation are treated as separate words.
_WORD_CLASSES = _build_byte_class_table(
    " \t\v\f\r", "\n", string.punctuation, otherwise=3
)
_SHAPE_CLASSES = _build_byte_class_table(
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    ".,",
    "\n",
    otherwise=6,
)


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: per-weight learning rate ``alpha / (beta + gradient norm)``, L1/L2 penalties and epochs."""

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.002
    l2: float = 0.01
    epochs: int = 5

    def learn(
        self, examples: list[tuple[np.ndarray, np.ndarray]], labels: list[int]
    ) -> np.ndarray:
        """Train for ``epochs`` passes and return the weights. Each example is (unique feature indices, values)."""
        z = np.zeros(2**FEATURE_BITS)
        grad_sq_sums = np.zeros(2**FEATURE_BITS)
        for _ in range(self.epochs):
            for (features, values), label in zip(examples, labels):
                old_z = z[features]
                old_sq_sums = grad_sq_sums[features]
                weights = self.leader(old_z, old_sq_sums)
                gradient = (_sigmoid(weights @ values) - label) * values
                new_sq_sums = old_sq_sums + gradient**2
                z[features] = (
                    old_z
                    + gradient
                    - (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums))
                    / self.alpha
                    * weights
                )
                grad_sq_sums[features] = new_sq_sums
        return self.leader(z, grad_sq_sums)

    def leader(self, z: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss.

        ``z`` holds the adjusted gradient sums, as in the paper. Weights are exactly zero where ``|z| <= l1``.
        """
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per hashed feature (4 MB regardless of corpus size)."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        label: str = "quality",
        max_examples: int = MAX_EXAMPLES,
        ftrl: FtrlParams = FtrlParams(),
    ) -> "QualityModel":
        """Train on the full text of at most ``max_examples`` labelled documents (see ``sample_labelled_docs``).

        With no labelled documents, all weights are zero and every text scores 0.5.
        """

        def train_shard(examples: pa.Table) -> pa.Table:
            examples = examples.sort_by("turn")
            weights = ftrl.learn(
                _build_sparse_vectors(examples["text"].combine_chunks()),
                examples["label"].to_pylist(),
            )
            nonzero_indices = np.flatnonzero(weights)
            # An extra feature carries the example count, the denominator of the weighted average across shards.
            features = np.append(nonzero_indices, len(weights))
            weights = np.append(weights[nonzero_indices], 1)
            return pa.table({"feature": features, "weight": weights * len(examples)})

        num_shards = labels.limit(max_examples - 1).count() // EXAMPLES_PER_SHARD + 1
        totals = (
            sample_labelled_docs(docs, labels, label, max_examples)
            .selectExpr(
                "text",
                "label",
                "xxhash64(doc_id) AS turn",
                f"pmod(xxhash64(doc_id), {num_shards}) AS shard",
            )
            .repartition(4 * num_shards, "shard")
            .groupBy("shard")
            .applyInArrow(train_shard, "feature long, weight double")
            .groupBy("feature")
            .agg(
                F.sum(F.col("weight").cast("decimal(18, 6)"))
                .cast("double")
                .alias("weight")
            )
            .toArrow()
        )
        weight_sums = np.zeros(2**FEATURE_BITS + 1)
        weight_sums[totals["feature"].to_numpy()] = totals["weight"].to_numpy()
        return cls((weight_sums[:-1] / max(weight_sums[-1], 1)).astype(np.float32))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``predicted`` (1 if the score is at least 0.5).

        Only ``text`` is read, without truncation; null is treated as empty. Rows are scored independently,
        so duplicates get the same score and empty input produces empty output. Existing columns with
        either name are replaced.
        """
        scored = spread(docs).withColumn("score", self._chance(docs))
        return scored.withColumn(
            "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
        )

    def keep_accepted(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving their columns unchanged."""
        return docs.filter(self._chance(docs) >= threshold)

    def _chance(self, docs: DataFrame) -> Column:
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def predict_probabilities(texts: pa.Array) -> list[tuple[float]]:
            margins = np.zeros(len(texts))
            for row_ids, features, values in _extract_features(texts):
                margins += np.bincount(
                    row_ids, broadcast_weights.value[features] * values, len(texts)
                )
            return list(zip(_sigmoid(margins).tolist()))

        return apply_text_udf("text", predict_probabilities, "score double")["score"]


def _extract_features(
    texts: pa.Array,
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return (row indices, feature indices, values) for each feature group, with one entry per occurrence.

    Unigrams and bigrams of words and word shapes are normalised by the text's word count.
    The bias, length and distinct-trigram ratio features each occur once per text.
    """
    words = split_words(texts, _WORD_CLASSES)
    hashes, counts = words.hashes(), words.counts
    shapes = _compute_word_shapes(words, hashes)
    ngrams = [
        hashes,
        combine(_previous(hashes, counts), hashes),
        shapes,
        combine(_previous(shapes, counts), shapes),
    ]
    distinct_trigram_ratio = build_shingle_sets(hashes, counts, 3)[1] / np.maximum(
        counts - 2, 1
    )
    doc_features = [
        np.zeros(len(texts)),
        2 * np.log2(counts + 1),
        8 * distinct_trigram_ratio,
    ]

    doc_row_ids = np.arange(len(texts))
    word_row_ids = np.repeat(doc_row_ids, counts)
    word_weights = np.repeat(1 / np.maximum(counts, 1), counts)
    feature_groups = [(word_row_ids, keys, word_weights) for keys in ngrams]
    feature_groups += [
        (doc_row_ids, keys.astype(np.uint64), np.full(len(texts), 0.25))
        for keys in doc_features
    ]
    return [
        (
            row_ids,
            (combine(keys, group_id) >> (64 - FEATURE_BITS)).view(np.int64),
            values,
        )
        for group_id, (row_ids, keys, values) in enumerate(feature_groups, 1)
    ]


def _compute_word_shapes(words: WordSpans, hashes: np.ndarray) -> np.ndarray:
    """Encode a language-independent shape for each word.

    A shape combines the classes of the first and last bytes, the bucketed length, and whether
    the word repeats either of the previous two.
    """
    classes = np.frombuffer(words.data.translate(_SHAPE_CLASSES), np.uint8)
    prev_hashes = _previous(hashes, words.counts)
    is_repeat = (hashes == prev_hashes) | (
        hashes == _previous(prev_hashes, words.counts)
    )
    boundary_classes = (
        8 * classes[words.starts] + classes[words.starts + words.lengths - 1]
    )
    return (
        128 * np.minimum(words.lengths // 2, 6) + 64 * is_repeat + boundary_classes
    ).view(np.uint64)


def _previous(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Lag the values by one position within each text, filling the first position with 0."""
    shifted = np.roll(values, 1)
    shifted[counts_to_offsets(counts)[:-1][counts > 0]] = 0
    return shifted


def _build_sparse_vectors(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return one sparse vector per text as (unique feature indices, values)."""
    vectors = []
    for batch_slice in slice_by_bytes(texts):
        row_ids, features, values = map(
            np.concatenate, zip(*_extract_features(texts[batch_slice]))
        )
        keys, inverse = np.unique(
            row_ids << FEATURE_BITS | features, return_inverse=True
        )
        row_splits = np.flatnonzero(np.diff(keys >> FEATURE_BITS)) + 1
        features = (keys % 2**FEATURE_BITS).astype(np.int32)
        values = np.bincount(inverse, values).astype(np.float32)
        vectors += zip(np.split(features, row_splits), np.split(values, row_splits))
    return vectors


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
