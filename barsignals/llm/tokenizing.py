"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from barsignals.llm.batches import WorkerCachedObject, apply_text_udf
from barsignals.llm.words import (
    WordSpans,
    isin_sorted,
    counts_to_offsets,
    concat_ranges,
    split_words,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Limits the word cache to about 60 MB per worker.
MAX_REMEMBERED_IDS = 2**23

_WORDS_PER_CALL = 256
_SPACING_PROBE = " One  two,\tthree\n\nfour \r\n 5 six "


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def encode_text(spark: SparkSession, text: str, vocabulary: str) -> Column:
    """Encode a text column as little-endian 32-bit token ids, without truncation or added special tokens.

    Null is treated as empty. The vocabulary file is read on the driver and sent to the executors.
    """
    encoder = WorkerCachedObject(
        spark, _Encoder(Path(vocabulary).read_text(encoding="utf-8"))
    )
    return apply_text_udf(
        text, lambda texts: encoder.value.encode(texts), "ids binary"
    )["ids"]


class _Encoder:
    """A tokenizer wrapper that caches token ids per word when the tokenizer ignores whitespace.

    The cache is keyed by each word's 64-bit hash. Whitespace-sensitive tokenizers encode full texts instead.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._tokenizer = None
        self._by_word = False
        self._forget()

    def encode(self, texts: pa.Array) -> list[tuple[bytes]]:
        if self._tokenizer is None:
            self._load()
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return [
                (np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes(),)
                for encoding in encodings
            ]

        words = split_words(texts)
        cache_indices = self._entries(words)
        counts = self._counts[cache_indices]
        ids = self._ids[concat_ranges(self._starts[cache_indices], counts)]
        return [
            (part.tobytes(),)
            for part in np.split(
                ids, counts_to_offsets(counts)[counts_to_offsets(words.counts)[1:-1]]
            )
        ]

    def _load(self) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        full_text_ids = self._tokenizer.encode(
            _SPACING_PROBE, add_special_tokens=False
        ).ids
        self._by_word = (
            full_text_ids == self._encode_words(_SPACING_PROBE.split())[0].tolist()
        )

    def _entries(self, words: WordSpans) -> np.ndarray:
        """Return each word's cache index, encoding and caching any missing words first."""
        if len(self._ids) + len(self._hashes) > MAX_REMEMBERED_IDS:
            self._forget()
        codes, hashes = pd.factorize(words.hashes(fold_case=False), sort=True)
        unique_indices = np.empty(len(hashes), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        is_new = ~isin_sorted(hashes, self._hashes)
        if is_new.any():
            spans = zip(
                words.starts[unique_indices[is_new]].tolist(),
                words.lengths[unique_indices[is_new]].tolist(),
            )
            self._remember(
                hashes[is_new],
                [
                    words.data[start : start + length].decode()
                    for start, length in spans
                ],
            )
        return np.searchsorted(self._hashes, hashes)[codes]

    def _remember(self, hashes: np.ndarray, words: list[str]) -> None:
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids, counts = map(np.concatenate, zip(*map(self._encode_words, batches)))
        insert_indices = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_indices, hashes)
        self._starts = np.insert(
            self._starts,
            insert_indices,
            len(self._ids) + counts_to_offsets(counts)[:-1],
        )
        self._counts = np.insert(self._counts, insert_indices, counts)
        self._ids = np.concatenate([self._ids, ids])

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        (encoding,) = self._tokenizer.encode_batch(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE), np.bincount(
            np.array(encoding.word_ids, int), minlength=len(words)
        )

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, TOKEN_ID_DTYPE)
        self._starts, self._counts = np.empty(0, np.int32), np.empty(0, np.int32)
