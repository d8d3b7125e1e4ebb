"""Vectorized word tokenization and hashing over batches of UTF-8 text.

No Python object is allocated per word. Values for all texts are stored in one flat array, with a
separate array holding the number of values per text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"

# Maps each byte to a class. A word is a maximal run of one class; class 0 marks delimiters.
NON_WHITESPACE_TABLE = bytes(byte not in WHITESPACE for byte in range(256))

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Byte offsets and lengths of the words in ``data``, with the word ``counts`` per text."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def hashes(self, fold_case: bool = True) -> np.ndarray:
        """Return a 64-bit hash of each full word, ignoring ASCII case if ``fold_case`` is set."""
        data = (self.data.lower() if fold_case else self.data) + bytes(8)
        uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

        def hash_chunks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            chunks = uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
            return combine(lengths.view(np.uint64), chunks)

        hashes = hash_chunks(self.starts, self.lengths)
        long_idx = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, tail_counts)
        offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_hashes = hash_chunks(
            self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
        )
        hashes[long_idx] += np.add.reduceat(
            tail_hashes, counts_to_offsets(tail_counts)[:-1]
        )
        return hashes


def split_words(
    texts: pa.Array, class_table: bytes = NON_WHITESPACE_TABLE
) -> WordSpans:
    """Tokenize ``texts`` into word spans. The array must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = data_buffer[offsets[0] : offsets[-1]].to_pybytes() if data_buffer else b""
    offsets = offsets - offsets[0]

    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[word_runs]
    return WordSpans(
        data,
        starts,
        boundaries[word_runs + 1] - starts,
        np.diff(np.searchsorted(starts, offsets)),
    )


def build_shingle_sets(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct ``width``-word shingle hashes and the shingle count per text.

    A text shorter than ``width`` yields one shingle of all its words. A text with no words yields none.
    """
    padded_offsets = counts_to_offsets(counts + width - 1)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], counts)] = hashes
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hashes = combine(
            rolling_hashes, padded[shift : shift + len(rolling_hashes)]
        )

    n_shingles = np.maximum(counts - width + 1, np.sign(counts))
    shingles = rolling_hashes[concat_ranges(padded_offsets[:-1], n_shingles)]
    offsets = counts_to_offsets(n_shingles)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first_occurrence = is_run_start(shingles)
    is_first_occurrence[offsets[:-1][n_shingles > 0]] = True
    unique_idx = np.flatnonzero(is_first_occurrence)
    return shingles[unique_idx], np.diff(np.searchsorted(unique_idx, offsets))


def combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Return an order-sensitive hash of two unsigned 64-bit values, using the SplitMix64 constants."""
    mixed = first * _GOLDEN_RATIO + second
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each (start, count) pair."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
