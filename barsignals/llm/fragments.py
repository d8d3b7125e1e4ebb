"""Count the shingles shared between documents using vertical partitioning.

The 64-bit shingle hash space is range-partitioned into equal-width fragments. Every shingle set
is split at the same boundaries, so each shingle is shuffled exactly once and each fragment
computes its partial overlaps independently (Rong et al., "Fast and Scalable Distributed
Set Similarity Joins for Big Data Analytics", 2017).

A fragment emits counts per *group* (the ``circle`` column): the set of documents containing a shingle.
For a group of two, the count is the pair's partial overlap. For a larger group it applies to every
pair without enumerating them, so a passage in a million documents needs only a million entries.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.llm.batches import (
    TableStats,
    WorkerCachedObject,
    configure_arrow_batch_size,
    slice_by_bytes,
    spread,
)
from barsignals.llm.words import (
    combine,
    isin_sorted,
    counts_to_offsets,
    concat_ranges,
    build_shingle_sets,
    split_words,
    is_run_start,
)

SHINGLES_PER_FRAGMENT = 2**20
BYTES_PER_WORD = 6

# Maximum number of hot shingles to broadcast (32 MB). The rest are treated as ordinary shingles.
MAX_HOT_SHINGLES = 2**22

_SPLIT_BYTES = 8 * 2**20
_MEMBERS_PER_ROW = 256
_HOT_SHINGLE_SAMPLE_COUNT = 16
_UNBOUNDED_COUNT = 2**62

_SEGMENT_SCHEMA = "fragment long, doc_ids binary, counts binary, shingles binary"
_PARTIAL_OVERLAP_SCHEMA = (
    "circle long, circle_size long, members array<long>, shared long"
)


def compute_group_overlaps(
    docs_df: DataFrame, stats: TableStats, width: int, fragment_size: int
) -> DataFrame:
    """Return the group size (``circle_size``) and ``shared`` shingle count per ``doc_id`` and group (``circle``).

    Each document also gets one row with ``circle_size`` 0, where ``shared`` is the size of its shingle set.
    ``docs_df`` must have unique ids and no nulls. ``fragment_size`` (in shingles) affects task size, never overlaps.
    """
    spark = docs_df.sparkSession
    configure_arrow_batch_size(spark)
    min_fragments = stats.size // (BYTES_PER_WORD * fragment_size) + 1
    num_fragments = max(
        min_fragments, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    hot_shingles = (
        _find_hot_shingles(docs_df, width, fragment_size)
        if stats.rows > fragment_size
        else np.empty(0, np.uint64)
    )
    partitioner = WorkerCachedObject(
        spark, _FragmentPartitioner(num_fragments, width, hot_shingles)
    )
    return (
        spread(docs_df)
        .mapInArrow(lambda batches: partitioner.value.split(batches), _SEGMENT_SCHEMA)
        .groupBy("fragment")
        .applyInArrow(
            lambda segments: partitioner.value.partial_overlaps(segments),
            _PARTIAL_OVERLAP_SCHEMA,
        )
        .groupBy("circle", "circle_size", "members")
        .agg(F.sum("shared").alias("shared"))
        .select(F.explode("members").alias("doc_id"), "circle", "circle_size", "shared")
    )


@dataclass(frozen=True)
class _FragmentPartitioner:
    """Range-partitions the shingle hash space into ``count`` fragments.

    To avoid skew, occurrences of a ``hot`` shingle are distributed across all fragments by document id.
    Their group id is the shingle hash, which each fragment can derive independently.
    """

    count: int
    width: int
    hot: np.ndarray

    def split(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split shingle sets into segments, packing consecutive documents into one row per fragment."""
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _SPLIT_BYTES):
                doc_ids = batch["doc_id"][row_slice].to_numpy()
                shingles, set_sizes = _compute_shingles(
                    batch["text"][row_slice], self.width
                )
                yield self._segments(np.repeat(doc_ids, set_sizes), shingles)
                yield self._set_sizes(doc_ids, set_sizes)

    def partial_overlaps(self, segments: pa.Table) -> pa.Table:
        """Return one fragment's document groups and their shared shingle counts."""
        has_shingles = segments["shingles"].is_valid().to_numpy()
        size_rows = segments.filter(~has_shingles)
        segments = segments.filter(has_shingles)
        shingle_doc_ids = np.repeat(
            _unpack_binary(segments["doc_ids"], np.int64),
            _unpack_binary(segments["counts"], np.int32),
        )
        group_overlaps = self._circles(
            shingle_doc_ids, _unpack_binary(segments["shingles"], np.uint64)
        )

        doc_ids = _unpack_binary(size_rows["doc_ids"], np.int64)
        zeros = np.zeros_like(doc_ids)
        set_sizes = _build_overlap_table(
            zeros,
            zeros,
            doc_ids,
            zeros + 1,
            _unpack_binary(size_rows["counts"], np.int32),
        )
        return pa.concat_tables([group_overlaps, set_sizes])

    def _segments(self, doc_ids: np.ndarray, shingles: np.ndarray) -> pa.RecordBatch:
        fragment_ids = self._fragment_of(shingles)
        is_hot = isin_sorted(shingles, self.hot)
        fragment_ids[is_hot] = self._fragment_of(_hash_doc_ids(doc_ids[is_hot]))
        order = np.argsort(fragment_ids, kind="stable")
        fragment_ids = fragment_ids[order]
        doc_ids = doc_ids[order]

        is_row_start = is_run_start(fragment_ids)
        row_starts = np.flatnonzero(is_row_start)
        segment_starts = np.flatnonzero(is_row_start | is_run_start(doc_ids))
        first_segments = np.searchsorted(segment_starts, row_starts)
        return pa.record_batch(
            {
                "fragment": fragment_ids[row_starts].astype(np.int64),
                "doc_ids": _pack_binary(doc_ids[segment_starts], first_segments),
                "counts": _pack_binary(
                    np.diff(segment_starts, append=len(doc_ids)).astype(np.int32),
                    first_segments,
                ),
                "shingles": _pack_binary(shingles[order], row_starts),
            }
        )

    def _set_sizes(self, doc_ids: np.ndarray, set_sizes: np.ndarray) -> pa.RecordBatch:
        """Emit total set sizes in rows with null ``shingles`` to avoid shingling the texts twice.

        The fragment depends only on the document id, so partitioning is deterministic across task retries.
        """
        fragment_ids = self._fragment_of(_hash_doc_ids(doc_ids))
        order = np.argsort(fragment_ids, kind="stable")
        row_starts = np.flatnonzero(is_run_start(fragment_ids[order]))
        return pa.record_batch(
            {
                "fragment": fragment_ids[order[row_starts]].astype(np.int64),
                "doc_ids": _pack_binary(doc_ids[order], row_starts),
                "counts": _pack_binary(set_sizes[order].astype(np.int32), row_starts),
                "shingles": pa.nulls(len(row_starts), pa.binary()),
            }
        )

    def _circles(self, doc_ids: np.ndarray, shingles: np.ndarray) -> pa.Table:
        order = np.argsort(shingles)
        starts = np.flatnonzero(is_run_start(shingles[order]))
        unique_shingles = shingles[order[starts]]
        doc_counts = np.diff(starts, append=len(order))
        is_hot = isin_sorted(unique_shingles, self.hot)
        selected_idx = np.flatnonzero(is_hot | (doc_counts > 1))
        unique_shingles = unique_shingles[selected_idx]
        doc_counts = doc_counts[selected_idx]
        is_hot = is_hot[selected_idx]
        doc_ids = doc_ids[order[concat_ranges(starts[selected_idx], doc_counts)]]
        starts = counts_to_offsets(doc_counts)[:-1]

        group_keys = np.where(
            is_hot, unique_shingles, np.add.reduceat(_hash_doc_ids(doc_ids), starts)
        )
        group_ids, first_idx, overlaps = np.unique(
            group_keys, return_index=True, return_counts=True
        )
        member_counts = doc_counts[first_idx]
        members = doc_ids[concat_ranges(starts[first_idx], member_counts)]
        members = members[
            np.lexsort((members, np.repeat(np.arange(len(group_ids)), member_counts)))
        ]
        return _build_overlap_table(
            group_ids,
            np.where(is_hot[first_idx], _UNBOUNDED_COUNT, member_counts),
            members,
            member_counts,
            overlaps,
        )

    def _fragment_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.count >> 32).astype(
            np.min_scalar_type(self.count)
        )


def _find_hot_shingles(
    docs_df: DataFrame, width: int, fragment_size: int
) -> np.ndarray:
    """Return the sorted shingles frequent enough to fill about half a fragment, estimated from a sample."""

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                yield pa.record_batch(
                    {
                        "shingle": _compute_shingles(batch["text"][row_slice], width)[
                            0
                        ].view(np.int64)
                    }
                )

    sample_df = docs_df.sample(
        min(1.0, 2 * _HOT_SHINGLE_SAMPLE_COUNT / fragment_size), seed=0
    )
    counts_df = (
        sample_df.mapInArrow(emit_shingles, "shingle long").groupBy("shingle").count()
    )
    hot_df = (
        counts_df.filter(F.col("count") >= _HOT_SHINGLE_SAMPLE_COUNT)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_SHINGLES)
    )
    return np.sort(
        hot_df.select("shingle").toArrow()["shingle"].to_numpy().view(np.uint64)
    )


def _compute_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    word_batches = (
        split_words(texts[row_slice]) for row_slice in slice_by_bytes(texts)
    )
    shingles, set_sizes = zip(
        *(
            build_shingle_sets(words.hashes(), words.counts, width)
            for words in word_batches
        )
    )
    return np.concatenate(shingles), np.concatenate(set_sizes)


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    return combine(doc_ids.view(np.uint64), 1)


def _build_overlap_table(
    group_ids: np.ndarray,
    group_sizes: np.ndarray,
    members: np.ndarray,
    member_counts: np.ndarray,
    overlaps: np.ndarray,
) -> pa.Table:
    """Split ``members`` into groups by ``member_counts``. Large groups span several rows to distribute across tasks."""
    row_counts = (member_counts - 1) // _MEMBERS_PER_ROW + 1
    group_idx = np.repeat(np.arange(len(group_ids)), row_counts)
    starts = counts_to_offsets(member_counts)[
        group_idx
    ] + _MEMBERS_PER_ROW * concat_ranges(np.zeros_like(row_counts), row_counts)
    return pa.table(
        {
            "circle": group_ids[group_idx].view(np.int64),
            "circle_size": group_sizes[group_idx],
            "members": pa.ListArray.from_arrays(
                np.append(starts, len(members)), members
            ),
            "shared": overlaps[group_idx].astype(np.int64),
        }
    )


def _pack_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pack ``values`` into an Arrow binary array, beginning a new element at each index in ``starts``."""
    byte_offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def _unpack_binary(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
