"""Exact top-k inner-product search with MaxScore (Turtle and Flood, "Query Evaluation", 1995).

Every dimension is a term, and its posting list holds the rows' components in id order. The minimum
and maximum of a chunk of postings give an upper bound on each term's contribution. A query's lowest-bound
terms, whose bounds sum to well below its current k-th score, are non-essential. Only the essential
postings are traversed; the others are probed for a row while it can still enter the top k.

Rows are hash-partitioned into shards and queries into blocks. A task searches one shard for one block, so
neither side is broadcast or has to fit in memory. The per-shard top-k results are then merged.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.llm.batches import compute_table_stats
from barsignals.llm.words import concat_ranges
from barsignals.operators.ordering import top_n_per_key

# Vector components per shard and per block of queries: 16 MB and 8 MB.
SHARD_COMPONENTS = 2**21
BLOCK_COMPONENTS = 2**20

# Non-essential terms may contribute at most the threshold divided by this. Any value >= 1 gives exact results,
# but at 1 half of all dense rows survive pruning, and a probe is much more expensive than a traversal step.
_THRESHOLD_PARTS = 6

_MIN_SHARD_ROWS = 1_024
_FIRST_STRETCH, _LONGEST_STRETCH = 32, 4_096
_QUERY_BATCH_SIZE = 128
_INT64_INFO = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` computed as ``floor(scale * embedding)``.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    vector = F.transform(
        "embedding", lambda value: F.floor(value.cast("double") * scale)
    )
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_own: bool = True,
    shard_components: int = SHARD_COMPONENTS,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Only ``vec_id`` and the integer array ``vector`` are read from each input. Ties go to the smaller
    id, and ``exclude_own`` excludes a query's own id from its results. Rows with a null id, vector or
    component are ignored. Rows are deduplicated by id, keeping the maximum vector. Shorter
    or empty vectors are zero-padded. Scores that overflow 64 bits are clamped to the long range.
    The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    queries, _, num_query_components = _filter_valid_vectors(queries)
    candidates, num_candidates, num_candidate_components = _filter_valid_vectors(
        candidates
    )
    num_blocks = num_query_components // block_components + 1
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        num_candidate_components // shard_components + 1,
        min(parallelism // num_blocks, num_candidates // _MIN_SHARD_ROWS),
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, exclude_own)

    query_groups = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    candidate_groups = _partition_and_replicate(
        candidates, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    shard_results = query_groups.cogroup(candidate_groups).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    merged = top_n_per_key(shard_results, ["query_id"], ["~score", "vec_id"], k, "rank")
    return merged.select("query_id", "rank", "vec_id", "score")


def find_rows_above_threshold(
    queries: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, row index and score of every pair that exceeds its query's threshold.

    ``queries`` has a row per query and ``postings`` a row per term.
    """
    upper_bounds = np.maximum(
        np.maximum(queries * postings.max(axis=1), queries * postings.min(axis=1)), 0
    )
    # Sort a query's zero-weight terms first so that probing stops before reaching them.
    term_order = np.argsort(np.where(queries == 0, -1, upper_bounds), axis=1)
    num_zero_terms = (queries == 0).sum(axis=1)
    # Entry [query, n] bounds the total contribution of the query's n lowest-bound terms.
    cumulative_bounds = np.insert(
        np.cumsum(np.take_along_axis(upper_bounds, term_order, axis=1), axis=1),
        0,
        0,
        axis=1,
    )
    num_non_essential = np.maximum(
        (cumulative_bounds[:, 1:] <= thresholds[:, None] // _THRESHOLD_PARTS).sum(
            axis=1
        ),
        num_zero_terms,
    )
    is_essential = np.argsort(term_order, axis=1) >= num_non_essential[:, None]

    is_traversed = is_essential.any(axis=0)
    partial_scores = (
        np.where(is_essential, queries, 0)[:, is_traversed] @ postings[is_traversed]
    )
    pruning_thresholds = thresholds[:, None] - cumulative_bounds
    is_competitive = partial_scores > np.take_along_axis(
        pruning_thresholds, num_non_essential[:, None], axis=1
    )
    query_idx, row_idx = np.divmod(
        np.flatnonzero(is_competitive), partial_scores.shape[1]
    )
    scores = partial_scores[query_idx, row_idx]
    num_unprobed = num_non_essential[query_idx]

    results = []
    while True:
        is_done = num_unprobed == num_zero_terms[query_idx]
        results.append((query_idx[is_done], row_idx[is_done], scores[is_done]))
        if is_done.all():
            return tuple(map(np.concatenate, zip(*results)))
        num_unprobed -= 1
        term_idx = term_order[query_idx, num_unprobed]
        scores = scores + queries[query_idx, term_idx] * postings[term_idx, row_idx]
        active = np.flatnonzero(
            (scores > pruning_thresholds[query_idx, num_unprobed]) & ~is_done
        )
        query_idx = query_idx[active]
        row_idx = row_idx[active]
        scores = scores[active]
        num_unprobed = num_unprobed[active]


def _filter_valid_vectors(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the valid rows deduplicated by id, their row count and their total component count."""
    df = df.selectExpr("CAST(vec_id AS long)", "CAST(vector AS array<long>)")
    df = df.filter("vec_id IS NOT NULL AND forall(vector, value -> value IS NOT NULL)")
    stats = compute_table_stats(df, "vec_id", F.size("vector"))
    if not stats.ids_are_unique:
        df = df.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return df, stats.rows, stats.size


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash rows into ``partition_col`` and replicate them for each partition of the other side, in ``replica_col``."""
    return df.selectExpr(
        "vec_id AS vec_id",
        "vector AS vector",
        f"CAST(pmod(xxhash64(vec_id), {num_partitions}) AS int) AS {partition_col}",
        f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    queries = _to_matrix(block["vector"])
    vectors = _to_matrix(shard["vector"])
    num_terms = min(queries.shape[1], vectors.shape[1])
    score_bound = num_terms * _max_abs_value(queries) * _max_abs_value(vectors) + 1
    dtype = _select_exact_dtype(2 * score_bound)
    queries = queries[:, :num_terms].astype(dtype)
    postings = vectors[:, :num_terms].T.astype(dtype, order="C")

    batch_results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        query_idx, row_idx, scores = _find_top_k_rows(
            queries[batch], postings, k + exclude_own, -score_bound
        )
        scores = np.clip(scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        batch_results.append(
            np.stack([query_ids[batch][query_idx], vec_ids[row_idx], scores])
        )
    query_id, vec_id, scores = np.concatenate(batch_results, axis=1)
    results = pa.table({"query_id": query_id, "vec_id": vec_id, "score": scores})
    return results.filter(query_id != vec_id) if exclude_own else results


def _find_top_k_rows(
    queries: np.ndarray, postings: np.ndarray, k: int, initial_threshold: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scan the postings in chunks, raising each query's threshold from ``initial_threshold`` to its k-th score.

    Rows are sorted by id and ties go to the smaller id, so a later row must strictly exceed the threshold.
    """
    thresholds = np.full(len(queries), initial_threshold, queries.dtype)
    query_idx = np.empty(0, np.int64)
    row_idx = np.empty(0, np.int64)
    scores = thresholds[:0]
    start, chunk_size = 0, _FIRST_STRETCH
    while start < postings.shape[1]:
        new_query_idx, new_row_idx, new_scores = find_rows_above_threshold(
            queries, postings[:, start : start + chunk_size], thresholds
        )
        query_idx = np.append(query_idx, new_query_idx)
        row_idx = np.append(row_idx, new_row_idx + start)
        scores = np.append(scores, new_scores)
        order = np.lexsort((row_idx, -scores, query_idx))
        counts = np.bincount(query_idx, minlength=len(queries))
        ranks = concat_ranges(np.ones_like(counts), counts)
        kth_idx = order[ranks == k]
        top_idx = order[ranks <= k]
        thresholds[query_idx[kth_idx]] = scores[kth_idx]
        query_idx = query_idx[top_idx]
        row_idx = row_idx[top_idx]
        scores = scores[top_idx]
        start = start + chunk_size
        chunk_size = min(2 * chunk_size, _LONGEST_STRETCH)
    return query_idx, row_idx, scores


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _select_exact_dtype(max_value: int) -> type:
    """Return the fastest dtype that represents every integer up to ``max_value`` exactly."""
    if max_value < 2**24:
        return np.float32
    return np.float64 if max_value < 2**53 else object


def _max_abs_value(matrix: np.ndarray) -> int:
    return max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
