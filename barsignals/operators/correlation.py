"""Find strongly correlated series within each group, without generating a row for every possible pair.

Each pair is correlated over its own overlapping days, so no index can prune pairs in advance and
remain exact. Instead, each group is hash-partitioned into blocks of bounded size, and each task
processes a tile of two blocks. It screens for candidates with a few matrix products and verifies
them with the numerically stable two-pass formula. This distributes a group of any size across the
cluster.

Both entry points take ``points`` with the columns ``group``, ``id``, ``day`` (an integer) and ``value``,
one row per id and day. Two series form an edge if they overlap on at least ``min_days`` days, over
which neither is constant and their Pearson correlation is at least ``min_correlation``.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from barsignals.operators.joins import join_dimension
from barsignals.sources.scratch import materialize_if_large

SERIES_PER_BLOCK = 2_000

# Tiles are processed in batches of these sizes to bound memory usage per task.
_SERIES_PER_BATCH = 256
_PAIRS_PER_BATCH = 4_096

_SCREENING_MARGIN = 1e-4
_ILL_CONDITIONED = 1e-8

# Pickle this module's functions by value, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_correlated_pairs(
    points: DataFrame,
    min_correlation: float,
    min_days: int,
    block_size: int = SERIES_PER_BLOCK,
) -> DataFrame:
    """Return the correlated pairs ``id_a < id_b`` with their ``group``, overlapping ``days`` and ``correlation``."""

    def process_tile(tile: pd.DataFrame) -> pd.DataFrame:
        return _find_tile_pairs(tile, min_correlation, min_days).assign(
            group=tile["group"].iloc[0]
        )

    schema = "id_a BIGINT, id_b BIGINT, group STRING, days BIGINT, correlation DOUBLE"
    return _group_into_tiles(points, min_days, block_size).applyInPandas(
        process_tile, schema
    )


def build_condensed_edges(
    points: DataFrame,
    min_correlation: float,
    min_days: int,
    block_size: int = SERIES_PER_BLOCK,
) -> DataFrame:
    """Condense the correlation graph to one row per connected ``id`` and tile, regardless of the pair count.

    ``hub`` is the minimum id in the node's component within the tile, and ``links`` is its degree in the tile.
    """

    def process_tile(tile: pd.DataFrame) -> pd.DataFrame:
        return _condense_edges(_find_tile_pairs(tile, min_correlation, min_days))

    return _group_into_tiles(points, min_days, block_size).applyInPandas(
        process_tile, "id BIGINT, hub BIGINT, links BIGINT"
    )


def _group_into_tiles(points: DataFrame, min_days: int, block_size: int) -> GroupedData:
    """Group series by block pair, dropping those that are constant or too short to form an edge."""
    series = materialize_if_large(
        points.groupBy("group", "id")
        .agg(F.expr("collect_list(struct(day, value)) AS points"))
        .selectExpr("group", "id", "points.day AS days", "points.value AS values")
        .where(f"size(days) >= {min_days} AND array_min(values) < array_max(values)")
    )
    block_counts = series.groupBy("group").agg(
        F.expr(f"ceil(count(1) / {block_size}) AS blocks")
    )
    replicated_df = join_dimension(
        series, materialize_if_large(block_counts), "group", spread_by="id"
    ).selectExpr(
        "*",
        "pmod(xxhash64(id), blocks) AS block",
        "explode(sequence(0, blocks - 1)) AS partner",
    )
    tiled_df = replicated_df.selectExpr(
        "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
    )
    # Tiles are small but CPU-intensive, so adaptive query execution must not coalesce the partitions by size.
    spark = points.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return tiled_df.repartition(num_partitions, "group", "low", "high").groupBy(
        "group", "low", "high"
    )


def _find_tile_pairs(
    tile: pd.DataFrame, min_correlation: float, min_days: int
) -> pd.DataFrame:
    days, day_indices = np.unique(
        np.concatenate(tile["days"].to_list()), return_inverse=True
    )
    matrix = np.full((len(tile), len(days)), np.nan)
    matrix[np.repeat(np.arange(len(tile)), tile["days"].map(len)), day_indices] = (
        np.concatenate(tile["values"].to_list())
    )

    left_rows, right_rows = (
        np.flatnonzero(tile["block"] == tile[side]) for side in ("low", "high")
    )
    batches = np.array_split(left_rows, len(left_rows) // _SERIES_PER_BATCH + 1)
    candidate_mask = np.vstack(
        [
            _screen_candidate_pairs(
                matrix[batch], matrix[right_rows], min_correlation, min_days
            )
            for batch in batches
        ]
    )
    on_diagonal = tile["low"].iloc[0] == tile["high"].iloc[0]
    left_indices, right_indices = np.nonzero(
        np.triu(candidate_mask, 1) if on_diagonal else candidate_mask
    )
    rows_a = left_rows[left_indices]
    rows_b = right_rows[right_indices]

    overlap_counts = np.empty(len(rows_a), np.int64)
    correlation = np.empty(len(rows_a))
    for start in range(0, len(rows_a), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        overlap_counts[batch], correlation[batch] = _correlate(
            matrix[rows_a[batch]], matrix[rows_b[batch]]
        )

    id_a, id_b = np.sort(tile["id"].to_numpy()[np.array([rows_a, rows_b])], axis=0)
    pairs = pd.DataFrame(
        {"id_a": id_a, "id_b": id_b, "days": overlap_counts, "correlation": correlation}
    )
    return pairs[correlation >= min_correlation]


def _screen_candidate_pairs(
    left: np.ndarray, right: np.ndarray, min_correlation: float, min_days: int
) -> np.ndarray:
    """Return a mask of candidate row pairs, including those for which the one-pass formula is numerically unstable."""
    x, y = np.nan_to_num(left), np.nan_to_num(right).T
    has_x = np.isfinite(left).astype(float)
    has_y = np.isfinite(right).astype(float).T
    overlap_counts = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    squares_x = overlap_counts * (x**2 @ has_y)
    squares_y = overlap_counts * (has_x @ y**2)
    scatter_x = squares_x - sum_x**2
    scatter_y = squares_y - sum_y**2
    ill_conditioned = (scatter_x < _ILL_CONDITIONED * squares_x) | (
        scatter_y < _ILL_CONDITIONED * squares_y
    )
    threshold = (min_correlation - _SCREENING_MARGIN) * np.sqrt(
        np.abs(scatter_x * scatter_y)
    )
    return (overlap_counts >= min_days) & (
        ill_conditioned | (overlap_counts * (x @ y) - sum_x * sum_y > threshold)
    )


def _correlate(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row-wise overlapping day counts and Pearson correlations (NaN where either side is constant)."""
    overlap_mask = np.isfinite(left) & np.isfinite(right)

    def demean(values: np.ndarray) -> np.ndarray:
        # Subtract the row maximum first so that a constant row becomes exactly zero.
        shifted = values - values.max(
            axis=1, where=overlap_mask, initial=-np.inf, keepdims=True
        )
        return np.where(
            overlap_mask,
            shifted - shifted.mean(axis=1, where=overlap_mask, keepdims=True),
            0,
        )

    x, y = demean(left), demean(right)
    with np.errstate(invalid="ignore"):
        return overlap_mask.sum(axis=1), (x * y).sum(axis=1) / np.sqrt(
            (x * x).sum(axis=1) * (y * y).sum(axis=1)
        )


def _condense_edges(pairs: pd.DataFrame) -> pd.DataFrame:
    ids, endpoints, degrees = np.unique(
        pairs[["id_a", "id_b"]].to_numpy(), return_inverse=True, return_counts=True
    )
    endpoints = endpoints.reshape(-1, 2)
    roots = np.arange(len(ids))
    while np.ptp(roots[endpoints], axis=1).any():
        np.minimum.at(roots, endpoints, roots[endpoints].min(axis=1, keepdims=True))
        roots = roots[roots]
    return pd.DataFrame({"id": ids, "hub": ids[roots], "links": degrees})
