"""Pack examples into training sequences using vector bin packing.

Each example has a demand in three dimensions: tokens, one segment, and loss tokens. A sequence is
filled greedily with the example that fits and whose demand has the largest dot product with the
remaining capacity, until none fits (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).
This favours long prompts when the loss budget is low, and long examples when few segments remain.

Examples are hash-partitioned into pools of a few thousand, which are packed independently. This
bounds task memory and mixes the sources, at the cost of at most a few underfilled sequences per pool.
"""

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.llm.batches import (
    TableStats,
    compute_table_stats,
    spread,
    text_or_empty,
)
from barsignals.llm.tokenizing import TOKEN_ID_DTYPE, encode_text

PIECES_PER_POOL = 2_048

# Duplicate rows are tokenised once per batch of this size, which also caps how often a task copies a row's ids.
COPY_BATCH_SIZE = 64

_PACKING_TOLERANCE = 1.01
_PIECE_SCHEMA = "doc_id long, copy long, start long, length long, loss_tokens long, doc_tokens long, ids binary"


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 4096
    segments: int = 64
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("All limits must be positive.")


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    eos_id: int,
    *,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
) -> DataFrame:
    """Tokenise and pack ``docs``, returning one row per piece.

    An example consists of the token ids of the optional ``prompt`` column, followed by those of
    ``text`` and then ``eos_id``. Prompt tokens are excluded from the loss. An example is split into
    multiple pieces only if it exceeds a limit on its own.

    Each piece has a ``doc_id``, the example's total ``doc_tokens``, its ``start`` and ``length`` within
    the example, its ``ids`` as little-endian 32-bit integers (the last ``loss_tokens`` count towards the
    loss), and its ``offset`` in the sequence ``sequence_id``. Sequence ids are unique but not consecutive.

    Null text is treated as empty and yields only ``eos_id``. Every row is packed regardless of its id;
    duplicate rows are distinguished by a zero-based ``copy`` index. Other columns are ignored. Ties are
    broken by a hash of the piece, so the result is independent of input order and partitioning.
    Empty input produces empty output.
    """
    text_cols = [
        text_or_empty("text").alias("text"),
        (text_or_empty(prompt) if prompt else F.lit("")).alias("prompt"),
    ]
    examples = docs.select(F.col("doc_id").cast("long"), *text_cols)
    stats = compute_table_stats(
        examples, "doc_id", F.octet_length("text") + F.octet_length("prompt")
    )
    spark = docs.sparkSession
    eos_bytes = F.lit(np.array(eos_id, TOKEN_ID_DTYPE).tobytes())
    tokenised = spread(_collapse_duplicates(examples, stats)).select(
        "doc_id",
        "copies",
        (encode_text(spark, "prompt", vocabulary_path) if prompt else F.lit(b"")).alias(
            "prompt_ids"
        ),
        F.concat(encode_text(spark, "text", vocabulary_path), eos_bytes).alias(
            "loss_ids"
        ),
    )
    # A token covers roughly one byte of text or more, which bounds the number of pieces.
    num_pools = (
        stats.rows + stats.size // min(limits.tokens, limits.loss_tokens)
    ) // PIECES_PER_POOL + 1
    return (
        _pieces(tokenised, limits)
        .withColumn(
            "lot",
            F.xxhash64("doc_id", "copy", "start", "loss_tokens", "doc_tokens", "ids"),
        )
        .withColumn("pool", F.pmod("lot", F.lit(num_pools)))
        .groupBy("pool")
        .applyInArrow(
            lambda pool: _pack_pool(pool, limits),
            f"{_PIECE_SCHEMA}, sequence_id long, offset long",
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, tokens: int = SequenceLimits.tokens
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``input_ids``, ``loss_mask`` and ``segment_lengths``.

    A sequence is padded to ``tokens`` with ``pad_id``, unless its length is a power of two.
    """

    def concat_pieces(sequence: pa.Table) -> pa.Table:
        sequence = sequence.sort_by("offset")
        ids = np.frombuffer(
            b"".join(sequence["ids"].to_pylist()), TOKEN_ID_DTYPE
        ).astype(np.int64)
        lengths = sequence["length"].to_numpy()
        loss_tokens = sequence["loss_tokens"].to_numpy()
        loss_mask = np.arange(len(ids)) >= np.repeat(
            np.cumsum(lengths) - loss_tokens, lengths
        )
        padding = (0, 0 if len(ids).bit_count() == 1 else tokens - len(ids))
        return pa.table(
            {
                "sequence_id": sequence["sequence_id"][:1],
                "input_ids": [np.pad(ids, padding, constant_values=pad_id)],
                "loss_mask": [np.pad(loss_mask, padding)],
                "segment_lengths": [lengths],
            }
        )

    schema = "sequence_id long, input_ids array<long>, loss_mask array<boolean>, segment_lengths array<long>"
    return pieces.groupBy("sequence_id").applyInArrow(concat_pieces, schema)


def pack_bins_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> list[list[int]]:
    """Return the item indices of each bin, in placement order.

    ``demands`` has one column per item, and every item must fit in an empty bin. Dimensions are
    normalised by capacity and weighted by mean demand, so the most constrained one dominates.
    The plain dot product places large items first. If that uses too many bins, packing is retried with
    unit-length demands, so that only their direction matters, and the result with fewer bins is returned.
    """
    relative_demands = demands / capacity[:, None]
    weighted_demands = (
        relative_demands * (relative_demands.mean(axis=1) / capacity)[:, None]
    )
    bins = _fill_bins(demands, capacity, weighted_demands)
    if len(bins) <= _PACKING_TOLERANCE * relative_demands.sum(axis=1).max() + 1:
        return bins
    return min(
        bins,
        _fill_bins(
            demands,
            capacity,
            weighted_demands / np.linalg.norm(relative_demands, axis=0),
        ),
        key=len,
    )


def _fill_bins(
    demands: np.ndarray, capacity: np.ndarray, weighted_demands: np.ndarray
) -> list[list[int]]:
    unassigned = np.ones(demands.shape[1], bool)
    bins = []
    while unassigned.any():
        free_capacity = capacity
        candidates = np.flatnonzero(unassigned)
        bin_items = []
        while len(candidates):
            item = candidates[
                np.argmax(free_capacity @ weighted_demands[:, candidates])
            ]
            bin_items.append(item)
            unassigned[item], free_capacity = False, free_capacity - demands[:, item]
            candidates = candidates[
                unassigned[candidates]
                & (demands[:, candidates] <= free_capacity[:, None]).all(axis=0)
            ]
        bins.append(bin_items)
    return bins


def _collapse_duplicates(examples: DataFrame, stats: TableStats) -> DataFrame:
    """Collapse duplicate rows, listing their copy indices in ``copies``. Large groups are batched and repartitioned."""
    if stats.most_repeats <= 1:
        return examples.selectExpr("*", "array(0L) AS copies")
    groups = examples.groupBy(*examples.columns).count()
    groups = groups.selectExpr(
        "*", f"explode(sequence(0L, count - 1, {COPY_BATCH_SIZE})) AS first"
    )
    if stats.most_repeats > COPY_BATCH_SIZE:
        # Set the count explicitly, or Spark would coalesce partitions by their size before the copies are exploded.
        num_partitions = int(
            examples.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        groups = groups.repartition(num_partitions, *examples.columns, "first")
    return groups.selectExpr(
        *examples.columns,
        f"sequence(first, least(first + {COPY_BATCH_SIZE}, count) - 1) AS copies",
    )


def _pieces(examples: DataFrame, limits: SequenceLimits) -> DataFrame:
    """Split each example into the longest pieces that the limits allow.

    Prompt-only pieces come first, then the piece containing the first loss token, then loss-only pieces.
    """
    itemsize = TOKEN_ID_DTYPE.itemsize
    max_tokens = limits.tokens
    max_loss_tokens = min(limits.tokens, limits.loss_tokens)
    return (
        examples.selectExpr(
            "doc_id",
            "copies",
            "concat(prompt_ids, loss_ids) AS ids",
            f"length(prompt_ids) DIV {itemsize} AS loss_from",
        )
        .selectExpr(
            "*",
            f"length(ids) DIV {itemsize} AS doc_tokens",
            f"least((loss_from DIV {max_tokens} + 1) * {max_tokens}, loss_from + {max_loss_tokens}) AS all_loss_from",
        )
        .withColumn(
            "starts",
            F.expr(
                f"""concat(sequence(0L, loss_from, {max_tokens}),
                    IF(all_loss_from < doc_tokens, sequence(all_loss_from, doc_tokens - 1, {max_loss_tokens}), array()))"""
            ),
        )
        .selectExpr(
            "doc_id",
            "copies",
            "doc_tokens",
            "loss_from",
            f"""inline(zip_with(starts, slice(array_append(starts, doc_tokens), 2, size(starts)), (first, beyond) ->
                named_struct('start', first, 'length', beyond - first,
                             'ids', substring(ids, int({itemsize} * first + 1), int({itemsize} * (beyond - first))))))""",
        )
        .selectExpr(
            "doc_id",
            "explode(copies) AS copy",
            "start",
            "length",
            "greatest(start + length - greatest(start, loss_from), 0) AS loss_tokens",
            "doc_tokens",
            "ids",
        )
    )


def _pack_pool(pool: pa.Table, limits: SequenceLimits) -> pa.Table:
    order = np.argsort(pool["lot"].to_numpy())
    lengths = pool["length"].to_numpy()
    demands = np.stack([lengths, np.ones_like(lengths), pool["loss_tokens"].to_numpy()])
    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    bins = pack_bins_by_dot_product(
        demands[:, order],
        np.array([limits.tokens, limits.segments, limits.loss_tokens]),
    )
    for sequence_id, items in enumerate(bins, pool["pool"][0].as_py() << 24):
        indices = order[items]
        sequence_ids[indices], offsets[indices] = (
            sequence_id,
            np.cumsum(lengths[indices]) - lengths[indices],
        )
    pieces = pool.drop_columns(["lot", "pool"])
    return pieces.append_column("sequence_id", [sequence_ids]).append_column(
        "offset", [offsets]
    )
