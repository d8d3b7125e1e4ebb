"""Reconstruct conversations from an event log and format them for training.

Each event has a ``conv_id``, a ``seq`` of any sortable type, and a ``kind``. It applies to the message
``message_id`` at the integer position ``turn``, and may include a ``role`` and a ``text``:

* ``message`` and ``edit`` set the message's text, and ``delta`` appends to it;
* ``regenerate`` resets the message and drops later turns, which responded to the previous version;
* ``delete`` removes the message.

The log is partitioned by conversation, sorted by sequence and replayed in a streaming pass, using one
shuffle. Conversations longer than ``part_turns`` turns are replayed and returned in parts.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barsignals.llm.batches import text_or_empty
from barsignals.llm.chat_template import render_messages

TURNS_PER_PART = 4_096

# Tie-break order for events with the same sequence number.
EVENT_KINDS = ("message", "regenerate", "delta", "edit", "delete")

_FORMATTED_SCHEMA = """conv_id long, part long, n_parts long, n_turns long, text string,
    loss_spans array<struct<start long, end long>>"""
_BATCH_CHARS = 2**22


class _Event(NamedTuple):
    """A logged event or, when ``kind`` is null, a part header with metadata about the preceding parts."""

    conv_id: int | None
    stretch: int
    kind: str | None
    turn: int | None
    message_id: str | None
    role: str | None
    text: str | None
    seq_hash: int | None
    part: int | None
    n_parts: int | None


def format_conversations(
    events_df: DataFrame, *, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Return ``n_parts``, ``n_turns``, ``text`` and ``loss_spans`` for each ``conv_id`` and zero-based ``part``.

    Concatenating the parts' texts in order gives the conversation in ``chat_template`` format. Loss
    spans cover only assistant text.

    A null text or role is treated as empty, and a message keeps its last known role. A null ``seq`` sorts
    first and a null ``turn`` last; null ids are treated as ordinary keys. Messages within a turn are ordered
    by role and text. Events are deduplicated, and those with a null or unknown kind are ignored.
    A delta or edit creates the message if it does not exist. Extra columns are ignored, and empty
    input produces no rows.
    """
    valid_events_df = events_df.where(F.col("kind").isin(*EVENT_KINDS)).select(
        F.col("conv_id").cast("long"),
        F.expr(f"coalesce(CAST(turn AS long), {2**63 - 1}) DIV {part_turns}").alias(
            "stretch"
        ),
        "kind",
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("turn"),
        F.col("message_id").cast("string"),
        F.make_valid_utf8("role").alias("role"),
        text_or_empty("text").alias("text"),
        F.xxhash64("seq").alias("seq_hash"),
        "seq",
    )
    schema = to_arrow_schema(StructType.fromDDL(_FORMATTED_SCHEMA))

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        events = (
            _Event(*values)
            for batch in batches
            for values in zip(*batch.to_pydict().values())
        )
        rows, buffered_chars = [], 0
        for (conv_id, _), part_events in groupby(
            events, lambda event: (event.conv_id, event.stretch)
        ):
            rows.append(
                {
                    "conv_id": conv_id,
                    **_replay_and_render(event for event, _ in groupby(part_events)),
                }
            )
            buffered_chars += len(rows[-1]["text"]) + 1
            if buffered_chars >= _BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    kind_order = F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind"))
    return (
        valid_events_df.unionByName(
            _build_part_headers(valid_events_df), allowMissingColumns=True
        )
        .repartition("conv_id", "stretch")
        .sortWithinPartitions(
            "conv_id",
            "stretch",
            "seq",
            "turn",
            kind_order,
            "message_id",
            "role",
            "text",
        )
        .select(*_Event._fields)
        .mapInArrow(format_partition, _FORMATTED_SCHEMA)
    )


def _build_part_headers(events_df: DataFrame) -> DataFrame:
    """Build part headers for multi-part conversations, each at the ``seq`` of the last regenerate in earlier parts."""
    part_window = Window.partitionBy("conv_id").orderBy("stretch")
    parts_df = events_df.groupBy("conv_id", "stretch").agg(
        F.expr("max(IF(kind = 'regenerate', seq, NULL)) AS seq")
    )
    return parts_df.select(
        "conv_id",
        "stretch",
        F.max("seq")
        .over(part_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("seq"),
        (F.row_number().over(part_window) - 1).cast("long").alias("part"),
        F.count("*").over(Window.partitionBy("conv_id")).alias("n_parts"),
    ).where("n_parts > 1")


def _replay_and_render(events: Iterable[_Event]) -> dict:
    """Replay one part's events and render the resulting messages."""
    messages: dict[tuple, tuple[str, list[str]]] = {}
    part, n_parts, last_turn = 0, 1, -math.inf
    for event in events:
        key = event.turn, event.message_id
        if event.kind is None:
            messages, part, n_parts = {}, event.part, event.n_parts
        elif event.kind == "delete":
            messages.pop(key, None)
        else:
            role, chunks = messages.get(key, ("", []))
            if event.turn >= last_turn:
                last_turn = event.turn
            elif event.kind == "regenerate":
                last_turn = event.turn
                messages = {
                    other_key: message
                    for other_key, message in messages.items()
                    if other_key[0] <= last_turn
                }
            if event.kind != "delta":
                chunks.clear()
            chunks.append(event.text)
            messages[key] = event.role or role, chunks

    sorted_messages = sorted(
        (turn, role, "".join(chunks)) for (turn, _), (role, chunks) in messages.items()
    )
    text, loss_spans = render_messages(
        ((role, text) for _, role, text in sorted_messages), opens=part == 0
    )
    return {
        "part": part,
        "n_parts": n_parts,
        "n_turns": len(sorted_messages),
        "text": text,
        "loss_spans": loss_spans,
    }
