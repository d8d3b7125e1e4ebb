"""Recursive exponential moving averages (EMAs) over series of any length.

The recurrence is linear, so the EMA at the end of a segment is ``fade * initial_ema + gain``,
where ``fade`` is the decay factor and ``gain`` is the weighted sum of the segment's values. Spark
aggregates both coefficients per segment, then a prefix scan finds each segment's initial EMA.
Segments can then be smoothed independently while still reflecting the full history.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsignals.operators.segments import SEGMENT, SegmentedWindow


def with_exponential_averages(
    df: DataFrame, segments: SegmentedWindow, value: str, periods: Sequence[int]
) -> DataFrame:
    """Add ``ema_<n>`` of the double column ``value`` for each period ``n``.

    Each EMA is seeded with the first value of its series and uses a smoothing factor of ``2 / (n + 1)``.
    All columns of ``df`` are serialized to Python, so keep the input narrow.
    """
    spans = {f"ema_{period}": period for period in periods}
    passthrough_columns = [column for column in df.columns if column != SEGMENT]
    numbered = segments.split(df).withColumn(
        "_step", F.row_number().over(segments.window)
    )
    input_exprs = dict.fromkeys(spans, value)
    if segments.any_cut:
        numbered = segments.attach(
            numbered, _compute_initial_averages(segments, numbered, value, spans)
        )
        for column, period in spans.items():
            updated_ema = f"{column} + ({value} - {column}) * 2 / {period + 1}"
            input_exprs[column] = (
                f"IF(_step = 1, coalesce({updated_ema}, {value}), {value})"
            )
    ema_inputs = numbered.selectExpr(
        *passthrough_columns,
        "_step = 1 AS _restart",
        *(f"{expr} AS {column}" for column, expr in input_exprs.items()),
    )

    def compute_emas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_row = None
        for batch in batches:
            pdf = pd.concat([last_row, batch], ignore_index=True)
            by_segment = pdf.groupby(pdf["_restart"].cumsum().to_numpy())
            for column, period in spans.items():
                pdf[column] = (
                    by_segment[column].ewm(span=period, adjust=False).mean().to_numpy()
                )
            last_row = pdf.tail(1)
            yield pdf.tail(len(batch))

    # The row_number window above leaves each segment's rows contiguous and sorted.
    return ema_inputs.mapInPandas(compute_emas, ema_inputs.schema).drop("_restart")


def _compute_initial_averages(
    segments: SegmentedWindow, numbered: DataFrame, value: str, spans: dict[str, int]
) -> DataFrame:
    """Return the previous segment's final EMAs for every segment after the first in a split series."""
    full_window = segments.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_size = segments.cut_series(numbered).withColumn(
        "_size", F.expr("count(1)").over(full_window)
    )
    coefficients = with_size.groupBy(*segments.keys, SEGMENT).agg(
        F.expr(f"min_by({value}, _step) AS _first"),
        *(
            F.expr(
                f"""struct(pow(1 - 2 / {period + 1}, count(1)) AS fade,
                           sum({value} * 2 / {period + 1} * pow(1 - 2 / {period + 1}, _size - _step)) AS gain)"""
            ).alias(column)
            for column, period in spans.items()
        ),
    )
    segment_keys = [*segments.keys, SEGMENT]

    def propagate_emas(table: pa.Table) -> pa.Table:
        """Compute initial EMAs in one pass over a series' segments (at most ``MAX_CUTS + 1``)."""
        table = table.sort_by(SEGMENT)
        initial_emas = table.select(segment_keys).slice(1)
        first_value = table["_first"][0].as_py()
        for column in spans:
            steps = table[column].to_pylist()
            emas = accumulate(
                steps,
                lambda ema, step: step["fade"] * ema + step["gain"],
                initial=first_value,
            )
            initial_emas = initial_emas.append_column(
                column, pa.array(list(emas)[1:-1], pa.float64())
            )
        return initial_emas

    schema = coefficients.selectExpr(
        *segment_keys, *(f"{column}.gain AS {column}" for column in spans)
    ).schema
    return coefficients.groupBy(*segments.keys).applyInArrow(
        propagate_emas, schema.toNullable()
    )
