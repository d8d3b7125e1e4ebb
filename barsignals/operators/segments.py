"""Ordered windows over series that are too large for one task.

A window partitioned by ticker sends a ticker's whole history to one task, and one instrument
may hold a third of all rows. ``SegmentedWindow`` splits large series into similarly sized segments
and leaves small ones intact. Two kinds of window then run per segment, with exact results:

* bounded frames (``apply``) use rows replicated across segment boundaries;
* running aggregates (``running``, ``numbered``, ``ranked``) start from the totals of the
  preceding segments.

Boundaries follow the data distribution, not the calendar, so bursts and outages do not cause skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barsignals.sources.sizing import (
    is_small,
    estimate_input_bytes,
    repartition_if_small,
)

SEGMENT = "_segment"

SEGMENT_ROWS_SETTING = "spark.barsignals.segmentRows"
MIN_SEGMENT_ROWS = 20_000
MAX_SEGMENT_ROWS = 2_000_000
SEGMENTS_PER_CORE = 8
TYPICAL_ROW_BYTES = 16

# Segment size increases if the boundary count would exceed this, which caps every broadcast in this module.
MAX_CUTS = 65_536

# Sample enough rows to balance the segments and keep their overlap to about 5%.
MIN_SAMPLES_PER_SEGMENT = 32
MAX_SAMPLES_PER_SEGMENT = 256
ROWS_PER_SAMPLE = 64
SAMPLES_PER_OVERLAP_ROW = 20

_UNKNOWN_BYTES = 2**62
_MERGE_EXPRESSIONS = {
    "sum": "{here} + coalesce(_earlier, 0)",
    "min": "least({here}, _earlier)",
    "max": "greatest({here}, _earlier)",
}

WindowTransform = Callable[[DataFrame, WindowSpec], DataFrame]


class SegmentedWindow:
    """A window partitioned by ``keys`` and sorted by ``order`` that splits large series into segments.

    ``order`` holds SQL expressions, all ascending. ``before`` and ``after`` are the maximum preceding
    and following rows in a frame; if either is set, the order must be unique within a series. ``size``
    overrides the number of rows per segment, for rows that are much larger or costlier than bars.

    Computing the boundaries scans ``df`` once, so it should be cheap to evaluate. The boundaries are
    also valid for any superset of ``df`` and for any contiguous range of each series.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        before: int = 0,
        after: int = 0,
        size: int | None = None,
    ):
        self.keys = list(keys)
        sort_fields = ", ".join(
            f"{expr} AS term_{index}" for index, expr in enumerate(order)
        )
        self._place = f"({order[0]})" if len(order) == 1 else f"struct({sort_fields})"
        self._before, self._after = before, after
        self._cuts, self._most_cuts = self._choose_cuts(
            df, size or _get_target_segment_rows(df)
        )
        self._unit = [*keys, SEGMENT] if self.any_cut else self.keys
        self.window = Window.partitionBy(*self._unit).orderBy(*map(F.expr, order))

    @property
    def any_cut(self) -> bool:
        return self._most_cuts > 0

    def split(self, df: DataFrame) -> DataFrame:
        """Assign each row a ``SEGMENT``. Return ``df`` unchanged if it already has that column."""
        if SEGMENT in df.columns:
            return df
        if not self.any_cut:
            return df.selectExpr("*", f"0 AS {SEGMENT}")
        return self._distribute(self._locate(df).drop("_cuts"))

    def apply(
        self, df: DataFrame, transform: WindowTransform, *, keep_segment: bool = False
    ) -> DataFrame:
        """Apply ``transform(df, window)`` as if ``window`` spanned each full series.

        ``transform`` must preserve any extra columns it receives. With ``keep_segment``, the
        result can feed a running aggregate without another shuffle.
        """
        if not self.any_cut:
            unsegmented = repartition_if_small(df, *self.keys)
            return transform(
                self.split(unsegmented) if keep_segment else unsegmented, self.window
            )
        result = (
            transform(self._overlap(df), self.window)
            .filter(f"_home = {SEGMENT}")
            .drop("_home")
        )
        return result if keep_segment else result.drop(SEGMENT)

    def running(self, df: DataFrame, how: str, value: str, name: str) -> DataFrame:
        """Add the running ``sum``, ``min`` or ``max`` of ``value`` within each series.

        For ``sum``, ``value`` must be non-null.
        """
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        result = self.split(df).withColumn(
            name, F.expr(f"{how}({value})").over(running_window)
        )
        if self.any_cut:
            merge_expr = F.expr(_MERGE_EXPRESSIONS[how].format(here=name))
            result = self.attach(result, self._totals(df, how, value)).withColumn(
                name, merge_expr
            )
        return result.drop(SEGMENT, "_earlier", "_overall")

    def numbered(self, df: DataFrame, name: str, size: str | None = None) -> DataFrame:
        """Add a 1-based row number per series, and the series' row count in column ``size`` if given."""
        return self._counted(df, "row_number()", name, size)

    def ranked(self, df: DataFrame, name: str, size: str | None = None) -> DataFrame:
        """Like ``numbered``, but tied rows share a rank, as in SQL ``rank()``."""
        return self._counted(df, "rank()", name, size)

    def cut_series(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the series that span multiple segments."""
        return self._join(df, self._cuts.select(*self.keys), self.keys, "left_semi")

    def attach(self, segmented: DataFrame, per_segment: DataFrame) -> DataFrame:
        """Left join ``per_segment``, which has one row per segment of a split series; other rows get nulls."""
        return self._join(segmented, per_segment, self._unit, "left")

    def _counted(
        self, df: DataFrame, rank_function: str, name: str, size: str | None
    ) -> DataFrame:
        full_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        segment_columns = {name: F.expr(rank_function).over(self.window).cast("bigint")}
        series_columns = {name: F.expr(f"{name} + coalesce(_earlier, 0)")}
        if size:
            segment_columns[size] = F.expr("count(1)").over(full_window)
            series_columns[size] = F.expr(f"coalesce(_overall, {size})")
        result = self.split(df).withColumns(segment_columns)
        if self.any_cut:
            result = self.attach(result, self._totals(df, "sum", "1")).withColumns(
                series_columns
            )
        return result.drop(SEGMENT, "_earlier", "_overall")

    def _totals(self, df: DataFrame, how: str, value: str) -> DataFrame:
        """For each segment of a split series, aggregate preceding (``_earlier``) and all (``_overall``) segments."""
        segmented = (
            self.cut_series(df) if SEGMENT in df.columns else self._locate(df, "inner")
        )
        series_window = Window.partitionBy(*self.keys).orderBy(SEGMENT)
        preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = series_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        total = F.expr(f"{how}(_total)")
        return (
            segmented.groupBy(*self._unit)
            .agg(F.expr(f"{how}({value}) AS _total"))
            .select(
                *self._unit,
                total.over(preceding_window).alias("_earlier"),
                total.over(full_window).alias("_overall"),
            )
        )

    def _choose_cuts(
        self, df: DataFrame, size: int | None
    ) -> tuple[DataFrame | None, int]:
        """Return the sorted boundaries (``_cuts``) of each split series, and the maximum count per series."""
        while size:
            boundaries = self._cuts_every(
                df, max(size, 2 * (self._before + self._after))
            )
            boundary_table = boundaries.toArrow()
            counts = [
                len(series_boundaries) for series_boundaries in boundary_table["_cuts"]
            ]
            if not counts:
                break
            if sum(counts) <= MAX_CUTS:
                return df.sparkSession.createDataFrame(
                    boundary_table, boundaries.schema
                ), max(counts)
            size *= 4
        return None, 0

    def _cuts_every(self, df: DataFrame, size: int) -> DataFrame:
        """Use every n-th row of a small random sample as a segment boundary.

        Every sample is an input row, so going back ``before`` samples covers at least that many
        rows, however unevenly they are distributed. As in range partitioning, the sample only
        determines the boundaries; all rows are still processed.
        """
        samples_for_balance = min(
            max(size // ROWS_PER_SAMPLE, MIN_SAMPLES_PER_SEGMENT),
            MAX_SAMPLES_PER_SEGMENT,
        )
        samples_per_segment = min(
            size,
            max(
                samples_for_balance,
                SAMPLES_PER_OVERLAP_ROW * (self._before + self._after),
            ),
        )
        samples = df.selectExpr(*self.keys, f"{self._place} AS start").sample(
            samples_per_segment / size, seed=0
        )
        series_window = Window.partitionBy(*self.keys).orderBy("start")
        return (
            samples.select(
                "*",
                F.lag("start", self._before).over(series_window).alias("lead_in"),
                F.lead("start", max(self._after - 1, 0))
                .over(series_window)
                .alias("lead_out"),
                F.row_number().over(series_window).alias("_mark"),
            )
            .filter(f"_mark > 1 AND (_mark - 1) % {samples_per_segment} = 0")
            .limit(MAX_CUTS + 1)
            .groupBy(*self.keys)
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(start, lead_in, lead_out))) AS _cuts"
                )
            )
        )

    def _locate(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Add ``SEGMENT``, the number of boundaries at or before each row, using binary search."""
        segmented = self._join(df, self._cuts, self.keys, how).selectExpr(
            "*", f"0 AS {SEGMENT}"
        )
        for power in reversed(range(self._most_cuts.bit_length())):
            candidate = f"{SEGMENT} + {2**power}"
            boundary_reached = f"get(_cuts, {candidate} - 1).start <= {self._place}"
            segmented = segmented.withColumn(
                SEGMENT, F.expr(f"IF({boundary_reached}, {candidate}, {SEGMENT})")
            )
        return segmented

    def _overlap(self, df: DataFrame) -> DataFrame:
        """Like ``split``, but replicate rows near a boundary across it; ``_home`` is their original segment."""
        first_segment = last_segment = SEGMENT
        if self._after:
            overlaps_previous = (
                f"coalesce({self._place} <= get(_cuts, {SEGMENT} - 1).lead_out, true)"
            )
            first_segment = (
                f"IF({SEGMENT} > 0 AND {overlaps_previous}, {SEGMENT} - 1, {SEGMENT})"
            )
        if self._before:
            last_segment = f"IF({self._place} >= get(_cuts, {SEGMENT}).lead_in, {SEGMENT} + 1, {SEGMENT})"
        replicated = self._locate(df).selectExpr(
            *df.columns,
            f"{SEGMENT} AS _home",
            f"explode(sequence({first_segment}, {last_segment})) AS {SEGMENT}",
        )
        return self._distribute(replicated)

    def _distribute(self, segmented: DataFrame) -> DataFrame:
        # Repartition explicitly, or Spark would reuse an existing partitioning on the keys alone.
        return segmented.repartition(*self._unit)

    @staticmethod
    def _join(
        df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str
    ) -> DataFrame:
        """Broadcast join a lookup with at most one row per segment, using null-safe key equality."""
        key_aliases = {key: f"_series_{key}" for key in join_keys}
        condition = F.expr(
            " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
        )
        joined = df.join(
            F.broadcast(lookup.withColumnsRenamed(key_aliases)), condition, how
        )
        return joined.drop(*key_aliases.values())


def _get_target_segment_rows(df: DataFrame) -> int | None:
    """Return the target row count per segment, or ``None`` if the input is too small to be worth splitting."""
    spark = df.sparkSession
    configured_rows = spark.conf.get(SEGMENT_ROWS_SETTING, None)
    if configured_rows:
        return int(configured_rows)
    if is_small(df):
        return None
    input_bytes = estimate_input_bytes(df)
    total_rows = (
        df.count()
        if input_bytes >= _UNKNOWN_BYTES
        else input_bytes // TYPICAL_ROW_BYTES
    )
    rows_per_segment = total_rows // (
        spark.sparkContext.defaultParallelism * SEGMENTS_PER_CORE
    )
    return max(
        min(rows_per_segment, MAX_SEGMENT_ROWS),
        MIN_SEGMENT_ROWS,
        total_rows // MAX_CUTS,
    )
