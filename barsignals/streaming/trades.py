"""Aggregate a stream of trades into OHLCV bars."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions.clock import HOUR, interval_start, shift_timestamp
from barsignals.market.resampling import IS_VALID_TRADE, TRADE_COLUMNS
from barsignals.sources.periods import by_day
from barsignals.sources.scratch import materialize
from barsignals.sources.warehouse import Warehouse
from barsignals.streaming.job import StreamJob

_ARRIVAL_SCHEMA = "trade_id BIGINT, received_at TIMESTAMP"
_TRADE_SCHEMA = f"{_ARRIVAL_SCHEMA}, symbol STRING, traded_at TIMESTAMP, price DECIMAL(12, 4), shares BIGINT"
_BAR_SCHEMA = """
    symbol STRING, fetched_at TIMESTAMP, open DECIMAL(12, 4), high DECIMAL(12, 4), low DECIMAL(12, 4),
    close DECIMAL(12, 4), volume BIGINT, trades BIGINT,
    first_trade STRUCT<traded_at: TIMESTAMP, trade_id: BIGINT>,
    last_trade STRUCT<traded_at: TIMESTAMP, trade_id: BIGINT>"""


class LiveBars(StreamJob):
    """Maintains ``bars`` by merging in each batch's trades.

    A trade that arrives more than ``lateness`` after its bar ends goes to ``too_late`` instead.
    Lateness is computed from the trade's own ``traded_at`` and ``received_at``. A watermark depends
    on previously read rows, so using one would make the bars depend on batch boundaries.

    A duplicate trade has the same arrival time as the original, so deduplication reads only the
    batch's time range of ``seen``. Only bars with new trades are rewritten.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        interval: timedelta = HOUR,
        lateness: timedelta = HOUR,
    ):
        super().__init__(warehouse, "live_bars")
        self.interval, self.lateness = interval, lateness
        self.bars = self.table(
            "bars", _BAR_SCHEMA, ("symbol", "fetched_at"), by_day("fetched_at")
        )
        self.too_late = self.table("too_late", _TRADE_SCHEMA, ("trade_id",))
        self.seen = self.table(
            "seen", _ARRIVAL_SCHEMA, ("received_at", "trade_id"), by_day("received_at")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(IS_VALID_TRADE).selectExpr(*TRADE_COLUMNS, "received_at")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_trades = materialize(
            batch_df.distinct().join(
                self.seen.read_near(batch_df), list(self.seen.key), "left_anti"
            )
        )
        trades = new_trades.withColumn(
            "fetched_at", interval_start("traded_at", self.interval)
        )
        is_on_time = F.expr("received_at") <= shift_timestamp(
            "fetched_at", self.interval + self.lateness
        )
        self.too_late.append(trades.filter(~is_on_time), batch_id)

        partial_bars = materialize(
            _merge_partial_bars(_trades_to_partial_bars(trades.filter(is_on_time)))
        )
        existing_bars = self.bars.read_near(partial_bars).join(
            partial_bars, list(self.bars.key), "left_semi"
        )
        self.bars.upsert(
            _merge_partial_bars(partial_bars.unionByName(existing_bars)), batch_id
        )
        self.seen.append(trades, batch_id)


def _trades_to_partial_bars(trades: DataFrame) -> DataFrame:
    return trades.selectExpr(
        "symbol",
        "fetched_at",
        *(f"price AS {name}" for name in ("open", "high", "low", "close")),
        "shares AS volume",
        "1L AS trades",
        *(
            f"struct(traded_at, trade_id) AS {name}"
            for name in ("first_trade", "last_trade")
        ),
    )


def _merge_partial_bars(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol", "fetched_at").agg(
        F.expr("min_by(open, first_trade) AS open"),
        F.expr("max(high) AS high"),
        F.expr("min(low) AS low"),
        F.expr("max_by(close, last_trade) AS close"),
        F.expr("sum(volume) AS volume"),
        F.expr("sum(trades) AS trades"),
        F.expr("min(first_trade) AS first_trade"),
        F.expr("max(last_trade) AS last_trade"),
    )
