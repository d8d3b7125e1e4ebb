"""Reconcile the stream of provider calls with the stream of feed rows they delivered."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions.clock import timestamp_literal, shift_timestamp
from barsignals.operators.joins import join_dimension
from barsignals.sources.periods import by_day
from barsignals.sources.scratch import materialize
from barsignals.sources.warehouse import Warehouse
from barsignals.streaming.job import StreamJob

GRACE_PERIOD = timedelta(minutes=10)


def stream_calls_and_arrivals(
    calls: DataFrame, feed: DataFrame, since: datetime
) -> DataFrame:
    """Union the successful calls that finished at or after ``since`` with all feed arrivals."""
    successful_calls = calls.filter("error IS NULL").filter(
        F.expr("finished_at") >= timestamp_literal(since)
    )
    arrivals = feed.selectExpr("call_id", "feed_id", "received_at")
    return successful_calls.selectExpr("call_id", "symbol", "finished_at").unionByName(
        arrivals, allowMissingColumns=True
    )


class DeliveryMonitor(StreamJob):
    """Maintains ``matches``: per successful call, the rows received within ``GRACE_PERIOD`` of its completion.

    Consumes ``stream_calls_and_arrivals``. A stream-stream outer join would delay the latest calls
    and drop rows when one stream lags. Instead, both sides are persisted, and the calls affected
    by a batch are matched again, reading only the relevant time range of each table.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "delivery_watch")
        call_ddl = "call_id BIGINT, symbol STRING, finished_at TIMESTAMP"
        arrival_ddl = "call_id BIGINT, feed_id BIGINT, received_at TIMESTAMP"
        outcome_ddl = (
            "rows_on_time BIGINT, first_received_at TIMESTAMP, overdue BOOLEAN"
        )
        call_key = ("finished_at", "call_id")
        self.calls = self.table("calls", call_ddl, call_key, by_day("finished_at"))
        self.arrivals = self.table(
            "arrivals", arrival_ddl, ("received_at", "feed_id"), by_day("received_at")
        )
        self.matches = self.table(
            "matches", f"{call_ddl}, {outcome_ddl}", call_key, by_day("finished_at")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.calls.append(batch_df.filter("finished_at IS NOT NULL"), batch_id)
        self.arrivals.append(batch_df.filter("received_at IS NOT NULL"), batch_id)

        event_times = batch_df.selectExpr(
            "coalesce(finished_at, received_at) AS finished_at"
        )
        candidate_calls = self.calls.read_near(event_times, before=GRACE_PERIOD)
        affected_calls = materialize(
            candidate_calls.join(
                batch_df.select("call_id").distinct(), "call_id", "left_semi"
            )
        )
        arrivals = self.arrivals.read_near(
            affected_calls.selectExpr("finished_at AS received_at"), after=GRACE_PERIOD
        )
        self.matches.upsert(
            materialize(_match_calls_to_arrivals(affected_calls, arrivals)), batch_id
        )


def _match_calls_to_arrivals(calls: DataFrame, arrivals: DataFrame) -> DataFrame:
    deliveries = arrivals.groupBy("call_id", "received_at").agg(
        F.expr("count(DISTINCT feed_id) AS landed")
    )
    on_time_stats = (
        join_dimension(deliveries, calls, "call_id", spread_by="received_at")
        .filter(
            F.expr("received_at").between(
                F.expr("finished_at"), shift_timestamp("finished_at", GRACE_PERIOD)
            )
        )
        .groupBy("call_id")
        .agg(
            F.expr("sum(landed) AS landed"),
            F.expr("min(received_at) AS first_received_at"),
        )
    )
    matched = calls.join(on_time_stats, "call_id", "left")
    return matched.selectExpr(
        "*", "coalesce(landed, 0) AS rows_on_time", "landed IS NULL AS overdue"
    )
