"""Exactly-once dispatch of logged alerts to the outbox."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions.clock import timestamp_literal
from barsignals.operators.joins import join_dimension
from barsignals.sources.scratch import materialize
from barsignals.sources.warehouse import Warehouse

# Log rows that share this key are duplicates of the same alert.
ALERT_DEDUP_KEY = ("ticker_id", "alert_type", "triggered_at")


def dispatch_alerts(warehouse: Warehouse, run_at: datetime) -> DataFrame:
    """Send pending alerts and return the log with each row's ``outcome``: ``earlier``, ``sent`` or ``duplicate``.

    Each alert is sent under its lowest id, unless one of its rows was already notified. The outbox is
    written first and skips existing ids, so a run that fails before updating the log is safe to retry.
    """
    history = warehouse.alert_history
    id_to_send = F.expr("IF(bool_or(notified), NULL, min(alert_id)) AS sent_id")
    unique_alerts = history.read().groupBy(*ALERT_DEDUP_KEY).agg(id_to_send)
    updates = materialize(
        join_dimension(
            history.read().filter("NOT notified"),
            unique_alerts,
            ALERT_DEDUP_KEY,
            spread_by="alert_id",
        ).withColumns(
            {
                "outcome": F.expr("IF(alert_id = sent_id, 'sent', 'duplicate')"),
                "notified": F.lit(True),
                "notified_at": timestamp_literal(run_at),
            }
        )
    )
    warehouse.outbox.insert_missing(updates.filter("outcome = 'sent'"))
    history.upsert(updates)
    return (
        history.read()
        .join(updates.select("alert_id", "outcome"), "alert_id", "left")
        .fillna({"outcome": "earlier"})
    )
