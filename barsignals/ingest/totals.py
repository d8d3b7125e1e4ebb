"""Per-ticker aggregates of the stored bars, persisted so that loads avoid scanning the full history.

The totals record the revision of the bars table they were computed from. If an interrupted job or
another writer leaves them stale, they are recomputed from the bars.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.sources.inputs import Inputs
from barsignals.sources.warehouse import Warehouse


def compute_totals(bars: DataFrame, adds_a_row: str = "true") -> DataFrame:
    """Aggregate bars, valid or not, per ticker: ``watermark``, ``stored_bars``, ``last_ingested_at``, ``highest_id``."""
    return bars.groupBy("ticker_id").agg(
        F.expr("max(fetched_at) AS watermark"),
        F.expr(f"count_if({adds_a_row}) AS stored_bars"),
        F.expr("max(ingested_at) AS last_ingested_at"),
        F.expr("max(id) AS highest_id"),
    )


def read_totals(inputs: Inputs, warehouse_path: str | None) -> DataFrame:
    """Return totals for the warehouse's bars, falling back to the data folder's bars. Nothing is written."""
    warehouse = Warehouse(inputs.spark, warehouse_path) if warehouse_path else None
    if not (warehouse and warehouse.stored_bars.exists()):
        return compute_totals(inputs.raw_prices)
    if warehouse.bar_totals.last_batch() != warehouse.stored_bars.revision():
        return compute_totals(warehouse.stored_bars.read())
    return warehouse.bar_totals.read()


def get_or_refresh_totals(warehouse: Warehouse) -> DataFrame:
    """Return the warehouse's totals table, refreshing it first if it is stale."""
    revision = warehouse.stored_bars.revision()
    if warehouse.bar_totals.last_batch() != revision:
        warehouse.bar_totals.overwrite(
            compute_totals(warehouse.stored_bars.read()), revision
        )
    return warehouse.bar_totals.read()


def update_totals(
    warehouse: Warehouse, previous_totals: DataFrame, batch_totals: DataFrame
) -> None:
    """Merge the totals of a newly written batch into ``previous_totals`` and save the result."""
    merged = (
        previous_totals.union(batch_totals)
        .groupBy("ticker_id")
        .agg(
            F.expr("sum(stored_bars) AS stored_bars"),
            *(
                F.max(name).alias(name)
                for name in ("watermark", "last_ingested_at", "highest_id")
            ),
        )
    )
    warehouse.bar_totals.overwrite(merged, warehouse.stored_bars.revision())
