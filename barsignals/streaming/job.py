"""Base class for streaming jobs: checkpointing, job-owned tables and exactly-once batch processing.

After a restart, Spark replays the unfinished batch with the same batch ID. Each table records its
last committed batch ID, so a job writes its tables sequentially and a replay performs only
the remaining writes.

Spark's state store is used for simple aggregations, where partial aggregation reduces a hot key before
the shuffle. Other stateful operators send all rows for a key to one task. Any other state is therefore
stored in tables, and each batch runs as a regular Spark job that can split a hot ticker across tasks.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barsignals.sources.periods import Partitioning
from barsignals.sources.scratch import scratch_scope
from barsignals.sources.table import Table
from barsignals.sources.warehouse import Warehouse


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``streams/<name>`` in a warehouse."""

    output_mode = "append"

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.folder = f"{warehouse.root}/streams/{name}"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before its micro-batches are passed to ``apply``."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that processes available data and stops, or triggers at an interval such as ``"1 minute"``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_and_tidy)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def drain(self, stream: DataFrame) -> None:
        """Process all available data and block until the query terminates."""
        self.start(stream).awaitTermination()

    def table(
        self,
        name: str,
        ddl: str,
        key: tuple[str, ...],
        partitioning: Partitioning | None = None,
    ) -> Table:
        return Table(
            self.warehouse.spark, f"{self.folder}/{name}", ddl, key, partitioning
        )

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply(batch_df, batch_id)
