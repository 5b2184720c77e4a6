"""Run streaming jobs that update warehouse tables in micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from faultlake.storage.scratch import scratch_scope
from faultlake.warehouse import Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its ``foreachBatch`` handler.

    On restart, Spark replays the uncommitted micro-batch with the same batch ID, so ``apply``
    must be idempotent.
    """

    name: str
    warehouse: Warehouse
    rows: DataFrame
    apply: Callable[[DataFrame, int], None]
    output_mode: str = "append"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without a trigger ``interval``, use ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.rows.writeStream.outputMode(self.output_mode).trigger(**trigger)
        checkpoint = f"{self.warehouse.checkpoints}/{self.name}"
        return (
            writer.option("checkpointLocation", checkpoint)
            .foreachBatch(self._run)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start().awaitTermination()

    def _run(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.warehouse.spark):
            self.apply(batch_df, batch_id)
