"""Run streaming queries that write their micro-batches through ``foreachBatch``.

Spark commits a micro-batch only after its handler returns, and replays an uncommitted batch on
restart. Handlers tag every write with the batch name so that tables can skip batches they have
already stored. These idempotent writes give exactly-once results.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rimewatch.sources.folders import Folder
from rimewatch.sources.tables import KeyedTable

# Local property that Spark sets for the running batch. The query ID is stored in the checkpoint,
# so it is stable across restarts, and batch names from different checkpoints cannot collide.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


class BatchNotWritten(OSError):
    """A micro-batch was read, but could not be published or stored."""


@contextmanager
def writing(batch_name: str) -> Iterator[None]:
    """Wrap errors in ``BatchNotWritten`` so monitors can distinguish write from read failures."""
    try:
        yield
    except Exception as error:
        raise BatchNotWritten(f"batch {batch_name}: {error}") from error


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval`` such as "10 seconds", the query processes all available data and stops.
    """

    checkpoint: Folder
    interval: str | None = None

    def for_each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start the query, calling ``handler`` with each micro-batch and its stable batch name."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                _QUERY_ID_PROPERTY
            )
            if query_id is None:
                raise RuntimeError(
                    "micro-batches need PySpark's pinned thread mode, its default"
                )
            handler(batch_df, f"{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(mode)
            .option("checkpointLocation", self.checkpoint.path)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def keep_current(self, agg_df: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Upsert the updated rows of a streaming aggregation into ``table``.

        There is no watermark, so late data is never dropped. A replayed batch is rewritten rather
        than skipped: its rows are totals, and Spark must recompute them to restore its state.
        """
        return self.for_each_batch(
            agg_df, lambda batch_df, _: table.upsert(batch_df), "update"
        )
