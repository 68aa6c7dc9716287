"""Ingest transport logger events and track the temperature exposure of batches in transit."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rimewatch.jobs.raw_table import with_event_date
from rimewatch.plans.loggers import (
    TRANSPORT_TOPICS,
    validate_logger_frames,
    transit_exposure,
)
from rimewatch.plans.messages import accepted, rejected_frames
from rimewatch.plans.products import in_transit
from rimewatch.session import cached
from rimewatch.sources.folders import Folder
from rimewatch.sources.tables import AppendTable, KeyedTable
from rimewatch.streaming.runner import StreamConfig


def exposure_table(folder: Folder) -> KeyedTable:
    """Return the transit exposure table, keyed by product batch."""
    return KeyedTable(folder, keys=("batch_id",))


@dataclass(frozen=True)
class LoggerSubscriber:
    """Stores valid, deduplicated events for registered product batches and rejects other frames.

    The registry is reloaded every micro-batch, since product batches are added as the stream runs.
    """

    read_batches: Callable[[], DataFrame]
    events: AppendTable
    rejects: AppendTable

    @classmethod
    def under(
        cls, folder: Folder, read_batches: Callable[[], DataFrame]
    ) -> "LoggerSubscriber":
        """Create a subscriber with its events and rejects tables under ``folder``."""
        events = AppendTable(folder / "events", partition_by=("event_date",))
        return cls(read_batches, events, AppendTable(folder / "rejects"))

    def start(self, frames: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start ingesting logger events from a stream of frames."""
        return config.for_each_batch(_filter_logger_frames(frames), self.write_batch)

    def write_batch(self, frames: DataFrame, name: str) -> DataFrame:
        """Store one micro-batch of frames and return the newly inserted events."""
        with cached(
            validate_logger_frames(frames, self.read_batches())
        ) as validated_df:
            self.rejects.append(rejected_frames(validated_df), name)
            events = with_event_date(accepted(validated_df).drop("reject_reason"))
            return self.events.insert_unseen(
                events,
                ["raw_hash", "event_date"],
                ["frame_id"],
                name,
                validated_df.count(),
            )


@dataclass(frozen=True)
class TransitMonitor:
    """Runs the subscriber and aggregates its new events into the exposure of batches in transit."""

    subscriber: LoggerSubscriber
    read_products: Callable[[], DataFrame]
    exposure: KeyedTable

    def start(self, frames: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start tracking transit exposure from a stream of frames."""
        return config.for_each_batch(_filter_logger_frames(frames), self.write_batch)

    def write_batch(self, frames: DataFrame, name: str) -> None:
        """Store one micro-batch of frames and update the exposure of affected product batches."""
        new_events = self.subscriber.write_batch(frames, name)
        in_transit_df = in_transit(self.subscriber.read_batches(), self.read_products())
        last_event_cols = (
            "product_code",
            "last_event_time",
            "last_temperature_c",
            "last_raw_hash",
        )
        aggregates = {
            **dict.fromkeys(("event_count", "too_cold_count", "too_hot_count"), F.sum),
            "first_breach_at": F.min,
            **dict.fromkeys(last_event_cols, _latest_event_value),
        }
        self.exposure.accumulate(
            transit_exposure(new_events, in_transit_df), aggregates, name
        )


def _filter_logger_frames(frames: DataFrame) -> DataFrame:
    return frames.where(F.col("topic").startswith(TRANSPORT_TOPICS))


def _latest_event_value(column: str) -> Column:
    return F.max_by(column, F.struct("last_event_time", "last_raw_hash"))
