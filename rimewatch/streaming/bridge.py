"""Bridge job: validates machine frames and publishes them to the log as hashed envelopes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rimewatch.plans.messages import (
    FRAME_COUNTS,
    PRODUCTION_TOPICS,
    envelopes,
    hourly_frame_counts,
    reject_rate,
    validate_frames,
)
from rimewatch.session import cached
from rimewatch.sources.folders import Folder
from rimewatch.sources.logs import FolderLog, KafkaLog
from rimewatch.sources.tables import KeyedTable
from rimewatch.streaming.runner import StreamConfig, writing

_COUNTER_MERGE_AGGREGATES = {
    **dict.fromkeys(FRAME_COUNTS, F.sum),
    "reject_rate_pct": lambda _: reject_rate(
        F.sum("received_count"), F.sum("published_count")
    ),
    "last_published_at": F.max,
}


def frame_counter_table(folder: Folder) -> KeyedTable:
    """Return the bridge's counter table, keyed by broker and hour."""
    return KeyedTable(
        folder, keys=("broker_alias", "hour_start"), dated_by="hour_start"
    )


@dataclass(frozen=True)
class Bridge:
    """Publishes every valid frame, including redeliveries, and counts all received frames."""

    log: KafkaLog | FolderLog
    counters: KeyedTable
    topic_prefix: str = PRODUCTION_TOPICS

    def start(self, frames: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start publishing a stream of frames to the log."""
        return config.for_each_batch(frames, self.write_batch)

    def write_batch(self, frames: DataFrame, name: str) -> None:
        """Publish one micro-batch of frames and update the counters."""
        with cached(
            validate_frames(frames, self.topic_prefix)
        ) as validated_df, writing(name):
            self.log.append(envelopes(validated_df), name)
            self.counters.accumulate(
                hourly_frame_counts(validated_df), _COUNTER_MERGE_AGGREGATES, name
            )


def start_frame_counters(
    frames: DataFrame,
    counters: KeyedTable,
    config: StreamConfig,
    topic_prefix: str = PRODUCTION_TOPICS,
) -> StreamingQuery:
    """Start a counters-only query to monitor a broker whose frames are bridged elsewhere."""
    return config.keep_current(
        hourly_frame_counts(validate_frames(frames, topic_prefix)), counters
    )
