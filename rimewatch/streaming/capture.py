"""Capture job: journals each message on the allowed topics exactly once, even if malformed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rimewatch.plans.capture import RUN_COUNTS, SignalProfile, journal_entries
from rimewatch.session import cached
from rimewatch.sources.folders import Folder
from rimewatch.sources.tables import AppendTable, KeyedTable
from rimewatch.streaming.runner import StreamConfig


def journal_table(folder: Folder) -> AppendTable:
    """Return the journal table, partitioned by event date so that duplicates share a partition."""
    return AppendTable(folder, partition_by=("event_date",))


def capture_counter_table(folder: Folder) -> KeyedTable:
    """Return the capture job's counter table, keyed by broker."""
    return KeyedTable(folder, keys=("broker_alias",))


@dataclass(frozen=True)
class Capture:
    """Writes frames to the journal and counts each as stored, duplicate or ignored."""

    profile: SignalProfile
    journal: AppendTable
    counters: KeyedTable

    def start(self, frames: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start writing a stream of frames to the journal."""
        return config.for_each_batch(frames, self.write_batch)

    def write_batch(self, frames: DataFrame, name: str) -> None:
        """Write one micro-batch of frames to the journal and update the counters."""
        with cached(journal_entries(frames, self.profile)) as entries:
            keys = ["raw_hash", "event_date"]
            inserted_df = self.journal.insert_unseen(
                entries, keys, ["id"], name, entries.count()
            )
            counts = self._counts(frames, inserted_df)
            self.counters.accumulate(counts, dict.fromkeys(RUN_COUNTS, F.sum), name)

    def _counts(self, frames: DataFrame, inserted_df: DataFrame) -> DataFrame:
        received_df = frames.select(
            "broker_alias", self.profile.allows(F.col("topic")).alias("is_kept")
        )
        journal_df = inserted_df.select(F.col("broker").alias("broker_alias"), "id")
        return (
            received_df.unionByName(journal_df, allowMissingColumns=True)
            .groupBy("broker_alias")
            .agg(
                F.count("id").alias("stored_count"),
                (F.count_if("is_kept") - F.count("id")).alias("duplicate_count"),
                F.count_if(~F.col("is_kept")).alias("ignored_count"),
            )
        )
