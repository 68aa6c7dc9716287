"""End-to-end pipeline from raw frames to confirmed excursions in a single streaming query."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rimewatch.jobs.episode_table import EpisodeUpdate, episode_table, plan_update
from rimewatch.jobs.raw_table import insert_readings, raw_table
from rimewatch.plans.messages import accepted, frame_readings, rejected_frames
from rimewatch.session import cached, materialize
from rimewatch.sources.folders import Folder
from rimewatch.sources.tables import AppendTable, KeyedTable
from rimewatch.streaming.runner import StreamConfig


@dataclass(frozen=True)
class QualityAlertPath:
    """Validates, deduplicates and applies rules to machine frames, with no intermediate log."""

    rules: DataFrame
    raw: AppendTable
    rejects: AppendTable
    episodes: KeyedTable
    alerts: KeyedTable

    @classmethod
    def under(cls, folder: Folder, rules: DataFrame) -> "QualityAlertPath":
        """Create the pipeline with its four tables under ``folder``."""
        return cls(
            rules,
            raw_table(folder / "raw"),
            AppendTable(folder / "rejects"),
            episode_table(folder / "episodes"),
            episode_table(folder / "alerts"),
        )

    def start(self, frames: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start processing a stream of frames."""
        return config.for_each_batch(frames, self.write_batch)

    def write_batch(self, frames: DataFrame, name: str) -> None:
        """Store one micro-batch of frames and update the affected episodes and alerts."""
        with cached(frame_readings(frames)) as validated_df:
            self.rejects.append(rejected_frames(validated_df), name)
            row_count = validated_df.count()
            inserted_df = insert_readings(
                self.raw,
                accepted(validated_df),
                ["source_event_id"],
                name,
                row_count,
                trust_hashes=True,
            )
        plan = plan_update(self.episodes, self.raw.read(), inserted_df, self.rules)
        update = EpisodeUpdate(plan.outdated, materialize(plan.current))
        # Write episodes last: a retry plans from them and must see the same state as this attempt.
        update.where(F.col("is_confirmed")).apply(self.alerts, name)
        update.apply(self.episodes, name)
