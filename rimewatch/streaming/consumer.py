"""Consumer job: stores each envelope's reading exactly once and quarantines invalid records."""

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rimewatch.jobs.raw_table import insert_readings
from rimewatch.plans.messages import (
    LOG_ORDER,
    UNFIT_VALUE,
    accepted,
    dead_letters,
    validate_records,
)
from rimewatch.session import cached
from rimewatch.sources.folders import Folder
from rimewatch.sources.tables import AppendTable, KeyedTable
from rimewatch.streaming.runner import StreamConfig, writing

PARTITION_KEY = ("kafka_topic", "kafka_partition")
DEAD_LETTER_KEY = ("source_topic", "source_partition", "source_offset", "appended_at")

LOAD_COUNTS = (
    "consumed_count",
    "inserted_count",
    "duplicate_count",
    "dead_letter_count",
)
# Histogram counters and their upper bounds in seconds. A record's latency is that of its batch.
LATENCY_BUCKETS = {
    f"within_{round(1000 * seconds)}_ms_count": seconds
    for seconds in (0.25, 0.5, 1, 2.5, 5, 10, 30, 60, 300, 1800)
}


def load_counter_table(folder: Folder) -> KeyedTable:
    """Return the consumer's counter table, keyed by topic and partition."""
    return KeyedTable(folder, keys=PARTITION_KEY)


@dataclass(frozen=True)
class Consumer:
    """Loads log records and counts each as inserted, duplicate or dead letter.

    Set ``trust_hashes`` if the bridge is the log's only producer: each batch is then deduplicated
    against its own date partitions instead of the hash column of the whole raw table.
    """

    raw: AppendTable
    quarantine: AppendTable
    counters: KeyedTable
    trust_hashes: bool = False

    def start(self, records: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start consuming a stream of log records."""
        return config.for_each_batch(records, self.write_batch)

    def write_batch(self, records: DataFrame, name: str) -> None:
        """Insert a micro-batch's valid records, quarantine the rest and update the counters."""
        start_time = time.monotonic()
        with cached(validate_records(records)) as validated_df:
            row_count = validated_df.count()
            with writing(name):
                inserted_df = insert_readings(
                    self.raw,
                    accepted(validated_df),
                    LOG_ORDER,
                    name,
                    row_count,
                    self.trust_hashes,
                )
                _quarantine_dead_letters(validated_df, self.quarantine, name, row_count)
                counts = _aggregate_load_counts(
                    validated_df, inserted_df, time.monotonic() - start_time
                )
                aggregates = {
                    column: F.sum
                    for column in counts.columns
                    if column.endswith("_count")
                }
                self.counters.accumulate(
                    counts, {**aggregates, "last_appended_at": F.max}, name
                )

    def load_counts(self) -> DataFrame:
        """Return record counts by outcome for each partition, omitting monitoring-only counters."""
        return self.counters.read().select(
            *PARTITION_KEY, *LOAD_COUNTS, "last_appended_at"
        )


def start_validation(
    records: DataFrame, quarantine: AppendTable, config: StreamConfig
) -> StreamingQuery:
    """Start a query that writes only dead letters, to validate a log without loading it."""

    def write_batch(batch_df: DataFrame, name: str) -> None:
        _quarantine_dead_letters(validate_records(batch_df), quarantine, name)

    return config.for_each_batch(records, write_batch)


def _quarantine_dead_letters(
    validated_df: DataFrame,
    quarantine: AppendTable,
    name: str,
    row_count: int | None = None,
) -> None:
    quarantine.insert_unseen(
        dead_letters(validated_df), DEAD_LETTER_KEY, ["detail"], name, row_count
    )


def _aggregate_load_counts(
    validated_df: DataFrame, inserted_df: DataFrame, seconds: float
) -> DataFrame:
    consumed = F.count("appended_at")
    inserted = F.count("loaded_at")
    rejected = F.count("reject_reason")
    type_errors = F.count_if(F.col("reject_reason") == UNFIT_VALUE)
    return (
        validated_df.select(*PARTITION_KEY, "appended_at", "reject_reason")
        .unionByName(
            inserted_df.select(*PARTITION_KEY, "loaded_at"), allowMissingColumns=True
        )
        .groupBy(*PARTITION_KEY)
        .agg(
            consumed.alias("consumed_count"),
            inserted.alias("inserted_count"),
            (consumed - inserted - rejected).alias("duplicate_count"),
            rejected.alias("dead_letter_count"),
            F.max("appended_at").alias("last_appended_at"),
            type_errors.alias("type_violation_count"),
            (rejected - type_errors).alias("validation_count"),
            *(
                (consumed * int(seconds <= bound)).alias(name)
                for name, bound in LATENCY_BUCKETS.items()
            ),
        )
    )
