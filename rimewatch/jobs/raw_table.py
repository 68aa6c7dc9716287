"""The raw table and the batch jobs that load it: journal load and dead-letter replay."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rimewatch.functions.times import utc_date
from rimewatch.operators.joins import anti_join
from rimewatch.operators.rows import first_per_key
from rimewatch.plans.messages import (
    LOG_ORDER,
    NO_MACHINE_SIGNAL,
    READING_COLUMNS,
    UNFIT_VALUE,
    accepted,
    journal_readings,
)
from rimewatch.plans.repairs import repair_dead_letters
from rimewatch.session import cached, materialize
from rimewatch.sources.catalog import SCHEMAS, read_path
from rimewatch.sources.folders import Folder
from rimewatch.sources.tables import AppendTable, VersionedTable, generate_change_name

# Types of the log position columns, which are null for readings that did not come from the log.
_LOG_POSITION_TYPES = dict(
    zip(LOG_ORDER, ("timestamp", "string", "int", "bigint"), strict=True)
)


@dataclass(frozen=True)
class JournalLoad:
    """Result of a journal load: the inserted rows and row counts by outcome."""

    inserted: DataFrame
    inserted_count: int
    duplicate_count: int
    ignored_count: int
    rejected_count: int


def with_event_date(readings: DataFrame) -> DataFrame:
    """Add the ``event_date`` partition column."""
    return readings.withColumn("event_date", utc_date("event_time"))


def raw_table(folder: Folder, history: DataFrame | None = None) -> AppendTable:
    """Return the raw table in a folder, optionally extending a history stored elsewhere."""
    dated_history = None if history is None else with_event_date(history)
    return AppendTable(folder, ("event_date",), dated_history, unique_key="raw_hash")


def repair_table(raw: AppendTable) -> AppendTable:
    """Return the audit table of repairs applied to replayed readings, by ``raw_hash``."""
    return AppendTable(raw.folder / "_audit" / "repairs")


def dated_readings(folder: Folder) -> DataFrame:
    """Read a raw table, or any Parquet table of readings, with an ``event_date`` column."""
    raw = raw_table(folder)
    if raw.has_loads():
        columns = StructType.fromDDL(SCHEMAS["sensor_readings"]).names
        return raw.read().select(*columns, "event_date")
    return with_event_date(read_path(folder.spark, folder.path, "sensor_readings"))


def insert_readings(
    raw: AppendTable,
    readings: DataFrame,
    order_by: Sequence[str],
    name: str,
    row_bound: int,
    trust_hashes: bool = False,
) -> DataFrame:
    """Insert the first reading for each new hash, adding ``loaded_at``, and return those rows.

    ``trust_hashes`` assumes that equal hashes have equal event times, as when both derive from the
    message bytes. The duplicate check then scans only the reading's date, not the whole table.
    """
    keys = ["raw_hash", "event_date"] if trust_hashes else ["raw_hash"]
    return raw.insert_unseen(
        _with_load_metadata(readings), keys, order_by, name, row_bound
    )


def load_journal(
    journal: DataFrame, raw: AppendTable, rejects: VersionedTable
) -> JournalLoad:
    """Insert the journal's new machine signals into the raw table.

    Rows whose hash is already stored count as duplicates and are not parsed. Of the rest, rows that
    are not machine signals are ignored, and rows with an invalid value are written to ``rejects``.
    """
    row_count = journal.count()
    with cached(
        journal_readings(_filter_new_rows(journal, raw, row_count))
    ) as readings:
        counts = dict(readings.groupBy("reject_reason").count().collect())
        invalid_readings = readings.where(F.col("reject_reason") == UNFIT_VALUE)
        rejects.replace(
            invalid_readings.select(
                "source_event_id", "raw_hash", "payload_json", "reject_reason"
            )
        )
        deduplicated = first_per_key(
            accepted(readings), ["raw_hash"], ["source_event_id"]
        )
        inserted = raw.append(_with_load_metadata(deduplicated), generate_change_name())
    inserted_count = inserted.count()
    ignored_count = counts.get(NO_MACHINE_SIGNAL, 0)
    rejected_count = counts.get(UNFIT_VALUE, 0)
    duplicate_count = row_count - inserted_count - ignored_count - rejected_count
    return JournalLoad(
        inserted, inserted_count, duplicate_count, ignored_count, rejected_count
    )


def replay_dead_letters(
    dead_letters: DataFrame, raw: AppendTable, guess_event_times: bool = False
) -> DataFrame:
    """Repair dead letters and insert those with a new hash. The replay is idempotent.

    Returns one row per dead letter with its repairs and its ``outcome``: inserted, duplicate or
    unrepairable. Repairs are written to the ``repair_table`` first, so every stored reading has an
    audit trail. The dead letters are retained as a record of the incident.
    """
    readings = materialize(repair_dead_letters(dead_letters, guess_event_times))
    deduplicated = first_per_key(readings.where("is_repaired"), ["raw_hash"], LOG_ORDER)
    new_readings = materialize(_filter_new_rows(deduplicated, raw, readings.count()))
    change_name = generate_change_name()
    audit_records = new_readings.select("raw_hash", "repairs", "detail", *LOG_ORDER)
    repair_table(raw).insert_unseen(
        audit_records, ["raw_hash", *LOG_ORDER], LOG_ORDER, change_name
    )
    inserted = raw.append(_with_load_metadata(new_readings), change_name)
    outcome = F.when(~F.col("is_repaired"), "unrepairable").otherwise(
        F.coalesce("outcome", F.lit("duplicate"))
    )
    inserted_positions = inserted.select(*LOG_ORDER, F.lit("inserted").alias("outcome"))
    return readings.join(inserted_positions, list(LOG_ORDER), "left").select(
        F.col("kafka_topic").alias("source_topic"),
        F.col("kafka_partition").alias("source_partition"),
        F.col("kafka_offset").alias("source_offset"),
        "appended_at",
        "detail",
        "raw_hash",
        "repairs",
        outcome.alias("outcome"),
    )


def storage_report(raw: AppendTable) -> DataFrame:
    """Summarize row counts, payload size, loads and files for each event date."""
    return (
        raw.with_origins()
        .groupBy("event_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("raw_hash").alias("hash_count"),
            F.sum(F.octet_length("payload_json")).alias("payload_bytes"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.count_distinct("load").alias("merged_load_count"),
            F.count_distinct("file").alias("file_count"),
        )
    )


def _filter_new_rows(rows: DataFrame, raw: AppendTable, row_bound: int) -> DataFrame:
    if not raw.exists():
        return rows
    return anti_join(rows, raw.known_keys(rows, ["raw_hash"], row_bound))


def _with_load_metadata(readings: DataFrame) -> DataFrame:
    """Conform readings to the raw table schema, setting ``loaded_at`` to the current time."""
    position_columns = [
        (
            F.col(column)
            if column in readings.columns
            else F.lit(None).cast(data_type).alias(column)
        )
        for column, data_type in _LOG_POSITION_TYPES.items()
    ]
    return with_event_date(
        readings.select(
            *READING_COLUMNS,
            F.current_timestamp().alias("loaded_at"),
            *position_columns
        )
    )
