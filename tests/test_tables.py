"""Tests for table storage, file I/O and the shared folder."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rimewatch.session import (
    SHARED_FOLDER_SETTING,
    create_run_folder,
    get_shared_folder,
)
from rimewatch.sources import files, logs
from rimewatch.sources.catalog import read_table
from rimewatch.sources.tables import AppendTable, KeyedTable, VersionedTable
from tests.support.builders import RULES, timestamp_at, rule, table
from tests.support.comparison import assert_same_rows, by_key, values


@pytest.fixture
def pairs(spark):
    """Return a function that builds a key-value DataFrame from a dictionary."""
    return lambda mapping: table(
        spark,
        "key string, value bigint",
        [{"key": k, "value": v} for k, v in mapping.items()],
    )


def content(stored_table) -> dict:
    return by_key(stored_table.read(), "key", "value")


def test_failed_replace_preserves_latest_version(folder, pairs):
    versioned_table = VersionedTable(folder)
    with pytest.raises(FileNotFoundError):
        versioned_table.read()
    versioned_table.replace(pairs({"a": 1}))
    versioned_table.replace(pairs({"b": 2}))
    with pytest.raises(PySparkException):
        versioned_table.replace(
            pairs({"c": 3})
            .repartition(2)
            .withColumn("value", F.raise_error("lost").cast("long"))
        )
    assert content(versioned_table) == {"b": 2}
    assert len(versioned_table.versions()) == 2


def test_empty_partitioned_table_preserves_schema(folder, pairs):
    versioned_table = VersionedTable(folder)
    versioned_table.replace(pairs({}), partition_by=["key"])
    assert versioned_table.read().dtypes == pairs({}).dtypes


def test_append_is_idempotent_per_load_name(spark, folder, pairs):
    append_table = AppendTable(folder)
    append_table.append(pairs({"a": 1}), "first")
    retried_df = append_table.append(pairs({"a": 9}), "first")
    append_table.append(pairs({"b": 2}), "second")
    assert values(retried_df, "key", "value") == [("a", 1)]
    assert (
        content(append_table)
        == by_key(spark.read.parquet(folder.path), "key", "value")
        == {"a": 1, "b": 2}
    )


def test_insert_unseen_does_not_overwrite_existing_rows(folder, pairs):
    append_table = AppendTable(folder, history=pairs({"a": 1}))
    append_table.insert_unseen(
        pairs({"a": 2, "b": 4}).union(pairs({"b": 3})), ["key"], ["value"], "first"
    )
    inserted_df = append_table.insert_unseen(
        pairs({"b": 0, "c": 5}), ["key"], ["value"], "second", 2
    )
    assert values(inserted_df, "key") == [("c",)]
    assert content(append_table) == {"a": 1, "b": 3, "c": 5}


def test_insert_unseen_prunes_partitions_when_key_includes_partition_column(
    folder, pairs
):
    append_table = AppendTable(folder, partition_by=["key"])
    append_table.append(pairs({"a": 1, "b": 2}), "first")
    (pruned_file,) = Path(folder.path).glob("load=first/key=b/*.parquet")
    # Deliberately corrupted: reading this file would fail the load.
    pruned_file.write_bytes(b"not parquet")
    incoming_df = pairs({"a": 1, "c": 3})
    assert values(
        append_table.insert_unseen(incoming_df, ["key", "value"], ["value"], "second"),
        "key",
    ) == [("c",)]


@pytest.mark.parametrize("max_revisions", [2, 24])
def test_keyed_table_applies_changes_in_order(folder, pairs, max_revisions):
    keyed_table = KeyedTable(folder, ["key"], max_revisions)
    keyed_table.upsert(pairs({None: 0, "a": 1, "b": 2, "c": 3}))
    keyed_table.upsert(pairs({None: 10, "d": 4}))
    keyed_table.sync(
        pairs({"a": 11}), scope=keyed_table.read().where("key IN ('a', 'b', 'd')")
    )
    for _ in range(2):
        keyed_table.accumulate(pairs({None: 5, "b": 7}), {"value": F.sum}, "once")
    assert content(keyed_table) == {None: 15, "a": 11, "b": 7, "c": 3}


def test_sync_writes_only_changed_rows(folder, pairs):
    keyed_table = KeyedTable(folder, ["key"])
    keyed_table.sync(pairs({"a": 1, "b": 2, "c": 3}))
    keyed_table.sync(pairs({"a": 1, "b": 5}))
    latest_revision_df = (folder / folder.names("revision=")[-1]).read_parquet()
    assert values(latest_revision_df, "key", "is_removed") == [
        ("b", False),
        ("c", True),
    ]


def test_rule_sheet_round_trip_preserves_edge_case_names(spark, folder):
    edge_case_rules = [
        rule(name, -1.5, None, True, 0) for name in ("", " padded ", 'a,"b"\\\nc')
    ]
    rules_df = table(spark, "measurement_rules", RULES + edge_case_rules)
    files.write_rule_sheet(rules_df, (folder / "rules").path)
    assert_same_rows(files.read_rule_sheet(spark, (folder / "rules").path), rules_df)


def test_read_table_raises_on_missing_table(spark, folder):
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        read_table(spark, folder.path, "capture_journal")


def test_envelopes_round_trip_through_kafka_columns(spark):
    envelopes_df = table(
        spark,
        "record_key string, envelope_json string",
        [{"record_key": "M1", "envelope_json": "{}"}],
    )
    kafka_metadata = {
        "topic": "telemetry",
        "partition": 2,
        "offset": 17,
        "timestamp": timestamp_at(0),
    }
    kafka_df = logs.to_kafka_columns(envelopes_df, "load").withColumns(
        {k: F.lit(v) for k, v in kafka_metadata.items()}
    )
    assert values(logs.from_kafka_columns(kafka_df), "*") == [
        (*kafka_metadata.values(), b"M1", b"{}")
    ]


def test_create_run_folder_returns_unique_path_under_shared_folder(spark):
    shared_path = get_shared_folder(spark)
    assert shared_path == spark.conf.get(SHARED_FOLDER_SETTING, shared_path).rstrip("/")
    first_path, second_path = (create_run_folder(spark, "job") for _ in range(2))
    assert first_path != second_path
    assert Path(first_path).is_relative_to(shared_path)
