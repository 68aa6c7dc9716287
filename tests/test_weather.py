"""Tests for loading weather documents and joining them to sensor readings."""

from decimal import Decimal
from pathlib import Path

import pytest

from rimewatch.jobs.reference_data import load_weather_folder
from rimewatch.plans import weather
from rimewatch.sources.tables import AppendTable, VersionedTable
from tests.support.builders import (
    timestamp_at,
    make_reading,
    table,
    make_weather_document,
)
from tests.support.comparison import by_key, values


def test_load_weather_folder_deduplicates_by_hash_and_rejects_invalid_files(folder):
    input_dir = Path(folder.path, "saved")
    input_dir.mkdir()
    snapshots = AppendTable(folder / "snapshots")
    rejects = VersionedTable(folder / "rejects")
    with pytest.raises(FileNotFoundError):
        load_weather_folder(folder / "saved", snapshots, rejects)

    # Synthetic documents; all but the first three are deliberately invalid.
    documents = [
        make_weather_document("a", 0, -1.2345),
        make_weather_document("b", 0, 7, payload_hash="hash-a"),
        make_weather_document("no_current", 0, 7, payload={}),
        make_weather_document("too_hot", 0, 1_000),
        make_weather_document("nowhere", 0, 7, requested_location=None),
        make_weather_document("listed", 0, 7, payload=[]),
        {"file_name": "weather_cut.json", "document_text": '{\n  "source": "fe'},
        make_weather_document("unfinished", 0, 7) | {"file_name": "weather_c.json.tmp"},
    ]
    for document in documents:
        (input_dir / document["file_name"]).write_text(document["document_text"])
    loads = [
        load_weather_folder(folder / "saved", snapshots, rejects) for _ in range(2)
    ]
    assert [
        (load.file_count, load.inserted_count, load.rejected_count) for load in loads
    ] == [(7, 2, 4), (7, 0, 4)]
    assert values(snapshots.read(), "file_name", "observed_at", "temperature_c") == [
        ("weather_a.json", timestamp_at(0), Decimal("-1.235")),
        ("weather_no_current.json", None, None),
    ]
    assert by_key(rejects.read(), "file_name", "reject_reason") == {
        "weather_cut.json": "invalid_json",
        "weather_listed.json": "payload_not_object",
        "weather_nowhere.json": "unfit_value",
        "weather_too_hot.json": "unfit_value",
    }


def test_as_of_join_uses_latest_revision_of_preceding_observation(spark):
    documents = [
        make_weather_document("z_first", 0, 1),
        make_weather_document(
            "revised", 0, 2, fetched_at=timestamp_at(5_000).isoformat()
        ),
        make_weather_document("blank", 600, None),
        make_weather_document("later", 1_200, 3),
    ]
    snapshots_df = weather.deduplicate_snapshots(
        weather.validate_documents(table(spark, "weather_documents", documents))
    )
    readings = [make_reading(seconds, 5) for seconds in (-1, 0, 1_199, 900_000)] + [
        make_reading(1, 5, site_id=None)
    ]
    joined_df = weather.with_outside_temperature(
        table(spark, "sensor_readings", readings), snapshots_df
    )
    assert by_key(joined_df, "event_time", "outside_c") == {
        timestamp_at(-1): None,
        timestamp_at(0): 2,
        timestamp_at(1): None,
        timestamp_at(1_199): 2,
        timestamp_at(900_000): 3,
    }
