"""Tests for batch job outputs, failure handling and idempotency."""

import json
import random
from datetime import date
from pathlib import Path

import pytest

from rimewatch.jobs import archive, lake, ledger, reference_data, reports, warehouse
from rimewatch.jobs.episode_table import episode_table, is_late, merge_readings
from rimewatch.jobs.raw_table import (
    load_journal,
    raw_table,
    repair_table,
    replay_dead_letters,
)
from rimewatch.plans.capture import SignalProfile
from rimewatch.plans.excursions import episodes
from rimewatch.plans.messages import dead_letters, validate_records
from rimewatch.plans.readings import qualify_readings
from rimewatch.sources.files import write_rule_sheet
from rimewatch.sources.folders import Folder
from rimewatch.sources.tables import AppendTable, VersionedTable
from tests.support import builders
from tests.support.builders import (
    timestamp_at,
    make_envelope,
    make_frame,
    make_journal_row,
    make_payload,
    make_reading,
    table,
)
from tests.support.comparison import assert_same_rows, by_key, values


def read_published_lines(folder: Folder) -> list[str]:
    """Return the lines of the current version's part files, in filename order."""
    files = sorted(Path(VersionedTable(folder).current().path).glob("part-*"))
    return [
        line
        for file in files
        for line in file.read_text(encoding="utf-8").split("\n")[:-1]
    ]


@pytest.fixture
def readings(spark):
    """Build a sensor_readings DataFrame from the given rows."""
    return lambda *rows: table(spark, "sensor_readings", rows)


def test_failed_quality_gate_leaves_published_tables_unchanged(folder, rules, readings):
    rules_path = (folder / "rules").path
    published = VersionedTable(folder / "analytics")
    write_rule_sheet(rules, rules_path)
    valid_rows = [make_reading(0, 9), make_reading(30, 9), make_reading(60, 5)]
    report = warehouse.nightly_build(
        readings(*valid_rows), rules_path, published, folder / "evidence"
    )
    assert (report, report.quality_gate) == (
        warehouse.BuildReport(3, 3, 1, 1, 1, 0),
        "PASSED",
    )

    invalid_row = make_reading(90, 5, state="defrost")
    warehouse.nightly_build(
        readings(*valid_rows, invalid_row), rules_path, published, folder / "evidence"
    )
    (evidence,) = map(json.loads, read_published_lines(folder / "evidence"))
    assert (
        evidence["quality_gate"],
        evidence["is_complete"],
        evidence["failed_test_count"],
    ) == ("FAILED", True, 1)
    assert (published.current() / warehouse.READING_FACTS).read_parquet().count() == 3
    failing_df = (
        Folder(folder.spark, evidence["build_path"]) / warehouse.FAILING_ROWS
    ).read_parquet()
    assert [
        json.loads(row)["raw_hash"] for (row,) in values(failing_df, "failing_row")
    ] == [invalid_row["raw_hash"]]


@pytest.mark.parametrize("counts", [(0, 0, 0), (5, 4, 1), (5, 5, 0)])
def test_incomplete_build_fails_quality_gate(counts):
    assert (
        warehouse.BuildReport(*counts, 0, 0, failed_test_count=0).quality_gate
        == "FAILED"
    )


def test_failed_site_retains_previously_published_rows(folder, rules, readings):
    published = warehouse.site_mart_table(folder / "mart")

    def publish(*rows: dict) -> dict:
        results_df = warehouse.publish_by_site(
            readings(*rows), rules, published, folder / "evidence"
        )
        return by_key(results_df, "site_id", "quality_gate")

    assert publish(make_reading(0, 5, site_id=None), make_reading(0, 5)) == {
        None: "PASSED",
        "001": "PASSED",
    }
    next_day_rows = [
        make_reading(86_400, 5, site_id=None),
        make_reading(86_400, 5, state="RUNNING "),
        make_reading(0, 5, site_id="old"),
    ]
    assert publish(*next_day_rows) == {None: "PASSED", "001": "FAILED", "old": "FAILED"}
    assert by_key(published.read(), "site_id", "observation_date") == {
        None: date(2025, 3, 25),
        "001": date(2025, 3, 24),
    }
    assert len(read_published_lines(folder / "evidence")) == 3


def test_merging_late_readings_matches_full_rebuild_and_is_idempotent(
    folder, rules, readings
):
    rng = random.Random(9)

    def make_random_reading(index: int) -> dict:
        seconds = 100 * rng.randrange(-12, 12)
        return make_reading(
            seconds,
            rng.choice([5, 9, 9, 1]),
            raw_hash=f"{rng.random()}",
            machine_id=f"M{index % 60}",
            batch_id=rng.choice(["B1", "B1", None]),
            loaded_at=timestamp_at(
                seconds + rng.choices([900, 901], weights=[9, 1])[0]
            ),
        )

    raw_df = readings(*map(make_random_reading, range(900)))
    target = episode_table(folder)
    changes_df = merge_readings(raw_df, is_late(), rules, target)
    assert {kind for (kind,) in values(changes_df, "change_kind")} == {
        "insert",
        "update",
        "delete",
    }
    assert merge_readings(raw_df, is_late(), rules, target).isEmpty()
    assert_same_rows(target.read(), episodes(qualify_readings(raw_df, rules)))


def test_journal_load_is_idempotent(spark, folder, readings):
    payloads = [
        make_payload(0),
        make_payload(1),
        make_payload(2, "ERR"),
        None,
        '{"on": true}',
    ]
    journal_df = table(
        spark,
        "capture_journal",
        [make_journal_row(i, payload) for i, payload in enumerate(payloads)],
    )
    raw = raw_table(folder / "raw", readings(make_reading(0, 7, raw_hash="journal-0")))
    rejects = VersionedTable(folder / "rejects")
    load_reports = [load_journal(journal_df, raw, rejects) for _ in range(2)]
    counts = [
        (
            report.inserted_count,
            report.duplicate_count,
            report.rejected_count,
            report.ignored_count,
        )
        for report in load_reports
    ]
    assert counts == [(1, 1, 1, 2), (0, 2, 1, 2)]
    assert by_key(raw.read(), "raw_hash", "temperature_c") == {
        "journal-0": 7,
        "journal-1": 5,
    }
    assert values(rejects.read(), "source_event_id") == [(2,)]


def test_dead_letter_replay_applies_safe_repairs_without_duplicates(
    spark, folder, readings
):
    # Synthetic envelopes, deliberately corrupted.
    cases = [
        (make_envelope("a", make_payload()) + " EOT", "inserted", "reread_leniently"),
        (
            make_envelope("b", make_payload()).replace('"', "'"),
            "inserted",
            "reread_leniently",
        ),
        (
            make_envelope("c", make_payload(note="#")).encode().replace(b"#", b"\xe9"),
            "inserted",
            "replaced_invalid_bytes",
        ),
        (f"[{make_envelope('d', make_payload())}]", "inserted", "unwrapped_envelope"),
        (make_envelope("e", f"[{make_payload()}]"), "inserted", "unwrapped_payload"),
        (
            make_envelope("f", json.dumps(make_payload())),
            "inserted",
            "unwrapped_payload",
        ),
        (
            make_envelope("g", make_payload(0, "9,5", rpm="--")),
            "inserted",
            "restored_temperature_c,dropped_rpm",
        ),
        (
            make_envelope("h", make_payload(machine_id=None, asset_id="A7")),
            "inserted",
            "restored_machine_id",
        ),
        (
            make_envelope("i", make_payload(timestamp="clock not set")),
            "unrepairable",
            None,
        ),
        (
            make_envelope("j", make_payload(), without=["received_at"]),
            "inserted",
            "restored_received_at",
        ),
        (
            make_envelope("a", make_payload(), mqtt_qos=None),
            "duplicate",
            "restored_qos",
        ),
        (
            make_envelope("stored", make_payload()) + "]",
            "duplicate",
            "reread_leniently",
        ),
        (make_envelope("k", make_payload(0, "ERR")), "unrepairable", None),
        (make_envelope("l", make_payload(0, "1,200")), "unrepairable", None),
        (
            make_envelope("m", make_payload(), without=["raw_hash"]),
            "unrepairable",
            None,
        ),
        (
            make_envelope("n", f"[{make_payload()}, {make_payload(1)}]"),
            "unrepairable",
            None,
        ),
        (make_envelope("o", make_payload())[:-20], "unrepairable", None),
        (None, "unrepairable", None),
    ]
    kafka_df = table(
        spark,
        "kafka_records",
        [builders.make_kafka_record(i, case[0]) for i, case in enumerate(cases)],
    )
    dead_letters_df = AppendTable(folder / "dead_letters").append(
        dead_letters(validate_records(kafka_df)), "incident"
    )
    raw = raw_table(folder / "raw", readings(make_reading(0, 5, raw_hash="stored")))
    outcomes = values(
        replay_dead_letters(dead_letters_df, raw), "source_offset", "outcome", "repairs"
    )
    assert [row[1:] for row in outcomes] == [case[1:] for case in cases]
    assert (
        replay_dead_letters(dead_letters_df, raw)
        .where("outcome = 'inserted'")
        .isEmpty()
    )
    assert by_key(raw.loaded(), "raw_hash", "temperature_c") == dict.fromkeys(
        "abcdefhj", 5
    ) | {"g": 9.5}

    imputed_df = replay_dead_letters(dead_letters_df, raw, guess_event_times=True)
    assert values(imputed_df.where("outcome = 'inserted'"), "raw_hash") == [("i",)]
    repairs = by_key(repair_table(raw).read(), "raw_hash", "repairs")
    assert sorted(repairs) == sorted(by_key(raw.loaded(), "raw_hash", "event_time"))
    assert (repairs["i"], repairs["a"]) == ("restored_event_time", "reread_leniently")


def test_export_is_sorted_by_event_time_across_files(spark, folder, readings):
    rows = [
        make_reading(i // 3, 5, raw_hash=f"{i:03}", payload_json=f'{{"é":\n{i}}}')
        for i in range(90)
    ]
    export_table = VersionedTable(folder)
    lake.export_payloads(readings(rows[0]), export_table)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        assert lake.export_payloads(readings(*reversed(rows)), export_table) == 90
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(export_table.current().names("part-")) > 1
    assert read_published_lines(folder) == [f'{{"é": {i}}}' for i in range(90)]


def test_lake_job_overwrites_output_and_records_row_counts(folder):
    input_path = Path(folder.path, "lines.jsonl")
    output_table = VersionedTable(folder / "metrics")
    for day_count in (8, 6):
        input_path.write_text(
            "\n".join(
                [
                    "not json",
                    make_payload(0, None),
                    *(make_payload(86_400 * day) for day in range(day_count)),
                ]
            )
        )
        lake.run_daily_metrics(
            folder / input_path.name, output_table, folder / "evidence"
        )
    assert output_table.current().names("observation_date=") == [
        f"observation_date=2025-03-{day}" for day in range(24, 30)
    ]
    (evidence,) = map(json.loads, read_published_lines(folder / "evidence"))
    assert [
        evidence[f"{kind}_count"]
        for kind in ("raw_event", "eligible_event", "output_row")
    ] == [8, 6, 6]
    assert (evidence["status"], len(evidence["sample"])) == ("PASSED", 5)


def test_archive_preserves_bytes_and_skips_duplicates(spark, folder):
    frames_df = table(
        spark,
        "mqtt_frames",
        [
            make_frame(1, b"\xff\x00"),
            make_frame(2, b""),
            make_frame(3_600, make_payload()),
        ],
    )
    archive.archive_records(frames_df.where("frame_id = 1"), archive.FRAMES, folder)
    archive.archive_records(frames_df, archive.FRAMES, folder)
    assert_same_rows(
        archive.read_archive(archive.FRAMES, folder).select(*frames_df.columns),
        frames_df,
    )
    partition_df = spark.read.parquet(
        (folder / "mqtt/year=2025/month=03/day=24/hour=01").path
    )
    assert values(partition_df, "frame_id") == [(3_600,)]


def test_product_tables_match_valid_rows_of_latest_export(spark, folder):
    tables = reference_data.ProductTables.under(folder)
    batches_df = table(
        spark, "batches", [builders.make_batch(f"B{i}", f"P{i}") for i in (1, 2, 3)]
    )
    for max_temp_c in (8, 2):
        products_df = table(
            spark,
            "products",
            [builders.make_product("P1"), builders.make_product("P2", 2, max_temp_c)],
        )
        reference_data.sync_products(products_df, batches_df, tables)
    assert values(tables.products.read(), "product_code") == [("P1",)]
    assert values(tables.batches.read(), "batch_id") == [("B1",)]
    assert by_key(tables.quarantine.read(), "entity_key", "outcome") == {
        "P2": "bad_range",
        "B2": "rejected_product",
        "B3": "unknown_product",
    }


def test_closing_runs_is_idempotent(spark, folder):
    runs_df = table(
        spark,
        "capture_runs",
        [{"id": run_id, "status": "running"} for run_id in (1, 2, 3)],
    )
    frames = [
        make_frame(1, "a"),
        make_frame(2, "a", run_id=2),
        make_frame(3, "a", "office/1", run_id=2),
        make_frame(4, "b", run_id=9),
    ]
    target = ledger.ledger_table(folder)
    terms = [{"term_order": 1, "term_kind": "topic_prefix", "term": "plant/"}]
    profile = SignalProfile.from_terms(table(spark, "signal_profile", terms))
    for _ in range(2):
        ledger.register_runs(runs_df, target)
        ledger.close_runs(table(spark, "mqtt_frames", frames), profile, target)
    assert values(target.read(), "id", "ended_at_utc", "status") == [
        (1, timestamp_at(1), "finished stored=1 duplicates=0 ignored=0"),
        (2, timestamp_at(3), "finished stored=0 duplicates=1 ignored=1"),
        (3, None, "running"),
    ]


def test_union_of_clean_and_rejected_readings_equals_input(folder, rules, readings):
    cases = [
        ("sensor", -48),
        ("sensor", 58),
        ("sensor", None),
        ("cryo", -273.15),
        ("dryer", 500),
    ]
    cases += [("sensor", -48.001), ("sensor", 58.001), ("unknown", -273.151)]
    raw_df = readings(
        *(
            make_reading(i, temp_c, machine_type=machine_type)
            for i, (machine_type, temp_c) in enumerate(cases)
        )
    )
    clean_table = VersionedTable(folder / "clean")
    rejected_df = reports.quarantine_implausible(
        raw_df, rules, clean_table, VersionedTable(folder / "quarantine")
    )
    assert values(rejected_df, "event_time", "reject_reason") == [
        (timestamp_at(5), "far_from_range"),
        (timestamp_at(6), "far_from_range"),
        (timestamp_at(7), "below_absolute_zero"),
    ]
    assert_same_rows(
        clean_table.read().union(rejected_df.drop("reject_reason")), raw_df
    )


def test_tokens_depend_on_salt_and_empty_salt_is_rejected(folder, readings):
    # The salts are dummy test values.
    raw_df = readings(make_reading(0, 5))
    export_table = VersionedTable(folder)
    tokens = [
        values(reports.export_pseudonymized(raw_df, salt, export_table), "site_token")
        for salt in "aab"
    ]
    assert tokens[0] == tokens[1] != tokens[2]
    with pytest.raises(ValueError, match="salt"):
        reports.export_pseudonymized(raw_df, "", export_table)
