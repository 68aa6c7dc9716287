"""Tests for journal profiling, live views and the capture run ledger."""

from datetime import date

import pytest

from rimewatch.plans import capture, journal_profile, live_view, room_comparison
from tests.support.builders import timestamp_at, make_journal_row, make_payload, table
from tests.support.comparison import by_key, to_records, values


@pytest.fixture
def journal(spark):
    """Build a capture_journal DataFrame from payload strings."""

    def build_journal(*payloads: str | None, **overrides):
        return table(
            spark,
            "capture_journal",
            [make_journal_row(i, p, **overrides) for i, p in enumerate(payloads)],
        )

    return build_journal


def test_quality_audit_counts_each_issue_type(journal, rules):
    # Synthetic payloads, deliberately invalid.
    payloads = (
        make_payload(timestamp="never", state="", device={"zone": 1}),
        '{"cut',
        "[]",
        None,
    )
    (audit,) = to_records(
        journal_profile.quality_audit(journal(*payloads, raw_hash="same"), rules)
    )
    assert audit == {
        "event_count": 4,
        "first_received_at": timestamp_at(0),
        "last_received_at": timestamp_at(3),
        "active_hour_count": 1,
        "payload_field_count": 10,
        "duplicated_hash_count": 4,
        "unreadable_json_count": 1,
        "missing_required_count": 1 + 3 * 7,
        "eligible_count": 1,
    }


def test_temperature_on_iqr_fence_is_not_an_outlier(journal):
    # In floating point, the upper IQR fence, 0.3 + 1.5 * (0.3 - 0.1), is slightly below 0.6.
    events_df = journal_profile.journal_events(
        journal(*(make_payload(0, t) for t in (-0.21, 0.1, 0.2, 0.3, 0.6, "9")))
    )
    assert values(journal_profile.temperature_box_plots(events_df), "*") == [
        ("sensor", 5, 0.1, 0.2, 0.3, 0.1, 0.6, 1)
    ]


def test_gap_summary_uses_event_time_not_arrival_order(journal):
    payloads = [make_payload(seconds) for seconds in (1_000, 0, 10, 10, 40)]
    payloads += [
        make_payload(timestamp="never"),
        make_payload(machine_id=""),
        make_payload(machine_id=None),
    ]
    summary_df = journal_profile.gap_summary(
        journal_profile.journal_events(journal(*payloads))
    )
    assert values(summary_df, "*") == [("", 1, None, None), ("M1", 6, 20.0, 960.0)]


def test_status_report_breaks_ties_by_first_occurrence(journal):
    payloads = [make_payload(state=state) for state in ("b", "", "a", None, "c")]
    report_df = journal_profile.status_report(journal(*payloads, "{}"), count=3)
    assert values(
        report_df.where("dimension IN ('state', 'alarm_code', 'total')"),
        "label_rank",
        "label",
        "event_count",
    ) == [
        (1, "all", 6),
        (1, "n/a", 2),
        (2, "b", 1),
        (3, "a", 1),
    ]


def test_rule_comparison_counts_events_not_proven_compliant(journal, rules):
    payloads = (
        make_payload(),
        make_payload(0, None),
        make_payload(0, -70, machine_type="cryo"),
        make_payload(0, 15, machine_type="dryer"),
    )
    events_df = journal_profile.journal_events(journal(*payloads))
    assert values(
        room_comparison.compare_uniform_and_type_rules(events_df, rules), "*"
    ) == [("qualified", 3, 2), ("uniform", 4, 3)]
    with pytest.raises(ValueError, match="more than one rule"):
        room_comparison.compare_uniform_and_type_rules(events_df, rules.union(rules))


def test_location_lookup_fills_missing_location_fields(spark, journal):
    location = {
        "machine_id": "N1",
        "zone": "Dock",
        "room_id": "DK-1",
        "latitude": 1.5,
        "longitude": 2.5,
    }
    payload = make_payload(
        0, 9, machine_id="", zone="", latitude=0.0, longitude="7.25", state="IDLE"
    )
    located_df = live_view.located_events(
        journal(payload, machine_id="N1"), table(spark, "machine_locations", [location])
    )
    assert values(
        located_df, "machine_id", "zone", "room_id", "latitude", "longitude", "status"
    ) == [("N1", "Dock", "CR-001-1", 1.5, 7.25, "warning")]


def test_reading_labels_have_fixed_order(journal):
    payloads = (
        make_payload(0, 9, state="ALARM", vibration_mm_s=4),
        make_payload(0, 9, machine_type=None, alarm_code="x"),
        None,
    )
    assert by_key(
        live_view.labelled_events(journal(*payloads)), "id", "reading_labels"
    ) == {
        0: ["too_hot", "alarm:none", "high_vibration"],
        1: ["process_temperature", "alarm:x"],
        2: [],
    }


def test_summary_preserves_original_number_formatting(journal):
    payloads = (
        '{"temperature_c": 4.50, "rpm": 1e3, "state": "", "batch_id": "", "lot_id": "L7"}',
        "{}",
    )
    summaries = by_key(
        live_view.with_summary(journal(*payloads, supplier="Noted")), "id", "summary"
    )
    fields = dict(field.split(": ") for field in summaries[0].split(" | "))
    assert {name: value for name, value in fields.items() if value != "n/a"} == {
        "batch_id": "L7",
        "supplier": "Noted",
        "state": "",
        "temperature_c": "4.50°C",
        "rpm": "1e3 rpm",
    }
    assert summaries[1] == live_view.NO_SUMMARY


def test_availability_counts_overlaps_once_and_splits_at_midnight(spark):
    intervals = [
        (-600, 600, "finished"),
        (300, 900, "finished"),
        (86_300, 86_400, "finished"),
        (0, 9_000, "RUNNING"),
    ]
    runs = [
        {
            "broker": "edge",
            "started_at_utc": timestamp_at(start),
            "ended_at_utc": timestamp_at(end),
            "status": status,
        }
        for start, end, status in intervals
    ]
    availability_df = capture.daily_availability(table(spark, "capture_runs", runs))
    assert values(availability_df, "capture_date", "run_count", "covered_seconds") == [
        (date(2025, 3, 23), 1, 600),
        (date(2025, 3, 24), 3, 1_000),
    ]
