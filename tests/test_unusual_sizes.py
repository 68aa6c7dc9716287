"""Tests for inputs of extreme depth, length or magnitude. All inputs are synthetic."""

import hashlib
import json

import pytest

from rimewatch.functions.strict_json import JsonFields
from rimewatch.plans.capture import SignalProfile, journal_entries
from rimewatch.plans.lake import daily_metrics
from rimewatch.plans.loggers import logger_events
from tests.support.builders import (
    make_batch,
    make_frame,
    make_logger_payload,
    make_payload,
    table,
)
from tests.support.comparison import by_key, values
from tests.support.odd_messages import with_members


def test_deeply_nested_logger_event_is_hashed_as_canonical_json(spark):
    nested_json = '{"a": [' * 450 + "1.50" + "]}" * 450
    payload = with_members(make_logger_payload(), f'"zone": {nested_json}')
    sorted_json = json.dumps(json.loads(make_logger_payload()), sort_keys=True)
    canonical_json = with_members(sorted_json, f'"zone": {nested_json}')
    events_df = logger_events(
        table(
            spark,
            "mqtt_frames",
            [make_frame(1, payload.replace(": [", ":["), "plant/transport/1")],
        ),
        table(spark, "batches", [make_batch("B1")]),
    )
    assert values(events_df, "raw_hash") == [
        (hashlib.sha256(canonical_json.encode()).hexdigest(),)
    ]


def test_classifies_frames_with_large_signal_profile(spark):
    kinds = ("topic_prefix", "keyword", "signal_field", "supplier")
    terms = [
        {"term_order": -n, "term_kind": kinds[n % 4], "term": f"T{n}/"}
        for n in range(20_000)
    ]
    frames = [
        make_frame(1, "t19997/ t3/ t7/", "T19996/x"),
        make_frame(2, '{"T6/": 1}', "T0/"),
        make_frame(3, "t1", "T4/"),
        make_frame(4, "t1/", "t4/"),
    ]
    profile = SignalProfile.from_terms(table(spark, "signal_profile", terms))
    entries_df = journal_entries(table(spark, "mqtt_frames", frames), profile)
    assert values(entries_df, "id", "classification", "matched_keywords") == [
        (1, "possible_production_signal", ["T19997/", "T7/"]),
        (2, "production_machine_signal", ["T6/"]),
        (3, "unclassified", []),
    ]


def test_average_temperature_preserves_precision_with_extreme_values(spark):
    temperatures_by_room = {
        "whole": (1e17, 4.5, -1e17),
        "beyond decimals": (1e300, 4.5, -1e300),
        "exact half": (1e15, -1e15, -1.001, -1.001),
        "lopsided": (3e20, 0, 0),
    }
    rows = [
        {"payload_json": make_payload(0, t, room_id=room)}
        for room in temperatures_by_room
        for t in temperatures_by_room[room]
    ]
    metrics_df = daily_metrics(table(spark, "payload_json string", rows))
    assert by_key(metrics_df, "room_id", "average_temperature_c") == pytest.approx(
        {"whole": 1.5, "beyond decimals": 1.5, "exact half": -0.501, "lopsided": 1e20},
        rel=1e-12,
    )


def test_json_number_keeps_precision_regardless_of_key_formatting(spark):
    precise_number = "8.0000000000000001"
    expected_by_member = {
        f'"value":{precise_number}': precise_number,
        f'"value" \t:\r\n -{precise_number}': f"-{precise_number}",
        f'"v\\u0061lue":{precise_number}': precise_number,
        f'"value":1,"value":{precise_number}': precise_number,
        f'"value":[1,{precise_number}]': f"[1,{precise_number}]",
        f'"value":{{"inner":{precise_number}}}': f'{{"inner":{precise_number}}}',
        f'"unread":{precise_number},"value":4.5': "4.5",
    }
    fields = JsonFields("text", values=("first", "value"))
    rows = [
        {"member": member, "text": f"{{{member}}}"} for member in expected_by_member
    ]
    parsed_df = fields.parse(table(spark, "member string, text string", rows))
    assert (
        by_key(parsed_df.withColumn("found", fields.text("value")), "member", "found")
        == expected_by_member
    )
