"""Unit tests for scalar column functions."""

import hashlib
import json
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction
from math import comb, erfc, sqrt

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from rimewatch.functions import hashing, numbers, times
from rimewatch.functions.fisher import fisher_two_sided
from rimewatch.functions.json_trees import canonical_hash, leaf_paths
from rimewatch.functions.strict_json import JsonFields, to_json_line
from rimewatch.functions.text import decode_utf8_lenient
from tests.support import brute_force, odd_messages
from tests.support.builders import table
from tests.support.comparison import to_records

A, B, C, D = "abcd"


@pytest.fixture
def evaluate(spark):
    """Evaluate an expression over rows with columns a, b, c and d of the given types."""

    def evaluate_expression(
        expression: Column, types: list[str], rows: list[tuple]
    ) -> list:
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in zip("abcd", types, strict=False)
        )
        input_df = table(
            spark, schema, [dict(zip("abcd", row, strict=False)) for row in rows]
        )
        return [
            row["result"]
            for row in to_records(input_df.select(expression.alias("result")))
        ]

    return evaluate_expression


def generate_mutated_documents(count: int) -> list[str]:
    """Apply a few random edits to valid synthetic JSON documents to fuzz the parser."""
    rng = random.Random(1)
    seeds = [
        '{"a": "x\\"y", "b": {"a": -1.50, "c": [true, null]}}',
        '{"a": 1e2, "b": {"c": "}"}}',
    ]
    documents = []
    for _ in range(count):
        text = rng.choice(seeds)
        for _ in range(rng.randint(0, 3)):
            position = rng.randrange(len(text) + 1)
            fragment = rng.choice(["", *"{}[]\",:\\ \n'0a-", '"a":', ',"b":{}'])
            text = text[:position] + fragment + text[position + rng.randint(0, 1) :]
        documents.append(text)
    return documents


def test_json_fields_match_strict_parser_on_malformed_documents(spark):
    fields = JsonFields("text", texts=("a",))
    texts = [*generate_mutated_documents(6_000), *odd_messages.TEXTS, None]
    parsed_df = fields.parse(
        table(spark, "text string", [{"text": text} for text in texts])
    ).select(
        "text",
        fields.is_json().alias("is_json"),
        fields.is_object().alias("is_object"),
        fields.has_keys("a").alias("has_a"),
        fields.scalar_text("a").alias("a"),
        fields.object_text("b").alias("b"),
    )
    for row in to_records(parsed_df):
        value = brute_force.parse(row["text"])
        members = value if isinstance(value, dict) else {}
        nested = members.get("b") if isinstance(members.get("b"), dict) else None
        assert row | {"b": brute_force.parse_object(row["b"])} == {
            "text": row["text"],
            "is_json": value is not brute_force.NOT_JSON,
            "is_object": isinstance(value, dict),
            "has_a": "a" in members,
            "a": brute_force.try_convert(brute_force.text, members.get("a")),
            "b": nested,
        }


def test_number_field_accepts_only_unquoted_numbers(spark):
    fields = JsonFields("text", values=("a",))
    texts = [
        '{"a": 4.5}',
        '{"a": -1e2}',
        '{"a": "4.5"}',
        '{"a": true}',
        '{"a": [4.5]}',
        '{"A": 1}',
    ]
    parsed_df = fields.parse(
        table(spark, "text string", [{"text": text} for text in texts])
    )
    assert [row[0] for row in parsed_df.select(fields.number("a")).collect()] == [
        4.5,
        -100,
        *[None] * 4,
    ]


def test_json_line_unescapes_only_what_json_allows(evaluate):
    cases = {
        '{"a":\r\n"\\u00e9\\uD83D\\ude00"}': '{"a":  "é😀"}',
        '{"a": "\\\\u00e9 \\u0022 \\u000a \\ud83d"}': '{"a": "\\\\u00e9 \\u0022 \\u000a \\ud83d"}',
        "not\njson \\u00e9": "not json \\u00e9",
    }
    assert evaluate(
        to_json_line(F.col(A)), ["string"], [(text,) for text in cases]
    ) == [*cases.values()]


def test_canonical_hash_normalizes_formatting_but_not_number_literals(evaluate):
    document = {"z": [1, {"b": None, "a": "é"}], "a": 1.5}
    texts = [
        json.dumps(document),
        json.dumps(document, indent=2, sort_keys=True, ensure_ascii=False),
    ]
    texts += [texts[0].replace("1.5", "1.50"), None]
    hashes = evaluate(
        canonical_hash(F.col(A), spaced=True, ascii_only=True),
        ["string"],
        [(t,) for t in texts],
    )
    expected = hashlib.sha256(json.dumps(document, sort_keys=True).encode()).hexdigest()
    assert hashes[0] == hashes[1] == expected != hashes[2]
    assert hashes[3] is None


def test_leaf_paths_recurse_into_objects_only(evaluate):
    texts = [
        '{"a": 1, "b": null}',
        '{"a": {"b": {"c": [{"d": 1}]}, "empty": {}}, "e": "{"}',
    ]
    results = evaluate(leaf_paths(F.col(A)), ["string"], [(text,) for text in texts])
    assert [sorted(paths) for paths in results] == [["a", "b"], ["a.b.c", "e"]]


def test_lenient_decoding_replaces_invalid_bytes_like_python(evaluate):
    rng = random.Random(2)
    samples = [
        bytes(rng.choices(b"A\x80\xbf\xa0\x90\xc0\xc2\xe0\xed\xf0\xf4\xff", k=5))
        for _ in range(500)
    ]
    decoded = evaluate(
        decode_utf8_lenient(F.col(A)), ["binary"], [(data,) for data in samples]
    )
    assert decoded == [data.decode(errors="replace") for data in samples]


def test_message_hash_includes_topic_and_payload_bytes(evaluate):
    messages = [("plant/é", b'{"a":1}'), ("plant/e", b'{"a":1}'), ("plant/é", b"\xff")]
    hashes = evaluate(
        hashing.message_hash(F.col(A), F.col(B)), ["string", "binary"], messages
    )
    assert hashes == [
        hashlib.sha256(f"{topic}\0".encode() + payload).hexdigest()
        for topic, payload in messages
    ]


def test_partition_and_offset_round_trip_through_negative_event_id(evaluate):
    event_id = hashing.log_event_id(F.col(A), F.col(B))
    types = ["int", "bigint"]
    valid = [(0, 0), (2, 17), (5, 10**12 - 1)]
    invalid = [(-1, 0), (0, -1), (2**31 - 1, 0)]
    assert evaluate(event_id, types, valid) == [
        -(10**12) - 1,
        -3_000_000_000_018,
        -7 * 10**12,
    ]
    assert evaluate(event_id, types, invalid) == [None] * 3
    position = F.array(hashing.log_partition(event_id), hashing.log_offset(event_id))
    assert evaluate(position, types, valid) == [list(pair) for pair in valid]


def test_rounded_ratio_rounds_the_exact_quotient(evaluate):
    rng = random.Random(3)
    pairs = [
        (Decimal(rng.randint(-(10**7), 10**7)) / 1000, rng.randint(1, 400))
        for _ in range(2_000)
    ]
    pairs += [
        (Decimal("1.005"), 1),
        (Decimal("-2.010"), 2),
        (Decimal("4999999999.999"), 10**12),
    ]
    ratio = numbers.rounded_ratio(F.col(A), F.col(B), 2)
    types = ["decimal(17,3)", "bigint"]
    assert evaluate(ratio, types, pairs) == [
        float(brute_force.round_half_up(Fraction(n) / d, 2)) for n, d in pairs
    ]
    assert evaluate(ratio, types, [(None, 0), (1, 0)]) == [None, None]


def test_parse_number_returns_null_for_invalid_input(evaluate):
    texts = ["NaN", "Infinity", "1d", "0x10", "", "1e-9.9", "٣"]
    for data_type in ("double", "decimal(7,3)", "int"):
        parsed = evaluate(
            numbers.parse_number(F.col(A), data_type), ["string"], [(t,) for t in texts]
        )
        assert parsed == [None] * len(texts)


def test_calendar_functions_use_utc(evaluate):
    timestamps = [
        (datetime(2025, 3, 30, 23, 59, 59, 999_999, UTC),),
        (datetime(1969, 12, 31, 23, 30, tzinfo=UTC),),
    ]
    assert evaluate(times.utc_date(A), ["timestamp"], timestamps) == [
        date(2025, 3, 30),
        date(1969, 12, 31),
    ]
    assert evaluate(times.utc_week(A), ["timestamp"], timestamps) == [
        date(2025, 3, 24),
        date(1969, 12, 29),
    ]
    hours = [ts.replace(minute=0, second=0, microsecond=0) for (ts,) in timestamps]
    assert evaluate(times.utc_hour(A), ["timestamp"], timestamps) == hours


def test_local_time_of_day_handles_dst_transition(evaluate):
    timestamps = [
        (datetime(2025, 3, 30, 0, 59, 59, tzinfo=UTC),),
        (datetime(2025, 3, 30, 1, tzinfo=UTC),),
    ]
    assert evaluate(
        times.local_time_of_day(A, "Europe/Paris"), ["timestamp"], timestamps
    ) == ["01:59:59", "03:00:00"]


def exact_p_value(a: int, b: int, c: int, d: int) -> float:
    weights = [comb(a + b, k) * comb(c + d, a + c - k) for k in range(a + c + 1)]
    threshold = weights[a] * Fraction(10**7 + 1, 10**7)
    return float(
        Fraction(sum(weight for weight in weights if weight <= threshold), sum(weights))
    )


def test_fisher_test_matches_exact_arithmetic(evaluate):
    rng = random.Random(4)
    tables = [
        (2, 55, 0, 62),
        (0, 0, 0, 0),
        (0, 5, 0, 9),
        (7, 7, 7, 7),
        (900, 500, 420, 950),
        (170, 0, 0, 165),
    ]
    tables += [
        tuple(rng.randint(0, size) for _ in range(4))
        for size in (3, 30, 300)
        for _ in range(40)
    ]
    p_values = evaluate(
        fisher_two_sided(*map(F.col, (A, B, C, D))), ["bigint"] * 4, tables
    )
    assert p_values[0] == pytest.approx(1596 / 7021)
    expected = [
        p if (p := exact_p_value(*counts)) >= 1e-100 else 0 for counts in tables
    ]
    assert p_values == pytest.approx(expected, rel=1e-9, abs=0)


def test_fisher_test_handles_large_counts(evaluate):
    n, shift = 10**8, 10**4
    tables = [
        (n + shift, n - shift, n - shift, n + shift),
        (n, 0, 0, n),
        (1000, 0, 0, 10**12),
    ]
    p_moderate, *p_extreme = evaluate(
        fisher_two_sided(*map(F.col, (A, B, C, D))), ["bigint"] * 4, tables
    )
    assert p_moderate == pytest.approx(erfc(2 / sqrt(2)), rel=1e-3)
    assert p_extreme == [0, 0]


def test_parse_number_checks_bounds_by_value_not_notation(evaluate):
    cases = {
        "4e0001": 40,
        "4e-0000001": Decimal("0.4"),
        "0e999999999": 0,
        "1e-999999999": 0,
    }
    cases |= {"1e999999999": None, "4e": None, f"0.{'0' * 1200}5e1201": 5}
    parsed = numbers.parse_number(F.col(A), "decimal(7,3)")
    assert evaluate(parsed, ["string"], [(text,) for text in cases]) == [
        *cases.values()
    ]


def test_parse_timestamp_accepts_iso_8601_calendar_formats(evaluate):
    ten_am = datetime(2025, 3, 24, 10, tzinfo=UTC)
    cases = {
        "20250324T100000Z": ten_am,
        "2025-03-24T10Z": ten_am,
        "2025-03-24T10": ten_am,
        "20250324T1130+0130": ten_am,
        "2025-03-24T07-03": ten_am,
        "2025-03-24T10:00:00,5Z": ten_am.replace(microsecond=500_000),
        "2025-0324T10Z": None,
        "20250230T10Z": None,
        "2025-03-24T1Z": None,
    }
    parsed = times.parse_timestamp(F.col(A))
    assert evaluate(parsed, ["string"], [(text,) for text in cases]) == [
        *cases.values()
    ]
