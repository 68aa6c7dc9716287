"""Tests for secret scanning and the randomness model. All credentials here are fake."""

import random
import string

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rimewatch.llm.corpus import read_documents
from rimewatch.llm.queries import secret_findings
from rimewatch.llm.randomness import build_labelled_samples, train_randomness_model
from rimewatch.llm.secret_scan import SecretScanner, redact_secrets, with_secrets
from tests.llm import brute_force
from tests.llm.support import (
    to_document_table,
    documents,
    preserves_conflicting_columns,
    property_test,
)
from tests.support.comparison import assert_same_rows, to_records, values

HEX = "0123456789abcdef" * 2
KEY = "q8ZrT2xLm0VbN7cKp4WsYd9H"
FRAGMENTS = (
    *("password", "PassWD", "secret", "ſecret", "token", "toKen", "api_key", "APIKEY"),
    *("=", ":", " ", " = ", '"', "'", "\n", "\U0001fae0", "short", "longvalue1"),
    *("AKIA", "ABCDEFGH1234", HEX, HEX[:16]),
)
IDENTIFIERS = """
    AbstractSingletonProxyFactoryBean getElementsByTagName MAXIMUM_RETRY_ATTEMPTS
    internationalization_support spark_shuffle_partitions org/apache/commons/collections
    DefaultListableBeanFactory content-security-policy-report counterrevolutionaries
    test_rejects_unknown_state UnsupportedOperationException temperature_rule_eligible
    ConcurrentSkipListMapTest usr/local/share/documentation addEventListenerOptions
""".split()


@pytest.fixture(scope="module")
def scanner(spark, data_dir) -> SecretScanner:
    """Return a scanner trained on the first half of the sample documents."""
    training_df = read_documents(spark, data_dir).where("doc_id < 500")
    return SecretScanner(train_randomness_model(build_labelled_samples(training_df)))


def test_known_pattern_findings_match_reference(spark, corpus, corpus_rows):
    actual = to_records(secret_findings(spark, corpus))
    for row in actual:
        known_spans = [
            span
            for span in row.pop("spans").split(",")
            if not span.startswith("random")
        ]
        assert brute_force.sha256(",".join(known_spans)) == row["base_sha256"]
    expected = []
    for row in corpus_rows:
        spans = brute_force.find_known_secrets(row["text"], whole_matches=True)
        kinds = [kind for kind, _, _ in spans]
        counts = {
            f"n_{kind}": kinds.count(kind) for kind in ("assign", "access", "hex")
        }
        digest = brute_force.sha256(
            ",".join(":".join(map(str, span)) for span in spans)
        )
        expected.append({"doc_id": row["doc_id"], **counts, "base_sha256": digest})
    assert_same_rows(actual, expected)


def test_assignment_spans_start_at_key_name(spark, tmp_path):
    # Each case is (text with fake credentials, known-pattern spans, random-string spans).
    cases = [
        ("\U0001fae0 PassWD' : 'longvalue1'", "assign:2:23", ""),
        ("token=AKIAABCDEFGH1234", "assign:0:22,access:6:22", ""),
        (f"{HEX} api_key={HEX}", "hex:0:32,assign:33:73,hex:41:73", ""),
        (f"secret={KEY} {KEY}", "assign:0:31", ",random:32:56"),
        ("password=1234567", "", ""),
    ]
    texts = [text for text, _, _ in cases]
    pq.write_table(to_document_table(enumerate(texts)), tmp_path / "documents.parquet")
    findings_df = secret_findings(spark, str(tmp_path))
    assert values(findings_df, "doc_id", "base_sha256", "spans") == [
        (doc_id, brute_force.sha256(known_spans), known_spans + random_spans)
        for doc_id, (_, known_spans, random_spans) in enumerate(cases)
    ]


@property_test
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=20
    )
)
def test_overlapping_and_too_short_matches(scanner, texts):
    for text, spans in zip(
        texts, scanner.scan(pa.array(texts, pa.string())), strict=True
    ):
        assert [
            span for span in spans if span[0] != "random"
        ] == brute_force.find_known_secrets(text)


@property_test
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=20
    )
)
def test_whole_match_spans_match_reference(scanner, texts):
    actual = scanner.scan(pa.array(texts, pa.string()), whole_matches=True)
    for text, spans in zip(texts, actual, strict=True):
        known_spans = [span for span in spans if span[0] != "random"]
        assert known_spans == brute_force.find_known_secrets(text, whole_matches=True)


def test_spans_use_code_point_offsets_and_break_ties_by_kind(scanner):
    texts = [f'\U0001fae0 token="{HEX}"', f"use {KEY} here", "token=secret: longvalue1"]
    assert scanner.scan(pa.array(texts)) == [
        [("assign", 9, 41), ("hex", 9, 41)],
        [("random", 4, 28)],
        [],
    ]


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase + "234567",
        string.hexdigits[:16].upper(),
    ],
)
def test_detects_held_out_keys(scanner, alphabet):
    rng = random.Random(1)
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 48))) for _ in range(500)]
    assert np.mean([bool(spans) for spans in scanner.scan(pa.array(keys))]) > 0.95


def test_low_false_positive_rate_on_held_out_identifiers_and_prose(scanner, data_dir):
    held_out = pq.read_table(f"{data_dir}/documents.parquet")["text"].to_pylist()[500:]
    joined_words = [
        sep.join(text.split()[:6]) for text in held_out for sep in ("", "_")
    ]
    assert not any(scanner.scan(pa.array(IDENTIFIERS)))
    assert (
        np.mean([bool(spans) for spans in scanner.scan(pa.array(joined_words))]) < 0.01
    )
    kinds = {kind for spans in scanner.scan(pa.array(held_out)) for kind, _, _ in spans}
    assert kinds == {"assign", "hex"}


def test_separator_lines_and_padding_are_not_flagged(scanner):
    assert not any(
        scanner.scan(pa.array(["-" * 40, "_" * 30, "x" * 50, "+-" * 20, "0" * 25]))
    )


def test_randomness_scores_follow_training_labels(spark):
    rows = [("ababab", True), ("cdcdcd", False), (None, True), ("abab", None)]
    model = train_randomness_model(
        spark.createDataFrame(rows, "text string, is_random boolean")
    )
    assert model.score("abab") > 1 and model.score("cdcd") < -1
    assert model.score("") == 0


def test_redaction_changes_only_the_secrets(spark, scanner):
    rows = [(1, f"é token={HEX} and {KEY}."), (2, "nothing to hide"), (3, None)]
    assert values(
        redact_secrets(documents(spark, rows), scanner), "doc_id", "text", "n_chars"
    ) == [
        (1, "é token=[SECRET] and [SECRET].", 30),
        (2, "nothing to hide", 15),
        (3, None, None),
    ]


def test_preserves_edge_case_rows_and_other_columns(clashing_docs, scanner):
    assert_same_rows(redact_secrets(clashing_docs, scanner), clashing_docs)
    assert preserves_conflicting_columns(
        to_records(with_secrets(clashing_docs, scanner))
    )
