"""Tests for text metrics, quality rules and rule evaluation order."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rimewatch.llm import measures, quality
from rimewatch.llm.measures import TextBatch
from rimewatch.llm.quality import DEFAULT_RULES, Rule, RuleProfile
from rimewatch.llm.queries import quality_verdicts
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    property_test,
    generate_text,
    with_conflicting_columns,
)
from tests.support.comparison import assert_same_rows, to_records

WORDS = generate_text(60).split()


def get_failed_rules(text: str) -> list[str]:
    return [
        rule.name
        for rule in DEFAULT_RULES
        if rule.rejects(TextBatch(pa.array([text])))[0]
    ]


def test_text_metrics_match_reference(spark, corpus, corpus_rows):
    actual = to_records(quality_verdicts(spark, corpus))
    assert not any(row.pop("kept") and row["base_failed"] for row in actual)
    expected = []
    for row in corpus_rows:
        metrics = brute_force.compute_text_metrics(row["text"])
        base_failed = (
            metrics["n_words"] < 10
            or 5 * metrics["n_repeat_words"] > metrics["n_words"]
        )
        expected.append(
            {"doc_id": row["doc_id"], **metrics, "base_failed": base_failed}
        )
    assert_same_rows(actual, expected)


@property_test
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "é#", "\n", "\r", "a a a\n"])).map("".join)
    )
)
def test_metrics_are_independent_of_other_texts_in_batch(texts):
    batch = TextBatch(pa.array(["left out", *texts, "a a a"])[1:])
    for index, text in enumerate(texts):
        expected = brute_force.compute_text_metrics(text)
        assert {
            name: batch[getattr(measures, name)][index] for name in expected
        } == expected


@pytest.mark.parametrize(
    ("words", "expected"),
    [
        (WORDS[:10], []),
        (WORDS[:9], ["too_few_words"]),
        (WORDS[:45] + WORDS[:5], []),
        (WORDS[:44] + WORDS[:5], ["repeated_words"]),
        (WORDS + ["\nhome"] * 4 + ["\nhome "], ["repeated_lines"]),
        ([f"{word}###" for word in WORDS], ["symbols"]),
        ([word.upper() for word in WORDS], ["shouting"]),
        ([str(number) for number in range(60)], ["few_letters"]),
        ([word * 6 for word in WORDS], ["overlong_words"]),
    ],
)
def test_rules_reject_violations_and_accept_boundary_values(words, expected):
    assert get_failed_rules(" ".join(words)) == expected


def test_quality_results_agree_with_labels(spark, data_dir):
    results = {
        row["doc_id"]: row for row in to_records(quality_verdicts(spark, data_dir))
    }
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    low_quality = [results[row["doc_id"]] for row in labels if row["quality"] == 0]
    high_quality = [results[row["doc_id"]] for row in labels if row["quality"] == 1]
    assert np.mean([row["kept"] for row in low_quality]) < 0.03
    assert (
        np.mean([row["kept"] for row in high_quality if not row["base_failed"]]) > 0.99
    )


def test_rules_are_ordered_by_rejections_per_cost():
    rule_stats = {
        "dear": (10.0, 50),
        "cheap": (1.0, 10),
        "idle": (2.0, 0),
        "idle_cheap": (1.0, 0),
    }
    profiles = [
        RuleProfile(Rule(name, len), *stats) for name, stats in rule_stats.items()
    ]
    order = [rule.name for rule in quality.order_rules_by_efficiency(profiles)]
    assert order == ["cheap", "dear", "idle_cheap", "idle"]


def test_later_rules_skip_already_rejected_rows():
    evaluated_texts = []

    def spy_predicate(batch: TextBatch) -> np.ndarray:
        evaluated_texts.extend(batch.texts.to_pylist())
        return batch[measures.n_words] > 2

    rules = [
        quality.min_value_rule("short", measures.n_words, 2),
        Rule("long", spy_predicate),
    ]
    rule_indices = quality.find_first_rejection(
        TextBatch(pa.array(["a", "a b", "a b c"])), rules
    )
    assert rule_indices.tolist() == [0, 2, 1]
    assert evaluated_texts == ["a b", "a b c"]


def test_cheaper_of_two_equivalent_rules_runs_first(spark):
    def slow_predicate(batch: TextBatch) -> np.ndarray:
        sum(range(5_000_000))
        return batch[measures.n_chars] < 5

    rules = [
        Rule("dear", slow_predicate),
        quality.min_value_rule("cheap", measures.n_chars, 5),
    ]
    docs_df = documents(spark, enumerate(["a", "b", "long enough"]))
    results = to_records(quality.with_quality_result(docs_df, rules))
    reasons = {row["doc_id"]: row["rejected_by"] for row in results}
    assert reasons == {0: "cheap", 1: "cheap", 2: None}


def test_filter_preserves_input_columns_including_one_named_kept(clashing_docs):
    docs_df = with_conflicting_columns(clashing_docs, "kept")
    actual = to_records(quality.drop_low_quality(docs_df))
    assert_same_rows(
        actual,
        [row for row in to_records(docs_df) if not get_failed_rules(row["text"] or "")],
    )
    assert len(actual) == 9 and preserves_conflicting_columns(actual)
