"""Quality rules, applied as a short-circuit cascade.

A document is kept if no rule rejects it, so the order of the rules changes only the cost. Each rule
is timed on a sample, and those that reject most per second run first; later rules see only the
documents that are left.
"""

import math
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimewatch.llm import measures
from rimewatch.llm.corpus import sample_texts, unwrap_row, sanitize_text
from rimewatch.llm.measures import Measure, TextBatch
from rimewatch.llm.tasks import batch_spans, configure_executors, with_batch_columns

SAMPLE_SIZE = 1000


@dataclass(frozen=True)
class Rule:
    """A named test that marks the texts of a batch which it rejects."""

    name: str
    rejects: Callable[[TextBatch], np.ndarray]


@dataclass(frozen=True)
class RuleProfile:
    """What a rule cost on the sample, and how many of its texts it rejected."""

    rule: Rule
    seconds: float
    rejected: int

    @property
    def rejections_per_second(self) -> float:
        """The cheapest order of independent rules is by this, highest first."""
        return self.rejected / self.seconds if self.seconds else math.inf


def min_value_rule(name: str, measure: Measure, least: int) -> Rule:
    """Reject texts whose measure is less than ``least``."""
    return Rule(name, lambda batch: batch[measure] < least)


def max_percent_rule(name: str, part: Measure, whole: Measure, percent: int) -> Rule:
    """Reject texts in which one measure is more than a percentage of another."""
    return Rule(name, lambda batch: 100 * batch[part] > percent * batch[whole])


MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

DEFAULT_RULES = (
    min_value_rule("too_few_words", measures.n_words, MIN_WORDS),
    max_percent_rule(
        "repeated_words",
        measures.n_repeat_words,
        measures.n_words,
        MAX_REPEATED_PERCENT,
    ),
    max_percent_rule("repeated_lines", measures.n_dup_lines, measures.n_lines, 50),
    max_percent_rule("symbols", measures.n_symbols, measures.n_chars, 4),
    max_percent_rule("shouting", measures.n_upper_words, measures.n_words, 60),
    max_percent_rule("few_letters", measures.n_letterless_words, measures.n_words, 40),
    max_percent_rule("overlong_words", measures.word_chars, measures.n_words, 2000),
)


def with_quality_result(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[Measure] = (),
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and, for every row, a column for each measure in ``report``.

    ``rejected_by`` names the first rule of the cascade to reject the text. Where several would, it
    follows the measured costs and may differ between runs; ``kept`` never does. A null text counts
    as empty, a value exactly on a limit passes, and repeated rows get the same verdict. Only the
    order of the rules comes from the sample: every whole text is judged, without a shuffle.
    """
    cascade = order_rules_by_efficiency(profile_rules(docs, rules, sample_size))
    names = pa.array([*(rule.name for rule in cascade), None], pa.string())

    def judge(texts: pa.Array) -> dict:
        batch = TextBatch(texts)
        reported = {measure.__name__: batch[measure] for measure in report}
        steps = find_first_rejection(batch, cascade)
        return {
            **reported,
            "kept": steps == len(cascade),
            "rejected_by": names.take(steps),
        }

    columns = [f"{measure.__name__} long" for measure in report]
    schema = ", ".join([*columns, "kept boolean", "rejected_by string"])
    return with_batch_columns(docs, sanitize_text(), schema, lambda: judge)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """The rows that no rule rejects, unchanged."""
    wrapped = docs.select(F.struct("*").alias("row"), "text")
    return unwrap_row(with_quality_result(wrapped, rules).where("kept"))


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_size: int = SAMPLE_SIZE
) -> list[RuleProfile]:
    """Run each rule by itself over at most ``sample_size`` texts; an empty table gives zeros."""

    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"] for batch in batches):
            for span in batch_spans(texts):
                trials = [_time_rule(rule, texts[span]) for rule in rules]
                yield pa.RecordBatch.from_pylist(
                    [
                        {"rule": number, **figures}
                        for number, figures in enumerate(trials)
                    ]
                )

    configure_executors(docs.sparkSession)
    totals = (
        sample_texts(docs, sample_size)
        .mapInArrow(trial, "rule long, seconds double, rejected long")
        .groupBy("rule")
        .agg(F.sum("seconds"), F.sum("rejected"))
    )
    found = {number: figures for number, *figures in totals.collect()}
    return [
        RuleProfile(rule, *found.get(number, (0.0, 0)))
        for number, rule in enumerate(rules)
    ]


def order_rules_by_efficiency(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """The rules by rejections per second; of those that rejected nothing, the cheaper first."""
    ranked = sorted(
        profiles, key=lambda each: (-each.rejections_per_second, each.seconds)
    )
    return [profile.rule for profile in ranked]


def find_first_rejection(batch: TextBatch, cascade: Sequence[Rule]) -> np.ndarray:
    """Per text, the place of the first rule that rejects it, or the number of rules."""
    steps = np.full(len(batch.texts), len(cascade))
    remaining = np.arange(len(steps))
    for step, rule in enumerate(cascade):
        if not len(remaining):
            break
        is_rejected = rule.rejects(batch)
        if is_rejected.any():
            steps[remaining[is_rejected]] = step
            remaining = remaining[~is_rejected]
            batch = batch.take(np.flatnonzero(~is_rejected))
    return steps


def _time_rule(rule: Rule, texts: pa.Array) -> dict:
    started = time.thread_time()
    rejected = int(rule.rejects(TextBatch(texts)).sum())
    return {"seconds": time.thread_time() - started, "rejected": rejected}
