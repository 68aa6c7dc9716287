"""Tests comparing the license scan with a brute-force search over all blocks and templates."""

import random
import re
from fractions import Fraction

import pytest

from rimewatch.llm.license_templates import LICENSE_PHRASES, TEMPLATES, LicenseTemplate
from rimewatch.llm.licenses import scan_licenses
from rimewatch.llm.queries import license_findings
from tests.llm.brute_force import ASCII_LOWERCASE_TABLE
from tests.llm.support import documents, with_conflicting_columns
from tests.support.comparison import assert_same_rows, by_key, to_records


def words(text: str) -> list[str]:
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", text.translate(ASCII_LOWERCASE_TABLE)
    )


def brute_force_matches(text: str, templates, threshold: str) -> list[dict]:
    matches = []
    for block_index, block_text in enumerate(
        re.split(r"(?<=[.!?])\r?\n|\n[ \t\r]*\n", text)
    ):
        block_words = set(words(block_text))
        for template_index, (template, template_words) in enumerate(templates):
            containment = Fraction(
                len(block_words & template_words), len(template_words)
            )
            if containment >= Fraction(threshold) and not block_words & set(
                words(template.unless)
            ):
                match = {"label": template.label, "containment": float(containment)}
                matches.append(
                    {"block": block_index, "template": template_index, **match}
                )
    return matches


def tokenize_templates(templates) -> list[tuple[LicenseTemplate, set[str]]]:
    return [(template, set(words(template.text))) for template in templates]


def test_findings_match_brute_force(spark, corpus, corpus_rows):
    templates = tokenize_templates(TEMPLATES)
    expected = []
    phrases = [(phrase.split(), label) for phrase, label in LICENSE_PHRASES.items()]
    for row in corpus_rows:
        tokens = words(row["text"])
        hits = [
            (start, label)
            for phrase, label in phrases
            for start, token in enumerate(tokens)
            if token == phrase[0] and tokens[start : start + len(phrase)] == phrase
        ]
        matches = brute_force_matches(row["text"], templates, "0.9")
        base_labels = {label for _, label in hits}
        expected.append(
            {
                "doc_id": row["doc_id"],
                "n_words": len(tokens),
                "n_base": len(hits),
                "first_word": min(hits, default=[None])[0],
                "last_word": max(hits, default=[None])[0],
                "base_labels": ",".join(sorted(base_labels)),
                "labels": ",".join(
                    sorted(base_labels | {match["label"] for match in matches})
                ),
                "score": max(
                    [float(bool(hits)), *(match["containment"] for match in matches)]
                ),
            }
        )
    assert_same_rows(license_findings(spark, corpus), expected)


@pytest.mark.parametrize("threshold", ["0.3", "0.7", "1"])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(threshold)
    vocabulary = [f"w{n}" for n in range(25)]
    weights = [1 / (n + 2) for n in range(25)]
    templates = [
        LicenseTemplate(f"t{n}", " ".join(rng.sample(vocabulary, 2 + n)))
        for n in range(9)
    ]
    sizes = (rng.randint(0, 45) for _ in range(400))
    blocks = [" ".join(rng.choices(vocabulary, weights, k=size)) for size in sizes]
    texts = [".\n".join(blocks[start : start + 4]) for start in range(0, 400, 4)]
    findings_df = scan_licenses(
        documents(spark, enumerate(texts)), templates, {}, float(threshold)
    )
    expected = [
        brute_force_matches(text, tokenize_templates(templates), threshold)
        for text in texts
    ]
    assert sum(map(len, expected)) > 50
    assert by_key(findings_df, "doc_id", "matches") == dict(enumerate(expected))


def test_distinguishes_similar_license_notices(spark):
    notices = {
        "This work is licensed under the GNU General Public License, version 3.": [
            "gpl-3"
        ],
        "Under the GNU Lesser General Public License, version 3.": ["lgpl"],
        "Licensed under CC BY-NC 4.0.\nAll rights reserved.": [
            "all-rights-reserved",
            "cc-by-nc",
        ],
        "Licensed under CC BY 4.0": ["cc-by"],
        "Released under the BSD License.": [],
        "All is well.\nRights matter.\n\nSeats are reserved": [],
        " * Redistribution and use in source and binary form, with or\n * without modification, "
        "are permitted provided that the following\n * conditions are met:": ["bsd"],
    }
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(notices)), "blocks", "labels"
    )
    assert by_key(scan_licenses(docs_df), "doc_id", "labels") == dict(
        enumerate(notices.values())
    )


def test_phrases_match_across_punctuation_and_blocks_but_not_non_ascii_letters(spark):
    text = (
        "CC-BY-NC; under the.\n\nMIT_license écc by nc, under the MİT license cc by nc"
    )
    (row,) = to_records(scan_licenses(documents(spark, [(1, text)]), templates=()))
    assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (
        17,
        3,
        0,
        14,
    )
    assert (row["labels"], row["score"]) == (["cc-by-nc", "mit"], 1.0)


@pytest.mark.parametrize(
    "wrong", [{"threshold": 0}, {"templates": [LicenseTemplate("none", "...")]}]
)
def test_rejects_invalid_settings(spark, wrong):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), **wrong)
