"""Secret detection and redaction.

Three regex patterns detect known secret formats. In addition, every long sequence of key characters
is scored by two character-level Markov models and flagged as a secret if it is much more likely to
be a random string than an ordinary identifier.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimewatch.llm.corpus import temp_column_name, sanitize_text
from rimewatch.llm.randomness import ALPHABET, RandomnessModel
from rimewatch.llm.tasks import with_batch_columns

PLACEHOLDER = "[SECRET]"

# Maximum distinct characters in filler such as separator lines and padding, which fit neither model.
_FILLER_CHARACTERS = 6

Span = tuple[str, int, int]
# A (kind, match) pair, where capture group 1 is the secret value.
PatternMatch = tuple[str, re.Match[str]]


@dataclass(frozen=True)
class SecretPattern:
    """A secret format, defined by preceding context, prefix, character class and minimum length."""

    kind: str
    characters: str
    least: int
    before: str = ""
    opening: str = ""

    def hits(self, text: str) -> list[PatternMatch]:
        """Return the leftmost non-overlapping matches that meet the minimum length."""
        matches = re.finditer(
            f"{self.before}({self.opening}{self.characters}+)", text, re.ASCII
        )
        return [(self.kind, match) for match in matches if len(match[1]) >= self.least]

    def may_occur(self, texts: pa.Array) -> np.ndarray:
        """Prefilter a batch in a single regex pass and return the candidate row indices."""
        min_suffix_length = self.least - len(self.opening)
        pattern = f"{self.before}{self.opening}{self.characters}{{{min_suffix_length}}}"
        return pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_numpy()


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        "[A-Za-z0-9+/_.=-]",
        8,
        before="""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    SecretPattern("access", "[A-Z0-9]", 16, opening="AKIA"),
    SecretPattern("hex", "[0-9a-f]", 32),
)


@dataclass(frozen=True)
class SecretScanner:
    """Detects known secret patterns and random-looking strings.

    Random-looking strings must have at least ``min_length`` characters and a per-character score
    of at least ``min_score``.
    """

    model: RandomnessModel
    min_length: int = 20
    min_score: float = 0.5
    shapes: tuple[SecretPattern, ...] = KNOWN_PATTERNS

    def scan(self, texts: pa.Array, whole_matches: bool = False) -> list[list[Span]]:
        """Return the secret spans in each text, sorted by start offset and then pattern order.

        With ``whole_matches``, spans also include the context matched before the secret.
        """
        matches_by_row: list[list[PatternMatch]] = [[] for _ in range(len(texts))]
        for pattern in self.shapes:
            for row in pattern.may_occur(texts):
                matches_by_row[row] += pattern.hits(texts[row].as_py())
        random_pattern = SecretPattern(
            "random", f"[{re.escape(ALPHABET)}]", self.min_length
        )
        for row in random_pattern.may_occur(texts):
            known_spans = {match.span(1) for _, match in matches_by_row[row]}
            matches_by_row[row] += [
                (kind, match)
                for kind, match in random_pattern.hits(texts[row].as_py())
                if match.span(1) not in known_spans and self._is_random(match[1])
            ]
        group = 0 if whole_matches else 1
        spans_by_row = (
            [(kind, *match.span(group)) for kind, match in matches]
            for matches in matches_by_row
        )
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]

    def _is_random(self, text: str) -> bool:
        return (
            len(set(text)) > _FILLER_CHARACTERS
            and self.model.score(text) >= self.min_score
        )


def with_secrets(
    docs: DataFrame, scanner: SecretScanner, whole_matches: bool = False
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every secret in the text.

    Offsets are zero-based code point indices, and the end is exclusive. An assignment's span covers
    its value; with ``whole_matches`` it starts at the key name. Spans of different kinds may
    overlap. Null or empty texts have no spans. Each text is scanned independently and in full,
    without a shuffle, so duplicate rows and empty tables need no special handling.
    """

    def scan_batch(texts: pa.Array) -> dict[str, list]:
        return {"secrets": scanner.scan(texts, whole_matches)}

    schema = "secrets array<struct<kind: string, start: long, end: long>>"
    return with_batch_columns(docs, sanitize_text(), schema, lambda: scan_batch)


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace secrets in ``text`` with a placeholder and update ``n_chars`` if present.

    Overlapping secrets share one placeholder. No rows are dropped, and rows without secrets are
    unchanged, including those with null text.
    """
    redacted_col = temp_column_name()

    def redact_batch(texts: pa.Array) -> dict[str, list]:
        texts_with_spans = zip(texts, scanner.scan(texts), strict=True)
        return {
            redacted_col: [
                redact_spans(text.as_py(), spans, placeholder) if spans else None
                for text, spans in texts_with_spans
            ]
        }

    column_updates = {"text": F.coalesce(redacted_col, "text")}
    if "n_chars" in docs.columns:
        length = F.length(redacted_col).cast(docs.schema["n_chars"].dataType)
        column_updates["n_chars"] = F.coalesce(length, "n_chars")
    scanned = with_batch_columns(
        docs, sanitize_text(), f"`{redacted_col}` string", lambda: redact_batch
    )
    return scanned.withColumns(column_updates).drop(redacted_col)


def redact_spans(text: str, spans: Iterable[Span], placeholder: str) -> str:
    """Replace spans with a placeholder, merging overlaps. Spans must be sorted by start offset."""
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def format_spans(secrets: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    formatted = F.transform(
        secrets, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")
