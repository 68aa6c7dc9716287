"""Helpers for building small document tables, including edge cases. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

property_test = settings(
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that operators use for output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "count",
    "rank",
    "lot",
    "size",
    "route",
    "words",
    "_slice",
    "a.b",
)

# Text fragments whose combinations exercise every tokenizer boundary rule.
FRAGMENTS = (
    *(" ", "  ", "   ", "\n", "\t", "\r\n", "\x00", "\x1c", "\x85", "\xa0", " ", "　"),
    *("a", "A", "the", " the", "ing", "é", "中", "\U0001fae0", "▁", "�", "1", "23"),
    *("'", "'s", "'ll", ".", ",", "!", "=", "-", "<s>", "<|", "<|endoftext|>"),
)


def generate_text(n_words: int, seed: int = 0) -> str:
    """Generate sentences of random synthetic words with no repeated 5-grams."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join(word + ".\n" * (i % 12 == 11) for i, word in enumerate(words))


def replace_words(text: str, n_replacements: int, seed: int) -> str:
    """Replace ``n_replacements`` randomly chosen words in ``text``."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_replacements):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two\nthree",
    "ONE two three",
    "no\xa0break and wide spaces are letters here",
    "Ärger İstanbul K \U0001fae0 中文",
    "same line\nsame line\n\n \nsame line\r\n",
    "a " * 40,
    "x" * 20_000,
    generate_text(30_000, seed=1),
    generate_text(60, seed=2),
    generate_text(60, seed=2),
)


def make_edge_case_rows() -> list[tuple]:
    """Build (doc_id, text, source) rows: edge-case texts, duplicate rows and IDs, and null IDs."""
    sources = ("web", None, "", "Web", "émigré")
    rows = [(3 * i - 6, text, sources[i % 5]) for i, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate_row = (100, generate_text(40, seed=3), "web")
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (101, generate_text(30, seed=4), "web"),
        (101, generate_text(30, seed=5), None),
        (None, generate_text(25, seed=6), "web"),
        (None, None, None),
        (2**62, generate_text(20, seed=7), "Web"),
    ]


def to_document_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table of documents from (doc_id, text) or (doc_id, text, source) rows."""
    return pa.Table.from_pylist(
        [
            {
                "doc_id": doc_id,
                "text": text,
                "source": source[0] if source else "web",
                "n_chars": None if text is None else len(text),
            }
            for doc_id, text, *source in rows
        ],
        DOCUMENT_SCHEMA,
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 2
) -> DataFrame:
    """Create a DataFrame of documents from ``rows``."""
    return spark.createDataFrame(to_document_table(rows)).repartition(n_partitions)


def with_conflicting_columns(docs_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add columns that may conflict with an operator's own, each set to the sentinel "mine"."""
    return docs_df.withColumns(
        dict.fromkeys((*CONFLICTING_COLUMN_NAMES, *extra_cols), F.lit("mine"))
    )


def preserves_conflicting_columns(rows: Iterable[dict]) -> bool:
    """Return whether every column in ``CONFLICTING_COLUMN_NAMES`` still holds the sentinel."""
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES)
