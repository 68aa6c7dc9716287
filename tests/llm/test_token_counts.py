"""Tests comparing token counts with the tokenizers library."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rimewatch.llm.byte_level import ByteLevelVocabulary
from rimewatch.llm.queries import (
    BYTE_PAIR_TOKENIZER,
    document_token_counts,
    tokenizer_file,
)
from rimewatch.llm.token_counts import TokenCounter, merged_length, with_token_counts
from rimewatch.llm.token_files import new_encoder
from tests.llm.support import FRAGMENTS, preserves_conflicting_columns, property_test
from tests.support.comparison import assert_same_rows, to_records

texts = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14).map(
    "".join
)


@pytest.fixture(scope="module")
def vocabulary() -> ByteLevelVocabulary:
    return ByteLevelVocabulary(Path(tokenizer_file(BYTE_PAIR_TOKENIZER)).read_bytes())


def test_token_counts_match_library(spark, corpus, corpus_rows, byte_pair_library):
    expected = []
    for row in corpus_rows:
        count = len(byte_pair_library.encode(row["text"], add_special_tokens=False))
        metrics = {
            "n_bytes": len(row["text"].encode()),
            "n_tokens": count,
            "over_limit": count > 512,
        }
        expected.append({"doc_id": row["doc_id"], **metrics})
    assert_same_rows(document_token_counts(spark, corpus), expected)


@property_test
@given(batch=st.lists(texts, min_size=1, max_size=20))
def test_chunked_tokenization_matches_library(vocabulary, byte_pair_library, batch):
    expected = [
        byte_pair_library.encode(text, add_special_tokens=False).ids for text in batch
    ]
    counts = TokenCounter(vocabulary)(pa.array(batch))["n_tokens"]
    assert counts.tolist() == list(map(len, expected))
    assert new_encoder(vocabulary)(pa.array(batch)).to_lists().to_pylist() == expected


def test_pairs_merge_by_rank_with_leftmost_tie_break():
    assert merged_length("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 2
    assert merged_length("aaab", {("a", "a"): 0, ("a", "b"): 1}) == 2
    assert merged_length("", {}) == 0


def test_counting_preserves_other_columns_and_avoids_shuffle(
    spark, clashing_docs, odd_corpus
):
    path = tokenizer_file(BYTE_PAIR_TOKENIZER)
    rows = to_records(
        with_token_counts(clashing_docs.withColumn("n_tokens", F.lit("old")), path)
    )
    assert preserves_conflicting_columns(rows)
    assert {row["n_tokens"] for row in rows if not row["text"]} == {0}
    counts_df = with_token_counts(
        spark.read.parquet(f"{odd_corpus}/documents.parquet"), path
    )
    plan = (
        counts_df.where("n_tokens > 5")._jdf.queryExecution().executedPlan().toString()
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, byte_pair_library):
    # The text intentionally contains invalid UTF-8.
    docs_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    counts_df = with_token_counts(
        docs_df, f"file://{tokenizer_file(BYTE_PAIR_TOKENIZER)}"
    )
    assert counts_df.select("n_tokens").first()[0] == len(
        byte_pair_library.encode("a�b")
    )


def test_rejects_non_byte_level_tokenizer(clashing_docs):
    with pytest.raises(ValueError, match="byte-level"):
        with_token_counts(clashing_docs, tokenizer_file("word_bpe_49k.json"))
