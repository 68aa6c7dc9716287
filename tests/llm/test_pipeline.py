"""End-to-end tests for the corpus pipeline. The credential used here is fake."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rimewatch.llm.corpus import stored
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    to_document_table,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support.comparison import to_records

ORIGINAL = generate_text(200, seed=11)
LEAKY = generate_text(100, seed=12)
SAMPLE_ROWS = [
    (1, ORIGINAL.upper(), "b"),
    (2, ORIGINAL, "a"),
    (3, ORIGINAL, "b"),
    (4, replace_words(ORIGINAL, 2, seed=1), "b"),
    (5, f"{LEAKY} password=made-up-value", "a"),
    (6, "too short", "a"),
    *((10 + i, generate_text(100, seed=20 + i), "b") for i in range(8)),
]


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, piece_library):
    pq.write_table(to_document_table(SAMPLE_ROWS), tmp_path / "documents.parquet")
    docs_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stored(stage(spark, docs_df, str(tmp_path)), name)
        stage_outputs.append(to_records(docs_df))
    filtered, deduplicated, redacted, mixed, encoded = stage_outputs
    assert all(list(rows[0]) == DOCUMENT_SCHEMA.names for rows in stage_outputs[:-1])

    clean_ids = list(range(10, 18))
    assert sorted(row["doc_id"] for row in filtered) == [2, 3, 4, 5, *clean_ids]
    assert sorted(row["doc_id"] for row in deduplicated) == [2, 5, *clean_ids]
    (changed_row,) = [row for row in redacted if row not in deduplicated]
    assert changed_row["text"] == f"{LEAKY} password=[SECRET]"
    assert changed_row["n_chars"] == len(changed_row["text"]) and len(redacted) == len(
        deduplicated
    )

    # Of the 1651.5-word target, source "a" is capped at 2 * 301, leaving 1049.5 for "b" (size 800).
    copies = Counter(row["doc_id"] for row in mixed)
    assert (copies[2], copies[5]) == (2, 2)
    assert sum(copies[doc_id] for doc_id in clean_ids) in (10, 11) and set(
        clean_ids
    ) <= set(copies)
    assert Counter(row["doc_id"] for row in encoded) == copies
    assert all(row["ids"] == piece_library.encode(row["text"]) for row in encoded)
    assert all(row["is_lossless"] for row in encoded)


@pytest.mark.parametrize(
    ("name", "different_texts"), [("odd_corpus", 6), ("empty_corpus", 0)]
)
def test_pipeline_handles_edge_case_and_empty_corpora(
    spark, request, name, different_texts
):
    result_df = corpus_pipeline.run(spark, request.getfixturevalue(name))
    assert result_df.columns == [
        *DOCUMENT_SCHEMA.names,
        "ids",
        "n_tokens",
        "is_lossless",
    ]
    texts = {row["text"] for row in to_records(result_df)}
    assert len(texts) == different_texts and texts <= {
        text for _, text, _ in make_edge_case_rows()
    }
