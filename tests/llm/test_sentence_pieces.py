"""Tests comparing the backtracking encoder and the decoder with the SentencePiece library."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rimewatch.llm.arrays.ragged import Ragged
from rimewatch.llm.queries import SENTENCEPIECE_MODEL, piece_round_trip, tokenizer_file
from rimewatch.llm.sentence_pieces import (
    normalize_texts,
    piece_decoder,
    piece_model,
    with_decoded_text,
    with_piece_ids,
)
from tests.llm.brute_force import sha256
from tests.llm.support import FRAGMENTS, preserves_conflicting_columns, property_test
from tests.support.comparison import assert_same_rows, to_records

texts = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14).map(
    "".join
)
# UNK, BOS and EOS, a space as a byte token and as a piece, and byte tokens for some characters.
edge_case_token_ids = st.sampled_from(
    [0, 1, 2, 35, 28705, 259, 264, 229, 153, 132, 198, 172, 258]
)


@pytest.fixture(scope="module")
def content(piece_library) -> bytes:
    return piece_library.serialized_model_proto()


def test_token_ids_and_decoded_text_match_library(
    spark, corpus, corpus_rows, piece_library
):
    encoded = [
        (row["doc_id"], piece_library.encode(row["text"])) for row in corpus_rows
    ]
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": sha256(",".join(map(str, ids))),
            "decoded_sha256": sha256(piece_library.decode(ids)),
        }
        for doc_id, ids in encoded
    ]
    assert_same_rows(piece_round_trip(spark, corpus), expected)


@property_test
@given(batch=st.lists(texts, min_size=1, max_size=20))
def test_chunked_and_unchunked_encoding_match_library(content, piece_library, batch):
    model = piece_model(content)
    normalized = normalize_texts(pa.array(batch))
    expected = [piece_library.encode(text) for text in batch]
    assert model.new_encoder()(normalized).to_lists().to_pylist() == expected
    assert list(map(model.encode, normalized.to_pylist())) == expected


@pytest.mark.parametrize("unit", [" ", "=", "a", "ab", "-=", "the"])
def test_backtracking_resolves_merge_ties_in_repeated_text(
    content, piece_library, unit
):
    for text in (unit * count for count in (*range(1, 70), 5001)):
        assert piece_model(content).encode(f" {text}") == piece_library.encode(text)


@property_test
@given(
    rows=st.lists(
        st.lists(edge_case_token_ids | st.integers(0, 31_999), max_size=8), max_size=3
    )
)
def test_decoding_arbitrary_ids_matches_library(content, piece_library, rows):
    decoded = piece_decoder(content)(Ragged.of_rows(rows, np.int32))
    assert decoded.to_pylist() == [piece_library.decode(ids) for ids in rows]


@pytest.mark.parametrize("wrong", [-1, 32_000])
def test_rejects_out_of_vocabulary_id(content, wrong):
    with pytest.raises(ValueError):
        piece_decoder(content)(Ragged.of_rows([[wrong]], np.int32))


def test_round_trip_restores_text_and_preserves_other_columns(clashing_docs):
    model_path = tokenizer_file(SENTENCEPIECE_MODEL)
    encoded_df = with_piece_ids(
        clashing_docs.withColumn("ids", F.lit("replaced")), model_path
    )
    with_nulls_df = encoded_df.withColumn(
        "ids", F.when(F.size("ids") > 0, F.col("ids"))
    )
    rows = to_records(with_decoded_text(with_nulls_df, model_path))
    assert [row["decoded"] for row in rows] == [row["text"] or "" for row in rows]
    assert preserves_conflicting_columns(rows)
