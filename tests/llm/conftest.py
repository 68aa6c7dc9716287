"""Shared document and tokenizer fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rimewatch.llm.queries import (
    BYTE_PAIR_TOKENIZER,
    SENTENCEPIECE_MODEL,
    tokenizer_file,
)
from tests.llm.support import (
    to_document_table,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing a table of edge-case documents."""
    corpus_dir = tmp_path_factory.mktemp("odd_corpus")
    pq.write_table(
        to_document_table(make_edge_case_rows()), corpus_dir / "documents.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing an empty documents table."""
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    pq.write_table(to_document_table([]), corpus_dir / "documents.parquet")
    return str(corpus_dir)


@pytest.fixture(params=["data_dir", "odd_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty corpus directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def corpus_rows(corpus: str) -> list[dict]:
    """Return the rows of ``corpus``, replacing null text with an empty string."""
    rows = pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    return [row | {"text": row["text"] or ""} for row in rows]


@pytest.fixture
def clashing_docs(spark: SparkSession) -> DataFrame:
    """Return edge-case documents with extra columns that conflict with internal column names."""
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def byte_pair_library() -> Tokenizer:
    """Load the reference BPE tokenizer with the ``tokenizers`` library."""
    return Tokenizer.from_file(tokenizer_file(BYTE_PAIR_TOKENIZER))


@pytest.fixture(scope="session")
def piece_library() -> SentencePieceProcessor:
    """Load the reference SentencePiece model with the ``sentencepiece`` library."""
    return SentencePieceProcessor(model_file=tokenizer_file(SENTENCEPIECE_MODEL))
