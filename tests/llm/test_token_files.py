"""Tests for the token file format, document ordering and lossless round trips."""

import io
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from rimewatch.llm.arrays.ragged import Ragged
from rimewatch.llm.queries import (
    BYTE_PAIR_TOKENIZER,
    packed_token_round_trip,
    tokenizer_file,
)
from rimewatch.llm.token_files import read_token_files, write_token_files
from rimewatch.llm.token_format import TokenReader, TokenWriter
from tests.llm.support import make_edge_case_rows
from tests.support.comparison import assert_same_rows, to_records


class CountingStream(io.BytesIO):
    bytes_read = 0

    def read(self, size: int = -1) -> bytes:
        content = super().read(size)
        self.bytes_read += len(content)
        return content


def assert_contiguous_in_id_order(rows: list[dict], token_counts: list[int]) -> None:
    assert [row["start"] for row in rows] == np.cumsum([0, *token_counts])[:-1].tolist()
    doc_ids = [row["doc_id"] for row in rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is not None, doc_id))


def test_round_trip_token_ids_match_library(
    spark, corpus, corpus_rows, byte_pair_library
):
    actual = sorted(
        to_records(packed_token_round_trip(spark, corpus)), key=lambda row: row["start"]
    )
    assert_contiguous_in_id_order(actual, [row["n_tokens"] for row in actual])
    expected = []
    for row in corpus_rows:
        ids = [*byte_pair_library.encode(row["text"], add_special_tokens=False).ids, 2]
        checksum = zlib.crc32(np.array(ids, "<u4"))
        expected.append(
            {"doc_id": row["doc_id"], "n_tokens": len(ids), "ids_crc32": checksum}
        )
    assert_same_rows(
        *([row | {"start": 0} for row in rows] for rows in (actual, expected))
    )


def test_rolls_over_full_files_and_ignores_files_not_in_manifest(
    spark, clashing_docs, folder, byte_pair_library
):
    output_dir, eos_id = folder / "with space", 70_000
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        manifest_df = write_token_files(
            clashing_docs,
            output_dir,
            tokenizer_file(BYTE_PAIR_TOKENIZER),
            eos_id,
            ids_per_file=200,
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    files = [Path(output_dir.path, row["file"]) for row in to_records(manifest_df)]
    assert len(files) > 2
    assert TokenReader(io.BytesIO(files[0].read_bytes())).width == 17
    Path(output_dir.path, "tokens-of-a-lost-task.bin").write_bytes(
        files[0].read_bytes()[:-9]
    )

    actual = sorted(
        to_records(read_token_files(output_dir)), key=lambda row: row["start"]
    )
    assert_contiguous_in_id_order(actual, [len(row["ids"]) for row in actual])
    assert {row["ids"][-1] for row in actual} == {eos_id}
    texts = [byte_pair_library.decode(row["ids"][:-1]) for row in actual]
    assert sorted(texts) == sorted(text or "" for _, text, _ in make_edge_case_rows())


def test_range_reads_load_only_overlapping_blocks():
    ids = np.random.default_rng(0).integers(0, 2**15, 1003).astype(np.int32)
    stream = CountingStream()
    writer = TokenWriter(stream, width=15, block_ids=64)
    writer.append(pa.array([None, 7]), Ragged.of_sizes(ids[:500], np.array([0, 500])))
    writer.append(pa.array([9]), Ragged.of_sizes(ids[500:], np.array([503])))
    writer.finish()
    assert len(stream.getvalue()) < 1008 * 15 / 8 + 250

    reader = TokenReader(stream)
    assert reader.doc_ids.to_pylist() == [None, 7, 9]
    stream.bytes_read = 0
    assert reader.ids(700, 710).tolist() == ids[700:710].tolist()
    assert stream.bytes_read == 2 * 64 * 15 / 8
    for start, stop in ((0, 0), (0, 1003), (64, 128), (1002, 1003), (1003, 1003)):
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()
    assert reader.documents(2, 3)[0].tolist() == ids[500:].tolist()
    with pytest.raises(IndexError):
        reader.ids(0, 1004)
    for truncated in (b"", stream.getvalue()[:-1]):
        with pytest.raises(ValueError):
            TokenReader(io.BytesIO(truncated))
