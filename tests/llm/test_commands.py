"""Tests for the output of each corpus CLI command. The credential used here is fake."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from rimewatch.llm.__main__ import main
from rimewatch.llm.queries import (
    BYTE_PAIR_TOKENIZER,
    SENTENCEPIECE_MODEL,
    tokenizer_file,
)
from rimewatch.llm.token_files import read_token_files
from tests.llm.support import to_document_table, replace_words, generate_text
from tests.support.comparison import by_key, to_records

TEXTS = {
    1: generate_text(200, seed=1),
    2: replace_words(generate_text(200, seed=1), 2, seed=1),
    3: f"{generate_text(99, seed=2)} password=made-up-value",
    4: "Released under the MIT license",
}


@pytest.fixture
def run(spark, folder, tmp_path):
    """Return a CLI runner over ``TEXTS``, with the first two documents assigned to source "a"."""
    rows = [
        (doc_id, text, "a" if doc_id < 3 else "b") for doc_id, text in TEXTS.items()
    ]
    pq.write_table(to_document_table(rows), tmp_path / "documents.parquet")

    def run_command(*args: object):
        output = folder / "output"
        path_args = [
            "--documents",
            tmp_path / "documents.parquet",
            "--output",
            output.path,
        ]
        assert main([str(arg) for arg in (*args, *path_args)], spark) == 0
        return output

    return run_command


def read_output_column(output, column: str) -> dict:
    return by_key(output.read_parquet(), "doc_id", column)


def test_filter_quality_drops_short_text_and_does_not_overwrite_output(run):
    assert set(read_output_column(run("filter-quality"), "text")) == {1, 2, 3}
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("filter-quality")


def test_deduplicate_removes_near_duplicate(run):
    assert set(read_output_column(run("deduplicate", "--similarity", 0.8), "text")) == {
        1,
        3,
        4,
    }


def test_redact_replaces_only_secrets(run):
    redacted = TEXTS[3].replace("made-up-value", "[SECRET]")
    assert read_output_column(run("redact"), "text") == TEXTS | {3: redacted}


def test_mix_applies_weights_from_csv(run, tmp_path):
    (tmp_path / "weights.csv").write_text("source,weight\na,1\nb,0\n")
    mixed_df = run(
        "mix", "--weights", tmp_path / "weights.csv", "--volume", 5
    ).read_parquet()
    assert Counter(row["doc_id"] for row in to_records(mixed_df)) == {1: 2, 2: 2}


def test_shard_writes_equal_sized_partitions(run):
    output = run("shard", "--shards", 2)
    assert output.names("shard=") == ["shard=0", "shard=1"]
    assert Counter(read_output_column(output, "shard").values()) == {0: 2, 1: 2}
    assert read_output_column(output, "text") == TEXTS


def test_fingerprint_is_most_similar_for_near_duplicate(run):
    signatures = read_output_column(run("fingerprint", "--samples", 32), "fingerprint")
    matches = {
        doc_id: sum(a == b for a, b in zip(signatures[1], signatures[doc_id]))
        for doc_id in signatures
    }
    assert matches[1] == 32 and matches[2] > 24 and matches[3] < 8


def test_scan_licenses_detects_notice(run):
    assert read_output_column(run("scan-licenses"), "labels") == {
        1: [],
        2: [],
        3: [],
        4: ["mit"],
    }


def test_count_tokens_writes_counts_and_prints_totals(run, byte_pair_library, capsys):
    output = run("count-tokens", "--tokenizer", tokenizer_file(BYTE_PAIR_TOKENIZER))
    expected = {
        doc_id: len(byte_pair_library.encode(text)) for doc_id, text in TEXTS.items()
    }
    assert json.loads(capsys.readouterr().out) == {
        "rows": 4,
        "tokens": sum(expected.values()),
    }
    assert read_output_column(output, "n_tokens") == expected


def test_encode_writes_sentencepiece_ids(run, piece_library):
    actual = read_output_column(
        run("encode", "--model", tokenizer_file(SENTENCEPIECE_MODEL)), "ids"
    )
    assert actual == {
        doc_id: piece_library.encode(text) for doc_id, text in TEXTS.items()
    }


def test_pack_tokens_writes_every_document(run, byte_pair_library):
    output = run(
        "pack-tokens", "--tokenizer", tokenizer_file(BYTE_PAIR_TOKENIZER), "--end-id", 7
    )
    expected = {
        doc_id: [*byte_pair_library.encode(text).ids, 7]
        for doc_id, text in TEXTS.items()
    }
    assert by_key(read_token_files(output), "doc_id", "ids") == expected
