"""Queries that apply each operator to the full ``documents`` table in a data directory."""

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimewatch.llm import measures, quality
from rimewatch.llm.arrays.ragged import Ragged
from rimewatch.llm.corpus import read_documents
from rimewatch.llm.jaccard.join import jaccard_groups
from rimewatch.llm.licenses import scan_licenses
from rimewatch.llm.mixing import plan_mix, assign_cyclic_weights
from rimewatch.llm.randomness import build_labelled_samples, train_randomness_model
from rimewatch.llm.secret_scan import (
    KNOWN_PATTERNS,
    SecretScanner,
    format_spans,
    with_secrets,
)
from rimewatch.llm.sentence_pieces import with_round_trip
from rimewatch.llm.sharding import with_shards
from rimewatch.llm.token_counts import with_token_counts
from rimewatch.llm.token_files import read_token_files, write_token_files
from rimewatch.session import create_run_folder
from rimewatch.sources.folders import Folder

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"

SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
NUM_SHARDS = 40
CONTEXT_TOKENS = 512
EOS_TOKEN_ID = 2


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and links at a Jaccard threshold of 0.75 on 5-word shingles."""
    return jaccard_groups(read_documents(spark, data_dir))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece token ids and decoded text."""
    return with_round_trip(
        read_documents(spark, data_dir), tokenizer_file(SENTENCEPIECE_MODEL)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_documents(spark, data_dir)
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_VOLUME, MAX_EPOCHS
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot in 40 shards whose row counts differ by at most one.

    The ``law`` column records this balance guarantee. It rules out assigning shards by key alone,
    so ``grown_shard`` (the key-based assignment after adding one shard) is null.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    doc_metadata = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    sharded = with_shards(doc_metadata, NUM_SHARDS, tie_break=["size", "text_crc32"])
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of known-pattern matches.

    An assignment's span runs from the key name to the end of its value.
    """
    docs = read_documents(spark, data_dir)
    scanner = SecretScanner(train_randomness_model(build_labelled_samples(docs)))
    kinds = [pattern.kind for pattern in KNOWN_PATTERNS]
    return with_secrets(docs, scanner, whole_matches=True).select(
        "doc_id",
        *(
            F.size(_filter_secrets_by_kind([kind])).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(_filter_secrets_by_kind(kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, a too-short-or-repetitive flag, and whether it is kept."""
    report = (
        measures.n_words,
        measures.word_chars,
        measures.n_symbols,
        measures.n_dup_lines,
        measures.n_repeat_words,
    )
    word_count = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > quality.MAX_REPEATED_PERCENT * word_count
    )
    return quality.with_quality_result(
        read_documents(spark, data_dir), report=report
    ).select(
        "doc_id",
        *(measure.__name__ for measure in report),
        ((word_count < quality.MIN_WORDS) | is_repetitive).alias("base_failed"),
        "kept",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return byte and BPE token counts per document, flagging those over the 512-token limit."""
    docs = read_documents(spark, data_dir)
    return with_token_counts(docs, tokenizer_file(BYTE_PAIR_TOKENIZER)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses by exact phrase matching and template containment."""
    findings = scan_licenses(read_documents(spark, data_dir)).drop("matches")
    return findings.withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    )


def packed_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, read them back, and summarize each document."""
    folder = Folder(spark, create_run_folder(spark, "token-files"))
    docs = read_documents(spark, data_dir)
    write_token_files(docs, folder, tokenizer_file(BYTE_PAIR_TOKENIZER), EOS_TOKEN_ID)
    return read_token_files(folder).select(
        "doc_id",
        "start",
        F.size("ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_checksums, "long")("ids").alias("ids_crc32"),
    )


def _filter_secrets_by_kind(kinds: list[str]) -> Column:
    return F.filter("secrets", lambda span: span["kind"].isin(kinds))


def _checksums(lists: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each list, encoding its values as little-endian uint32."""
    ids = Ragged.of_lists(lists)
    uint32_ids = Ragged(ids.values.astype(np.dtype("<u4")), ids.offsets)
    return pa.array(
        [zlib.crc32(uint32_ids[row]) for row in range(len(uint32_ids))], pa.int64()
    )
